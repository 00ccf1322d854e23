"""Crawl jobs: build the URL frontier, store fetched pages and report crawl progress."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.html import hrefs, inner_html
from courtcast.functions.text import extract_or_null
from courtcast.functions.urls import (
    absolute_url,
    is_box_score_file,
    is_game_link,
    is_schedule_file,
    last_segment,
    origin,
)
from courtcast.operators import links
from courtcast.operators.links import BOX_SCORE_FOLDER, SCHEDULE_FOLDER, Site
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_pages, read_table

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_FOLDER_TABLES = {SCHEDULE_FOLDER: "schedule_pages", BOX_SCORE_FOLDER: "box_pages"}
_STORE_COLUMNS = ("folder", "file_name", "url", "fetch_id", "html")
_STORE_SCHEMA = (
    "folder string, file_name string, url string, fetch_id bigint, html string"
)
_N_CHARS_EXPR = "bigint(length(html)) AS n_chars"


def season_seeds(spark: SparkSession, data_dir: str, site: Site = Site()) -> DataFrame:
    """Return the seed URL (the season index page) for each league and season."""
    return links.seeds(read_table(spark, data_dir, "leagues"), site)


def schedule_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, site: Site = Site()
) -> DataFrame:
    """Write the schedule URLs that are linked from season indexes but not yet stored."""
    fetches = _prefilter_index_fetches(
        read_pages(spark, data_dir, "page_fetches"), site
    )
    valid_fetches = links.usable_fetches(fetches, links.MENU_SELECTOR)
    menus = links.fetched(season_seeds(spark, data_dir, site), valid_fetches)
    frontier = links.unseen_schedules(
        menus, read_table(spark, data_dir, "schedule_pages"), site
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/schedule_frontier")
    return table.replace(frontier.drop("n_links"))


def game_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, site: Site = Site()
) -> DataFrame:
    """Write the box score URLs that are linked from stored schedules but not yet stored."""
    schedules = read_pages(spark, data_dir, "schedule_pages")
    frontier = links.unseen_games(
        schedules, read_table(spark, data_dir, "box_pages"), site
    )
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/game_frontier"
    ).replace(frontier)


def page_store(spark: SparkSession, out_dir: str | None) -> Table:
    """Return the page store table, keyed by folder and file name."""
    path = f"{resolve_output_folder(spark, out_dir)}/pages"
    return Table(spark, path, ["folder", "file_name"], _STORE_SCHEMA)


def collect_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, site: Site = Site()
) -> DataFrame:
    """Crawl from season indexes to schedules to box scores, storing each new page once.

    Pages come from the fetch log, not the network. Pages already in the input tables are skipped.
    Schedules are stored before game links are extracted, so an interrupted run can resume.
    Returns all files added to ``out_dir``, by this run or an earlier one.
    """
    store = page_store(spark, out_dir)
    fetches = links.usable_fetches(read_pages(spark, data_dir, "page_fetches"))

    def read_existing(
        folder: str, reader: Callable[..., DataFrame] = read_table
    ) -> DataFrame:
        input_pages = reader(spark, data_dir, _FOLDER_TABLES[folder]).select(
            "file_name", "html"
        )
        added_pages = (
            store.read().where(F.col("folder") == folder).select("file_name", "html")
        )
        return input_pages.unionByName(added_pages)

    def append_pages(folder: str, pages: DataFrame) -> None:
        store.append(pages.withColumn("folder", F.lit(folder)).select(*_STORE_COLUMNS))

    menus = links.fetched(
        season_seeds(spark, data_dir, site), _prefilter_index_fetches(fetches, site)
    )
    schedules = links.unseen_schedules(menus, read_existing(SCHEDULE_FOLDER), site)
    schedule_host_fetches = fetches.where(F.col("url").startswith(site.schedule_host))
    append_pages(
        SCHEDULE_FOLDER, links.fetched(materialize(schedules), schedule_host_fetches)
    )

    games = links.unseen_games(
        read_existing(SCHEDULE_FOLDER, read_pages),
        read_existing(BOX_SCORE_FOLDER),
        site,
    )
    append_pages(
        BOX_SCORE_FOLDER,
        links.fetched(materialize(games), fetches.where(is_game_link("url"))),
    )
    return (
        store.read()
        .where("fetch_id IS NOT NULL")
        .selectExpr("* EXCEPT (html)", _N_CHARS_EXPR)
    )


def store_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge fetched pages into the page store, deduplicated by folder and last URL segment.

    Existing pages are never overwritten, even if empty. New pages use their earliest fetch.
    """
    input_pages = _read_stored_pages(spark, data_dir)
    folder = F.when(F.col("selector") == links.SCHEDULE_SELECTOR, SCHEDULE_FOLDER).when(
        F.col("selector") == links.BOX_SCORE_SELECTOR, BOX_SCORE_FOLDER
    )
    fetches = read_pages(spark, data_dir, "page_fetches").withColumn("folder", folder)
    fetches = fetches.where("folder IS NOT NULL").withColumn(
        "file_name", last_segment("url")
    )
    store = page_store(spark, out_dir)
    existing_keys = input_pages.select(*store.key).unionByName(
        store.read().select(*store.key)
    )
    new_pages = links.first_fetches(fetches, existing_keys).select(*_STORE_COLUMNS)
    if store.exists():
        # Anti-join on the keys first to avoid shuffling pages that are already in the store.
        missing_keys = input_pages.select(*store.key).join(
            store.read(), store.key, "left_anti"
        )
        input_pages = input_pages.join(
            materialize(missing_keys), store.key, "left_semi"
        )
    store.append(new_pages.unionByName(input_pages, allowMissingColumns=True))
    return store.read().selectExpr("folder", "file_name", "fetch_id", _N_CHARS_EXPR)


def extract_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML fragment that matches each fetch's selector."""
    fetches = read_pages(spark, data_dir, "page_fetches").dropDuplicates(["fetch_id"])
    return fetches.select(
        "fetch_id", "url", "selector", links.wanted_element().alias("fragment")
    )


def extract_links(spark: SparkSession, data_dir: str, site: Site = Site()) -> DataFrame:
    """Extract every link in the stored schedules, with its absolute URL and target file name."""
    schedule_links = read_pages(spark, data_dir, "schedule_pages").select(
        "file_name", F.posexplode(hrefs("html")).alias("link_idx", "href")
    )
    return schedule_links.withColumn(
        "url", absolute_url(site.host, "href")
    ).withColumns({"target_name": last_segment("url"), "is_game": is_game_link("href")})


def nav_links_any_site(
    spark: SparkSession, data_dir: str, selector: str = "nav"
) -> DataFrame:
    """List the navigation links of pages from other sites, resolved against each page's origin."""
    anchors = F.posexplode(hrefs(inner_html("html", selector))).alias(
        "link_idx", "href"
    )
    pages = read_pages(spark, data_dir, "pages").withColumn("origin", origin("url"))
    return pages.select("page_id", "origin", anchors).select(
        "page_id",
        "link_idx",
        "href",
        absolute_url(F.col("origin"), "href").alias("link_url"),
        last_segment("href").alias("target_name"),
    )


def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs that failed on every fetch attempt, so the next crawl can retry them."""
    return links.failed_addresses(read_pages(spark, data_dir, "page_fetches"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of linked and stored box scores per league and season."""
    game_links = _read_season_schedules(spark, data_dir).select(
        "league",
        F.col("season").cast("int"),
        F.posexplode_outer(links.game_hrefs("html")).alias("place", "href"),
    )
    # Count each schedule once: on its first link, or on the null row if it has no links.
    games = game_links.groupBy(
        "league", "season", last_segment("href").alias("file_name")
    ).agg(F.expr("count_if(coalesce(place, 0) = 0) AS schedules"))
    stored_pages = read_table(spark, data_dir, "box_pages")
    stored_pages = stored_pages.selectExpr(
        "file_name", "coalesce(html, '') = '' AS is_blank"
    )
    return (
        games.join(stored_pages, "file_name", "left")
        .groupBy("league", "season")
        .agg(
            F.expr("sum(schedules) AS schedules"),
            F.expr("count(file_name) AS games_linked"),
            F.expr("count(is_blank) AS games_stored"),
            F.expr("count_if(is_blank) AS games_blank"),
        )
        .withColumn("share_stored", F.try_divide("games_stored", "games_linked"))
    )


def approx_frontier_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct linked box scores, per season and overall.

    Only HyperLogLog sketches are shuffled, never the links.
    """
    game_links = _read_season_schedules(spark, data_dir).select(
        "season", F.explode(links.game_hrefs("html")).alias("href")
    )
    games = game_links.select(
        F.expr("explode(array(season, 'all')) AS scope"),
        F.xxhash64(last_segment("href")).alias("game"),
    )
    overall_placeholder = spark.sql("SELECT 'all' AS scope, bigint(NULL) AS game")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("game", _SKETCH_BITS))
    return (
        games.unionByName(overall_placeholder)
        .groupBy("scope")
        .agg(F.count("game").alias("n_links"), estimate.alias("approx_games"))
    )


def page_store_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, pages, blank pages and distinct contents (by SHA-256) in both page folders."""
    filters = {SCHEDULE_FOLDER: is_schedule_file, BOX_SCORE_FOLDER: is_box_score_file}

    def summarize_folder(folder: str) -> DataFrame:
        files = read_table(spark, data_dir, _FOLDER_TABLES[folder])
        files = files.withColumn("is_page", filters[folder]("file_name")).selectExpr(
            "if(is_page, bigint(coalesce(length(html), 0)), NULL) AS n_chars",
            "if(is_page AND html != '', unhex(sha2(html, 256)), NULL) AS digest",
        )
        return files.selectExpr(
            f"'{folder}' AS folder",
            "count(*) AS files",
            "count(n_chars) AS n_pages",
            "count_if(n_chars = 0) AS blank_pages",
            "count(DISTINCT digest) AS distinct_contents",
            "coalesce(sum(n_chars), 0) AS total_chars",
            "coalesce(max(n_chars), 0) AS max_chars",
        )

    return summarize_folder(SCHEDULE_FOLDER).unionByName(
        summarize_folder(BOX_SCORE_FOLDER)
    )


def _prefilter_index_fetches(fetches: DataFrame, site: Site) -> DataFrame:
    """Filter fetches to candidate season indexes with a cheap predicate pushed down to the scan."""
    return fetches.where(F.col("url").startswith(f"{site.host}/leagues/"))


def _read_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    schedules, box_scores = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{folder}' AS folder", "file_name", "html"
        )
        for folder, table in _FOLDER_TABLES.items()
    )
    return schedules.unionByName(box_scores)


def _read_season_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the schedules named ``{league}_{season}_...``, adding both parts as string columns."""
    schedules = read_pages(spark, data_dir, "schedule_pages").where(
        is_schedule_file("file_name")
    )
    name_parts = {
        "league": F.substring_index("file_name", "_", 1),
        "season": extract_or_null("file_name", r"\A[^_]*_([0-9]{4})_"),
    }
    return schedules.withColumns(name_parts).where("season IS NOT NULL")
