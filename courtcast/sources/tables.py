"""Readers for the input tables, each a Parquet file or folder ``<name>.parquet`` in the data folder.

If that path is missing, pages and exports fall back to a folder of raw files, and games fall back
to the table written by a parse run. One stage's output folder can thus be the next stage's input.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from courtcast.schema import validate_team_games_schema, team_game_ddl
from courtcast.sources.files import read_whole_files
from courtcast.sources.folders import exists, file_size, is_folder
from courtcast.sources.store import Table

INPUT_SCHEMAS = {
    "leagues": "league string, league_name string",
    "page_fetches": (
        "fetch_id bigint, url string, selector string, attempt int, fetched_at timestamp_ntz, "
        "html string"
    ),
    "schedule_pages": "file_name string, stored_at timestamp_ntz, html string",
    "box_pages": "file_name string, stored_at timestamp_ntz, html string",
    "game_sheets": "game_id bigint, file_name string, nav_links array<string>",
    "score_lines": "game_id bigint, row_idx int, cells array<string>",
    "stat_cells": (
        "game_id bigint, team string, kind string, row_idx int, player string, col_idx int, "
        "stat string, cell string"
    ),
    "team_games": f"game_id bigint, {team_game_ddl()}, loaded_at timestamp_ntz",
    "game_exports": "file_name string, exported_at timestamp_ntz, csv_text string",
    "upcoming_games": "game_id bigint, game_date date, team_away string, team_home string",
}
# Fallback raw file source for each table, as (folder, glob pattern).
RAW_FILE_SOURCES = {
    "schedule_pages": ("standings", "*"),
    "box_pages": ("scores", "*"),
    "game_exports": ("games_csv", "*.csv"),
}

# Caps the files per micro-batch, which limits the work lost when a run is interrupted.
FILES_PER_BATCH_SETTING = "spark.courtcast.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000
# Typical size of a Parquet row group, and therefore of one task's input split.
SPLIT_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    if _has_raw_files(spark, data_dir, name):
        return _read_raw_file_table(spark.read, data_dir, name)
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of documents for parsing, repartitioning small inputs by the first column."""
    documents = read_table(spark, data_dir, name)
    return repartition_small_scan(documents, documents.columns[0])


def read_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the game archive with whichever stat columns it has, and validate its schema.

    When reading the output of a parse run, the page's file name is used as the game ID.
    """
    archive_path = f"{data_dir}/team_games.parquet"
    parsed_table = Table(spark, f"{data_dir}/team_games")
    if not exists(spark, archive_path) and parsed_table.exists():
        return validate_team_games_schema(
            parsed_table.read().withColumnRenamed("file_name", "game_id")
        )
    return validate_team_games_schema(spark.read.parquet(archive_path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    if _has_raw_files(spark, data_dir, name):
        return _read_raw_file_table(_file_stream(spark), data_dir, name)
    reader = _file_stream(spark).schema(INPUT_SCHEMAS[name])
    path = f"{data_dir}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all files in a folder as ``file_name, stored_at, html``."""
    return read_whole_files(_file_stream(spark), folder, "*").toDF(
        "file_name", "stored_at", "html"
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that scale a micro-batch's task count with data size, not file count.

    By default Spark lists each file of a batch again in a separate task, and counts it as at
    least 4 MB when planning read partitions. Every task sends several kilobytes to the driver.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": _files_per_batch(
            spark
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }


def _files_per_batch(spark: SparkSession) -> str:
    return spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))


def _file_stream(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default Spark skips files a week older than the newest, which would drop backfills.
    """
    max_files = _files_per_batch(spark)
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge="100000000d"
    )


def _has_raw_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    if name not in RAW_FILE_SOURCES or exists(spark, f"{data_dir}/{name}.parquet"):
        return False
    return exists(spark, f"{data_dir}/{RAW_FILE_SOURCES[name][0]}")


def _read_raw_file_table(
    reader: DataFrameReader | DataStreamReader, data_dir: str, name: str
) -> DataFrame:
    folder, pattern = RAW_FILE_SOURCES[name]
    columns = StructType.fromDDL(INPUT_SCHEMAS[name]).names
    return read_whole_files(reader, f"{data_dir}/{folder}", pattern).toDF(*columns)


def repartition_small_scan(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan of only a few files across all cores before expensive per-row work.

    A single row group of highly compressed pages can take minutes to parse. Inputs large enough
    to saturate the cluster are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) >= cores
        or sum(file_size(spark, file) for file in files) > cores * SPLIT_BYTES
    ):
        return df
    return df.repartition(cores, *key)


def deal_out(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` into at least one partition per core.

    Spark would otherwise size the partitions by bytes rather than by compute cost.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from rows held on the driver, such as model weights."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
