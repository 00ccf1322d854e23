"""Tests for deeply nested tables, large colspans and teams in table footers.

The pages are synthetic and the expected values are computed by hand.
"""

import pytest

from courtcast.plans import pages
from tests import made_up
from tests.support import assert_rows, append_rows, collect_rows

PAGE_FILE_NAME = "201510270BBB.html"
POINTS_COLUMNS = "team", "total", "stats[14]", "stats_max[14]"
DEFAULT_POINTS = [("AAA", 22, 22.0, 14.0), ("BBB", 25, 25.0, 25.0)]


def write_box_page(data_dir, html):
    return append_rows(
        data_dir, "box_pages", [(PAGE_FILE_NAME, made_up.FIXED_TIMESTAMP, html)]
    )


def nest_in_tables(text, depth):
    return "<table><tr><td>" * depth + text + "</td></tr></table>" * depth


@pytest.mark.parametrize("depth", [5, 50])
def test_nested_tables_do_not_affect_parsed_output(spark, tmp_path, depth):
    flat_html = made_up.box_score_html()
    nested_header_html = flat_html.replace(">Box<", f">{nest_in_tables('Box', depth)}<")
    nested_cells_html = nested_header_html.replace(
        ">20<", f">{nest_in_tables('20', depth)}<"
    )
    nested_cells_html = nested_cells_html.replace(
        ">8<", f">{nest_in_tables('8', depth)}<"
    )
    flat_dir = write_box_page(tmp_path / "flat", flat_html)
    nested_dir = write_box_page(tmp_path / "deep", nested_cells_html)
    assert_rows(
        pages.parse_games(spark, nested_dir).selectExpr(*POINTS_COLUMNS), DEFAULT_POINTS
    )
    expected_line_scores = [
        (PAGE_FILE_NAME, 0, "AAA", 22, 2),
        (PAGE_FILE_NAME, 1, "BBB", 25, 2),
    ]
    assert_rows(pages.page_line_scores(spark, nested_dir), expected_line_scores)
    for job in (pages.extract_table_cells, pages.page_player_stats):
        assert_rows(job(spark, nested_dir), collect_rows(job(spark, flat_dir)))
    stripped_html = flat_html.replace(
        '<tr class="over_header"><th colspan="9">Box</th></tr>', ""
    )
    assert_rows(
        pages.strip_header_rows(spark, write_box_page(tmp_path, nested_header_html)),
        [(PAGE_FILE_NAME, 4, stripped_html)],
    )


def test_colspan_expands_to_1500_columns(spark, tmp_path):
    html = made_up.box_score_html().replace("<td>20<", "<td colspan=1500>20<", 1)
    data_dir = write_box_page(
        tmp_path, html.replace("<td>18:00<", "<td colspan=1500>9<")
    )
    assert_rows(
        pages.page_line_scores(spark, data_dir).select("periods"), [(1501,), (2,)]
    )
    cells_df = pages.extract_table_cells(spark, data_dir)
    cells_df = cells_df.where("table_id = 'line_score' AND row_idx = 0")
    assert_rows(
        cells_df.select("col_idx", "cell_text"),
        enumerate(["AAA", *["20"] * 1500, "2", "22"]),
    )
    player_stats_df = pages.page_player_stats(spark, data_dir).where("player = 'a2'")
    assert_rows(
        player_stats_df.select("col_idx", "stat_value"),
        enumerate([9.0] * 1500 + [8.0, -5.0], 1),
    )


def test_parse_games_handles_very_large_colspan(spark, tmp_path):
    html = made_up.box_score_html()
    for cell_text in ("20", "+/-", "-5"):
        html = html.replace(f"<td>{cell_text}<", f"<td colspan=2000000000>{cell_text}<")
    assert_rows(
        pages.parse_games(spark, write_box_page(tmp_path, html)).selectExpr(
            *POINTS_COLUMNS
        ),
        DEFAULT_POINTS,
    )


def test_team_listed_only_in_footer_has_no_player_stats(spark, tmp_path):
    home_row_prefix = '<tr><th><a href="/teams/BBB">'
    data_dir = write_box_page(
        tmp_path,
        made_up.box_score_html().replace(home_row_prefix, f"<tfoot>{home_row_prefix}"),
    )
    assert_rows(
        pages.page_player_stats(spark, data_dir).select("team").distinct(), [("AAA",)]
    )
