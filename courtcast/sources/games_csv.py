"""Export the team-game table as pandas-style CSV, with an unnamed row index as the first column."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.form import with_row_index
from courtcast.schema import quoted
from courtcast.sources.folders import exists, rename

# Use RFC 4180 quoting and preserve text exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_games(games: DataFrame, path: str, game: str = "game_id") -> DataFrame:
    """Replace the CSV export at ``path`` and read it back as a typed DataFrame.

    The first column is a date-ordered index, contiguous across all files, and is returned as
    ``row_index``. Rows are deduplicated, and null and NaN are written as empty fields. ``game``
    names the game ID column.

    The files are stored directly under ``path`` so that any tool can read them. They are written
    to a staging folder and moved into place when complete; any previous export is archived under
    ``{path}.history``.
    """

    def format_column(name: str, dtype: str) -> str:
        formats = {"double": "nanvl({}, NULL)", "boolean": "initcap(string({}))"}
        return f"{formats.get(dtype, '{}').format(quoted(name))} AS {quoted(name)}"

    formatted = with_row_index(games, game).selectExpr(
        "row_index AS ``", *[format_column(name, dtype) for name, dtype in games.dtypes]
    )
    spark = games.sparkSession
    history_prefix = f"{path}.history/{uuid.uuid4().hex}"
    formatted.write.csv(f"{history_prefix}-new", **_CSV_OPTIONS)
    if exists(spark, path):
        rename(spark, path, f"{history_prefix}-replaced")
    rename(spark, f"{history_prefix}-new", path)
    exported = spark.read.csv(
        path, schema=formatted.schema, multiLine=True, **_CSV_OPTIONS
    )
    exported = exported.toDF("row_index", *games.columns)
    # Team codes are never null, so an empty field in those columns is an empty string.
    return exported.withColumn("won", F.col("won").cast("boolean")).fillna(
        "", ["team", "team_opp"]
    )
