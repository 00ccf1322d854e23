"""Read folders of raw files as DataFrames with one row per file."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_page_files(
    spark: SparkSession, folder: str, pattern: str = "*html"
) -> DataFrame:
    """Read stored pages with the page table schema: ``file_name, stored_at, html``."""
    return read_whole_files(spark.read, folder, pattern).toDF(
        "file_name", "stored_at", "html"
    )


def read_export_files(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read CSV exports with the exports table schema: ``file_name, exported_at, csv_text``."""
    return read_whole_files(spark.read, folder, pattern).toDF(
        "file_name", "exported_at", "csv_text"
    )


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read each file's name, modification time and UTF-8 content. Only glob matches are opened."""
    file_reader = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
    )
    return file_reader.load(folder).selectExpr(
        "substring_index(path, '/', -1)",
        "cast(modificationTime AS timestamp_ntz)",
        "cast(content AS string)",
    )
