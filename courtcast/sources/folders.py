"""Output folders, scratch tables and file system helpers."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Environment variable used as a fallback for the setting in local mode.
LOCAL_FOLDER_VARIABLE = "COURTCAST_LOCAL_DIR"


class _ScratchScopes:
    """Tracks the innermost active scope's scratch tables, keyed by folder. Pickles as empty."""

    def __init__(self):
        self.innermost: ContextVar[dict[str, DataFrame] | None] = ContextVar(
            "scope", default=None
        )

    def __reduce__(self):
        return _ScratchScopes, ()


_scratch_scopes = _ScratchScopes()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    It must be configured on a cluster. Local mode falls back to ``$COURTCAST_LOCAL_DIR``, then to
    the warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/courtcast/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new output path in the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_folder_path(spark, "output")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table in the shared folder and read it back.

    Unlike a cache, this survives executor loss and gives downstream steps column pruning and
    accurate size statistics. The table is deleted when its :func:`scratch_scope` or the
    application ends.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "scratch")
    df.write.parquet(folder, partitionBy=partition_by)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(folder)
    if (scope_tables := _scratch_scopes.innermost.get()) is not None:
        scope_tables[folder] = table
    return table


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that :func:`materialize` created inside the block.

    Yields a ``keep`` function that transfers ownership of a table to the enclosing scope.
    """
    parent_tables = _scratch_scopes.innermost.get()
    scope_tables = {}

    def keep(table: DataFrame) -> DataFrame:
        folder = next(
            folder for folder, candidate in scope_tables.items() if candidate is table
        )
        del scope_tables[folder]
        if parent_tables is not None:
            parent_tables[folder] = table
        return table

    token = _scratch_scopes.innermost.set(scope_tables)
    try:
        yield keep
    finally:
        _scratch_scopes.innermost.reset(token)
        for folder, table in scope_tables.items():
            file_system, path = _get_filesystem_and_path(table.sparkSession, folder)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a folder to ``destination``, whose parent must exist."""
    file_system, path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(path, _get_filesystem_and_path(spark, destination)[1]):
        raise OSError(f"could not rename {source} to {destination}")


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder. The path must exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _get_filesystem_and_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _get_filesystem_and_path(spark, f"{folder}/*/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
