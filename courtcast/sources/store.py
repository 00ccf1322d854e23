"""Crash-safe tables with atomic writes.

Every write goes to a new numbered subfolder and is committed only once Spark adds its success
marker. Nothing is overwritten, renamed or deleted, so readers never see a partial write, even on
object stores. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.schema import quoted
from courtcast.sources.folders import list_completed_subfolders, materialize

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Write(NamedTuple):
    number: int
    mode: str
    batch_id: int | None
    folder: str


class Table:
    """A Parquet table at ``path``. ``key`` is required for :meth:`insert_new` and :meth:`upsert`.

    If ``schema`` is given, reading before the first write returns an empty DataFrame.

    Write methods return the written rows, read back from storage. Passing a ``batch_id`` makes a
    write idempotent, so a micro-batch can be replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has been committed."""
        return any(write.batch_id == batch_id for write in self._writes())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``matching``.

        ``matching`` holds key columns. It is applied before upserts are resolved, so that a small
        lookup does not shuffle the whole table.
        """
        writes = self._live_writes()
        if not writes and self.schema:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if not writes:
            raise FileNotFoundError(f"no finished write under {self.path}")

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        n_base_writes = next(
            (i for i, w in enumerate(writes) if i and w.mode == "upsert"), len(writes)
        )
        base = self._load([write.folder for write in writes[:n_base_writes]])
        rows = filter_by_keys(base)
        if writes[n_base_writes:]:
            changes = self._load([write.folder for write in writes[n_base_writes:]])
            changes = changes.withColumn("_file", F.col("_metadata.file_path"))
            rows = self._apply(rows, filter_by_keys(changes))
        return rows if rows is base else rows.selectExpr(*map(quoted, base.columns))

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Return the rows appended before the given micro-batch, or None for the first write."""
        folders = [
            write.folder for write in self._live_writes() if write.batch_id != batch_id
        ]
        return self._load(folders) if folders else None

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self._commit(rows, "replace", batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` without deduplicating."""
        return self._commit(rows, "append", batch_id)

    def insert_new(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        pruning_column: str | None = None,
    ) -> DataFrame:
        """Insert the rows whose key is not yet in the table. ``rows`` must be unique by key.

        ``pruning_column`` names a column, such as a date, whose value is determined by the key.
        File statistics are then used to skip stored rows outside the incoming rows' range.
        """
        if self.exists():
            # With accurate size statistics, Spark looks up a small input without shuffling the table.
            rows = materialize(rows)
            existing = self.read(matching=rows.select(*self.key))
            if pruning_column:
                [(min_value, max_value)] = rows.agg(
                    F.min(pruning_column), F.max(pruning_column)
                ).collect()
                existing = existing.where(
                    F.col(pruning_column).between(min_value, max_value)
                )
            rows = rows.join(existing.select(*self.key), self.key, "left_anti").select(
                *rows.columns
            )
        return self.append(rows, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, without rewriting existing data."""
        return self._commit(rows, "upsert", batch_id)

    def compact(self, max_writes: int = 1) -> None:
        """Compact the table if it has over ``max_writes`` live writes. Call between completed runs."""
        if len(self._live_writes()) > max_writes:
            self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the subfolders holding the current rows. A retention job may delete all others."""
        return [write.folder for write in self._live_writes()]

    def _apply(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge the latest change for each key into ``rows``. File paths sort in write order."""
        if not self.key:
            raise ValueError(
                f"{self.path} has upserts and can only be read with its key"
            )
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc("_file"))
        latest = changes.withColumn("_age", F.row_number().over(latest_first)).where(
            "_age = 1"
        )
        return rows.join(changes, self.key, "left_anti").unionByName(
            latest.drop("_file", "_age")
        )

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*folders)

    def _commit(self, rows: DataFrame, mode: str, batch_id: int | None) -> DataFrame:
        writes = self._writes()
        self.schema = rows.schema
        for write in writes:
            if batch_id is not None and write.batch_id == batch_id:
                return self._load([write.folder])
        write_number = writes[-1].number + 1 if writes else 0
        batch_label = "none" if batch_id is None else batch_id
        folder = f"{self.path}/{write_number:010d}-{mode}-{batch_label}-{uuid.uuid4().hex[:12]}"
        self._save(rows.write.option(_SUCCESS_MARKER_SETTING, "true"), folder)
        return self._load([folder])

    def _writes(self) -> list[_Write]:
        writes = []
        for name in list_completed_subfolders(self.spark, self.path):
            write_number, mode, batch_label, _ = name.split("-")
            batch_id = None if batch_label == "none" else int(batch_label)
            writes.append(
                _Write(int(write_number), mode, batch_id, f"{self.path}/{name}")
            )
        return writes

    def _live_writes(self) -> list[_Write]:
        writes = self._writes()
        start = max(
            (i for i, write in enumerate(writes) if write.mode == "replace"), default=0
        )
        return writes[start:]
