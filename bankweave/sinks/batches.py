"""Incremental tables with idempotent batch writes.

Each batch is written to a hidden staging directory and then renamed, so commits are atomic and an interrupted run leaves
earlier batches intact. This requires a file system with atomic directory renames and a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bankweave import storage
from bankweave.functions.columns import column
from bankweave.operators.joins import join_lookup
from bankweave.sinks.files import CSV_WRITE_OPTIONS
from bankweave.sources.stored import CSV_READ_OPTIONS
from bankweave.workspace import run_concurrently

BATCH_COLUMN = "batch"

Tables = Mapping[str, DataFrame]


class BatchTable:
    """An append-only table of ``batch=<id>`` partitions, directly readable by any Parquet or CSV reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self.file_format = file_format

    def ids(self) -> list[int]:
        names = storage.list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}="))
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        )

    def last_id(self) -> int:
        """Return the highest batch ID, or -1 if the table is empty."""
        return max(self.ids(), default=-1)

    def has(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self._folder(batch_id))

    def append(
        self, df: DataFrame, batch_id: int | None = None, attached: Tables | None = None
    ) -> None:
        """Append a batch unless it is already committed. ``batch_id`` defaults to the next ID.

        ``attached`` tables, such as the batch's source file manifest, are committed atomically with it.
        """
        options = CSV_WRITE_OPTIONS if self.file_format == "csv" else {}
        writer = df.select(
            *(column(field.name).cast(field.dataType) for field in self.schema)
        ).write
        self.commit(
            partial(writer.save, format=self.file_format, mode="append", **options),
            batch_id,
            attached,
        )

    def commit(
        self,
        write_fn: Callable[[str], None],
        batch_id: int | None = None,
        attached: Tables | None = None,
    ) -> None:
        """Like ``append``, but call ``write_fn`` with the staging path to append the batch's data there."""
        batch_id = self.last_id() + 1 if batch_id is None else batch_id
        if self.has(batch_id):
            return
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        run_concurrently(
            self.spark,
            partial(write_fn, staging_path),
            *(
                partial(df.write.parquet, attached_table_path(staging_path, name))
                for name, df in (attached or {}).items()
            ),
        )
        storage.rename(self.spark, staging_path, self._folder(batch_id))

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read the batches from ``first`` to ``last`` (inclusive) that are committed at call time."""
        paths = [
            self._folder(batch_id)
            for batch_id in self.ids()
            if batch_id >= first and (last is None or batch_id <= last)
        ]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path,
            **(CSV_READ_OPTIONS if self.file_format == "csv" else {}),
        )
        return reader.load(paths, self.file_format, self.schema).select(
            *map(column, self.schema.names)
        )

    def read_attached(
        self, name: str, schema: StructType | str, first: int = 0
    ) -> DataFrame:
        """Read the attached table ``name`` across all batches from ``first`` onward."""
        paths = [
            attached_table_path(self._folder(batch_id), name)
            for batch_id in self.ids()
            if batch_id >= first
        ]
        return (
            self.spark.read.load(paths, "parquet", schema)
            if paths
            else create_empty_dataframe(self.spark, schema)
        )

    def not_yet_in(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti join ``df`` against the attached table ``name`` on ``keys``."""
        if not self.ids():
            return df
        existing_keys_df = self.read_attached(name, df.select(keys).schema)
        return join_lookup(df, existing_keys_df, keys, "left_anti").select(df.columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"


class MergedTable:
    """A keyed merge-on-read table whose write cost scales with batch size rather than table size.

    ``combine`` reduces rows to one per key and must be associative and commutative.
    Each batch is reduced before it is written; reads combine the latest snapshot with all later batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.snapshots = BatchTable(spark, f"{path}/snapshots", self.changes.schema)
        self.combine = combine
        self.snapshot_every = snapshot_every

    def merge(
        self, df: DataFrame, batch_id: int | None = None, attached: Tables | None = None
    ) -> None:
        self.changes.append(self.combine(df), batch_id, attached)
        if self.changes.last_id() - self.snapshots.last_id() >= self.snapshot_every:
            self.snapshots.append(self.read(), self.changes.last_id())

    def read(self) -> DataFrame:
        snapshot_id = self.snapshots.last_id()
        return self.combine(
            self.snapshots.read(snapshot_id, snapshot_id).unionByName(
                self.changes.read(snapshot_id + 1)
            )
        )


def attached_table_path(batch_path: str, name: str) -> str:
    """Return the path of the attached table ``name`` under a committed or staging batch directory."""
    return f"{batch_path}/_attached/{name}"


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
