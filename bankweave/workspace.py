"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from bankweave import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark compares its broadcast threshold with compressed file sizes, but materialized results are measured uncompressed.
_ASSUMED_COMPRESSION_RATIO = 4
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_batch_cache: ContextVar[BatchCache | None] = ContextVar("batch_memory", default=None)


class MaterializedResult(NamedTuple):
    """A materialized DataFrame with its row count, estimated uncompressed size and observed metrics."""

    table: DataFrame
    row_count: int
    byte_count: int
    measures: Mapping[str, Any]

    def fits_broadcast(self) -> bool:
        threshold = self.table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold.lower()).groups()
        return self.byte_count <= _ASSUMED_COMPRESSION_RATIO * int(number) * 1024 ** [
            "",
            *"kmgtp",
        ].index(unit)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="bankweave-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/bankweave/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that a long-running job leaves only its outputs behind."""
    with (
        _create_temporary_folder(spark) as folder,
        _set_context_var(_temporary_folder, folder),
    ):
        yield


class BatchCache:
    """Caches materialized results across a stream's micro-batches. Entries unused by a batch are evicted after it."""

    def __init__(self, spark: SparkSession):
        self._spark, self._asked = spark, set()
        self._kept: dict[Hashable, tuple[Any, ExitStack]] = {}

    @staticmethod
    def current() -> BatchCache | None:
        """Return the cache that is active for the current micro-batch, if any."""
        return _batch_cache.get()

    def get(self, version: Hashable, build: Callable[[], Any]) -> Any:
        """Return the cached result for this input version, calling ``build`` on a cache miss."""
        self._asked.add(version)
        if version not in self._kept:
            with (
                ExitStack() as cleanup,
                _set_context_var(
                    _temporary_folder,
                    cleanup.enter_context(_create_temporary_folder(self._spark)),
                ),
            ):
                self._kept[version] = build(), cleanup.pop_all()
        return self._kept[version][0]

    @contextmanager
    def batch(self) -> Iterator[None]:
        self._asked.clear()
        with _set_context_var(_batch_cache, self):
            yield
        self._forget(self._kept.keys() - self._asked)

    def close(self) -> None:
        self._forget(list(self._kept))

    def _forget(self, versions: Iterable[Hashable]) -> None:
        for version in versions:
            self._kept.pop(version)[1].close()


def store(rows: DataFrame, **measures: Column) -> MaterializedResult:
    """Materialize ``rows`` as Parquet, which truncates the lineage and gives the planner accurate size statistics.

    ``measures`` are aggregates observed during the write, so they need no extra pass over the data.
    """
    spark = rows.sparkSession
    temp_folder = _temporary_folder.get()
    path = (
        f"{temp_folder}/{uuid.uuid4().hex}"
        if temp_folder
        else new_scratch_path(spark, "step")
    )
    observation = Observation()
    measures |= {
        "row_count": count("*"),
        "byte_count": expr(f"nvl(sum({_fields_size_sql('', rows.schema)}), 0)"),
    }
    rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    ).write.parquet(path)
    metrics = observation.get
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(path),
        metrics["row_count"],
        metrics["byte_count"],
        metrics,
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so that downstream steps can reuse it without recomputation.

    If the result is also a job output, pass its ``path`` to avoid a copy in the shared folder. The path must not exist.
    """
    if path is None:
        return store(rows).table
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, e.g. while writing several outputs. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently, so that each can use the cores the others leave idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def choose_partition_count(
    spark: SparkSession, row_count: int, fewest_rows: int, most_rows: int
) -> int:
    """Choose a partition count for expensive per-row work: use every core, but keep rows per task within the bounds."""
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // fewest_rows)
    return max(1, parallelism, -(-row_count // most_rows))


def _create_temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    return storage.temporary_folder(spark, f"{get_shared_folder(spark)}/bankweave")


@contextmanager
def _set_context_var(variable: ContextVar, value: Any) -> Iterator[None]:
    token = variable.set(value)
    try:
        yield
    finally:
        variable.reset(token)


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    return " + ".join(
        _value_size_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Return a Spark SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"8L + nvl(octet_length({value}), 0)"
        case StructType():
            return f"16L + {_fields_size_sql(f'{value}.', data_type)}"
        case ArrayType():
            return f"nvl(aggregate({value}, 24L, (size, item) -> size + {_value_size_sql('item', data_type.elementType)}), 8)"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    return "8L"
