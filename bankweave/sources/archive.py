"""Restore landing files from the archive table so that a load can be replayed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from bankweave.functions.columns import column
from bankweave.shipping import register_pickle_by_value
from bankweave.sources.tables import read_table
from bankweave.storage import resolve_executor_path, make_folder
from bankweave.workspace import new_scratch_path

register_pickle_by_value(__name__)

# File name length limit on common file systems.
_MAX_FILE_NAME_BYTES = 255


def restore_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``file_bytes`` to ``output_dir`` from the executors, as ``id<file_id>--<file_name>``.

    The ID prefix prevents name collisions, and the names are deterministic, so task retries are idempotent.
    """
    uri = make_folder(files_df.sparkSession, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_executor_path(uri)
        for batch in batches:
            for file_id, file_name, content in zip(*batch.columns):
                path = f"{root}/{_build_safe_file_name(file_id.as_py(), file_name.as_py())}"
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_id"])

    written_df = files_df.select("file_id", "file_name", "file_bytes").mapInArrow(
        write_partition, "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()


def restore_folder(spark: SparkSession, data_dir: str, *folders: str) -> str:
    """Restore the given ``landing_files`` folders into a single new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "landing")
    restore_files(
        read_table(spark, data_dir, "landing_files").filter(
            col("folder").isin(*folders)
        ),
        output_dir,
    )
    return output_dir


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``file_name`` column of restored files with the archive ``file_id`` parsed from it."""
    file_id = (
        regexp_extract("file_name", r"\Aid(-?\d+)--", 1)
        .try_cast("bigint")
        .alias("file_id")
    )
    return df.select(
        *(file_id if name == "file_name" else column(name) for name in df.columns)
    )


def _build_safe_file_name(file_id: int, file_name: str) -> str:
    """Prefix the name with its ID and escape illegal characters. Long names are left-truncated to keep the extension."""
    prefix = f"id{file_id}--"
    escaped_name = file_name.replace("/", "%2F").replace("\0", "%00")
    return prefix + escaped_name.encode()[len(prefix) - _MAX_FILE_NAME_BYTES :].decode(
        errors="ignore"
    )
