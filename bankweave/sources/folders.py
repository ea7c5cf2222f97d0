"""Read the files directly in a folder as raw byte blocks aligned to line boundaries.

Spark's built-in file sources are unsuitable for these input files: they skip empty files and names starting with ``_``
or ``.``, decompress by file extension, and read a partition directory such as ``year=2020`` instead of the folder
itself. This module includes every file directly in the folder, regardless of name, and reads its bytes unmodified.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from itertools import accumulate, count, takewhile
from threading import Lock

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from bankweave.session import session_settings
from bankweave.shipping import register_pickle_by_value
from bankweave.storage import qualified_uri, resolve_executor_path, make_folder

register_pickle_by_value(__name__)

BLOCK_BYTES_SETTING = "spark.bankweave.wholeFileBytes"
DEFAULT_BLOCK_BYTES = 32 << 20
ANY_LINE_END, LINE_FEED = b"[\r\n]", b"\n"

_BLOCK_ARROW_TYPE = pa.struct(
    {"file_name": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_BLOCK_SCHEMA = "file_name string, start bigint, end bigint"
_FILE_OPEN_COST_BYTES = 16 << 10
_SCAN_CHUNK_BYTES = 64 << 10
# Spark allows a data source to be re-registered, but registration is not thread-safe.
_REGISTRATION_LOCK = Lock()


@dataclass(frozen=True)
class FolderListing:
    """Names and sizes of selected files in one folder. As with Spark's built-in sources, the listing is kept on the driver."""

    spark: SparkSession
    uri: str
    sizes: Mapping[str, int]

    def by_size(self) -> tuple[FolderListing, FolderListing]:
        """Split the listing into single-block and multi-block files."""
        single_block_sizes = {
            name: size
            for name, size in self.sizes.items()
            if size <= _block_bytes(self.spark)
        }
        return replace(self, sizes=single_block_sizes), self._without(
            single_block_sizes
        )

    def without(self, file_names: DataFrame) -> FolderListing:
        excluded_df = self.file_names().join(file_names, "file_name", "left_semi")
        return self._without({name for (name,) in excluded_df.collect()})

    def file_names(self) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file_name": pa.array(list(self.sizes), pa.string())})
        )

    def blocks(self, line_end: bytes = ANY_LINE_END) -> DataFrame:
        """Return ``file_name``, ``start``, ``end`` and ``content``, which holds the lines starting in that byte range.

        An empty file yields one empty block.
        """
        uri = self.uri
        cores = self.spark.sparkContext.defaultParallelism
        tasks = _tasks(self.sizes, _block_bytes(self.spark), cores)
        # Avoid a local relation so each batch becomes one partition and the planner does not size the data by its listing.
        with session_settings(
            self.spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}
        ):
            block_ranges_df = self.spark.createDataFrame(pa.Table.from_batches(tasks))

        def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_read_block_contents(uri, blocks, line_end) for blocks in batches)

        blocks = block_ranges_df.mapInArrow(
            read_batches, f"{_BLOCK_SCHEMA}, content binary"
        )
        return blocks if self.sizes else blocks.limit(0)

    def _without(self, names: Iterable[str]) -> FolderListing:
        return replace(
            self,
            sizes={
                name: size for name, size in self.sizes.items() if name not in names
            },
        )


def list_folder(
    spark: SparkSession, location: str | FolderListing, pattern: str = "*"
) -> FolderListing:
    """List the files directly in a folder that match ``pattern`` (case-sensitive). ``location`` may also be a single file."""
    if isinstance(location, FolderListing):
        return location._without(
            {name for name in location.sizes if not fnmatchcase(name, pattern)}
        )
    uri = qualified_uri(spark, location)
    filesystem, path = resolve_executor_path(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return FolderListing(
            spark, uri.rpartition("/")[0], {file_info.base_name: file_info.size}
        )
    return FolderListing(spark, uri, _sizes(uri, pattern))


def stream_blocks(
    spark: SparkSession, folder: str, arrivals: str, pattern: str = "*"
) -> DataFrame:
    """Stream the blocks of each new file in ``folder``. Files must appear atomically, for example through a rename.

    The ``arrivals`` folder logs discovered files. Keep it with the checkpoint of the single query that reads the stream.
    ``position`` is a block's byte offset across all logged files. It is unique per block and stable across retries.
    """
    with _REGISTRATION_LOCK:
        spark.dataSource.register(_NewFilesDataSource)
    return spark.readStream.format(_NewFilesDataSource.name()).load(
        folder=qualified_uri(spark, folder),
        arrivals=make_folder(spark, arrivals),
        pattern=pattern,
        block_bytes=_block_bytes(spark),
        cores=spark.sparkContext.defaultParallelism,
    )


class _NewFilesDataSource(DataSource):
    def schema(self) -> str:
        return f"{_BLOCK_SCHEMA}, position bigint, content binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _NewFilesStreamReader(**self.options)


class _NewFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the number of entries in the file log.

    Each entry records the new files found by one poll and the total size of all files logged before them.
    """

    def __init__(
        self, folder: str, arrivals: str, pattern: str, block_bytes: str, cores: str
    ):
        self._folder = folder
        self._arrivals = arrivals
        self._pattern = pattern
        self._block_bytes = int(block_bytes)
        self._cores = int(cores)
        self._entries, self._taken = 0, {}

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        for entry in takewhile(bool, map(self._entry, count(self._entries))):
            self._taken |= entry["sizes"]
            self._entries += 1
        new_files = {
            name: size
            for name, size in _sizes(self._folder, self._pattern).items()
            if name not in self._taken
        }
        if new_files:
            filesystem, log_dir = resolve_executor_path(self._arrivals)
            temp_path = f"{log_dir}/draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(
                    json.dumps(
                        {"bytes_before": sum(self._taken.values()), "sizes": new_files}
                    ).encode()
                )
            filesystem.move(temp_path, f"{log_dir}/{self._entries}.json")
        return {"entries": self._entries + bool(new_files)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        sizes, file_positions = {}, {}
        for entry in map(self._entry, range(start["entries"], end["entries"])):
            sizes |= entry["sizes"]
            file_positions |= zip(
                entry["sizes"],
                accumulate(entry["sizes"].values(), initial=entry["bytes_before"]),
            )

        def build_partition(blocks: pa.RecordBatch) -> InputPartition:
            block_positions = [
                file_positions[block["file_name"]] + block["start"]
                for block in blocks.to_pylist()
            ]
            return InputPartition(
                blocks.append_column("position", pa.array(block_positions, pa.int64()))
            )

        return list(map(build_partition, _tasks(sizes, self._block_bytes, self._cores)))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield _read_block_contents(self._folder, partition.value, ANY_LINE_END)

    def _entry(self, index: int) -> dict | None:
        filesystem, path = resolve_executor_path(f"{self._arrivals}/{index}.json")
        if not filesystem.get_file_info(path).is_file:
            return None
        with filesystem.open_input_file(path) as file:
            return json.loads(file.read())


def _block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _sizes(uri: str, pattern: str) -> dict[str, int]:
    filesystem, path = resolve_executor_path(uri)
    files = (
        entry for entry in filesystem.get_file_info(FileSelector(path)) if entry.is_file
    )
    return dict(
        sorted(
            (file.base_name, file.size)
            for file in files
            if fnmatchcase(file.base_name, pattern)
        )
    )


def _tasks(
    sizes: Mapping[str, int], block_bytes: int, cores: int
) -> list[pa.RecordBatch]:
    """Pack blocks into enough tasks to use all cores, keeping each task under twice the block size."""
    target_bytes = min(
        block_bytes + _FILE_OPEN_COST_BYTES,
        (sum(sizes.values()) + _FILE_OPEN_COST_BYTES * len(sizes)) / cores,
    )
    tasks, task_bytes = [[]], 0
    for name, size in sizes.items():
        for start in range(0, max(size, 1), block_bytes):
            if task_bytes >= target_bytes:
                tasks.append([])
                task_bytes = 0
            end = min(start + block_bytes, size)
            tasks[-1].append((name, start, end))
            task_bytes += end - start + _FILE_OPEN_COST_BYTES * (start == 0)
    return [
        pa.RecordBatch.from_struct_array(pa.array(blocks, _BLOCK_ARROW_TYPE))
        for blocks in tasks
    ]


def _read_block_contents(
    uri: str, blocks: pa.RecordBatch, line_end: bytes
) -> pa.RecordBatch:
    (filesystem, folder), contents = resolve_executor_path(uri), []
    for block in blocks.to_pylist():
        with filesystem.open_input_file(f"{folder}/{block['file_name']}") as file:
            read_start = _find_line_start(file, block["start"], block["end"], line_end)
            read_end = (
                _find_line_start(file, block["end"], file.size(), line_end)
                if read_start < block["end"]
                else read_start
            )
            contents.append(file.read_at(read_end - read_start, read_start))
    return blocks.append_column("content", pa.array(contents, pa.binary()))


def _find_line_start(
    file: pa.NativeFile, min_offset: int, max_offset: int, line_end: bytes
) -> int:
    """Return the offset of the first line starting at or after ``min_offset``, capped at ``max_offset``."""
    if min_offset in (0, max_offset):
        return min_offset
    for position in range(min_offset - 1, max_offset, _SCAN_CHUNK_BYTES):
        if match := re.search(
            line_end,
            file.read_at(min(_SCAN_CHUNK_BYTES, max_offset - position), position),
        ):
            return position + match.end()
    return max_offset
