"""Streaming sources for folders of numbered topic batches and capture segments.

Spark's file source lists the entire directory tree on every trigger and tracks every file it has read, so listing
cost and state grow unbounded unless old files age out. Numbered files allow compact offsets and direct lookup of
the next file by name. These sources read files of any age and never move or delete them.

Files are opened through Arrow. The sources are pickled by value for the workers, so they must not import this library.
"""

from __future__ import annotations

import re
import sys
import time
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# File systems that support atomic renames and use the same URIs in Arrow and Spark.
SCHEMES = ("file", "hdfs")

SEGMENT_SUFFIX = ".sse"

# Listings of each folder are throttled to an average of this many entries per trigger.
LISTED_PER_TRIGGER = 1000

_NAME_PREFIX = "wayline_numbered_"
_SEGMENT_NAME = re.compile(rf"([0-9]+){re.escape(SEGMENT_SUFFIX)}")
_FILES_PER_TASK = 16
_ROWS_PER_ARROW_BATCH = 4096

# With coarse timestamps, a file can arrive without changing its folder's mtime. This interval exceeds that granularity.
_CLOCK_STEP_SECONDS = 2


def open_stream(
    spark: SparkSession,
    source: type[DataSource],
    uri: str,
    schema: StructType | str,
    options: Mapping[str, str],
) -> DataFrame:
    spark.dataSource.register(source)
    return (
        spark.readStream.format(source.name())
        .schema(schema)
        .options(**options, uri=uri)
        .load()
    )


def is_rate_limited_source(stream_df: DataFrame) -> bool:
    """Return whether `stream_df` reads one of these sources, where `availableNow` stops after one batch despite any backlog."""
    return _NAME_PREFIX in stream_df._jdf.logicalPlan().collectLeaves().toString()


class _FolderReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.files, self.root = FileSystem.from_uri(options["uri"])
        self.max_files = int(options["maxFilesPerTrigger"])
        self.layout = to_arrow_schema(schema)

    def exists(self, path: str) -> bool:
        return self.files.get_file_info(f"{self.root}/{path}").type != FileType.NotFound

    def entries(self, folder: str) -> list[FileInfo]:
        """List the entries in `folder`, excluding names that Spark treats as hidden."""
        file_infos = self.files.get_file_info(
            FileSelector(f"{self.root}/{folder}", allow_not_found=True)
        )
        return [
            entry
            for entry in file_infos
            if not re.match(r"[._]|.*\._COPYING_$", entry.base_name)
        ]


class BatchReader(_FolderReader):
    """Reads `batch=<number>` Parquet folders in order. The offset stores only the `next` batch number.

    Each trigger consumes whole batches until it reaches `maxFilesPerTrigger` files. Batches may expire after
    they are read, but a batch that expires before it is read raises an error.
    """

    _first: int | None = None
    _next: int | None = None

    def _numbers(self) -> list[int]:
        return [
            int(match[1])
            for entry in self.entries("")
            if (match := re.fullmatch(r"batch=(\d+)", entry.base_name))
        ]

    def initialOffset(self) -> dict:
        if self._first is None:
            self._first = min(self._numbers(), default=0)
        return {"next": self._first}

    def latestOffset(self) -> dict:
        self._next = self.initialOffset()["next"] if self._next is None else self._next
        n_files = 0
        while n_files < self.max_files and self.exists(f"batch={self._next}"):
            n_files += len(self.entries(f"batch={self._next}"))
            self._next += 1
        if (
            self._next
            and not self.exists(f"batch={self._next - 1}")
            and min(self._numbers(), default=0) > self._next
        ):
            raise FileNotFoundError(
                f"Batch {self._next} of {self.root} expired before it was read."
            )
        return {"next": self._next}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # Spark calls this first after a restart, so resume from the `end` offset.
        self._next = end["next"] if self._next is None else self._next
        folders = [f"batch={number}" for number in range(start["next"], end["next"])]
        if not all(map(self.exists, folders)):
            raise FileNotFoundError(
                f"A batch of {self.root} expired before it was read."
            )
        paths = [entry.path for folder in folders for entry in self.entries(folder)]
        return [InputPartition([path]) for path in sorted(paths)] or [
            InputPartition([])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            with pq.ParquetFile(
                path, filesystem=self.files, coerce_int96_timestamp_unit="us"
            ) as parquet_file:
                for batch in parquet_file.iter_batches(
                    _ROWS_PER_ARROW_BATCH, columns=self.layout.names
                ):
                    yield batch.cast(self.layout)


class FileSet:
    """A set of paths that encodes consecutive segments as ranges. `stored` serializes it for checkpointing.

    `runs` maps each pattern, such as `monday/##`, to the sorted boundaries of its half-open segment ranges.
    """

    def __init__(self, offset: dict) -> None:
        self._runs = {
            pattern: list(boundaries) for pattern, boundaries in offset["runs"].items()
        }
        self._others = set(offset["others"])

    def stored(self) -> dict:
        return {
            "runs": {
                pattern: list(self._runs[pattern]) for pattern in sorted(self._runs)
            },
            "others": sorted(self._others),
        }

    @staticmethod
    def _place(path: str) -> tuple[str, int] | None:
        folder, slash, name = path.rpartition("/")
        match = _SEGMENT_NAME.fullmatch(name)
        return match and (folder + slash + "#" * len(match[1]), int(match[1]))

    @staticmethod
    def _path(pattern: str, number: int) -> str:
        folder, slash, digits = pattern.rpartition("/")
        return f"{folder}{slash}{number:0{len(digits)}}{SEGMENT_SUFFIX}"

    def __contains__(self, path: str) -> bool:
        if segment := self._place(path):
            return bisect_right(self._runs.get(segment[0], ()), segment[1]) % 2 == 1
        return path in self._others

    def add(self, path: str) -> None:
        """Add `path`, which must not already be in the set."""
        if segment := self._place(path):
            pattern, number = segment
            self._runs[pattern] = sorted(
                {number, number + 1}.symmetric_difference(self._runs.get(pattern, ()))
            )
        else:
            self._others.add(path)

    def successors(self, folder: str) -> list[str]:
        """Return the path of the next segment after each range in `folder`."""
        patterns = (folder + "#" * n_digits for n_digits in range(1, 20))
        return [
            self._path(pattern, stop)
            for pattern in patterns
            for stop in self._runs.get(pattern, [])[1::2]
        ]

    @classmethod
    def successor(cls, path: str) -> str:
        pattern, number = cls._place(path)
        return cls._path(pattern, number + 1)

    def added_since(self, earlier: FileSet) -> Iterator[str]:
        for pattern, boundaries in self._runs.items():
            added_boundaries = sorted(
                set(boundaries).symmetric_difference(earlier._runs.get(pattern, ()))
            )
            for start, stop in batched(added_boundaries, 2):
                yield from (
                    self._path(pattern, number) for number in range(start, stop)
                )
        yield from sorted(self._others - earlier._others)


@dataclass
class _FolderListingState:
    """The result of a folder's last listing and the listing budget accrued since, measured in entries."""

    changed_at: int | None
    noticed_at: float
    n_entries: int
    is_settled: bool
    credit: int = 0


class CaptureReader(_FolderReader):
    """Reads each file in a directory tree once, returning `path`, `modificationTime` and, for segments, `content`.

    The offset is a `FileSet`, which grows with the number of captures and gaps rather than files. Leaf folders
    are skipped while their mtime is unchanged. When it changes, the next expected segments are probed by name.
    The folder is also listed to discover out-of-order files, with larger folders listed less often.
    """

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        super().__init__(options, schema)
        self._taken: FileSet | None = None
        self._watches: dict[str, _FolderListingState] = {}

    def initialOffset(self) -> dict:
        return {"runs": {}, "others": []}

    def latestOffset(self) -> dict:
        self._taken = self._taken or FileSet(self.initialOffset())
        for path in islice(self._unread("", None), self.max_files):
            self._taken.add(path)
        return self._taken.stored()

    def _unread(self, folder: str, mtime_ns: int | None) -> Iterator[str]:
        state = self._watches.get(folder)
        is_unchanged = (
            state is not None and mtime_ns is not None and state.changed_at == mtime_ns
        )
        if is_unchanged and state.is_settled:
            return
        for path in self._taken.successors(folder):
            while path not in self._taken and self.exists(path):
                yield path
                path = FileSet.successor(path)
        if state is not None:
            state.credit += LISTED_PER_TRIGGER
            if state.credit < state.n_entries:
                return

        now = time.monotonic()
        entries = sorted(
            self.entries(folder),
            key=lambda entry: (len(entry.base_name), entry.base_name),
        )
        for entry in entries:
            if not entry.is_file:
                yield from self._unread(f"{folder}{entry.base_name}/", entry.mtime_ns)
            elif folder + entry.base_name not in self._taken:
                yield folder + entry.base_name
        # A folder's mtime does not reflect changes inside its subfolders, so only leaf folders can be marked settled.
        n_files = sum(entry.is_file for entry in entries)
        noticed_at = state.noticed_at if is_unchanged else now
        is_settled = n_files == len(entries) and now - noticed_at >= _CLOCK_STEP_SECONDS
        self._watches[folder] = _FolderListingState(
            mtime_ns, noticed_at, n_files, is_settled
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # Spark calls this first after a restart, so resume from the `end` offset.
        self._taken = self._taken or FileSet(end)
        paths = FileSet(end).added_since(FileSet(start))
        return [InputPartition(chunk) for chunk in batched(paths, _FILES_PER_TASK)] or [
            InputPartition(())
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            entry = self.files.get_file_info(f"{self.root}/{path}")
            content = b""
            # Only open segments. Other files may be in-progress writes that no longer exist.
            if _SEGMENT_NAME.fullmatch(entry.base_name):
                with self.files.open_input_stream(
                    entry.path, compression=None
                ) as stream:
                    content = stream.read()
            row = {
                "path": entry.path,
                "modificationTime": entry.mtime,
                "length": entry.size,
                "content": content,
            }
            yield pa.RecordBatch.from_pylist([row], self.layout)


class NumberedBatchDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return f"{_NAME_PREFIX}batches"

    def streamReader(self, schema: StructType) -> BatchReader:
        return BatchReader(self.options, schema)


class NumberedCaptureDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return f"{_NAME_PREFIX}captures"

    def streamReader(self, schema: StructType) -> CaptureReader:
        return CaptureReader(self.options, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
