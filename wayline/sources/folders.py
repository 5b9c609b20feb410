"""Storage for a folder of numbered, immutable batches.

Each batch is written to a staging directory and then renamed to `<path>/batch=<number>`, so readers
never see a partial batch and an interrupted write is safe. Like Spark's streaming checkpoints, this
requires a file system with atomic renames and a single writer. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayline.sources import numbered

BATCH = "batch"

_MAX_PROBES = 128

# Look back two batch numbers because some writers only use every other number.
_RECENT_NUMBERS = 2

# By default, a file stream skips files a week older than the latest file and reads the whole backlog in one batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "365000d", "maxFilesPerTrigger": "1000"}


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _get_file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def _listing(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob as one `{a,b}` string, avoiding a slow JVM round trip per path."""
    statuses = _get_file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern))
    apache = spark._jvm.org.apache
    return (
        apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        if statuses
        else "{}"
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths directly under `path`. Paths must not contain commas."""
    return sorted(filter(None, _listing(spark, f"{path}/*").strip("{}").split(",")))


def list_numeric_suffixes(spark: SparkSession, prefix: str) -> list[int]:
    """Return the numeric suffixes of existing `<prefix><number>` paths in ascending order."""
    stem = re.escape(prefix.rpartition("/")[2])
    return sorted(
        map(int, re.findall(rf"/{stem}(-?\d+)[,}}]", _listing(spark, f"{prefix}*")))
    )


def resolve_arrow_uri(spark: SparkSession, path: str) -> str | None:
    """Return the fully qualified URI of `path`, or None if `wayline.sources.numbered` does not support its scheme."""
    uri = _get_file_system(spark, path).makeQualified(_hadoop_path(spark, path)).toUri()
    return uri.toASCIIString() if uri.getScheme() in numbered.SCHEMES else None


def exists(spark: SparkSession, path: str) -> bool:
    return _get_file_system(spark, path).exists(_hadoop_path(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    _get_file_system(spark, path).mkdirs(_hadoop_path(spark, path))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _publish(spark: SparkSession, staged: str, path: str) -> None:
    source = _hadoop_path(spark, staged)
    target = _hadoop_path(spark, path)
    fs = _get_file_system(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not publish {path}; is there a second writer?")


class PathSequenceTracker:
    """Tracks consecutively numbered `<prefix><number>` paths, the oldest of which may expire."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.spark = spark
        self.prefix = prefix
        self._newest = -1

    def has(self, number: int) -> bool:
        return exists(self.spark, f"{self.prefix}{number}")

    def newest(self) -> int:
        """Return the highest number, or -1 if none. Probes forward from the cached number to avoid a full listing."""
        latest = self._newest
        if latest < 0 or not self.has(latest):
            latest = max(list_numeric_suffixes(self.spark, self.prefix), default=-1)
        while self.has(latest + 1):
            latest += 1
        self._newest = latest
        return latest


class Journal(PathSequenceTracker):
    """A folder of small, numbered JSON records, each immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, f"{path}/")

    def read(self, number: int) -> dict:
        stream = _get_file_system(self.spark, self.prefix).open(
            _hadoop_path(self.spark, f"{self.prefix}{number}")
        )
        with closing(stream):
            return json.loads(stream.readAllBytes())

    def write(self, number: int, record: dict) -> None:
        if not self.has(number):
            staging_path = f"{self.prefix}_{uuid.uuid4().hex}"
            with closing(
                _get_file_system(self.spark, staging_path).create(
                    _hadoop_path(self.spark, staging_path)
                )
            ) as stream:
                stream.write(json.dumps(record).encode())
            _publish(self.spark, staging_path, f"{self.prefix}{number}")


@dataclass(frozen=True)
class BatchFolder:
    """A folder of numbered batches. Use `read` for incremental batches and `latest` for full snapshots."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def batch_path(self, number: int) -> str:
        return f"{self.path}/{BATCH}={number}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        batch_numbers = list_numeric_suffixes(self.spark, f"{self.path}/{BATCH}=")
        return [number for number in batch_numbers if before is None or number < before]

    def numbering(self) -> PathSequenceTracker:
        """Return a batch number tracker for a writer that appends consecutive batches."""
        return PathSequenceTracker(self.spark, f"{self.path}/{BATCH}=")

    def between(self, after: int, before: int) -> list[int]:
        """Return the committed batch numbers strictly between `after` and `before`.

        Short ranges are probed path by path to avoid listing an ever-growing folder.
        """
        if before - after > _MAX_PROBES:
            return [number for number in self.batches(before) if number > after]
        fs = _get_file_system(self.spark, self.path)
        path_cls = self.spark._jvm.org.apache.hadoop.fs.Path
        return [
            number
            for number in range(after + 1, before)
            if fs.exists(path_cls(self.batch_path(number)))
        ]

    def has(self, number: int) -> bool:
        return exists(self.spark, self.batch_path(number))

    def next_number(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write `rows` as the given or next batch and return its number. Existing batches are never overwritten."""
        number = self.next_number() if number is None else number
        if self.has(number):
            # A stateful stream only commits its state when the micro-batch is consumed, so run a no-op write.
            rows.write.format("noop").mode("append").save()
            return number
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        writer = rows.write.format(self.format).options(**self.options)
        writer.partitionBy(*partition_by).save(staging_path)
        _publish(self.spark, staging_path, self.batch_path(number))
        return number

    def mark(self, number: int) -> None:
        """Create an empty batch directory as a marker."""
        make_folder(self.spark, self.batch_path(number))

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` as the latest snapshot and return them read back from storage."""
        path = self.batch_path(self.write(rows, partition_by=partition_by))
        return self._reader(rows.schema).load(path).select(*rows.columns)

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(batch_numbers).drop(BATCH)

    def read_numbered(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's batch number in the `batch` column."""
        batch_numbers = self.batches() if batch_numbers is None else batch_numbers
        if batch_numbers:
            reader = self._reader(self.schema).option("basePath", self.path)
            return reader.load([self.batch_path(number) for number in batch_numbers])
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return empty_dataframe(self.spark, self.schema).selectExpr("*", f"0 as {BATCH}")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, considering only numbers below `before` if given."""
        recent_batches = (
            [] if before is None else self.between(before - _RECENT_NUMBERS - 1, before)
        )
        return self.read((recent_batches or self.batches(before))[-1:])

    def stream(self, **options: str) -> DataFrame:
        """Stream all existing and future batches. Requires an explicit schema and consecutive batch numbers.

        Progress is tracked by batch number if `wayline.sources.numbered` can read the folder, otherwise by file name.
        """
        make_folder(self.spark, self.path)
        stream_options = {
            "recursiveFileLookup": "true",
            **FILE_STREAM_OPTIONS,
            **self.options,
            **options,
        }
        if self.format == "parquet" and (
            uri := resolve_arrow_uri(self.spark, self.path)
        ):
            return numbered.open_stream(
                self.spark,
                numbered.NumberedBatchDataSource,
                uri,
                self.schema,
                stream_options,
            )
        return (
            self.spark.readStream.format(self.format)
            .schema(self.schema)
            .options(**stream_options)
            .load(self.path)
        )

    def _reader(self, schema: StructType | str | None):
        reader = self.spark.read.format(self.format).options(**self.options)
        return reader if schema is None else reader.schema(schema)
