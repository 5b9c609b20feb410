"""Readers for landed feed captures and CSV exports of visit counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.sources import numbered
from wayline.sources.folders import (
    BATCH,
    FILE_STREAM_OPTIONS,
    BatchFolder,
    resolve_arrow_uri,
)

POINT_COUNTS_SCHEMA = "trip string, longitude double, latitude double, count bigint"

_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CAPTURE_PATH_PATTERN = r"([^/]+)/(?:(\d+)\.sse|[^/]*)$"

# Point files have no header. Disable trimming so trips that differ only in whitespace stay distinct.
_POINT_FILE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_capture_files(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read all files under `path`, regardless of age, as `schemas.CAPTURE_FILES_SCHEMA`.

    Files that do not match `<capture>/<segment>.sse`, such as in-progress files, have a null `segment`.
    As usual in Spark, only names starting with a dot or an underscore are ignored. Streams track their
    offsets as segment ranges when `wayline.sources.numbered` supports the file system.
    """
    if streaming and (uri := resolve_arrow_uri(spark, path)):
        files_df = numbered.open_stream(
            spark,
            numbered.NumberedCaptureDataSource,
            uri,
            _BINARY_FILES_SCHEMA,
            FILE_STREAM_OPTIONS,
        )
    else:
        reader = (
            spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
        )
        files_df = (
            reader.format("binaryFile")
            .schema(_BINARY_FILES_SCHEMA)
            .option("recursiveFileLookup", "true")
            .load(path)
        )
    return files_df.select(
        F.regexp_extract("path", _CAPTURE_PATH_PATTERN, 0).alias("file_name"),
        F.regexp_extract("path", _CAPTURE_PATH_PATTERN, 1).alias("capture_id"),
        F.regexp_extract("path", _CAPTURE_PATH_PATTERN, 2)
        .try_cast("int")
        .alias("segment"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").alias("body"),
    )


def open_point_exports(spark: SparkSession, path: str) -> BatchFolder:
    """Return the export folder for visit counts, which stores one batch per snapshot."""
    return BatchFolder(spark, path, format="csv", options=_POINT_FILE_OPTIONS)


def read_point_counts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read batches written via `open_point_exports` as `POINT_COUNTS_SCHEMA`. Use `read_point_lines` for other files."""
    # With a null marker that matches no trip, missing fields read as null and quoted empty fields as empty strings.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "lineSep": "\n",
        **_POINT_FILE_OPTIONS,
    }
    return (
        spark.read.schema(POINT_COUNTS_SCHEMA)
        .options(mode="FAILFAST", **options)
        .csv(paths)
    )


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the point files under `path` as `schemas.POINT_LINES_SCHEMA`.

    `snapshot_id` comes from the file's `batch=<number>` folder and defaults to 0.
    Large files are read in parallel splits, in which case `line_no` preserves line order but has gaps.
    """
    lines_df = spark.read.option("recursiveFileLookup", "true").text(path)
    with_metadata_df = lines_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    block_window = Window.partitionBy("file_name", "block_start").orderBy("read_order")
    snapshot_id = F.regexp_extract("file_name", rf"/{BATCH}=(\d+)/[^/]*$", 1).try_cast(
        "bigint"
    )
    return with_metadata_df.select(
        F.coalesce(snapshot_id, F.lit(0)).alias("snapshot_id"),
        "file_name",
        (F.col("block_start") + F.row_number().over(block_window) - 1).alias("line_no"),
        "line",
    )
