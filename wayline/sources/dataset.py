"""Readers for a dataset's five tables, each stored as `<table>.parquet` in the dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline import schemas
from wayline.session import apply_defaults


def vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored position reports, which may contain duplicate rows."""
    return _read_table(spark, data_dir, "vehicle_positions", schemas.POSITIONS_SCHEMA)


def topic_messages(
    spark: SparkSession, data_dir: str, *, for_parsing: bool = True
) -> DataFrame:
    """Read the stored copy of the topic, one row per message."""
    messages_df = _read_table(
        spark, data_dir, "topic_messages", schemas.MESSAGES_SCHEMA
    )
    return (
        ensure_parallelism(messages_df, *schemas.MESSAGE_KEY)
        if for_parsing
        else messages_df
    )


def latest_message_time(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest message time as a literal, used as the current time by jobs over the stored topic."""
    max_time_df = topic_messages(spark, data_dir, for_parsing=False).agg(
        F.max(F.unix_micros("msg_time"))
    )
    return F.timestamp_micros(F.lit(max_time_df.first()[0]).cast("bigint"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed captures, one row per line."""
    return _read_table(spark, data_dir, "feed_lines", schemas.FEED_LINES_SCHEMA)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed captures, one row per landed file."""
    return ensure_parallelism(
        _read_table(spark, data_dir, "feed_files", schemas.CAPTURE_FILES_SCHEMA),
        "file_name",
    )


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the exported point files."""
    return _read_table(spark, data_dir, "point_lines", schemas.POINT_LINES_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    return (
        apply_defaults(spark).read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
    )


def ensure_parallelism(
    df: DataFrame, *partition_cols: str, share: float = 1
) -> DataFrame:
    """Repartition `df` if it would leave at least half of the cores idle.

    `share` is the fraction of input partitions that are non-empty. Feed text compresses so well
    that a file too small to be split can still be slow to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *partition_cols)
        if 2 * share * df.rdd.getNumPartitions() <= n_cores
        else df
    )
