"""Caching helpers and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wayline.session import is_local

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# Persistence strategy for intermediate results that are read more than once: see `caching` and `uncached`.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A session on one machine may leave it unset and gets a temporary folder. On a cluster that
    would scatter the data over local disks, so it is an error.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SCRATCH_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayline-"))
        scratch_dir = sc.getCheckpointDir()
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/wayline/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet in the scratch directory and read the result back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so that a join broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a function that caches each DataFrame passed to it until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


def uncached(rows: DataFrame) -> DataFrame:
    """Return `rows` without caching, so every action recomputes it."""
    return rows
