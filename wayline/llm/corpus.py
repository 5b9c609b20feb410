"""Readers for a dataset's text tables, each stored as `<table>.parquet` in the dataset directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic (0 or 1, for a subset of the documents)
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.session import apply_defaults
from wayline.sources.dataset import ensure_parallelism

N_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents, repartitioning if there are too few files to use all cores."""
    return ensure_parallelism(read(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of documents whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return `doc_id` and `label_col`, aliased to `label`, for labelled documents outside the holdout set."""
    return (
        read(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )
