"""Idempotent writes that store valid and invalid rows separately."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.messages import (
    select_rejected_messages,
    explode_messages,
    select_vehicles,
)
from wayline.scratch import materialize
from wayline.sources.folders import BatchFolder

_VERDICT_COLUMN = "verdict"


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def append_new_rows(
    df: DataFrame,
    path: str,
    watermark_col: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the rows of `df` not yet stored at `path` as a new batch, and return all of `df`, materialized.

    `watermark_col` names a column that increases from run to run, so that files from older runs can be skipped.
    """
    folder = BatchFolder(df.sparkSession, path, df.schema)
    if not folder.batches():
        return folder.replace(df, partition_by)
    df = materialize(df, "rerun")
    existing_df = folder.read().select(*df.columns)
    if watermark_col:
        existing_df = existing_df.where(
            F.col(watermark_col) >= F.lit(df.agg(F.min(watermark_col)).first()[0])
        )
    folder.write(df.exceptAll(existing_df), partition_by=partition_by)
    return df


def quarantine_invalid_rows(
    df: DataFrame, is_invalid: Column, path: str, watermark_col: str | None = None
) -> ValidationResult:
    """Split `df` on `is_invalid`, appending new rows to the `verdict=accepted` and `verdict=quarantined` partitions."""
    labeled_df = df.withColumn(
        _VERDICT_COLUMN, F.when(is_invalid, "quarantined").otherwise("accepted")
    )
    stored_df = append_new_rows(labeled_df, path, watermark_col, [_VERDICT_COLUMN])
    return ValidationResult(
        *(
            stored_df.where(F.col(_VERDICT_COLUMN) == verdict).drop(_VERDICT_COLUMN)
            for verdict in ValidationResult._fields
        )
    )


def quarantine_invalid_messages(
    messages: DataFrame, path: str, *passthrough_cols: str
) -> ValidationResult:
    """Store the positions flattened from `messages`, and quarantine malformed messages with their reasons."""
    is_rejected = F.isnotnull("reason")
    validated = quarantine_invalid_rows(
        explode_messages(messages).where(F.col("is_vehicle") | is_rejected),
        is_rejected,
        path,
        "msg_offset",
    )
    return ValidationResult(
        select_vehicles(validated.accepted, *passthrough_cols),
        select_rejected_messages(validated.quarantined),
    )
