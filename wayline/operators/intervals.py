"""Per-key integer sets encoded as intervals, so size scales with the number of gaps rather than members.

A set is stored as boundary rows: the key, a `position` and a `step` that is 1 at the start of an interval and
-1 at its exclusive end. Boundaries are additive, so taking the union of disjoint sets or subtracting a subset
is a simple aggregation. No operation collects all of a key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.ordered import (
    SkewAwareWindow,
    lead_struct,
    forward_fill,
    running_sum,
)
from wayline.scratch import materialize

BOUNDARIES_SCHEMA = "position bigint, step bigint"

_WORD_BITS = 64


def _sum_deltas(deltas: DataFrame, key_col: str) -> DataFrame:
    return (
        deltas.groupBy(key_col, "position")
        .agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0)
    )


def from_positions(df: DataFrame, key_col: str, position: Column) -> DataFrame:
    """Build an interval set from positions, allowing duplicates. Positions are packed into bitmaps before any shuffle."""
    offset = F.pmod(position, F.lit(_WORD_BITS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
    bitmaps = df.groupBy(key_col, (position - offset).cast("bigint").alias("base")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    def get_bit(index: Column) -> Column:
        return F.when(
            index.between(0, _WORD_BITS - 1), F.getbit("bits", index)
        ).otherwise(0)

    word_bounds = (F.lit(0), F.lit(_WORD_BITS))
    bit_index = F.col("place")
    bit_indices = F.when(F.col("bits") == -1, F.array(*word_bounds)).otherwise(
        F.sequence(*word_bounds)
    )
    deltas = bitmaps.withColumn("place", F.explode(bit_indices)).select(
        key_col,
        (F.col("base") + bit_index).alias("position"),
        (get_bit(bit_index) - get_bit(bit_index - 1)).alias("step"),
    )
    return _sum_deltas(deltas.where(F.col("step") != 0), key_col)


def from_ranges(df: DataFrame, key_col: str, start: Column, stop: Column) -> DataFrame:
    """Build an interval set from half-open ranges `[start, stop)`. Ranges may be duplicated but must not otherwise overlap."""
    ranges = df.select(key_col, start.alias("start"), stop.alias("stop")).distinct()
    return _sum_deltas(
        ranges.selectExpr(key_col, "stack(2, start, 1, stop, -1) AS (position, step)"),
        key_col,
    )


def subtract_intervals(
    boundaries: DataFrame, subset: DataFrame, key_col: str
) -> DataFrame:
    return _sum_deltas(
        boundaries.unionByName(subset.withColumn("step", -F.col("step"))), key_col
    )


def union(left: DataFrame, right: DataFrame, key_col: str) -> DataFrame:
    """Return the union of two interval sets, keeping only boundaries where the coverage depth changes to or from 0."""
    deltas = materialize(_sum_deltas(left.unionByName(right), key_col), "edges")
    coverage = (
        SkewAwareWindow.of(deltas, [key_col], ["position"])
        .add(depth=running_sum("step"))
        .rows
    )
    is_boundary = (F.col("depth") == 0) | (F.col("depth") == F.col("step"))
    return coverage.where(is_boundary).select(
        key_col, "position", F.signum("step").cast("bigint").alias("step")
    )


def filter_outside_intervals(
    df: DataFrame, boundaries: DataFrame, key_col: str, position: Column
) -> DataFrame:
    """Return the rows whose `position` is outside the set, based on the last boundary at or before each row."""
    probe_rows = df.select(
        key_col, position.alias("position"), F.struct(*df.columns).alias("row")
    )
    combined = probe_rows.unionByName(boundaries, allowMissingColumns=True).withColumn(
        "is_row", F.isnull("step")
    )
    filled = (
        SkewAwareWindow.of(combined, [key_col], ["position", "is_row"])
        .add(last_step=forward_fill("step"))
        .rows
    )
    return filled.where(F.col("is_row") & ~F.col("last_step").eqNullSafe(1)).select(
        "row.*"
    )


def runs(boundaries: DataFrame, key_col: str) -> DataFrame:
    """Return the inclusive `first` and `last` positions of each interval."""
    intervals = (
        SkewAwareWindow.of(boundaries, [key_col], ["position"])
        .add(end=lead_struct("position"))
        .rows.where(F.col("step") == 1)
    )
    return intervals.select(
        key_col,
        F.col("position").alias("first"),
        (F.col("end.position") - 1).alias("last"),
    )
