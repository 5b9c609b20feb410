"""Skew-aware window functions that stay parallel when one key holds a large share of the rows.

A standard window sends all rows of a key to one task, and one trip, vehicle or connection can be a
third of the data. This module detects skewed keys from a small sample and splits each into chunks
of roughly equal size. The window runs within each chunk, and state from other chunks (such as the
preceding row or running sum) is joined from a carry-over table with one row per chunk. Results are
identical to those of a standard window. If no key is skewed, the plan is a standard window.

    paths = SkewAwareWindow.of(points, ["trip"], ["report_time"])
    paths.add(before=lag_struct("latitude", "longitude"), point_no=running_count()).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wayline.functions.columns import ColumnOrName, as_column
from wayline.scratch import materialize
from wayline.session import SHUFFLE_PARTITIONS_SETTING

MIN_CHUNK_ROWS_SETTING = "spark.wayline.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 25_000

# These bound the size of the sample, the collected split points and the broadcast carry-over table.
MAX_CHUNKS = 20_000
CHUNKS_PER_TASK = 4
SAMPLES_PER_CHUNK = 16

CHUNK_COLUMN = "_piece"

WindowFrame = tuple[int, int]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class WindowStep:
    """Defines how a window column is computed within a chunk and propagated across chunks.

    `scan` is applied to a chunk's rows using the `within` frame, then to the chunk summaries using
    the `across` frame. `merge` combines the two results. `minds_copies` marks steps that require
    deduplicated input. Other steps are correct for a row's first occurrence even with duplicates present.
    """

    value: Column
    scan: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce
    within: WindowFrame | None = None
    across: WindowFrame | None = None
    backward: bool = False
    minds_copies: bool = False

    def over(
        self,
        value: Column,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame: WindowFrame | None,
    ) -> Column:
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.scan(value).over(window.rowsBetween(*frame) if frame else window)


def lag_struct(*values: ColumnOrName) -> WindowStep:
    """Get a struct of `values` from the previous row, or null on the first row."""
    return WindowStep(F.struct(*values), F.lag, F.max_by)


def lead_struct(*values: ColumnOrName) -> WindowStep:
    """Get a struct of `values` from the next row, or null on the last row."""
    return WindowStep(F.struct(*values), F.lead, F.min_by, minds_copies=True)


def first_value(value: ColumnOrName) -> WindowStep:
    """Get `value` from the first row of the window partition. It must not be null on that row."""
    return WindowStep(
        as_column(value),
        F.first,
        F.min_by,
        lambda local, carry: F.coalesce(carry, local),
        _CUMULATIVE_FRAME,
        _PRECEDING_FRAME,
    )


def running_sum(value: ColumnOrName) -> WindowStep:
    """Sum `value` up to and including the current row, treating nulls as 0."""
    return WindowStep(
        F.coalesce(value, F.lit(0)),
        F.sum,
        lambda values, _: F.sum(values),
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
        _CUMULATIVE_FRAME,
        _PRECEDING_FRAME,
        minds_copies=True,
    )


def running_count() -> WindowStep:
    """Compute the 1-based row number within the window partition."""
    return running_sum(F.lit(1))


def sequence_sum(value: ColumnOrName) -> WindowStep:
    """Sum `value` over the entire window partition."""
    return WindowStep(
        as_column(value),
        F.sum,
        lambda values, _: F.sum(values),
        lambda local, carry: F.coalesce(carry, local),
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
        minds_copies=True,
    )


def max_preceding(value: ColumnOrName) -> WindowStep:
    """Compute the maximum `value` over all preceding rows."""
    return WindowStep(
        as_column(value),
        F.max,
        lambda values, _: F.max(values),
        F.greatest,
        _PRECEDING_FRAME,
        _PRECEDING_FRAME,
    )


def forward_fill(value: ColumnOrName, *, include_own: bool = True) -> WindowStep:
    """Get the most recent non-null `value`, including the current row if `include_own` is set."""
    return WindowStep(
        as_column(value),
        lambda values: F.last(values, ignorenulls=True),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        within=_CUMULATIVE_FRAME if include_own else _PRECEDING_FRAME,
        across=_PRECEDING_FRAME,
    )


def backward_fill(value: ColumnOrName) -> WindowStep:
    """Get the first non-null `value` at or after the current row."""
    return replace(
        forward_fill(value),
        summarize=lambda values, sort_key: F.min_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        backward=True,
    )


@dataclass(frozen=True)
class _SplitPoints:
    """Chunk boundaries for skewed keys. `places` is a sorted array of `n_places` values of the sort key `place`."""

    is_heavy: Column
    place: Column
    places: Column
    n_places: int
    has_many_copies: bool

    def number_pieces(self, df: DataFrame) -> DataFrame:
        """Add the chunk index: the number of split points at or before the row, or 0 for non-skewed keys.

        Uses a binary search with one projection per iteration, which keeps it in generated code.
        """
        df = df.withColumns(
            {"_place": F.when(self.is_heavy, self.place), CHUNK_COLUMN: F.lit(0)}
        )
        for bit in reversed(range(self.n_places.bit_length())):
            candidate = F.col(CHUNK_COLUMN) + 2**bit
            is_at_or_after = F.get(self.places, candidate - 1) <= F.col("_place")
            df = df.withColumn(
                CHUNK_COLUMN,
                F.when(is_at_or_after, candidate).otherwise(F.col(CHUNK_COLUMN)),
            )
        return df.drop("_place")


def _estimate_row_counts(
    df: DataFrame, key_hash: Column, fraction: float
) -> tuple[float, float]:
    """Estimate the total row count and the row count of the largest key from a sample."""
    counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    n_total, n_largest = [
        row["count"] for row in counts.orderBy(F.desc("count")).take(2)
    ] or (0, 0)
    return n_total / fraction, n_largest / fraction


def _find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int
) -> _SplitPoints | None:
    """Sample `df` to find split points for keys larger than both an average task and two minimum-size chunks.

    Split points are embedded in the plan as literals, so a retried task assigns every row to the
    same chunk. They affect only load balancing, never the result.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_CHUNK_ROWS_SETTING, str(min_rows)))
    n_tasks = min(
        int(conf.get(SHUFFLE_PARTITIONS_SETTING)), MAX_CHUNKS // CHUNKS_PER_TASK
    )
    key_hash = F.xxhash64(*keys)
    n_rows, n_largest = _estimate_row_counts(
        df, key_hash, min(1.0, SAMPLES_PER_CHUNK / min_rows)
    )
    skew_threshold = max(2 * min_rows, n_rows / n_tasks)
    if n_largest <= skew_threshold:
        return None

    chunk_size = max(min_rows, int(skew_threshold / CHUNKS_PER_TASK))
    stride = min(SAMPLES_PER_CHUNK, chunk_size)
    sort_key = F.struct(key_hash.alias("_key_hash"), *order_by)
    sample = df.select(sort_key.alias("place")).sample(stride / chunk_size, seed=0)
    split_points = F.filter("places", lambda _, i: i % stride == stride - 1)
    skewed_keys = (
        sample.groupBy("place._key_hash")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .where(F.size("places") > skew_threshold * stride / chunk_size)
        .select("_key_hash", split_points.alias("cuts"))
        .select(
            "_key_hash",
            F.to_json("cuts", _MICROSECOND_JSON_OPTIONS).alias("cuts"),
            F.size("cuts").alias("n_cuts"),
            (F.size(F.array_distinct("cuts")) < F.size("cuts")).alias(
                "has_many_copies"
            ),
        )
        .collect()
    )
    if not skewed_keys:
        return None

    skewed_keys.sort(key=lambda key: key["_key_hash"])
    split_points_json = "[" + ",".join(key.cuts[1:-1] for key in skewed_keys) + "]"
    return _SplitPoints(
        is_heavy=key_hash.isin([key["_key_hash"] for key in skewed_keys]),
        place=sort_key,
        places=F.from_json(
            F.lit(split_points_json), ArrayType(sample.schema["place"].dataType)
        ),
        n_places=sum(key.n_cuts for key in skewed_keys),
        has_many_copies=any(key.has_many_copies for key in skewed_keys),
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A DataFrame with one ordered window partition per key. Any number of steps share one shuffle."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _is_heavy: Column | None = None
    _has_copies: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        distinct: bool = False,
        min_piece_rows: int = DEFAULT_MIN_CHUNK_ROWS,
    ) -> SkewAwareWindow:
        """Partition `df` by `keys` and sort by `order_by`, which must be unique within each key.

        With `distinct`, tied rows are treated as duplicates and kept once. `df` is sampled eagerly
        and read again later, so materialize it first if it is expensive to compute. Lower
        `min_piece_rows` for rows that are large or slow to process. The session config overrides it.
        """
        split_points = _find_split_points(df, keys, order_by, min_piece_rows)
        if split_points is None:
            return cls(df, tuple(keys), tuple(order_by), None, distinct)
        if distinct and split_points.has_many_copies:
            # Duplicates cannot be split across chunks, so deduplicate before the shuffle when there are many.
            df, distinct = df.distinct(), False
        return cls(
            split_points.number_pieces(df),
            tuple(keys),
            tuple(order_by),
            split_points.is_heavy,
            distinct,
        )

    @property
    def piece_keys(self) -> tuple[str, ...]:
        """The columns that group `pieces` into chunks small enough for one task."""
        return self.keys if self._is_heavy is None else (*self.keys, CHUNK_COLUMN)

    @property
    def pieces(self) -> DataFrame:
        return self._scan({})

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(CHUNK_COLUMN)

    def where(self, condition: Column) -> SkewAwareWindow:
        """Filter rows by `condition`. Subsequent steps see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> SkewAwareWindow:
        return replace(self, _rows=self._rows.withColumns(columns))

    def add(self, **steps: WindowStep) -> SkewAwareWindow:
        """Add one window column for each of `steps`."""
        if self._has_copies and any(step.minds_copies for step in steps.values()):
            return replace(self, _rows=self.pieces, _has_copies=False).add(**steps)
        df = self._scan(steps)
        if self._is_heavy is not None:
            key = F.struct(*self.keys).alias("_key")
            merged_columns = {
                name: step.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, step in steps.items()
            }
            # Materialize this small table to truncate its lineage for subsequent steps.
            carry_over = materialize(self._carries(key, steps), "carries")
            joined = df.select("*", key).join(
                F.broadcast(carry_over), ["_key", CHUNK_COLUMN], "left"
            )
            df = joined.withColumns(merged_columns).select(*df.columns)
        return replace(self, _rows=df, _has_copies=False)

    def _scan(self, steps: dict[str, WindowStep]) -> DataFrame:
        """Evaluate `steps` within each chunk. Duplicates sort together and are dropped in the same pass."""
        columns = {
            name: step.over(step.value, self.piece_keys, self.order, step.within)
            for name, step in steps.items()
        }
        if not self._has_copies:
            return self._rows.withColumns(columns)
        sort_key = F.struct(*self.order)
        is_duplicate = (
            F.lag(sort_key)
            .over(Window.partitionBy(*self.piece_keys).orderBy(*self.order))
            .eqNullSafe(sort_key)
        )
        return (
            self._rows.withColumns({**columns, "_is_copy": is_duplicate})
            .where(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def _carries(self, key: Column, steps: dict[str, WindowStep]) -> DataFrame:
        """Return one row per chunk of a skewed key, with each step's carry-over value from the other chunks."""
        sort_key = F.struct(*self.order)
        summaries = (
            self._rows.where(self._is_heavy)
            .groupBy(key, CHUNK_COLUMN)
            .agg(
                *(
                    step.summarize(step.value, sort_key).alias(name)
                    for name, step in steps.items()
                )
            )
        )
        carry_columns = (
            step.over(F.col(name), ["_key"], [CHUNK_COLUMN], step.across).alias(
                f"_carried_{name}"
            )
            for name, step in steps.items()
        )
        return summaries.select("_key", CHUNK_COLUMN, *carry_columns)
