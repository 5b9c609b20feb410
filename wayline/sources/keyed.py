"""A Parquet table with upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.scratch import cached
from wayline.sources.folders import BATCH, BatchFolder
from wayline.sources.lookups import NO_DICTIONARY_PAGE_OPTIONS, within

DELETED_COLUMN = "_deleted"


class KeyedTable:
    """A merge-on-read table: each write appends a batch of changes, and reads return the latest row per key.

    Write cost is proportional to the number of changed rows. Every `compact_every` writes, the table is
    compacted into a full snapshot that later reads start from. Snapshots are sorted by the first key
    column, so a read with a few values of that column in `among` skips unrelated Parquet pages.
    If `sorted_by` is set, every batch is sorted by those columns instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        compact_every: int | None = 64,
        sorted_by: Sequence[str] = (),
    ) -> None:
        stored_schema = schema and f"{schema}, {DELETED_COLUMN} boolean"
        self.key = tuple(key)
        self.sorted_by = tuple(sorted_by)
        self._order = self.sorted_by or self.key[:1]
        options = NO_DICTIONARY_PAGE_OPTIONS if sorted_by else {}
        self.changes = BatchFolder(
            spark, f"{path}/changes", stored_schema, options=options
        )
        self.compacted = BatchFolder(
            spark,
            f"{path}/compacted",
            stored_schema,
            options=NO_DICTIONARY_PAGE_OPTIONS,
        )
        self.compact_every = compact_every

    def read(
        self, among: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state prior to batch number `before`.

        If `among` is given, return only rows that match it. Its columns must be immutable for a given key.
        """
        base_batches, change_batches = self._live_batches(before)
        versions_df = (
            self.changes.read_numbered(change_batches)
            if change_batches or not base_batches
            else None
        )
        if base_batches:
            snapshot_df = self.compacted.read_numbered(base_batches)
            versions_df = (
                snapshot_df
                if versions_df is None
                else snapshot_df.unionByName(versions_df)
            )
        columns = versions_df.drop(BATCH, DELETED_COLUMN).columns
        if among is not None:
            versions_df = within(
                versions_df, among, self._order if base_batches else self.sorted_by
            )
        if len(base_batches) + len(change_batches) > 1:
            latest_row = F.max_by(
                F.struct(*self._values(columns), DELETED_COLUMN), BATCH
            ).alias("_row")
            versions_df = (
                versions_df.groupBy(*self.key)
                .agg(latest_row)
                .select(*self.key, "_row.*")
            )
        return versions_df.where(~F.col(DELETED_COLUMN)).select(*columns)

    def upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        is_deletion: Column | bool = False,
    ) -> None:
        """Insert, update or delete the rows in `df`, which must have unique keys."""
        self._write(df.withColumn(DELETED_COLUMN, F.lit(is_deletion)), number)

    def synchronize(
        self, df: DataFrame, number: int | None = None, among: DataFrame | None = None
    ) -> None:
        """Update the table, or the subset matching `among`, to equal `df`, writing only the differences."""
        number = self.changes.next_number() if number is None else number
        if not any(self._live_batches(number)):
            return self.upsert(df, number)
        value_struct = F.struct(*self._values(df.columns))
        incoming_df = df.select(*self.key, value_struct.alias("_new"))
        existing_df = self.read(among, before=number).select(
            *self.key, value_struct.alias("_old")
        )
        diff_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                *(
                    F.first(side, ignorenulls=True).alias(side)
                    for side in ("_new", "_old")
                )
            )
            .where(~F.col("_new").eqNullSafe(F.col("_old")))
        )
        # Tombstones keep the row's last values, so an `among` filter on any column still matches the deletion.
        changes_df = diff_df.select(
            *self.key,
            F.coalesce("_new", "_old").alias("_row"),
            F.isnull("_new").alias(DELETED_COLUMN),
        )
        changes_df = changes_df.select(*self.key, "_row.*", DELETED_COLUMN)
        self._write(changes_df.select(*df.columns, DELETED_COLUMN), number)

    def _values(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name not in self.key]

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest compacted snapshot, if any, and of the changes after it."""
        base_batches = self.compacted.batches(before)[-1:]
        if base_batches and before is not None:
            return base_batches, self.changes.between(base_batches[0], before)
        return base_batches, [
            n
            for n in self.changes.batches(before)
            if not base_batches or n > base_batches[0]
        ]

    def _write(self, changes_df: DataFrame, number: int | None) -> None:
        if self.sorted_by:
            with cached(changes_df):
                number = self.changes.write(
                    changes_df.orderBy(*self.sorted_by, *self.key), number
                )
        else:
            number = self.changes.write(changes_df, number)
        if (
            self.compact_every
            and len(self._live_batches(number + 1)[1]) >= self.compact_every
        ):
            snapshot_df = self.read(before=number + 1).withColumn(
                DELETED_COLUMN, F.lit(False)
            )
            self.compacted.write(snapshot_df.orderBy(*self._order, *self.key), number)
