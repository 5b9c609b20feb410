"""A job's full input history, partitioned by time to support late-arriving data."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.joins import null_safe_join
from wayline.scratch import Materializer, uncached
from wayline.sources.folders import exists, empty_dataframe
from wayline.sources.lookups import (
    MAX_LOOKUP_KEYS,
    SMALL_PAGE_OPTIONS,
    hash_lookup_filter,
)

SLICE_COLUMN = "slice"

# Slices map round-robin to a fixed number of buckets, so bad timestamps cannot create unbounded partitions.
N_BUCKETS = 4096
_BUCKET_COLUMN = "shelf"

# Files are sorted by this hash of the slice and key columns.
_GROUP_HASH_COLUMN = "group_hash"


@dataclass(frozen=True)
class HistoryTable:
    """An append-only Parquet table with each row's time slice number in the `slice` column.

    A job that accepts arbitrarily late data must retain every row. This table keeps them on cheap
    shared storage instead of in Spark's state store. Each batch reads back only the affected slices,
    and for slices with just a few late rows, only the Parquet pages containing their keys.
    A retried batch appends its rows again, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.col(SLICE_COLUMN), F.lit(N_BUCKETS))
        return df.withColumns(
            {
                _BUCKET_COLUMN: bucket,
                _GROUP_HASH_COLUMN: F.xxhash64(SLICE_COLUMN, *self.keys),
            }
        )

    def append(self, df: DataFrame) -> None:
        """Append `df`, writing one file per affected bucket, or several if a bucket receives many rows."""
        bucketed_df = (
            self._placed(df)
            .hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, _GROUP_HASH_COLUMN)
        )
        bucketed_df.write.options(**SMALL_PAGE_OPTIONS).partitionBy(
            _BUCKET_COLUMN
        ).mode("append").parquet(self.path)

    def matching(
        self, df: DataFrame, materialize: Materializer = uncached
    ) -> DataFrame:
        """Return the stored rows whose keys and slice match a row in `df`."""
        if not exists(self.spark, self.path):
            return empty_dataframe(self.spark, df.schema)
        join_keys = [*self.keys, SLICE_COLUMN]
        lookup_df = self._placed(materialize(df.select(*join_keys).distinct()))
        bucket_counts = (
            lookup_df.groupBy(_BUCKET_COLUMN)
            .count()
            .orderBy("count", _BUCKET_COLUMN)
            .collect()
        )
        bucket_counts = [
            (bucket, count)
            for bucket, count in bucket_counts
            if exists(self.spark, self._folder(bucket))
        ]
        if not bucket_counts:
            return empty_dataframe(self.spark, df.schema)
        n_sparse = bisect_right(
            list(accumulate(count for _, count in bucket_counts)), MAX_LOOKUP_KEYS
        )
        sparse_buckets, dense_buckets = (
            [bucket for bucket, _ in part]
            for part in (bucket_counts[:n_sparse], bucket_counts[n_sparse:])
        )

        reader = self.spark.read.schema(self._placed(df).drop(_BUCKET_COLUMN).schema)
        scan_dfs = (
            [reader.parquet(*map(self._folder, dense_buckets))] if dense_buckets else []
        )
        if sparse_buckets:
            hashes = [
                value
                for (value,) in lookup_df.where(
                    F.col(_BUCKET_COLUMN).isin(sparse_buckets)
                )
                .select(_GROUP_HASH_COLUMN)
                .collect()
            ]
            scan_dfs.append(
                reader.parquet(*map(self._folder, sparse_buckets)).where(
                    hash_lookup_filter(_GROUP_HASH_COLUMN, hashes)
                )
            )
        stored_df = reduce(DataFrame.union, scan_dfs).drop(_GROUP_HASH_COLUMN)
        return null_safe_join(
            stored_df, lookup_df.select(*join_keys), join_keys, "left_semi"
        )

    def _folder(self, bucket: int) -> str:
        return f"{self.path}/{_BUCKET_COLUMN}={bucket}"

    def extend(self, df: DataFrame, materialize: Materializer = uncached) -> DataFrame:
        """Append `df` and return its union with the existing rows for the same keys and slices.

        If `materialize` caches, each row is read and cached only once, however often the result is used.
        """
        df = materialize(df)
        existing_df = self.matching(df, materialize)
        self.append(df)
        # A write refreshes cached data for its path, so caching `existing_df` before the append would add the new rows to it.
        return df.unionByName(materialize(existing_df))
