"""Key lookups that use predicate pushdown to avoid full table scans.

Unlike a join, a filter can be pushed down to the scan. Parquet files sorted by the key, or by its hash,
can skip small pages using their min/max statistics, and a search index runs the filter as a query.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.joins import null_safe_join

# Above this many values, evaluating the filter costs more than data skipping saves.
MAX_LOOKUP_KEYS = 1000

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# With dictionary encoding, reading one page requires reading the dictionary for its entire row group.
NO_DICTIONARY_PAGE_OPTIONS = {
    **SMALL_PAGE_OPTIONS,
    "parquet.enable.dictionary": "false",
}

# For longer IN lists, Parquet checks only the list's min and max against the page statistics.
_MAX_IN_LIST_SIZE = 10


def hash_lookup_filter(column_name: str, hashes: Sequence[int]) -> Column:
    """Build a filter matching rows where `column_name` is in `hashes` or is null (stored without a hash)."""
    predicates = [f"{column_name} IS NULL"]
    predicates += [
        f"{column_name} IN ({', '.join(f'{value}L' for value in chunk)})"
        for chunk in batched(hashes, _MAX_IN_LIST_SIZE)
    ]
    return F.expr(" OR ".join(predicates))


def build_pushdown_filter(lookup_df: DataFrame, column_name: str) -> Column:
    """Build a pushdown filter that matches every value of `column_name` in `lookup_df`.

    Uses IN lists for up to `MAX_LOOKUP_KEYS` distinct values and falls back to a min/max range above that.
    """
    column = F.col(column_name)
    values = (
        lookup_df.select(column_name)
        .distinct()
        .limit(MAX_LOOKUP_KEYS + 1)
        .toArrow()[column_name]
    )
    if len(values) > MAX_LOOKUP_KEYS:
        stats = lookup_df.agg(
            F.min(column_name), F.max(column_name), F.bool_or(column.isNull())
        ).toArrow()
        min_value, max_value, has_null = (stat[0].as_py() for stat in stats.columns)
        predicates = [column.between(min_value, max_value)]
    else:
        has_null = values.null_count > 0
        predicates = [
            column.isin(*chunk)
            for chunk in batched(values.drop_null().to_pylist(), _MAX_IN_LIST_SIZE)
        ]
    return reduce(
        operator.or_, predicates, column.isNull() if has_null else F.lit(False)
    )


def within(
    df: DataFrame, lookup_df: DataFrame, pushdown_columns: Sequence[str]
) -> DataFrame:
    """Semi-join `df` with `lookup_df`, pushing down filters for the join keys listed in `pushdown_columns`."""
    for column_name in pushdown_columns:
        if column_name in lookup_df.columns:
            df = df.where(build_pushdown_filter(lookup_df, column_name))
    return null_safe_join(df, lookup_df, lookup_df.columns, "left_semi")
