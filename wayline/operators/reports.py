"""Shared preprocessing steps for analyses of stored positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import ColumnOrName, all_not_null
from wayline.functions.geo import has_valid_coordinates
from wayline.functions.times import report_time
from wayline.operators.ordered import SkewAwareWindow
from wayline.schemas import PATH_ORDER, REPORT_KEY

COORDINATES = ("latitude", "longitude")


def with_report_time(positions: DataFrame) -> DataFrame:
    """Add the `report_time` column."""
    return positions.withColumn("report_time", report_time())


def filter_valid_positions(positions: DataFrame, *required: str) -> DataFrame:
    """Keep rows with valid coordinates and non-null `required` columns, and add `report_time`."""
    return with_report_time(
        positions.where(all_not_null(*required) & has_valid_coordinates())
    )


def deduplicate_reports(positions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the report key and `columns`, dropping duplicate rows."""
    return positions.select(*REPORT_KEY, *columns).distinct()


def build_ordered_paths(
    reports: DataFrame, keys: Sequence[str], *columns: ColumnOrName
) -> SkewAwareWindow:
    """Build a window over `columns` of the deduplicated `reports`, partitioned by `keys` in travel order."""
    projected = reports.select(*keys, *PATH_ORDER, *columns)
    return SkewAwareWindow.of(projected, keys, PATH_ORDER, distinct=True)


def path_sort_key() -> Column:
    """Return a sort key that puts reports in travel order."""
    return F.struct(*PATH_ORDER)
