"""Point files: CSV snapshots of cumulative observation counts per trip and point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import evaluate_once
from wayline.functions.geo import has_valid_coordinates
from wayline.operators.ordered import SkewAwareWindow, lead_struct, lag_struct
from wayline.scratch import materialize

POINT_KEY = ("trip", "longitude", "latitude")

_RAW_CSV_SCHEMA = "trip string, longitude string, latitude string, count string"
# The CSV parser fails on more than 20,480 fields, which requires a line of at least that many bytes.
_MAX_SAFE_BYTES = 20_000
_CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.?)*+"?)?[^,]*+'
_FIRST_FOUR_FIELDS_PATTERN = (
    rf"(?s)^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,3}}"
)
_DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"

MERGED_POINTS_SCHEMA = """
    trip string, longitude double, latitude double, count bigint,
    first_snapshot bigint, last_snapshot bigint, newest_snapshot bigint
"""


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` only if it matches `pattern`. A plain cast would also accept 'NaN', 'Infinity' and '1d'."""
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse non-empty `lines` into typed columns. An invalid value nulls only the affected field.

    `usable` flags rows with a trip and valid coordinates, which distance calculations require.
    """
    is_safe_length = F.octet_length("line") <= _MAX_SAFE_BYTES
    safe_line = F.when(is_safe_length, F.col("line")).otherwise(
        F.regexp_extract("line", _FIRST_FOUR_FIELDS_PATTERN, 0)
    )
    fields = evaluate_once(F.from_csv(safe_line, _RAW_CSV_SCHEMA))
    parsed = lines.where(F.col("line") != "").withColumn("_fields", fields)
    typed = parsed.withColumns(
        {
            "trip": F.col("_fields.trip"),
            "longitude": _parse_number(
                F.col("_fields.longitude"), _DECIMAL_PATTERN, "double"
            ),
            "latitude": _parse_number(
                F.col("_fields.latitude"), _DECIMAL_PATTERN, "double"
            ),
            "count": _parse_number(F.col("_fields.count"), _INTEGER_PATTERN, "bigint"),
        }
    )
    is_usable = F.coalesce(F.isnotnull("trip") & has_valid_coordinates(), F.lit(False))
    return typed.withColumn("usable", is_usable).drop("_fields")


def distinct_points(points: DataFrame) -> DataFrame:
    """Deduplicate point records and count the occurrences of each."""
    return points.groupBy(*POINT_KEY, "count").agg(F.count("*").alias("n_lines"))


def distinct_trips(points: DataFrame) -> DataFrame:
    """Return each distinct trip, including null, with its snapshot count and first and last snapshot."""
    return (
        points.select("trip", "snapshot_id")
        .distinct()
        .groupBy("trip")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("snapshot_id").alias("first_snapshot"),
            F.max("snapshot_id").alias("last_snapshot"),
        )
    )


def merge_snapshots(existing_points: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert `lines` into a `MERGED_POINTS_SCHEMA` table, keeping the latest count for each point.

    Counts are cumulative, so they are overwritten rather than summed. This also makes the merge
    idempotent.
    """
    snapshot_id = F.col("snapshot_id")
    incoming_points = (
        parse_points(lines)
        .where(F.isnotnull("count"))
        .select(
            *POINT_KEY,
            "count",
            snapshot_id.alias("first_snapshot"),
            snapshot_id.alias("last_snapshot"),
        )
    )
    snapshots = lines.select(snapshot_id).union(
        existing_points.select("newest_snapshot")
    )
    return (
        existing_points.drop("newest_snapshot")
        .unionByName(incoming_points)
        .groupBy(*POINT_KEY)
        .agg(
            F.max(F.struct("last_snapshot", "count"))["count"].alias("count"),
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
        )
        .withColumn("newest_snapshot", snapshots.agg(F.max(snapshot_id)).scalar())
    )


def diff_snapshots(lines: DataFrame) -> DataFrame:
    """Return the points whose count changed since the previous snapshot.

    Each line supplies the new count for its own snapshot and the old count for the next, so a
    single aggregation compares all consecutive snapshots.
    """
    snapshots = materialize(lines.select("snapshot_id").distinct(), "snapshots")
    adjacent_snapshots = SkewAwareWindow.of(
        snapshots.withColumn("all", F.lit(0)), ["all"], ["snapshot_id"]
    ).add(older=lag_struct("snapshot_id"), newer=lead_struct("snapshot_id"))
    count = F.col("count")
    null_count = F.lit(None).cast("bigint")
    current_snapshot_id = F.when(F.isnotnull("older"), F.col("snapshot_id"))
    diff_entries = F.array(
        F.struct(
            current_snapshot_id.alias("snapshot_id"),
            null_count.alias("old"),
            count.alias("new"),
        ),
        F.struct(
            F.col("newer.snapshot_id"), count.alias("old"), null_count.alias("new")
        ),
    )
    paired_counts = (
        parse_points(lines)
        .where(count.isNotNull())
        .join(adjacent_snapshots.rows, "snapshot_id")
        .select(*POINT_KEY, F.inline(diff_entries))
        .where(F.isnotnull("snapshot_id"))
        .groupBy("snapshot_id", *POINT_KEY)
        .agg(F.max("old").alias("old_count"), F.max("new").alias("new_count"))
    )
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    change_kind = (
        F.when(old_count.isNull(), "added")
        .when(new_count.isNull(), "dropped")
        .when(new_count > old_count, "rose")
        .otherwise("fell")
    )
    return paired_counts.where(~old_count.eqNullSafe(new_count)).select(
        "snapshot_id",
        *POINT_KEY,
        change_kind.alias("change_kind"),
        old_count,
        new_count,
    )
