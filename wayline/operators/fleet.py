"""Track fleet state: each vehicle's latest position and its assignment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import has_valid_coordinates
from wayline.functions.times import report_time
from wayline.operators.capture import (
    validate_lines,
    encode_line_message,
    forward_fill_events,
)
from wayline.operators.messages import parse_envelopes, explode_messages
from wayline.operators.ordered import (
    SkewAwareWindow,
    lead_struct,
    forward_fill,
    lag_struct,
    running_count,
    sequence_sum,
)
from wayline.operators.reports import COORDINATES, build_ordered_paths, with_report_time
from wayline.schemas import CHANGE_EVENTS, REMOVE, REPORT_KEY, RESET
from wayline.scratch import materialize

VEHICLE_STATE_COLUMNS = ("current_status", *COORDINATES, "route", "stop", "trip")

# Removed vehicles are kept as tombstones, so a late-arriving older report cannot reinsert them.
FLEET_SCHEMA = """
    id string, as_of timestamp, source string, msg_partition int, msg_offset bigint, item_pos int,
    is_removed boolean, label string, current_status string, latitude double, longitude double,
    route string, stop string, trip string
"""


def is_removal() -> Column:
    return F.col("event") == REMOVE


def to_fleet_rows(
    changes: DataFrame, source: str, *, has_removals: bool = True
) -> DataFrame:
    """Convert changes to `FLEET_SCHEMA` rows. Removals have no timestamp of their own, so they use `msg_time`."""
    is_removed = is_removal() if has_removals else F.lit(False)
    return changes.where(F.isnotnull("id")).select(
        "id",
        F.when(is_removed, F.col("msg_time")).otherwise(report_time()).alias("as_of"),
        F.lit(source).alias("source"),
        *REPORT_KEY,
        is_removed.alias("is_removed"),
        "label",
        *VEHICLE_STATE_COLUMNS,
    )


def get_latest_per_vehicle(fleet_rows: DataFrame) -> DataFrame:
    """Return the latest row for each vehicle. Timestamp ties go to the `source` that sorts last."""
    row = F.struct(*fleet_rows.drop("id").columns)
    latest_row = F.max_by(row, F.struct("as_of", "source", *REPORT_KEY))
    return fleet_rows.groupBy("id").agg(latest_row.alias("row")).select("id", "row.*")


def build_live_fleet(changes: DataFrame) -> DataFrame:
    """Return each vehicle's latest report, with `removed_at` set if it has since been removed.

    Supports batch and streaming input. `as_of` is null for vehicles that have only removal events.
    """
    report = F.struct(report_time().alias("as_of"), *REPORT_KEY, *VEHICLE_STATE_COLUMNS)
    vehicles = (
        changes.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.max(F.when(~is_removal(), report)).alias("report"),
            F.max(F.when(is_removal(), F.col("msg_time"))).alias("removal"),
        )
    )
    removed_at = F.when(F.col("removal") >= F.col("report.as_of"), F.col("removal"))
    fields = (f"report.{name}" for name in ("as_of", *VEHICLE_STATE_COLUMNS))
    return vehicles.select("id", *fields, removed_at.alias("removed_at"))


def get_final_fleet_state(lines: DataFrame) -> DataFrame:
    """Return the vehicles that remain after replaying each capture's messages in order from an empty state.

    A snapshot replaces the whole fleet, so changes before a capture's last snapshot are skipped without parsing.
    """
    lines_with_events = forward_fill_events(
        lines.select("capture_id", "line_no", "line")
    )

    def to_messages(df: DataFrame) -> DataFrame:
        valid_lines = validate_lines(df).where(F.isnull("reason"))
        return valid_lines.select(
            "capture_id", "line_no", encode_line_message().alias("msg_value")
        )

    last_resets = (
        parse_envelopes(to_messages(lines_with_events.where(F.col("event") == RESET)))
        .where(F.isnull("reason"))
        .groupBy("capture_id")
        .agg(F.max("line_no").alias("last_reset"))
    )
    lines_since_reset = lines_with_events.join(last_resets, "capture_id", "left").where(
        F.isnull("last_reset") | (F.col("line_no") >= F.col("last_reset"))
    )
    state_cols = ("current_status", *COORDINATES, "trip")
    vehicles = explode_messages(
        to_messages(lines_since_reset), CHANGE_EVENTS, ["id", *state_cols]
    )
    state = F.struct("line_no", "event", *state_cols)
    return (
        vehicles.where(F.isnotnull("id"))
        .groupBy("capture_id", "id")
        .agg(F.max_by(state, F.struct("line_no", "item_pos")).alias("state"))
        .select("capture_id", "id", "state.*")
        .where(~is_removal())
    )


def build_assignment_history(positions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's route and trip. Each version is valid until the next starts."""
    reports = build_ordered_paths(
        with_report_time(positions.where(F.isnotnull("id"))), ["id"], "route", "trip"
    )
    numbered_reports = reports.add(
        before=lag_struct("route", "trip"),
        report_no=running_count(),
        n_all=sequence_sum(F.lit(1)),
    )
    version_starts = numbered_reports.where(
        ~F.struct("route", "trip").eqNullSafe(F.col("before"))
    )
    versions = version_starts.add(
        version_no=running_count(), after=lead_struct("report_time", "report_no")
    )
    next_start = F.coalesce("after.report_no", F.col("n_all") + 1)
    return versions.rows.select(
        "id",
        "version_no",
        "route",
        "trip",
        F.col("report_time").alias("valid_from"),
        F.col("after.report_time").alias("valid_to"),
        (next_start - F.col("report_no")).alias("n_reports"),
    )


def get_last_position_before_removal(changes: DataFrame) -> DataFrame:
    """Return the vehicle's last valid position at or before each removal, with no lookback limit.

    This as-of lookup forward-fills over one timeline of removals and reports per vehicle, avoiding a range join.
    """
    position = F.struct(F.col("msg_time").alias("last_seen"), *COORDINATES, "trip")
    timeline = changes.where(F.isnotnull("id")).select(
        "id",
        "msg_time",
        is_removal().alias("is_removal"),
        *REPORT_KEY,
        F.when(~is_removal() & has_valid_coordinates(), position).alias("sighting"),
    )
    order_cols = ["msg_time", "is_removal", *REPORT_KEY]
    filled = SkewAwareWindow.of(
        materialize(timeline, "timeline"), ["id"], order_cols
    ).add(last=forward_fill("sighting"))
    return filled.rows.where("is_removal").select(
        *REPORT_KEY, "id", F.col("msg_time").alias("removed_at"), "last.*"
    )
