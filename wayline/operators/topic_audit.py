"""Data quality checks on the raw topic: schema drift, offset gaps and missed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import all_not_null
from wayline.functions.json_values import get_json_value, json_type, with_parsed_json
from wayline.functions.times import epoch_seconds_string, millis_between
from wayline.operators.messages import decode_message_value, explode_messages
from wayline.operators.ordered import SkewAwareWindow, max_preceding, lag_struct
from wayline.schemas import ATTRIBUTE_TYPES, MESSAGE_KEY, REPORT_EVENTS, RESET, UPDATE
from wayline.scratch import materialize


def profile_attribute_fields(messages: DataFrame) -> DataFrame:
    """Count reports per `attributes` key and JSON type, with first and last seen times, to detect schema drift."""
    schema = "struct<attributes: map<string, variant>>"
    reports = F.coalesce(
        get_json_value("json", "$.data", f"array<{schema}>"),
        F.array(get_json_value("json", "$.data", schema)),
    )
    return (
        with_parsed_json(messages, "json", decode_message_value())
        .where(get_json_value("json", "$.event", "string").isin(*REPORT_EVENTS))
        .select("msg_time", F.inline(reports))
        .select("msg_time", F.explode("attributes").alias("field", "value"))
        .groupBy("field", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("n_reports"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("is_known", F.col("field").isin(*ATTRIBUTE_TYPES))
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count offset gaps, out-of-order timestamps and key/timestamp mismatches per partition."""
    has_valid_key = F.col("msg_key").eqNullSafe(
        epoch_seconds_string("msg_time").cast("binary")
    )
    records = messages.select(
        *MESSAGE_KEY, "msg_time", has_valid_key.alias("has_right_key")
    )
    ordered = SkewAwareWindow.of(records, ["msg_partition"], ["msg_offset"]).add(
        before=lag_struct("msg_offset"), latest_time=max_preceding("msg_time")
    )
    is_out_of_order = F.col("msg_time") < F.col("latest_time")
    lateness_ms = F.when(
        is_out_of_order, millis_between("msg_time", "latest_time")
    ).otherwise(0)
    return ordered.rows.groupBy("msg_partition").agg(
        F.count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_offset") - F.col("before.msg_offset") > 1).alias(
            "n_gaps"
        ),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias(
            "n_missing"
        ),
        F.count_if(is_out_of_order).alias("n_behind"),
        F.max(lateness_ms).alias("max_behind_ms"),
        F.count_if(~F.col("has_right_key")).alias("n_bad_keys"),
    )


def reconcile_resets(messages: DataFrame) -> DataFrame:
    """Count the reports in each fleet snapshot with and without a matching update event."""
    join_keys = ["id", "updated_at"]
    valid_reports = explode_messages(messages, columns=join_keys).where(
        F.isnull("reason")
    )
    reports = materialize(
        valid_reports.select(
            *MESSAGE_KEY, "msg_time", "event", "is_vehicle", *join_keys
        ),
        "reports",
    )
    updates = reports.where(F.col("event") == UPDATE).select(*join_keys).distinct()
    snapshot_reports = reports.where(F.col("event") == RESET).join(
        updates.withColumn("is_confirmed", F.lit(True)), join_keys, "left"
    )
    has_join_keys = all_not_null(*join_keys)
    return snapshot_reports.groupBy(*MESSAGE_KEY, "msg_time").agg(
        F.count_if("is_vehicle").alias("n_reports"),
        F.count_if(F.col("is_vehicle") & ~has_join_keys).alias("n_unkeyed"),
        F.count("is_confirmed").alias("n_confirmed"),
        F.count_if(has_join_keys & F.isnull("is_confirmed")).alias("n_missed"),
    )
