"""Batch plans over the topic's messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.json_values import parse_json_object
from wayline.jobs import distances, producer
from wayline.operators import activity, fleet, messages, topic_audit
from wayline.operators.reports import COORDINATES
from wayline.plans import sql_parts as sql
from wayline.schemas import REPORT_KEY
from wayline.scratch import materialize, new_scratch_path
from wayline.sources import dataset
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import DOC_ID_COLUMN, FolderIndex
from wayline.sources.topics import ORIGIN_COLUMN, FolderTopic


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshots, updates and removals into a single vehicle change log."""
    columns = [
        "id",
        "resource_type",
        "current_status",
        *COORDINATES,
        "updated_at",
        "trip",
    ]
    changes_df = messages.changes(dataset.topic_messages(spark, data_dir), columns)
    return changes_df.select(
        *REPORT_KEY, "msg_time", "event", *columns
    ).withColumnRenamed("resource_type", "type")


CHANGE_LOG_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT {sql.REPORT_KEY}, msg_time, event, id, resource_type AS type, current_status, latitude, longitude,
       updated_at, trip
FROM changes
"""


def topic_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's snapshots and updates into the stored positions schema."""
    return messages.positions(dataset.topic_messages(spark, data_dir))


TOPIC_POSITIONS_SQL = f"WITH {sql.CHANGES_CTE} SELECT {', '.join(messages.POSITION_COLUMNS)} FROM topic_reports"


def message_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their raw bytes and return the rejection reasons."""
    rejected_df = messages.select_rejected_messages(
        messages.parse_envelopes(dataset.topic_messages(spark, data_dir))
    )
    quarantine = BatchFolder(
        spark, out_dir or new_scratch_path(spark, "message-rejects")
    )
    return quarantine.replace(rejected_df).drop("msg_key", "msg_value")


MESSAGE_REJECTS_SQL = f"""
WITH {sql.ENVELOPES_CTE}
SELECT * FROM (
    SELECT msg_partition, msg_offset, msg_time,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'bad_utf8'
                WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN event IS NULL THEN 'no_event'
                WHEN event NOT IN ('reset', 'update', 'remove') THEN 'unknown_event'
                WHEN coalesce(json_type(data), '') NOT IN ('OBJECT', 'ARRAY') THEN 'bad_data' END AS reason,
           event, CAST(octet_length(msg_value) AS INTEGER) AS n_bytes
    FROM envelopes)
WHERE reason IS NOT NULL
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's attribute keys and their JSON types."""
    return topic_audit.profile_attribute_fields(dataset.topic_messages(spark, data_dir))


MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT attribute.key AS field,
       CASE attribute.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS n_reports, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       field IN ('bearing', 'current_status', 'current_stop_sequence', 'label', 'latitude', 'longitude',
                 'speed', 'updated_at') AS is_known
FROM topic_reports, json_each(vehicle, '$.attributes') AS attribute
WHERE json_type(vehicle, '$.attributes') = 'OBJECT' GROUP BY 1, 2
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for offset gaps, out-of-order timestamps and invalid keys."""
    return topic_audit.audit_offsets(
        dataset.topic_messages(spark, data_dir, for_parsing=False)
    )


TOPIC_OFFSET_AUDIT_SQL = f"""
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS n_gaps, CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS n_missing,
       count(*) FILTER (behind > 0) AS n_behind, greatest(max(behind), 0) // 1000 AS max_behind_ms,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(CAST({sql.slot("msg_time", 1)} AS VARCHAR))) AS n_bad_keys
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER earlier AS step,
           epoch_us(max(msg_time) OVER earlier) - epoch_us(msg_time) AS behind
    FROM topic_messages WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset))
GROUP BY msg_partition
"""


def reset_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each fleet snapshot against the update events to count missed updates."""
    return topic_audit.reconcile_resets(dataset.topic_messages(spark, data_dir))


RESET_RECONCILIATION_SQL = f"""
WITH {sql.CHANGES_CTE},
members AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN id IS NULL OR updated_at IS NULL THEN 'unkeyed'
                WHEN EXISTS (SELECT 1 FROM changes AS other WHERE other.event = 'update' AND other.id = member.id
                             AND other.updated_at = member.updated_at) THEN 'confirmed' ELSE 'missed' END AS class
    FROM changes AS member WHERE event = 'reset')
SELECT msg_partition, msg_offset, msg_time, count(class) AS n_reports, count(*) FILTER (class = 'unkeyed') AS n_unkeyed,
       count(*) FILTER (class = 'confirmed') AS n_confirmed, count(*) FILTER (class = 'missed') AS n_missed
FROM envelopes LEFT JOIN members USING (msg_partition, msg_offset)
WHERE event = 'reset' AND json_type(data) IN ('OBJECT', 'ARRAY') GROUP BY ALL
"""


def removal_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position and last-seen time of each removed vehicle."""
    changes_df = messages.changes(
        dataset.topic_messages(spark, data_dir), ["id", *COORDINATES, "trip"]
    )
    return fleet.get_last_position_before_removal(changes_df)


REMOVAL_LAST_POSITION_SQL = f"""
WITH {sql.CHANGES_CTE}, seen AS (SELECT * FROM topic_reports WHERE {sql.HAS_POINT})
SELECT removal.msg_partition, removal.msg_offset, removal.item_pos, removal.id, removal.msg_time AS removed_at,
       seen.msg_time AS last_seen, seen.latitude, seen.longitude, seen.trip
FROM changes AS removal LEFT JOIN seen ON seen.id = removal.id AND seen.msg_time <= removal.msg_time
WHERE removal.event = 'remove' AND removal.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY removal.msg_partition, removal.msg_offset, removal.item_pos
    ORDER BY seen.msg_time DESC, seen.msg_partition DESC, seen.msg_offset DESC, seen.item_pos DESC) = 1
"""


def topic_to_trip_distances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute kilometres per trip from raw messages in event-time order and write them to the distance index."""
    out_dir = out_dir or new_scratch_path(spark, "topic-distances")
    index = FolderIndex(spark, f"{out_dir}/distance_index")
    distances.distances_from_messages(
        dataset.topic_messages(spark, data_dir), index, out_dir
    )
    return index.read().drop(DOC_ID_COLUMN)


TOPIC_TO_TRIP_DISTANCES_SQL = f"""
WITH {sql.CHANGES_CTE},
legs AS ({sql.legs(f"SELECT * FROM topic_reports WHERE trip IS NOT NULL AND {sql.HAS_POINT}", "trip")})
SELECT trip, count(*) AS n_points, sum(leg) / 100 AS total_distance_km FROM legs GROUP BY trip HAVING sum(leg) > 0
"""


def status_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per status in 30-second windows that slide by 15 seconds, in batch mode."""
    return activity.status_counts(
        messages.positions(dataset.topic_messages(spark, data_dir), ["current_status"])
    )


STATUS_WINDOW_COUNTS_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT current_status, window_start, window_end, count(*) AS count FROM ({sql.explode_windows("topic_reports")}) GROUP BY ALL
"""


def latest_closed_window(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return status counts for the latest window closed by `as_of` (default: the latest message time)."""
    cutoff = F.lit(as_of) if as_of else dataset.latest_message_time(spark, data_dir)
    return activity.latest_closed_window(
        materialize(status_window_counts(spark, data_dir), "window-counts"), cutoff
    )


LATEST_CLOSED_WINDOW_SQL = f"""
SELECT * FROM ({STATUS_WINDOW_COUNTS_SQL}) WHERE window_end < (SELECT max(msg_time) FROM topic_messages)
QUALIFY window_end = max(window_end) OVER ()
"""


def positions_replay_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored positions to a topic as feed messages and return the topic's contents."""
    out_dir = out_dir or new_scratch_path(spark, "replay")
    topic = FolderTopic(spark, f"{out_dir}/topic")
    producer.replay_positions(
        dataset.vehicle_positions(spark, data_dir), topic, out_dir
    )
    payload = messages.decode_message_value()
    data_object = F.col("message.data")
    data_array = parse_json_object(
        F.when(data_object.isNull(), payload), "data array<struct<id string>>"
    )["data"]
    parsed_df = (
        topic.read()
        .withColumn(
            "message",
            parse_json_object(payload, "event string, data struct<id string>"),
        )
        .withColumn("ids", F.coalesce(data_array, F.array(data_object))["id"])
        .withColumn(
            ORIGIN_COLUMN, F.from_json(ORIGIN_COLUMN, producer.REPLAY_ORIGIN_SCHEMA)
        )
    )
    return parsed_df.select(
        f"{ORIGIN_COLUMN}.*",
        "msg_time",
        "message.event",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        F.array_size("ids").alias("n_objects"),
        F.element_at("ids", 1).alias("first_id"),
        F.element_at("ids", -1).alias("last_id"),
    )
