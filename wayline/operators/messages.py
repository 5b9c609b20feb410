"""Conversion between the topic's nested `{"event", "data"}` messages and flat vehicle rows.

The parsers support both batch and streaming DataFrames. Nearly every message holds one well-formed
vehicle and is parsed in a single pass. Only snapshots and malformed messages are parsed value by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline import schemas
from wayline.functions.columns import finite_or_null
from wayline.functions.json_values import (
    ANY_OBJECT_SCHEMA,
    parse_iso_timestamp,
    get_json_value,
    to_json_string,
    parse_json_object,
    with_strict_json_struct,
    with_parsed_json,
)
from wayline.functions.times import epoch_seconds_string
from wayline.schemas import (
    ATTRIBUTE_TYPES,
    CHANGE_EVENTS,
    MESSAGE_KEY,
    RELATIONSHIPS,
    REPORT_EVENTS,
)

# JSON path of each column within a vehicle object.
_JSON_PATHS = {
    "id": "id",
    "resource_type": "type",
    **{name: f"attributes.{name}" for name in ATTRIBUTE_TYPES},
    **{name: f"relationships.{name}.data.id" for name in RELATIONSHIPS},
}

VEHICLE_COLUMNS = tuple(_JSON_PATHS)
POSITION_COLUMNS = ("msg_time", "event", *VEHICLE_COLUMNS, *schemas.REPORT_KEY)

_UTC_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def decode_message_value() -> Column:
    """Decode `msg_value` as a string, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def _build_vehicle_schema(columns: Sequence[str]) -> str:
    """Build a vehicle DDL schema pruned to `columns`, so that the parser skips unused fields."""
    raw_types = {
        name: "string" if data_type == "timestamp" else data_type
        for name, data_type in ATTRIBUTE_TYPES.items()
    }
    attributes = ", ".join(
        f"{name} {raw_types[name]}" for name in ATTRIBUTE_TYPES if name in columns
    )
    relationships = ", ".join(
        f"{name} struct<data struct<id string>>"
        for name in RELATIONSHIPS
        if name in columns
    )
    return f"struct<id string, type string, attributes struct<{attributes}>, relationships struct<{relationships}>>"


def _open(messages: DataFrame, vehicle_schema: str) -> DataFrame:
    """Add `event`, `reason` and the payload: `_lone` for one well-formed vehicle, else raw JSON `_items`."""
    df = messages.withColumn("_text", decode_message_value())
    df = with_strict_json_struct(
        df, "_usual", F.col("_text"), f"event string, data {vehicle_schema}"
    )
    df = with_parsed_json(df, "_other", F.when(F.isnull("_usual"), F.col("_text")))

    is_fallback_object = get_json_value("_other", "$", ANY_OBJECT_SCHEMA).isNotNull()
    fallback_envelope = parse_json_object(
        F.when(is_fallback_object, F.col("_text")), "event string, data string"
    )
    single_object = get_json_value("_other", "$.data", ANY_OBJECT_SCHEMA)
    objects = F.when(single_object.isNotNull(), F.array(single_object)).otherwise(
        get_json_value("_other", "$.data", f"array<{ANY_OBJECT_SCHEMA}>")
    )
    json_strings = F.when(
        single_object.isNotNull(), F.array(fallback_envelope["data"])
    ).otherwise(F.from_json(fallback_envelope["data"], "array<string>"))
    parsed = df.withColumns(
        {
            "event": F.coalesce("_usual.event", fallback_envelope["event"]),
            "_lone": F.col("_usual.data"),
            "_items": F.arrays_zip(objects.alias("object"), json_strings.alias("text")),
        }
    )
    reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(F.isnull("_text"), "bad_utf8")
        .when(F.isnull("_usual") & ~is_fallback_object, "bad_json")
        .when(F.isnull("event"), "no_event")
        .when(~F.col("event").isin(*CHANGE_EVENTS), "unknown_event")
        .when(F.isnull("_lone") & F.isnull("_items"), "bad_data")
    )
    return parsed.withColumn("reason", reason).drop("_text", "_usual", "_other")


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add `event` and a rejection `reason`, which is null for valid messages."""
    return _open(messages, _build_vehicle_schema(())).drop("_lone", "_items")


def explode_messages(
    messages: DataFrame,
    events: Sequence[str] = REPORT_EVENTS,
    columns: Sequence[str] = VEHICLE_COLUMNS,
) -> DataFrame:
    """Explode `data` into one row per element for the given `events`. Other messages yield one row each.

    Rows flagged `is_vehicle` have `item_pos` and `columns` populated. A type mismatch nulls only the
    affected field. Only rejected messages retain `msg_value`. Split the result with
    `select_vehicles` and `select_rejected_messages`.
    """
    vehicle_schema = _build_vehicle_schema(columns)
    is_selected = F.col("event").isin(*events)
    parsed = _open(messages, vehicle_schema).withColumns(
        {
            "msg_value": F.when(F.isnotnull("reason"), F.col("msg_value")),
            "_lone": F.when(is_selected, F.col("_lone")),
        }
    )
    is_object = F.isnotnull("_item.object")
    exploded = parsed.select(
        "*",
        F.posexplode_outer(F.when(is_selected, F.col("_items"))).alias(
            "item_pos", "_item"
        ),
    )
    typed = exploded.withColumns(
        {
            "item_pos": F.coalesce("item_pos", F.lit(0)),
            "is_vehicle": F.isnotnull("_lone") | is_object,
            "_vehicle": F.coalesce(
                "_lone",
                parse_json_object(
                    F.when(is_object, F.col("_item.text")), vehicle_schema
                ),
            ),
        }
    )
    fields = {name: F.col(f"_vehicle.{_JSON_PATHS[name]}") for name in columns}
    timestamps = {
        name: parse_iso_timestamp(field)
        for name, field in fields.items()
        if ATTRIBUTE_TYPES.get(name) == "timestamp"
    }
    return typed.withColumns(fields | timestamps).drop(
        "_lone", "_items", "_item", "_vehicle"
    )


def select_vehicles(exploded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the vehicle rows from `explode_messages`, with the available `schemas.POSITIONS_SCHEMA` columns."""
    available = set(exploded.columns)
    return exploded.where("is_vehicle").select(
        *(name for name in POSITION_COLUMNS if name in available), *extra_columns
    )


def select_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Select the messages rejected by `parse_envelopes` or `explode_messages`, with their original bytes."""
    return parsed.where(F.isnotnull("reason")).select(
        *MESSAGE_KEY,
        "msg_time",
        "reason",
        "event",
        F.length("msg_value").alias("n_bytes"),
        "msg_key",
        "msg_value",
    )


def changes(messages: DataFrame, columns: Sequence[str] = VEHICLE_COLUMNS) -> DataFrame:
    """Return one row per vehicle in each snapshot, update or removal. Fewer `columns` parse faster."""
    return select_vehicles(explode_messages(messages, CHANGE_EVENTS, columns))


def positions(
    messages: DataFrame, columns: Sequence[str] = VEHICLE_COLUMNS
) -> DataFrame:
    """Return one position report per vehicle in each snapshot or update."""
    return select_vehicles(explode_messages(messages, REPORT_EVENTS, columns))


def encode_envelope(event: Column, data: Column) -> Column:
    """Encode an event name and its JSON payload as a binary message."""
    return F.concat(
        F.lit('{"event":'), to_json_string(event), F.lit(',"data":'), data, F.lit("}")
    ).cast("binary")


def _build_vehicle_struct() -> Column:
    attributes = (
        finite_or_null(name).alias(name) if data_type == "double" else F.col(name)
        for name, data_type in ATTRIBUTE_TYPES.items()
    )
    relationships = (
        F.struct(F.struct(F.col(name).alias("id")).alias("data")).alias(name)
        for name in RELATIONSHIPS
    )
    return F.struct(
        "id",
        F.col("resource_type").alias("type"),
        F.struct(*attributes).alias("attributes"),
        F.struct(*relationships).alias("relationships"),
    )


def serialize_positions(stored_positions: DataFrame) -> DataFrame:
    """Serialize stored positions back into their source messages, ready to publish.

    Each group collects the distinct items of one message, so its size is bounded by the message size.
    `origin` identifies the message's original position in the topic.
    """
    item = F.struct(
        "item_pos",
        "msg_time",
        "event",
        F.to_json(_build_vehicle_struct(), _UTC_JSON_OPTIONS).alias("json"),
    )
    grouped = stored_positions.groupBy(*MESSAGE_KEY).agg(
        F.sort_array(F.collect_set(item)).alias("items")
    )
    first_item = F.col("items")[0]
    is_array = (first_item["event"] == schemas.RESET) | (F.size("items") > 1)
    data = F.when(
        is_array, F.concat(F.lit("["), F.array_join("items.json", ","), F.lit("]"))
    ).otherwise(first_item["json"])
    return grouped.select(
        epoch_seconds_string(first_item["msg_time"]).cast("binary").alias("msg_key"),
        encode_envelope(first_item["event"], data).alias("msg_value"),
        first_item["msg_time"].alias("msg_time"),
        F.to_json(F.struct(*MESSAGE_KEY)).alias("origin"),
    )
