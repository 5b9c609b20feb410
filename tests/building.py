"""Helpers for building small test inputs row by row."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline import schemas
from wayline.functions.geo import METRES_PER_DEGREE

START_TIME = datetime(2025, 3, 4, 8, tzinfo=UTC)
BASE_LOCATION = {"latitude": 47.292, "longitude": -31.512}

_offset_counter = itertools.count()


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def place(north_m: float = 0, east_m: float = 0) -> dict[str, float]:
    """Return the coordinates at the given offset in metres from `BASE_LOCATION`."""
    return {
        "latitude": BASE_LOCATION["latitude"] + north_m / METRES_PER_DEGREE,
        "longitude": BASE_LOCATION["longitude"]
        + east_m
        / METRES_PER_DEGREE
        / math.cos(math.radians(BASE_LOCATION["latitude"])),
    }


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_records(rows: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return (rows.orderBy(*order_by) if order_by else rows).toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as tuples, sorted by those columns."""
    return [
        tuple(row.values()) for row in collect_records(rows.select(*columns), *columns)
    ]


def report(seconds: float = 0, **fields: object) -> dict:
    """Build a position report row with a unique offset, updated and received `seconds` after `START_TIME`."""
    defaults = {
        "event": "update",
        "id": "v1",
        "route": "r1",
        "trip": "t1",
        "current_status": "MOVING",
        **BASE_LOCATION,
    }
    key = {"msg_partition": 0, "msg_offset": next(_offset_counter), "item_pos": 0}
    return {
        "msg_time": at(seconds),
        "updated_at": at(seconds),
        **defaults,
        **key,
        **fields,
    }


def positions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.POSITIONS_SCHEMA)


def vehicle(
    id: object = "v1",
    trip: object = "t1",
    route: object = "r1",
    stop: object = None,
    **attributes: object,
) -> dict:
    """Build a vehicle object in the feed's payload format."""
    related_ids = {"route": route, "stop": stop, "trip": trip}
    return {
        "id": id,
        "type": "vehicle",
        "attributes": {"current_status": "MOVING", **BASE_LOCATION, **attributes},
        "relationships": {
            name: {"data": None if key is None else {"id": key}}
            for name, key in related_ids.items()
        },
    }


def raw_message(value: bytes | None, seconds: float = 0, **fields: object) -> dict:
    key = str(math.floor(at(seconds).timestamp())).encode()
    defaults = {
        "msg_partition": 0,
        "msg_offset": next(_offset_counter),
        "msg_time": at(seconds),
    }
    return {"msg_key": key, "msg_value": value, **defaults, **fields}


def message(event: object, data: object, seconds: float = 0, **fields: object) -> dict:
    return raw_message(
        json.dumps({"event": event, "data": data}).encode(), seconds, **fields
    )


def make_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGES_SCHEMA)


def feed_lines(spark: SparkSession, **captures: list[str]) -> DataFrame:
    """Build a DataFrame of each capture's lines, received one second apart with three lines per segment."""
    rows = (
        {
            "capture_id": capture_id,
            "segment": line_no // 3,
            "line_no": line_no,
            "line": line,
            "received_at": at(line_no),
        }
        for capture_id, lines in captures.items()
        for line_no, line in enumerate(lines)
    )
    return make_df(spark, rows, schemas.FEED_LINES_SCHEMA)


def make_capture_file(
    segment: int, body: bytes, capture_id: str = "c1", seconds: float = 0
) -> dict:
    file_name = f"{capture_id}/{segment:05}.sse"
    return {
        "file_name": file_name,
        "capture_id": capture_id,
        "segment": segment,
        "landed_at": at(seconds),
        "body": body,
    }


def make_capture_files_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.CAPTURE_FILES_SCHEMA)


def point_lines(spark: SparkSession, snapshots: dict[int, list[str]]) -> DataFrame:
    rows = (
        {
            "snapshot_id": snapshot_id,
            "file_name": f"{snapshot_id}.csv",
            "line_no": line_no,
            "line": line,
        }
        for snapshot_id, lines in snapshots.items()
        for line_no, line in enumerate(lines)
    )
    return make_df(spark, rows, schemas.POINT_LINES_SCHEMA)


def great_circle_km(a: dict, b: dict) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["latitude"])
        lon = math.radians(point["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        6371
        * 2
        * math.asin(min(1.0, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def is_located(row: dict) -> bool:
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def report_key(row: dict) -> tuple:
    return tuple(row[name] for name in schemas.REPORT_KEY)


def path_place(row: dict) -> tuple:
    return (row["updated_at"] or row["msg_time"], *report_key(row))


def deduplicate_reports(rows: Iterable[dict]) -> list[dict]:
    return list({report_key(row): row for row in rows}.values())
