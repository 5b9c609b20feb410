"""Convert rows to search index documents with explicit mappings and deterministic IDs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wayline.functions.columns import finite_or_null
from wayline.functions.geo import geo_point
from wayline.functions.times import truncate_to_millis
from wayline.schemas import REPORT_KEY

# Elasticsearch field types for each index.
POSITION_MAPPING = {
    "timestamp": "date",
    "event": "keyword",
    "id": "keyword",
    "type": "keyword",
    "bearing": "double",
    "current_status": "keyword",
    "current_stop_sequence": "integer",
    "label": "text",
    "latitude": "double",
    "longitude": "double",
    "coordinates": "geo_point",
    "speed": "double",
    "updated_at": "date",
    "route": "keyword",
    "stop": "keyword",
    "trip": "keyword",
    "msg_partition": "integer",
    "msg_offset": "long",
    "item_pos": "integer",
}
DISTANCE_MAPPING = {
    "trip": "keyword",
    "snapshot_id": "long",
    "n_points": "long",
    "last_time": "date",
    "total_distance_km": "double",
}
WINDOW_MAPPING = {
    "current_status": "keyword",
    "window_start": "date",
    "window_end": "date",
    "count": "long",
    "first_tick": "date",
    "last_tick": "date",
    "n_ticks": "long",
    "is_complete": "boolean",
}
BOARD_MAPPING = {
    "id": "keyword",
    "stops_ahead": "integer",
    "route": "keyword",
    "stop": "keyword",
    "current_stop_sequence": "integer",
    "as_of": "date",
    "expected_at": "date",
}
TRAJECTORY_MAPPING = {
    "id": "keyword",
    "trip": "keyword",
    "day": "date",
    "start_time": "date",
    "end_time": "date",
    "n_points": "long",
    "n_vertices": "long",
    **dict.fromkeys(
        ("min_lon", "min_lat", "max_lon", "max_lat", "last_lon", "last_lat"), "double"
    ),
    "shape": "geo_shape",
}


def _null_if_out_of_range(point: Column) -> Column:
    return F.when(point[0].between(-180, 180) & point[1].between(-90, 90), point)


_FIELD_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "keyword": lambda value: value.cast("string"),
    "text": lambda value: value.cast("string"),
    "integer": lambda value: value.try_cast("int"),
    "long": lambda value: value.try_cast("bigint"),
    "float": lambda value: finite_or_null(value.try_cast("float")),
    "double": lambda value: finite_or_null(value.try_cast("double")),
    "date": lambda value: truncate_to_millis(value.try_cast("timestamp")),
    "geo_point": _null_if_out_of_range,
}


def build_index_definition(mapping: Mapping[str, str]) -> dict:
    """Build the create-index request body for `mapping`.

    Live documents keep their coordinates as reported, so the index must tolerate malformed points.
    """
    properties = {
        name: {
            "type": field_type,
            **({"ignore_malformed": True} if field_type == "geo_point" else {}),
        }
        for name, field_type in mapping.items()
    }
    return {"mappings": {"properties": properties}}


def conform_to_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and cast the fields in `mapping`, replacing values that the index cannot store with null."""
    return df.select(
        *(
            _FIELD_CONVERTERS[field_type](F.col(name)).alias(name)
            for name, field_type in mapping.items()
        )
    )


def with_doc_id(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Prepend `doc_id`, a hash of `key_cols` that distinguishes nulls from empty strings."""
    key_exprs = (
        (
            F.unix_micros(name).alias(name)
            if isinstance(df.schema[name].dataType, TimestampType)
            else F.col(name)
        )
        for name in key_cols
    )
    return df.select(F.sha2(F.to_json(F.struct(*key_exprs)), 256).alias("doc_id"), "*")


def _select_position_fields(positions: DataFrame) -> DataFrame:
    renamed = positions.withColumnsRenamed(
        {"msg_time": "timestamp", "resource_type": "type"}
    )
    return renamed.withColumn("coordinates", geo_point()).select(*POSITION_MAPPING)


def to_live_position_documents(positions: DataFrame) -> DataFrame:
    """Build one document per report, keeping all values as reported."""
    return with_doc_id(_select_position_fields(positions), REPORT_KEY)


def to_conformed_position_documents(stored_positions: DataFrame) -> DataFrame:
    """Deduplicate stored reports and convert them to documents that conform to `POSITION_MAPPING`."""
    return with_doc_id(
        conform_to_mapping(
            _select_position_fields(stored_positions.distinct()), POSITION_MAPPING
        ),
        REPORT_KEY,
    )


def to_trajectory_documents(
    trajectories: DataFrame, key_cols: Sequence[str], geojson_col: str
) -> DataFrame:
    """Build one document per trajectory, parsing its GeoJSON string into a `shape` struct for map rendering."""
    shape = F.from_json(geojson_col, "type string, coordinates array<array<double>>")
    return with_doc_id(
        trajectories.select(
            *trajectories.drop(geojson_col).columns, shape.alias("shape")
        ),
        key_cols,
    )


def from_trajectory_documents(documents: DataFrame, geojson_col: str) -> DataFrame:
    """Convert documents back to trajectory rows. Inverse of `to_trajectory_documents`."""
    return documents.select(
        *documents.drop("doc_id", "shape").columns,
        F.to_json("shape").alias(geojson_col),
    )


def split_coordinates(documents: DataFrame) -> DataFrame:
    """Flatten `coordinates` into `point_lon` and `point_lat`, preserving column order."""
    point_cols = [
        F.col("coordinates")[0].alias("point_lon"),
        F.col("coordinates")[1].alias("point_lat"),
    ]
    col_index = documents.columns.index("coordinates")
    return documents.select(
        *documents.columns[:col_index], *point_cols, *documents.columns[col_index + 1 :]
    )
