"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. The strict parsers here
therefore wrap the input in an array, append a sentinel, and accept the input only if the sentinel is
the second element. The sentinel is generated randomly per process, so input data cannot contain it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import ColumnOrName, as_column, evaluate_once
from wayline.session import apply_defaults

# Matches any JSON object, regardless of its keys, and no other JSON type.
ANY_OBJECT_SCHEMA = "struct<_: int>"

_SENTINEL_VALUE = secrets.token_hex(8)
_SENTINEL_JSON = f'{{"_seal":"{_SENTINEL_VALUE}"}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# Also accepts omitted separators, omitted seconds or minutes, and a decimal comma.
_LENIENT_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def parse_json_object(json_col: ColumnOrName, schema: str) -> Column:
    """Parse a valid JSON object using `schema`. Missing or mistyped fields are null.

    A string field receives any non-string value as its JSON text.
    """
    return F.from_json(json_col, schema, _STRICT_JSON_OPTIONS)


def with_strict_json_struct(
    df: DataFrame, col_name: str, json_col: Column, schema: str
) -> DataFrame:
    """Add `json_col` parsed as a struct, or null unless it is exactly one JSON object matching `schema`.

    This is the fastest way to parse JSON, but it cannot report why an input was rejected.
    """
    wrapped_json = F.concat(
        F.lit('{"pair":['), json_col, F.lit(f",{_SENTINEL_JSON}]}}")
    )
    parsed = parse_json_object(
        wrapped_json, f"pair array<struct<{schema}, _seal string>>, _faulty string"
    )
    pair = F.col(f"{col_name}.pair")
    is_valid = F.isnull(f"{col_name}._faulty") & (
        F.get(pair, 1)["_seal"] == _SENTINEL_VALUE
    )
    return df.withColumn(col_name, evaluate_once(parsed)).withColumn(
        col_name, F.when(is_valid, pair[0])
    )


def with_parsed_json(df: DataFrame, col_name: str, json_col: Column) -> DataFrame:
    """Add `json_col` parsed as a variant for `get_json_value`, or null unless it is exactly one valid JSON value."""
    apply_defaults(df.sparkSession)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(f",{_SENTINEL_JSON}]"))
    )
    has_sentinel = (
        F.try_variant_get(F.col(col_name), "$[1]._seal", "string") == _SENTINEL_VALUE
    )
    return df.withColumn(col_name, evaluate_once(parsed)).withColumn(
        col_name, F.when(has_sentinel, F.col(col_name))
    )


def get_json_value(parsed: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract a path such as `$.data.id` from a `with_parsed_json` column, or null if it cannot be cast to `data_type`."""
    return F.try_variant_get(as_column(parsed), path.replace("$", "$[0]", 1), data_type)


def get_json_string(parsed: ColumnOrName, path: str) -> Column:
    """Extract a JSON string like `get_json_value`, returning null for numbers and all other types."""
    return get_json_value(parsed, path, "binary").cast("string")


def json_type(variant: ColumnOrName) -> Column:
    """Return the JSON type of a variant: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_name = F.substring_index(F.schema_of_variant(as_column(variant)), "<", 1)
    return (
        F.when(as_column(variant).isNull() | (type_name == "VOID"), "null")
        .when(
            type_name.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), F.lower(type_name)
        )
        .otherwise("number")
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse `text` as a timestamp, returning null unless it is ISO 8601 with a UTC offset."""
    text = as_column(text)
    with_separators = F.regexp_replace(
        text, _LENIENT_ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    zero_filled = F.regexp_replace(with_separators, r"(?<=[:.])(?!\d)", "00")
    normalized = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_ISO_TIMESTAMP_PATTERN), zero_filled
    )
    return normalized.try_cast("timestamp")


def to_json_string(text: ColumnOrName) -> Column:
    """Quote and escape `text` as a JSON string."""
    return F.to_json(as_column(text).cast("variant"))
