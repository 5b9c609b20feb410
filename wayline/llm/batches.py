"""Helpers for running vectorized code over a DataFrame's texts in size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline.scratch import materialize
from wayline.session import apply_defaults

SLICE_BYTES = 1 << 20
MAX_BROADCAST_KEYS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STORAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])

BatchColumns = Mapping[str, Sequence | np.ndarray | pa.Array]


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and extend the workers' PYTHONPATH so this package imports without being installed."""
    if apply_defaults(spark).conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_ROOT not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, _PACKAGE_ROOT])


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with compression in the shared folder, and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STORAGE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STORAGE_SETTINGS[key])
    try:
        return materialize(df, label)
    finally:
        for key in unset_keys:
            conf.unset(key)


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def to_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split `values` into lists of the given `sizes`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose `sizes` sum to at most `limit`. An oversized item gets its own range."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield start, stop
        start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[BatchColumns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, producing a DataFrame with the given `schema`."""
    configure_workers(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], BatchColumns],
    result_ddl: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Apply `func` to the UTF-8 encoded `text` of `docs`, returning `passthrough_cols` plus the `result_ddl` columns.

    `func` receives about a megabyte at a time, and texts are never split. It returns either one row per text,
    or any number of rows with an `owner` column holding the index of each row's source text. A result column
    replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_fields = [
        docs.schema[name]
        for name in passthrough_cols
        if name.lower() not in result_schema.names
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            for start, stop in chunk_ranges_by_size(
                pc.binary_length(batch.columns[-1]).to_numpy(), SLICE_BYTES
            ):
                *passthrough_arrays, texts = batch.slice(start, stop - start).columns
                results = func(texts.to_pylist())
                if "owner" in results:
                    passthrough_arrays = [
                        column.take(pa.array(results["owner"], pa.int64()))
                        for column in passthrough_arrays
                    ]
                yield {
                    **{
                        field.name: column
                        for field, column in zip(passthrough_fields, passthrough_arrays)
                    },
                    **results,
                }

    aliased_cols = [
        F.col(quote_identifier(field.name)).alias(f"kept_{i}")
        for i, field in enumerate(passthrough_fields)
    ]
    input_df = docs.select(*aliased_cols, sanitize_text().cast("binary").alias("text"))
    return map_batches(
        input_df,
        process_partition,
        StructType([*passthrough_fields, *result_schema.fields]),
    )


def quote_identifier(name: str) -> str:
    """Quote `name` with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def row_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes documents even when `doc_id` is null or duplicated."""
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"].cast("string")).alias("text_hash"),
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Remove the documents whose `row_key` is in `excluded_keys`.

    Up to `MAX_BROADCAST_KEYS` keys are broadcast to avoid shuffling the texts. Larger key sets need a shuffle join.
    """
    excluded_keys = store(excluded_keys.select("row_key"), "unwanted")
    keys_df = (
        F.broadcast(excluded_keys)
        if excluded_keys.count() <= MAX_BROADCAST_KEYS
        else excluded_keys
    )
    return docs.join(keys_df, row_key(docs) == excluded_keys["row_key"], "left_anti")
