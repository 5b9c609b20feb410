"""Synthetic text and small DataFrame builders for the text operator tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba be bi do du fa fe gi ko la le mi mo na ni pa po ra re si so ta te vo zu é ñ".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "score fingerprint row_key spans n_words token_ids owner node bucket others rank part page a.b "
    "term count weight shard block n_tokens row_no place"
).split()


def generate_text(n_words: int, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("x").alias(name) for name in _CONFLICTING_COLUMNS))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame coalesced to two partitions, with conflicting columns that the operators must tolerate."""
    arrow_schema = spark.createDataFrame([], schema).toArrow().schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(arrow_table, schema).coalesce(2)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return table(spark, rows, "doc_id bigint, text string, lang string")


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
