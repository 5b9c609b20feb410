"""Document sinks: an Elasticsearch index or a folder-backed equivalent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession

from wayline.scratch import materialize
from wayline.sources.folders import BatchFolder, list_subfolders
from wayline.sources.keyed import KeyedTable
from wayline.sources.lookups import within

DOC_ID_COLUMN = "doc_id"


class Index(Protocol):
    """A document sink that upserts by `doc_id`, making reruns idempotent."""

    def write(self, documents: DataFrame) -> None: ...

    def append(self, documents: DataFrame, writer_id: str, number: int) -> None:
        """Like `write`, but for a batch of immutable documents identified by `writer_id` and `number`."""

    def replace(self, documents: DataFrame, among: DataFrame | None = None) -> None:
        """Upsert `documents` and delete all others, limiting deletes to those matching `among` if given.

        The values in `among` are pushed down to the index scan, so out-of-scope documents are not read.
        """

    def apply(self, documents: DataFrame, is_removal: Column) -> None:
        """Delete the `documents` where `is_removal` is true and upsert the rest, without reading the index."""


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index. Requires the Elasticsearch connector on the classpath."""

    name: str
    nodes: str
    port: int = 9200
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "org.elasticsearch.spark.sql"

    def write_options(self) -> dict[str, str]:
        return {
            "es.nodes": self.nodes,
            "es.port": str(self.port),
            "es.nodes.wan.only": "true",
            "es.mapping.id": DOC_ID_COLUMN,
            **self.options,
        }

    def write(self, documents: DataFrame) -> None:
        self._send(documents, self.write_options())

    def append(self, documents: DataFrame, writer_id: str, number: int) -> None:
        self.write(documents)

    def replace(self, documents: DataFrame, among: DataFrame | None = None) -> None:
        """Upsert before deleting stale documents, so retained documents are always visible to readers."""
        documents = materialize(documents, "documents")
        self.write(documents)
        options = {**self.write_options(), "es.index.read.missing.as.empty": "true"}
        existing = (
            documents.sparkSession.read.format(self.format)
            .options(**options)
            .schema(documents.schema)
        )
        existing = existing.load(self.name)
        if among is not None:
            existing = within(existing, among, among.columns)
        self._remove(
            materialize(
                existing.select(DOC_ID_COLUMN).join(
                    documents, DOC_ID_COLUMN, "left_anti"
                ),
                "stale-documents",
            )
        )

    def apply(self, documents: DataFrame, is_removal: Column) -> None:
        documents = materialize(documents, "documents")
        self.write(documents.where(~is_removal))
        self._remove(documents.where(is_removal))

    def _remove(self, documents: DataFrame) -> None:
        self._send(
            documents.select(DOC_ID_COLUMN),
            {**self.write_options(), "es.write.operation": "delete"},
        )

    def _send(self, documents: DataFrame, options: Mapping[str, str]) -> None:
        documents.write.format(self.format).options(**options).mode("append").save(
            self.name
        )


class FolderIndex:
    """An index backed by a keyed Parquet table, plus a batch folder for each append-only writer.

    Reads need no shuffle if the index contains only appends from a single writer. For partial
    replacements, set `sorted_by` to the columns that define the replacement scope.
    """

    def __init__(
        self, spark: SparkSession, path: str, sorted_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, path, [DOC_ID_COLUMN], sorted_by=sorted_by)
        self._written = self.table.changes.numbering()
        self.appended_dir = f"{path}/appended"

    def write(self, documents: DataFrame) -> None:
        self.table.upsert(documents, self._written.newest() + 1)

    def apply(self, documents: DataFrame, is_removal: Column) -> None:
        self.table.upsert(documents, self._written.newest() + 1, is_removal)

    def append(self, documents: DataFrame, writer_id: str, number: int) -> None:
        BatchFolder(self.spark, f"{self.appended_dir}/{writer_id}").write(
            documents, number
        )

    def replace(self, documents: DataFrame, among: DataFrame | None = None) -> None:
        """Replace documents in the keyed table. Documents added with `append` are retained."""
        self.table.synchronize(documents, self._written.newest() + 1, among)

    def read(self) -> DataFrame:
        folders = (
            BatchFolder(self.spark, path)
            for path in list_subfolders(self.spark, self.appended_dir)
        )
        writer_dfs = [
            folder.read(numbers) for folder in folders if (numbers := folder.batches())
        ]
        if not writer_dfs:
            return self.table.read()
        appended_df = (
            writer_dfs[0]
            if len(writer_dfs) == 1
            else reduce(DataFrame.unionByName, writer_dfs).dropDuplicates(
                [DOC_ID_COLUMN]
            )
        )
        if not self.table.changes.batches():
            return appended_df
        upserted_df = self.table.read()
        return upserted_df.unionByName(
            appended_df.join(upserted_df, DOC_ID_COLUMN, "left_anti")
        )


def open_index(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    sorted_by: Sequence[str] = (),
) -> Index:
    """Open `es://<host>[:<port>]/<name>` with connector `options`, or a folder index with sort columns `sorted_by`."""
    url = urlsplit(address)
    if url.scheme != "es":
        return FolderIndex(spark, address, sorted_by)
    name = url.path.strip("/")
    if not url.hostname or not name:
        raise ValueError(f"Expected es://<host>[:<port>]/<index>, not {address!r}.")
    return ElasticsearchIndex(
        name, url.hostname, url.port or ElasticsearchIndex.port, options or {}
    )
