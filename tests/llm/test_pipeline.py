"""End-to-end tests for the corpus pipeline. The toxic term and the email address are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import generate_text, with_conflicting_columns
from wayline.llm import pieces
from wayline.scratch import materialize

BENCHMARK_TEXT = generate_text(20, 1000)
LONG_TEXT = generate_text(60_000, 1001)
EDGE_CASE_TEXTS = {
    200: f"{generate_text(40, 200)} grawlix",
    201: LONG_TEXT,
    202: f"{LONG_TEXT} again",
    203: f"{generate_text(40, 203)} {BENCHMARK_TEXT}",
    204: "write to someone@mail.example now",
    205: None,
    206: "",
}


def write_dataset(directory, texts, n_labelled):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / "documents.parquet")
    labels = {
        "doc_id": range(n_labelled),
        "toxic": [int(i % 4 == 0) for i in range(n_labelled)],
    }
    pq.write_table(
        pa.table(labels, pa.schema({"doc_id": "int64", "toxic": "int32"})),
        directory / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labelled = [
        (i, generate_text(40, i) + " grawlix" * (i % 4 == 0)) for i in range(200)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("corpus"),
        [*labelled, *EDGE_CASE_TEXTS.items(), (204, EDGE_CASE_TEXTS[204])],
        200,
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input, docs = docs, materialize(stage(spark, docs, data_dir), name)
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    non_toxic_ids = [i for i in range(200) if i % 4]
    assert ids_by_stage[0] == [*non_toxic_ids, 201, 202, 203, 204, 204, 205, 206]
    assert ids_by_stage[1] == [*non_toxic_ids, 201, 203, 204, 205]
    assert (
        ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
        == [*non_toxic_ids, 201, 204, 205]
    )
    assert stage_input.where("doc_id = 204").select("text", "n_chars").first() == (
        "write to <EMAIL> now",
        20,
    )
    texts = dict(
        pieces.decode(
            docs.where("doc_id > 200"), pieces.SentencePieceModel.load()
        ).collect()
    )
    assert texts == {201: LONG_TEXT, 204: "write to <EMAIL> now", 205: ""}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [], 0)).collect() == []
