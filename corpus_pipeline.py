"""Corpus preprocessing pipeline: drop toxic, near-duplicate and contaminated documents, redact PII, and tokenize.

Every stage takes the Spark session, the previous stage's output, and the dataset directory (see
`wayline.llm.corpus`). The input must have the columns of the documents table and may have extra ones. All stages
except the last preserve the input columns. Null and empty texts pass the filters, except that they count as
near duplicates of each other. Duplicate rows are removed in the second stage, and empty input produces empty
output. See the individual operators for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import corpus, decontamination, pieces, pii, plans, simhash, toxicity
from wayline.llm.batches import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic for their language. Keeps all documents if there are no toxic labels."""
    return toxicity.drop_toxic(
        docs, corpus.load_training_labels(spark, sf_dir, "toxic")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Keeps all documents if the benchmark is empty."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. A null text stays null and gets a null `n_chars`."""
    redacted_df = pii.redact(docs, pii.fit_on_synthetic_data(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and digests. A null text yields only the BOS and EOS ids."""
    keep_cols = ["doc_id", "lang", "source"]
    output_cols = ["token_ids", "packed_ids", "decoded"]
    encoded_df = pieces.encode(
        docs, pieces.SentencePieceModel.load(), outputs=output_cols, keep=keep_cols
    )
    return encoded_df.select(*keep_cols, "token_ids", *plans.token_digests())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each result to shared storage and reading it back."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
