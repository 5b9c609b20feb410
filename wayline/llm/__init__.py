"""Text preprocessing for language-model training: cleaning, filtering, deduplication and tokenization.

Each operator takes DataFrames and documents the columns it reads, usually `doc_id` and `text`.
Other columns are ignored, so they may have any name. Nothing outside this package imports it.
"""
