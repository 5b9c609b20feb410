"""Detect and redact PII using strict rules, high-recall candidate patterns and boosted trees.

The rules match addresses and numbers in standard formats, and their matches are always accepted. In addition,
loose patterns generate overlapping candidates: national phone formats, obfuscated addresses, account and
identity numbers, passwords and keys. Most look just like dates, order numbers or checksums, so boosted
trees score each candidate on its format and context, against a threshold calibrated for its PII kind.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.batches import BatchColumns, map_texts, quote_identifier, sanitize_text
from wayline.llm.boosting import BoostedTrees, fit_trees
from wayline.llm.pii_candidates import (
    KINDS,
    Span,
    candidates,
    features,
    has_no_pii_markers,
    find_rule_spans,
)
from wayline.llm.pii_surrogates import Example, generate_synthetic_examples

MAX_BACKGROUND_SAMPLES = 1000
BACKGROUND_SAMPLE_CHARS = 400
N_EXAMPLES = 10_000
TARGET_PRECISION = 0.99

_CALIBRATION_SHARE = 4
_THRESHOLDS = np.arange(0.5, 1, 0.01)
_CANDIDATE_BATCH_SIZE = 4096
_SPANS_SCHEMA = (
    "spans array<struct<start: int, end: int, kind: string, by_rule: boolean>>"
)

# A span's start, end and kind, and whether a rule matched it.
Finding = tuple[int, int, str, bool]


def _filter_uncovered_spans(spans: list[Span], rule_spans: list[Span]) -> list[Span]:
    """Return the `spans` that are not contained in any of the sorted `rule_spans`."""
    starts = [span.start for span in rule_spans]
    max_ends = [0, *accumulate((span.end for span in rule_spans), max)]
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _joined(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping `spans`, keeping the first one's kind, so that no part of a value is left unredacted."""
    merged: list[Span] = []
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, KINDS.index(span.kind))
    ):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidates, with a decision threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[Example], *, precision: float = TARGET_PRECISION
    ) -> PiiModel:
        """Train on lines and their ground-truth spans. A candidate is positive only if it matches one exactly.

        A quarter of the lines is held out for calibration. Each kind gets the lowest threshold, starting at
        0.5, that reaches `precision` on the holdout set.
        """
        samples = [
            (
                features(line, span),
                span in true_spans,
                span.kind,
                i % _CALIBRATION_SHARE == 0,
            )
            for i, (line, true_spans) in enumerate(examples)
            for span in candidates(line)
        ]
        feature_rows, labels, kinds, is_holdout = map(np.array, zip(*samples))
        trees = fit_trees(feature_rows[~is_holdout], labels[~is_holdout])
        thresholds = {}
        for kind in KINDS:
            kind_mask = is_holdout & (kinds == kind)
            predictions = (
                trees.probabilities(feature_rows[kind_mask]) >= _THRESHOLDS[:, None]
            )
            meets_precision = (predictions & labels[kind_mask]).sum(
                axis=1
            ) >= precision * predictions.sum(axis=1)
            thresholds[kind] = float(
                min(_THRESHOLDS[meets_precision], default=_THRESHOLDS[-1])
            )
        return cls(trees, thresholds)

    def find_all(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return each text's rule matches, plus candidates that meet their threshold and no rule match covers.

        Findings are sorted by start offset, then by the order of `KINDS`.
        """
        rule_spans: list[list[Span]] = [[] for _ in texts]
        model_spans: list[list[Span]] = [[] for _ in texts]

        def generate_candidates() -> Iterator[tuple[int, Span, list[float]]]:
            for text_index, text in enumerate(texts):
                offset = 0
                for line in text.split("\n"):
                    line_rule_spans = sorted(find_rule_spans(line))
                    rule_spans[text_index] += [
                        span.shifted(offset) for span in line_rule_spans
                    ]
                    if line_candidates := candidates(line):
                        for span in _filter_uncovered_spans(
                            line_candidates, line_rule_spans
                        ):
                            yield text_index, span.shifted(offset), features(line, span)
                    offset += len(line) + 1

        for batch in batched(generate_candidates(), _CANDIDATE_BATCH_SIZE):
            text_indices, spans, feature_rows = zip(*batch)
            for text_index, span, score in zip(
                text_indices, spans, self.trees.probabilities(np.array(feature_rows))
            ):
                if score >= self.thresholds[span.kind]:
                    model_spans[text_index].append(span)
        findings = (
            [(*span, True) for span in rule_matches]
            + [(*span, False) for span in _joined(model_matches)]
            for rule_matches, model_matches in zip(rule_spans, model_spans)
        )
        return [
            sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
            for spans in findings
        ]

    def find(self, text: str) -> list[Finding]:
        return self.find_all([text])[0]


def fit_on_synthetic_data(
    docs: DataFrame,
    *,
    max_background_samples: int = MAX_BACKGROUND_SAMPLES,
    background_sample_chars: int = BACKGROUND_SAMPLE_CHARS,
    n_examples: int = N_EXAMPLES,
) -> PiiModel:
    """Train on `n_examples` synthetic values inserted into lines sampled from `docs` that have no PII markers.

    The sample is up to `max_background_samples` snippets of `background_sample_chars` characters, each taken
    from any offset in any document.
    """
    sampled_docs = docs.where(
        F.pmod(F.xxhash64("doc_id"), max(docs.count(), 1)) < max_background_samples
    )
    sampled_docs = sampled_docs.select(sanitize_text().alias("text"))
    start = 1 + F.pmod(
        F.hash("text"),
        F.greatest(F.length("text") - background_sample_chars + 1, F.lit(1)),
    )
    snippets = sampled_docs.select(
        F.substr("text", start, F.lit(background_sample_chars)).alias("text")
    ).distinct()
    sample = (
        snippets.orderBy(F.xxhash64("text"), "text")
        .limit(max_background_samples)
        .collect()
    )
    background_lines = [
        line
        for row in sample
        for line in row.text.split("\n")
        if has_no_pii_markers(line)
    ]
    return PiiModel.fit(generate_synthetic_examples(background_lines, n_examples))


def redacted(text: str, spans: Sequence[Finding]) -> str:
    """Replace each of the sorted `spans` with a tag such as `<EMAIL>`. Overlapping spans share the first one's tag."""
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_pii(
    docs: DataFrame, model: PiiModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and the PII `spans` in its full `text`; see `PiiModel.find`.

    Offsets are in code points, with an exclusive end. Spans from different rules may overlap. Accepted
    candidates that overlap or tie are merged into one span, and neither texts nor values have a length limit.
    A null or empty text has no spans. Rows are scanned independently, including duplicates, and an empty input
    returns no rows. Other columns are ignored, and `spans` overwrites a `keep` column of the same name.
    """
    return map_texts(
        docs,
        lambda texts: {"spans": model.find_all([text.decode() for text in texts])},
        _SPANS_SCHEMA,
        keep,
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans that `find_pii` detects in `docs` with tags. Null texts and other columns are unchanged."""

    def redact_batch(texts: list[bytes]) -> BatchColumns:
        decoded = [text.decode() for text in texts]
        return {"text": list(map(redacted, decoded, model.find_all(decoded)))}

    other_columns = F.struct(
        *(quote_identifier(name) for name in docs.columns if name != "text"), F.lit(0)
    )
    packed_docs = docs.select(
        "text",
        F.col("text").isNotNull().alias("has_text"),
        other_columns.alias("others"),
    )
    redacted_docs = map_texts(
        packed_docs, redact_batch, "text string", ["has_text", "others"]
    )
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("has_text"), F.col("text"))
    return redacted_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )
