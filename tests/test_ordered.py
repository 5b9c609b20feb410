"""Test that window results match a pure-Python reference, with and without splitting skewed keys into chunks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df, collect_records, values
from wayline.operators import ordered
from wayline.operators.ordered import SkewAwareWindow
from wayline.operators.percentiles import exact_percentiles

SCHEMA = "key string, time timestamp, tie int, value bigint"


def _rows(n: int = 400) -> list[dict]:
    """Generate rows skewed toward two keys (one of them null), with long runs of null values."""
    rng = random.Random(1)
    return [
        {
            "key": rng.choice(["hot"] * 5 + [None] * 3 + ["", f"k{i % 9}"]),
            "time": at(i // 3 * 0.000_001),
            "tie": i % 3,
            "value": (
                None if 100 < i < 300 or rng.random() < 0.3 else rng.randrange(-50, 50)
            ),
        }
        for i in range(n)
    ]


def _compute_expected(rows: list[dict]) -> dict[tuple, dict]:
    rows_by_key, expected = defaultdict(list), {}
    for row in rows:
        rows_by_key[row["key"]].append(row)
    for group in rows_by_key.values():
        group_values = [row["value"] for row in group]
        for i, row in enumerate(group):
            preceding, up_to_current, from_current = (
                [n for n in frame if n is not None]
                for frame in (group_values[:i], group_values[: i + 1], group_values[i:])
            )
            expected[row["time"], row["tie"]] = {
                **row,
                "before": {"value": group_values[i - 1]} if i else None,
                "after": (
                    {"value": group_values[i + 1]}
                    if i + 1 < len(group_values)
                    else None
                ),
                "first": group[0]["tie"],
                "number": i + 1,
                "so_far": sum(up_to_current),
                "n_all": len(group),
                "most": max(preceding, default=None),
                "known": up_to_current[-1] if up_to_current else None,
                "known_before": preceding[-1] if preceding else None,
                "next": from_current[0] if from_current else None,
            }
    return expected


def _build_steps() -> dict[str, ordered.WindowStep]:
    return dict(
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
        first=ordered.first_value("tie"),
        number=ordered.running_count(),
        so_far=ordered.running_sum("value"),
        n_all=ordered.sequence_sum(F.lit(1)),
        most=ordered.max_preceding("value"),
        known=ordered.forward_fill("value"),
        known_before=ordered.forward_fill("value", include_own=False),
        next=ordered.backward_fill("value"),
    )


def _run_all_steps(window: SkewAwareWindow) -> dict[tuple, dict]:
    records = collect_records(window.add(**_build_steps()).rows)
    assert len({(row["time"], row["tie"]) for row in records}) == len(records)
    return {(row["time"], row["tie"]): row for row in records}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_window_steps_match_python_reference(request, session):
    rows = _rows()
    shuffled = random.Random(2).sample(rows, len(rows))
    window = SkewAwareWindow.of(
        make_df(request.getfixturevalue(session), shuffled, SCHEMA),
        ["key"],
        ["time", "tie"],
    )
    assert (len(window.piece_keys) > 1) == (session == "strained")
    assert _run_all_steps(window) == _compute_expected(rows)


def test_window_steps_skip_chunks_emptied_by_filter(strained):
    rows = _rows()
    window = SkewAwareWindow.of(
        make_df(strained, rows, SCHEMA), ["key"], ["time", "tie"]
    )
    filtered = window.where(F.isnotnull("value"))
    assert _run_all_steps(filtered) == _compute_expected(
        [row for row in rows if row["value"] is not None]
    )


@pytest.mark.parametrize("n_copies", [1, 500])
def test_distinct_window_removes_duplicates(strained, n_copies):
    rows = _rows()
    df = make_df(strained, rows + rows[:50] + [rows[200]] * n_copies, SCHEMA)
    window = SkewAwareWindow.of(df, ["key"], ["time", "tie"], distinct=True)
    expected = _compute_expected(rows)
    assert _run_all_steps(window) == expected

    single_pass_steps = {
        name: step for name, step in _build_steps().items() if not step.minds_copies
    }
    actual = collect_records(window.add(**single_pass_steps).rows)
    assert len(actual) == len(rows)
    assert all(
        row.items() <= expected[row["time"], row["tie"]].items() for row in actual
    )


def test_skewed_key_is_split_into_chunks(spark):
    n_rows = 900_000
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000).alias("key")
    window = SkewAwareWindow.of(spark.range(n_rows).select(key, "id"), ["key"], ["id"])
    max_chunk_rows = (
        window.pieces.groupBy(*window.piece_keys).count().agg(F.max("count")).first()[0]
    )
    assert max_chunk_rows < n_rows / 12


def test_exact_percentiles_use_nearest_rank(strained):
    rows = [row for row in _rows() if row["value"] is not None]
    percentiles = {"least": 0, "median": 50, "high": 95, "most": 100}
    actual = collect_records(
        exact_percentiles(
            make_df(strained, rows, SCHEMA), ["key"], "value", percentiles
        )
    )
    assert {row["key"] for row in actual} == {row["key"] for row in rows}
    for group in actual:
        sorted_values = sorted(
            row["value"] for row in rows if row["key"] == group["key"]
        )
        assert group["n"] == len(sorted_values)
        for name, percent in percentiles.items():
            assert (
                group[name]
                == sorted_values[max(-(-percent * len(sorted_values) // 100), 1) - 1]
            )


def test_exact_percentiles_treat_weights_as_row_counts(spark):
    df = make_df(
        spark,
        [{"key": "a", "value": 1, "tie": 1}, {"key": "a", "value": 9, "tie": 3}],
        SCHEMA,
    )
    result_df = exact_percentiles(
        df, ["key"], "value", {"p25": 25, "p26": 26}, weight="tie"
    )
    assert values(result_df, "n", "p25", "p26") == [(4, 1, 9)]
