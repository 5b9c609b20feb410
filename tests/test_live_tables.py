"""Tests for running counts that are queried and exported directly from the state store."""

from __future__ import annotations

import time

from tests.building import message, make_messages_df, values, vehicle
from wayline.schemas import MESSAGES_SCHEMA
from wayline.sources import folders
from wayline.streaming.consumer import VisitCounter
from wayline.streaming.replay import deliver_batches, deliver_batch


def _make_visit_messages(spark, *trips):
    return make_messages_df(
        spark, [message("update", vehicle(trip=trip)) for trip in trips]
    )


def test_counts_need_no_parquet_copy_shuffle_or_file_listing(
    narrow, tmp_path, capsys, monkeypatch
):
    job = VisitCounter(narrow, str(tmp_path))
    batches = [
        _make_visit_messages(narrow, "a", None, ""),
        _make_visit_messages(narrow, "a"),
    ]
    assert job.read().count() == 0
    deliver_batches(job, batches[:1], f"{tmp_path}/inbox")
    with monkeypatch.context() as patched:
        patched.delattr(folders, "_listing")
        deliver_batches(job, batches, f"{tmp_path}/inbox")

    expected = [(None, 1), ("", 1), ("a", 2)]
    assert values(narrow.table("visit_counts"), "trip", "count") == expected
    assert (
        values(VisitCounter(narrow.newSession(), str(tmp_path)).read(), "trip", "count")
        == expected
    )
    exported = values(narrow.read.text(job.exports.batch_path(1)), "value")
    assert exported == [
        ('"",-31.512,47.292,1',),
        (",-31.512,47.292,1",),
        ("a,-31.512,47.292,2",),
    ]
    narrow.table("visit_counts").explain()
    assert "Exchange" not in capsys.readouterr().out
    assert not list(tmp_path.rglob("*.parquet"))


def test_view_refreshes_after_each_batch_and_timer_exports_it(narrow, tmp_path):
    inbox = folders.BatchFolder(narrow, f"{tmp_path}/inbox", MESSAGES_SCHEMA)
    job = VisitCounter(narrow, str(tmp_path), view="running_counts")
    queries = job.launch(inbox.stream(), every="1 second")
    deadline = time.monotonic() + 120
    try:
        inbox.write(_make_visit_messages(narrow, "a", "a"))
        while values(narrow.table("running_counts"), "count") != [(2,)]:
            assert time.monotonic() < deadline and not queries[0].awaitTermination(1)
        queries.append(job.launch_timer("1 second"))
        while not job.exports.batches():
            assert time.monotonic() < deadline and not queries[1].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    assert values(job.exports.latest(), "_c0", "_c3") == [("a", "2")]


def test_incremental_exports_contain_only_changes_and_reconstruct_table_after_each_tick(
    narrow, tmp_path
):
    edge_case_trips = [
        None,
        "",
        " a",
        "a,b",
        'say "x"',
        "back\\",
        "two\nlines",
        "three\r\nmore\rlines",
        "#",
        "null",
    ]
    batches = [
        [f"old{n}" for n in range(50)],
        [*edge_case_trips, "old1"],
        ["", "old1"],
        ["old1"],
        ["new"],
    ]
    for batch_id, trips in enumerate(batches):
        job = VisitCounter(narrow, str(tmp_path), whole_every=4)
        if batch_id == 2:
            job.tick = lambda: None
        deliver_batch(
            job, _make_visit_messages(narrow, *trips), f"{tmp_path}/inbox", batch_id
        )
        if batch_id != 2:
            assert values(job.exported(), *job.read().columns) == values(
                job.read(), *job.read().columns
            )

    assert (job.exports.batches(), job.updates.batches()) == ([0, 4], [1, 3])
    assert narrow.read.text(job.updates.batch_path(3)).count() == 3
    assert values(job.changes(1, 3), "batch_id", "trip", "count") == [
        (2, "", 2),
        (2, "old1", 3),
        (3, "old1", 4),
    ]
    assert job.changes(4, 4).isEmpty()


def test_falls_back_to_full_export_when_changes_may_have_expired(narrow, tmp_path):
    session = narrow.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.streaming.minBatchesToRetain", "1")
    job = VisitCounter(session, str(tmp_path), whole_every=100)
    assert job.exported().isEmpty()
    deliver_batches(
        job,
        [_make_visit_messages(session, "a"), _make_visit_messages(session, "b")],
        f"{tmp_path}/inbox",
    )
    assert (job.exports.batches(), job.updates.batches()) == ([0, 1], [])
