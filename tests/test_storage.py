"""Tests for the folders and tables that jobs write to, and for topic and index URI parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df, collect_records, values
from wayline import scratch
from wayline.jobs.trajectories import TRAJECTORY_SORT_COLUMNS
from wayline.operators.documents import with_doc_id
from wayline.scratch import caching
from wayline.sources import files
from wayline.sources.folders import BatchFolder
from wayline.sources.history import HistoryTable
from wayline.sources.indexes import FolderIndex, open_index
from wayline.sources.keyed import KeyedTable
from wayline.sources.lookups import MAX_LOOKUP_KEYS, build_pushdown_filter
from wayline.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)

SCHEMA = "key string, value int"


def _rows(spark, *pairs: tuple):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in pairs], SCHEMA
    )


def test_rewriting_existing_batch_is_noop(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), SCHEMA)
    assert folder.read().count() == 0
    for batch_id, value in [(2, 1), (10, 2), (2, 3)]:
        folder.write(_rows(spark, ("a", value)), batch_id)
    assert values(folder.read(), "value") == [(1,), (2,)]
    assert values(folder.latest(), "value") == [(2,)]


def test_recent_batches_are_found_without_listing_the_folder(
    spark, tmp_path, monkeypatch
):
    folder = BatchFolder(spark, str(tmp_path), SCHEMA)
    for batch_id in (3, 500, 503):
        folder.mark(batch_id)
    folder.write(_rows(spark, ("a", 1)), 502)
    assert folder.between(3, 503) == [500, 502]
    monkeypatch.delattr(BatchFolder, "batches")
    assert folder.between(499, 503) == [500, 502] and folder.between(500, 502) == []
    assert values(folder.latest(before=503), "value") == [(1,)]


def test_failed_write_commits_no_batch(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="midway"):
        folder.write(
            spark.range(0, 100, 1, 4).where(
                F.assert_true(F.col("id") < 90, "stopped midway").isNull()
            )
        )
    assert folder.batches() == [] and folder.read().count() == 0


@pytest.mark.parametrize("compact_every", [None, 2])
def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, compact_every):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every)
    table.upsert(_rows(spark, ("a", 1), (None, 1), ("b", 1)))
    table.upsert(_rows(spark, (None, None)))
    table.synchronize(
        _rows(spark, ("a", 1), ("c", 3)),
        among=_rows(spark, ("a", 0), ("b", 0), ("c", 0)).select("key"),
    )
    assert values(table.read(), "key", "value") == [(None, None), ("a", 1), ("c", 3)]
    assert values(table.read(before=1), "key", "value") == [
        (None, 1),
        ("a", 1),
        ("b", 1),
    ]
    assert values(table.changes.latest(), "key") == [("b",), ("c",)]


def test_materialize_writes_to_configured_scratch_dir(spark):
    materialized_df = scratch.materialize(_rows(spark, ("a", 1)), "example")
    assert all(
        spark.conf.get(scratch.SCRATCH_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df, "key", "value") == [("a", 1)]


def test_point_files_preserve_line_order_across_input_splits(spark, tmp_path):
    lines = [f"trip {i},1,2,3" for i in range(500)]
    (tmp_path / "batch=7").mkdir()
    (tmp_path / "batch=7" / "part.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    actual = collect_records(files.read_point_lines(session, str(tmp_path)), "line_no")
    assert [(row["snapshot_id"], row["line"]) for row in actual] == [
        (7, line) for line in lines
    ]


def test_uri_scheme_selects_service_or_folder_backend(spark, tmp_path):
    kafka_topic = open_topic(
        spark, "kafka://one:9092,two:9092/vehicles", {"startingOffsets": "latest"}
    )
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "vehicles",
        "startingOffsets": "latest",
    }
    assert kafka_topic.read_options().items() >= expected.items()
    es_index = open_index(spark, "es://search/positions")
    assert es_index.name == "positions"
    expected = {"es.nodes": "search", "es.port": "9200", "es.mapping.id": "doc_id"}
    assert es_index.write_options().items() >= expected.items()
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    assert isinstance(open_index(spark, str(tmp_path)), FolderIndex)
    for open_target, uri in [
        (open_topic, "kafka://one:9092"),
        (open_index, "es://search"),
    ]:
        with pytest.raises(ValueError, match="Expected"):
            open_target(spark, uri)


def test_kafka_record_round_trip_preserves_origin(spark):
    message = {"msg_key": b"1", "msg_value": b"{}", "origin": "line 5"}
    sent_df = to_kafka_records(
        make_df(spark, [message], "msg_key binary, msg_value binary, origin string")
    )
    received_df = sent_df.withColumns(
        {"partition": F.lit(2), "offset": F.lit(9), "timestamp": F.lit(at(0))}
    )
    assert collect_records(from_kafka_records(received_df)) == [
        {**message, "msg_partition": 2, "msg_offset": 9, "msg_time": at(0)}
    ]


def _count_scanned_rows(df) -> int:
    """Execute `df` and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def fixed_plans(spark):
    """Return a session with adaptive query execution disabled, so scans in the executed plan can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_small_key_lookup_avoids_full_scan_of_compacted_table(fixed_plans, tmp_path):
    table = KeyedTable(fixed_plans, str(tmp_path), ["key"], SCHEMA, compact_every=1)
    table.upsert(
        fixed_plans.range(400_000).selectExpr(
            "nullif(string(id), '0') AS key", "int(id) AS value"
        )
    )
    few_keys_df = _rows(
        fixed_plans, (None, 0), ("absent", 0), *((str(i), 0) for i in range(1, 25))
    ).select("key")
    assert values(table.read(among=few_keys_df), "value") == [(i,) for i in range(25)]
    assert 0 < _count_scanned_rows(table.read(among=few_keys_df)) < 60_000
    many_keys_df = fixed_plans.range(1, MAX_LOOKUP_KEYS + 2).selectExpr(
        "string(id) AS key"
    )
    assert table.read(among=many_keys_df).count() == MAX_LOOKUP_KEYS + 1
    assert (
        table.read(among=many_keys_df.limit(MAX_LOOKUP_KEYS)).count() == MAX_LOOKUP_KEYS
    )
    assert table.read(among=few_keys_df.limit(0)).count() == 0


def test_history_lookup_for_late_rows_reads_only_matching_pages(
    spark, fixed_plans, tmp_path
):
    columns = ["id % 100000 AS key", "id AS value", "7L AS slice"]
    HistoryTable(spark, str(tmp_path), ["key"]).append(
        spark.range(400_000).selectExpr(*columns)
    )
    matched_df = HistoryTable(fixed_plans, str(tmp_path), ["key"]).matching(
        fixed_plans.range(25).selectExpr(*columns)
    )
    assert matched_df.count() == 100
    assert 0 < _count_scanned_rows(matched_df) < 60_000


def test_cached_history_extend_returns_each_stored_row_once_including_null_keys(
    spark, tmp_path
):
    history = HistoryTable(spark, f"{tmp_path}/history", ["key"])

    def extend_history(*pairs: tuple):
        with caching() as cache:
            return values(
                history.extend(
                    _rows(spark, *pairs).withColumn("slice", F.lit(7)), cache
                ),
                "key",
                "value",
            )

    assert extend_history((None, 1), ("", 2), ("a", 3)) == [
        (None, 1),
        ("", 2),
        ("a", 3),
    ]
    assert extend_history() == []
    assert extend_history((None, 4), ("a", 3)) == [
        (None, 1),
        (None, 4),
        ("a", 3),
        ("a", 3),
    ]


@pytest.mark.parametrize("n_values", [0, 25, MAX_LOOKUP_KEYS + 1])
def test_pushdown_filter_matches_every_lookup_value(spark, n_values):
    times_df = spark.range(-5, 3_000).select(
        "id", F.when(F.col("id") != 2, F.timestamp_micros("id")).alias("time")
    )
    lookup_df = times_df.where(F.col("id").between(0, n_values - 1))
    assert values(times_df.where(build_pushdown_filter(lookup_df, "time")), "id") == [
        (i,) for i in range(n_values)
    ]


def test_bytes_read_to_replace_one_trajectory_do_not_scale_with_index_size(
    spark, tmp_path
):
    session = spark.newSession()
    # Hadoop does not count the bytes of vectored reads.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")

    def make_trajectories_df(start: int, stop: int, version: int):
        columns = [
            "string(id) AS id",
            "DATE '2025-03-04' AS day",
            f"{version} AS version",
        ]
        return with_doc_id(
            session.range(start, stop).selectExpr(
                *columns, "sha2(string(id), 512) AS shape"
            ),
            ["id"],
        )

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_replace_bytes(n_trajectories: int) -> int:
        index = FolderIndex(
            session, f"{tmp_path}/{n_trajectories}", TRAJECTORY_SORT_COLUMNS
        )
        index.replace(make_trajectories_df(0, n_trajectories, 1))
        bytes_before = get_total_bytes_read()
        # File boundaries are nondeterministic; this row lands in a full Parquet page wherever they fall.
        index.replace(
            make_trajectories_df(10_077, 10_078, 2),
            among=make_trajectories_df(10_077, 10_078, 0).select("id", "day"),
        )
        bytes_read = get_total_bytes_read() - bytes_before
        assert values(index.read().groupBy("version").count(), "version", "count") == [
            (1, n_trajectories - 1),
            (2, 1),
        ]
        return bytes_read

    assert 0 < measure_replace_bytes(300_000) < 1.25 * measure_replace_bytes(30_000)
