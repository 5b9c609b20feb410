"""Tests for streaming sources with sequence-number offsets. Reader methods are called in the same order as in Spark."""

from __future__ import annotations

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from wayline.sources import numbered
from wayline.sources.numbered import BatchReader, CaptureReader, FileSet


class _ReaderHarness:
    """Run triggers on a stream reader and count the directory entries it lists."""

    def __init__(self, reader_type, folder, max_files=100_000, offset=None) -> None:
        self.reader = reader_type(
            {"uri": folder.as_uri(), "maxFilesPerTrigger": max_files}, StructType()
        )
        self.offset, self.n_listed, self._entries = offset, 0, self.reader.entries
        self.reader.entries = self._counted_entries
        if offset:
            self.reader.partitions(offset, offset)

    def _counted_entries(self, folder):
        self.n_listed += len(entries := self._entries(folder))
        return entries

    def trigger(self) -> list[str]:
        start, self.offset = self.offset, self.reader.latestOffset()
        partitions = self.reader.partitions(
            start or self.reader.initialOffset(), self.offset
        )
        return sorted(
            path.removeprefix(f"{self.reader.root}/")
            for partition in partitions
            for path in partition.value
        )


def _create_files(folder, *paths: str) -> list[str]:
    for path in paths:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).touch()
        # Set the directory mtime explicitly: the file system's timestamps may be too coarse to show the change.
        os.utime((folder / path).parent, ns=(0, hash(path) % 10**18))
    return sorted(paths)


PATHS_STRATEGY = st.tuples(
    st.sampled_from(["", "a/", "a/#/"]),
    st.from_regex(r"[0-2]?[0-3](\.sse|\.sse|\.tmp)", fullmatch=True),
)


@given(st.lists(PATHS_STRATEGY.map("".join), unique=True), st.integers(0, 20))
def test_file_set_contains_exactly_the_added_paths(paths, n_initial):
    files = FileSet({"runs": {}, "others": []})
    for path in paths[:n_initial]:
        files.add(path)
    snapshot = FileSet(files.stored())
    for path in paths[n_initial:]:
        files.add(path)
    assert [path for path in paths if path in snapshot] == paths[:n_initial]
    assert sorted(files.added_since(snapshot)) == sorted(paths[n_initial:])


def test_batch_reader_advances_without_listing_old_batches(tmp_path):
    old_files = _create_files(
        tmp_path, *(f"batch={batch_id}/part" for batch_id in range(5, 305))
    )
    _create_files(tmp_path, "batch=5/_SUCCESS", "_staging/x/part")
    stream = _ReaderHarness(BatchReader, tmp_path, max_files=200)
    first_batch = stream.trigger()
    stream = _ReaderHarness(BatchReader, tmp_path, max_files=200, offset=stream.offset)
    assert (
        len(first_batch) == 200 and sorted(first_batch + stream.trigger()) == old_files
    )
    new_files, stream.n_listed = (
        _create_files(tmp_path, "batch=305/a", "batch=305/b"),
        0,
    )
    assert (stream.trigger(), stream.trigger(), stream.offset, stream.n_listed) == (
        new_files,
        [],
        {"next": 306},
        4,
    )


def test_batch_reader_raises_if_unread_batch_expired(tmp_path):
    _create_files(tmp_path, "batch=7/part")
    with pytest.raises(FileNotFoundError, match="expired"):
        _ReaderHarness(BatchReader, tmp_path, offset={"next": 3}).trigger()


def test_capture_files_are_read_exactly_once_across_restarts_and_small_triggers(
    tmp_path,
):
    expected = _create_files(
        tmp_path,
        *(f"c/{n}.sse" for n in range(25) if n != 4),
        "c/04.sse",
        "c/9.sse.tmp",
        "x/y/0.sse",
        "top",
    )
    _create_files(tmp_path, "c/.hidden", "_work/1.sse")
    read_files, offset = [], None
    while batch := (
        stream := _ReaderHarness(CaptureReader, tmp_path, max_files=7, offset=offset)
    ).trigger():
        assert len(batch) <= 7
        read_files = read_files + batch
        offset = stream.offset
    assert sorted(read_files) == expected
    assert _create_files(tmp_path, "c/4.sse", "x/y/5.sse") == stream.trigger()


@pytest.mark.parametrize("n_files", [100, 1_000])
def test_listing_cost_and_offset_size_stay_bounded_as_file_count_grows(
    tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(numbered, "LISTED_PER_TRIGGER", 20)
    monkeypatch.setattr(numbered, "_CLOCK_STEP_SECONDS", 0)
    _create_files(
        tmp_path,
        *(
            f"{capture}/{n:05}.sse"
            for capture in ("ended", "long", "over")
            for n in range(n_files)
        ),
    )
    stream = _ReaderHarness(CaptureReader, tmp_path)
    assert len(stream.trigger()) == 3 * n_files

    out_of_sequence, read_files, stream.n_listed = (
        _create_files(tmp_path, "long/77777.sse", "long/notes.txt"),
        [],
        0,
    )
    for n in range(n_files, n_files + 60):
        (next_file,) = _create_files(tmp_path, f"long/{n:05}.sse")
        read_files += stream.trigger()
        read_files.remove(next_file)
    assert read_files == out_of_sequence and stream.n_listed <= 60 * (20 + 3)
    assert sum(map(len, stream.offset["runs"].values())) == 8
