"""Parse captures of a server-sent events feed from raw bytes into lines and messages.

An `event:` line sets the event name for all `data:` lines up to the next `event:` line. A capture is
one connection, rotated into numbered segments, so an event name can carry over across many segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.columns import evaluate_once
from wayline.functions.json_values import with_parsed_json
from wayline.functions.times import epoch_seconds_string, seconds_between
from wayline.operators.messages import encode_envelope
from wayline.operators.ordered import (
    SkewAwareWindow,
    forward_fill,
    backward_fill,
    lag_struct,
    running_sum,
)
from wayline.scratch import materialize

EVENT_PREFIX = "event:"
DATA_PREFIX = "data:"

FILE_KEY = ("capture_id", "segment")

# Maps bytes to characters one-to-one, so files can be split into lines before UTF-8 validation.
_RAW_BYTES_CHARSET = "ISO-8859-1"


def parse_event_name(line: Column) -> Column:
    """Return the event name, or null if `line` is not an event line."""
    return F.when(line.startswith(EVENT_PREFIX), F.trim(_after(line, EVENT_PREFIX)))


def parse_payload(line: Column) -> Column:
    """Return the payload after `data:`, or null if `line` is not a data line."""
    return F.when(line.startswith(DATA_PREFIX), _after(line, DATA_PREFIX))


def _after(line: Column, prefix: str) -> Column:
    return F.substr(line, F.lit(len(prefix) + 1))


def _split_raw_lines() -> Column:
    """Split `body` into lines, one character per byte. A trailing newline yields an empty last element."""
    return F.split(F.decode("body", _RAW_BYTES_CHARSET), r"\r\n|\r|\n")


def _decode_utf8(raw_line: Column) -> Column:
    """Decode a raw line as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.encode(raw_line, _RAW_BYTES_CHARSET).cast("string"))


def filter_capture_segments(files: DataFrame) -> DataFrame:
    """Return the files that have a capture segment number."""
    return files.where(F.isnotnull("segment"))


def stray_files(files: DataFrame) -> DataFrame:
    """Return the files that have no segment number, with a rejection `reason`."""
    return files.where(F.isnull("segment")).select(
        "file_name", "landed_at", F.lit("bad_file_name").alias("reason")
    )


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-empty line, replacing `body` with `file_line`, `n_bytes` and `line`.

    `file_line` is the zero-based index in the file, counting empty lines. `line` is null for invalid UTF-8.
    """
    lines = files.select(
        "*", F.posexplode(_split_raw_lines()).alias("file_line", "_raw")
    )
    return (
        lines.where(F.col("_raw") != "")
        .withColumns({"n_bytes": F.length("_raw"), "line": _decode_utf8(F.col("_raw"))})
        .drop("body", "_raw")
    )


def file_summaries(files: DataFrame) -> DataFrame:
    """Return each file's line count (`n_lines`) and last event name (`last_name`), needed to parse later segments."""
    split_files = files.select(
        *FILE_KEY, evaluate_once(_split_raw_lines()).alias("raw")
    )
    event_lines = F.filter("raw", lambda raw_line: raw_line.startswith(EVENT_PREFIX))
    event_names = F.array_compact(
        F.transform(
            event_lines, lambda raw_line: parse_event_name(_decode_utf8(raw_line))
        )
    )
    return split_files.select(
        *FILE_KEY,
        (F.size("raw") - (F.element_at("raw", -1) == "").cast("int")).alias("n_lines"),
        F.try_element_at(event_names, F.lit(-1)).alias("last_name"),
    )


def _with_file_offsets_and_events(files: DataFrame) -> DataFrame:
    """Add each file's line offset in its capture (`first_line`) and the event name inherited from earlier segments."""
    summaries = materialize(file_summaries(files), "file-summaries")
    cumulative = SkewAwareWindow.of(summaries, ["capture_id"], ["segment"]).add(
        lines_so_far=running_sum("n_lines"),
        inherited_name=forward_fill("last_name", include_own=False),
    )
    first_line = (F.col("lines_so_far") - F.col("n_lines")).alias("first_line")
    return files.join(
        cumulative.rows.select(*FILE_KEY, first_line, "inherited_name"), list(FILE_KEY)
    )


def number_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty lines of `files` with their capture-wide `line_no` and their `kind`."""
    line = F.col("line")
    kind = (
        F.when(line.isNull(), "bad_utf8")
        .when(line.startswith(EVENT_PREFIX), "event")
        .when(line.startswith(DATA_PREFIX), "data")
        .otherwise("other")
    )
    return split_files_into_lines(_with_file_offsets_and_events(files)).withColumns(
        {"line_no": F.col("first_line") + F.col("file_line"), "kind": kind}
    )


def fill_events_within_files(lines: DataFrame) -> DataFrame:
    """Add `event` by forward-filling event names within each file. A file is small enough for one task."""
    file_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("file_line")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    event_name = F.last(parse_event_name(F.col("line")), ignorenulls=True).over(
        file_window
    )
    return lines.withColumn("event", event_name)


def parse_files_with_events(files: DataFrame) -> DataFrame:
    """Return the non-empty lines with their forward-filled `event` name. `files` must hold complete captures."""
    lines = fill_events_within_files(
        split_files_into_lines(_with_file_offsets_and_events(files))
    )
    return lines.withColumn("event", F.coalesce("event", "inherited_name")).drop(
        "first_line", "inherited_name"
    )


def forward_fill_events(lines: DataFrame) -> DataFrame:
    """Return the non-empty numbered `lines`, with the `event` name forward-filled within each capture."""
    capture_window = SkewAwareWindow.of(
        lines.where(F.col("line") != ""), ["capture_id"], ["line_no"]
    )
    return capture_window.add(event=forward_fill(parse_event_name(F.col("line")))).rows


def validate_lines(lines_with_events: DataFrame) -> DataFrame:
    """Drop event lines and add a rejection `reason`, which is null for valid lines."""
    line = F.col("line")
    candidates = lines_with_events.where(line.isNull() | ~line.startswith(EVENT_PREFIX))
    reason = (
        F.when(line.isNull(), "bad_utf8")
        .when(F.isnull("event"), "no_event")
        .when(~line.startswith(DATA_PREFIX), "not_data")
        .when(F.isnull("_payload"), "bad_json")
    )
    parsed = with_parsed_json(candidates, "_payload", parse_payload(line))
    return parsed.withColumn("reason", reason).drop("_payload")


def filter_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(F.isnotnull("reason"))


def encode_line_message() -> Column:
    """Encode a valid line as a binary message without reserializing its payload."""
    return encode_envelope(F.col("event"), F.trim(parse_payload(F.col("line"))))


def encode_messages(
    validated_lines: DataFrame, time_col: str, origin_cols: Sequence[str]
) -> DataFrame:
    """Encode one message per valid line, keyed by `time_col` in epoch seconds.

    `origin_cols` lists the columns that identify the source line.
    """
    return validated_lines.where(F.isnull("reason")).select(
        epoch_seconds_string(time_col).cast("binary").alias("msg_key"),
        encode_line_message().alias("msg_value"),
        F.col(time_col).alias("msg_time"),
        F.to_json(F.struct(*origin_cols)).alias("origin"),
    )


def compute_cumulative_volume(lines: DataFrame) -> DataFrame:
    """Compute running character and byte totals over the non-empty lines of each capture."""
    sizes = lines.where(F.col("line") != "").select(
        "capture_id",
        "line_no",
        F.length("line").alias("chars"),
        F.octet_length("line").alias("bytes"),
    )
    totals = SkewAwareWindow.of(sizes, ["capture_id"], ["line_no"]).add(
        chars_received=running_sum("chars"), bytes_received=running_sum("bytes")
    )
    return totals.rows.drop("chars", "bytes")


def compute_capture_totals(lines: DataFrame) -> DataFrame:
    """Compute the count and total size of the non-empty lines in each capture."""
    return (
        lines.where(F.col("line") != "")
        .groupBy("capture_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.length("line")).alias("chars_received"),
            F.sum(F.octet_length("line")).alias("bytes_received"),
        )
    )


def silences(lines: DataFrame, threshold_seconds: int = 30) -> DataFrame:
    """Find gaps over `threshold_seconds` between a capture's consecutive lines, and the first event name after each."""
    arrivals = lines.select(
        "capture_id",
        "line_no",
        "received_at",
        parse_event_name(F.col("line")).alias("name"),
    )
    windowed = SkewAwareWindow.of(arrivals, ["capture_id"], ["line_no"]).add(
        before=lag_struct("received_at"), resumed_with=backward_fill("name")
    )
    return windowed.rows.select(
        "capture_id",
        "line_no",
        F.col("before.received_at").alias("silent_from"),
        F.col("received_at").alias("silent_to"),
        seconds_between("before.received_at", "received_at").alias("seconds"),
        "resumed_with",
    ).where(F.col("seconds") > threshold_seconds)
