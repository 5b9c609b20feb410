"""Extract the main text of web pages by diffing each page against its nearest neighbours on the same site.

Pages that are adjacent in URL path order usually share a template. Aligning their lines by longest common
subsequence (LCS) identifies the template's boilerplate lines, which are then removed. This needs no
site-specific rules, but cannot detect adverts or comments that differ on every page, so
`wayline.llm.markup` first removes any that the markup itself identifies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest

from wayline.functions.columns import evaluate_once
from wayline.llm.batches import configure_workers, store, sanitize_text
from wayline.llm.markup import extract_outline
from wayline.operators.ordered import (
    SkewAwareWindow,
    lead_struct,
    forward_fill,
    backward_fill,
    lag_struct,
)

_MIN_PAGES_PER_PARTITION = 100
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_PARSED_PAGE_SCHEMA = "text string, keys array<int>, slots array<int>, headings array<int>, longest int, is_marked boolean, title int"


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `a` and each prefix of `b`."""
    lengths = np.zeros(len(b) + 1, np.int32)
    for value in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == value))
        )
    return lengths


def _align_lcs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return an LCS mask over `a`: trim the common prefix and suffix, then run Hirschberg's linear-space algorithm."""
    in_lcs = np.zeros(len(a), bool)
    n = min(len(a), len(b))
    n_prefix = np.argmax(np.append(a[:n] != b[:n], True))
    n_suffix = np.argmax(
        np.append(a[::-1][: n - n_prefix] != b[::-1][: n - n_prefix], True)
    )
    in_lcs[:n_prefix] = in_lcs[len(a) - n_suffix :] = True
    inner = slice(n_prefix, len(a) - n_suffix)
    a, b = a[inner], b[n_prefix : len(b) - n_suffix]
    if len(a) == 1:
        in_lcs[inner] = a[0] in b
    elif len(a) and len(b):
        mid = len(a) // 2
        split = np.argmax(
            _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        )
        in_lcs[inner] = np.concatenate(
            [_align_lcs(a[:mid], b[:split]), _align_lcs(a[mid:], b[split:])]
        )
    return in_lcs


def find_common_lines(keys: Sequence[int], other_keys: Sequence[int]) -> np.ndarray:
    """Return a mask of the `keys` that belong to a longest common subsequence with `other_keys`."""
    in_lcs = np.zeros(len(keys), bool)
    if common := set(keys).intersection(other_keys):
        indices = [i for i, key in enumerate(keys) if key in common]
        in_lcs[indices] = _align_lcs(
            np.array(keys)[indices],
            np.array([key for key in other_keys if key in common]),
        )
    return in_lcs


def template_lines(page: dict, neighbours: Sequence[dict]) -> list[int]:
    """Return the indices of the template lines that `page` shares with any of its `neighbours`.

    Duplicates of the same article are ignored: neighbours that share every line apart from the main headings, or
    have the same title and longest line. Articles can also quote each other, so a shared line is kept if its slot
    also contains unshared lines, unless the page has no article markup and every neighbour has the line.
    """
    alignments = [
        (find_common_lines(page["keys"], other["keys"]), other) for other in neighbours
    ]
    if not any(mask.any() for mask, _ in alignments):
        return []

    def is_duplicate(mask: np.ndarray, other: dict) -> bool:
        is_same_article = (
            page["title"] is not None
            and other["title"] == page["title"]
            and mask[page["longest"]]
        )
        return is_same_article or np.delete(mask, page["headings"]).all()

    shared_masks = [mask for mask, other in alignments if not is_duplicate(mask, other)]
    is_shared = np.any(shared_masks, axis=0)
    slots = np.array(page["slots"])
    if not shared_masks or is_shared.all():
        return []
    is_quoted = np.isin(slots, slots[~is_shared]) & (
        page["is_marked"] | ~np.all(shared_masks, axis=0)
    )
    return np.flatnonzero(is_shared & ~is_quoted).tolist()


def _to_signed_int32(value: int) -> int:
    return value - 2**31


def _parse_page(html: str) -> tuple:
    """Parse `html` into a tuple matching `_PARSED_PAGE_SCHEMA`."""
    page = extract_outline(html)
    keys = [
        _to_signed_int32(xxh32_intdigest(line.encode(), slot))
        for line, slot in zip(page.lines, page.slots)
    ]
    longest_index = max(range(len(keys)), key=lambda i: len(page.lines[i]), default=0)
    title_hash = (
        _to_signed_int32(xxh32_intdigest(page.title.encode())) if page.title else None
    )
    return (
        "\n".join(page.lines),
        keys,
        list(map(_to_signed_int32, page.slots)),
        page.headings,
        longest_index,
        page.is_marked,
        title_hash,
    )


def _diff_pages(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    return pa.array(
        map(template_lines, pages.to_pylist(), neighbours.to_pylist()),
        pa.list_(pa.int32()),
    )


def _find_template_deletions(parsed: DataFrame) -> DataFrame:
    """Return `row_no` and line indices (`places`) for pages with template lines. Shuffles line hashes, not text."""
    outlines = (
        parsed.drop("text")
        .where(F.col("host") != "")
        .withColumn("content", F.xxhash64("title", "keys"))
    )
    window = SkewAwareWindow.of(
        outlines,
        ["host"],
        ["path", "page_id", "content", "row_no"],
        min_piece_rows=_MIN_PAGES_PER_PARTITION,
    )
    with_adjacent = window.add(
        before=lag_struct("content", "title", "keys"),
        after=lead_struct("content", "title", "keys"),
    )
    prev_page, next_page = (
        F.when(F.col(f"{side}.content") != F.col("content"), F.col(side))
        for side in ("before", "after")
    )
    with_neighbours = with_adjacent.add(
        earlier=forward_fill(prev_page), later=backward_fill(next_page)
    ).rows
    page = F.struct("keys", "slots", "headings", "longest", "is_marked", "title")
    line_indices = F.arrow_udf(_diff_pages, "array<int>")(
        page, F.array_compact(F.array("earlier", "later"))
    )
    return with_neighbours.select(
        "row_no", evaluate_once(line_indices).alias("places")
    ).where(F.size("places") > 0)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(sanitize_text("url"), _URL_PATTERN, group)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url` and the main `text` extracted from its `html`, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Each page is
    compared with the nearest preceding and following pages on its host that have different content, ordered by
    path and then `page_id`. Large hosts are split across multiple tasks. If a page is the only one on its host,
    or its `url` is null or has no host, extraction uses only its markup. Long pages are not truncated, and a
    null or empty `html` yields an empty string. Duplicate rows get the same text, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    configure_workers(pages.sparkSession)
    page_type = to_arrow_type(StructType.fromDDL(_PARSED_PAGE_SCHEMA))

    def parse(htmls: pa.Array) -> pa.Array:
        return pa.array([_parse_page(html.as_py()) for html in htmls], page_type)

    parsed = pages.select(
        "page_id",
        "url",
        F.lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        evaluate_once(
            F.arrow_udf(parse, _PARSED_PAGE_SCHEMA)(sanitize_text("html"))
        ).alias("page"),
    )
    parsed = store(
        parsed.select(
            "*", "page.*", F.monotonically_increasing_id().alias("row_no")
        ).drop("page"),
        "pages",
    )
    indexed_lines = F.transform(
        "lines", lambda line, i: F.struct(i.alias("place"), line.alias("line"))
    )
    deleted_lines = F.transform(
        "places", lambda i: F.struct(i.alias("place"), F.col("lines")[i].alias("line"))
    )
    joined = parsed.join(
        store(_find_template_deletions(parsed), "template-lines"), "row_no", "left"
    )
    joined = joined.withColumn(
        "lines", evaluate_once(F.when(F.isnotnull("places"), F.split("text", "\n")))
    )
    main_text = F.array_join(F.array_except(indexed_lines, deleted_lines)["line"], "\n")
    return joined.select("page_id", "url", F.coalesce(main_text, "text").alias("text"))
