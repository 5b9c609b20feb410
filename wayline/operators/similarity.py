"""Similarity search that matches each trip to another covering nearly the same area.

A trip's footprint is its set of grid cells, and footprints are compared by Jaccard similarity. Trips
are sorted by each of several MinHash bands, which places similar trips next to each other, and only
adjacent trips are compared. The work is therefore linear in the number of trips, however many share a
street. An optional exact search finds the matches that this approximate pass misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import grid_cell
from wayline.operators.ordered import SkewAwareWindow, lag_struct, running_count
from wayline.operators.reports import filter_valid_positions
from wayline.scratch import materialize

_CELL_KEY = ["cell_y", "cell_x"]
_N_HASHES = 48
_N_BANDS = 16
_HASHES_PER_BAND = 12

# Prevents floating-point error from dropping a pair that lies exactly on a threshold.
_EPSILON = 1e-9


def find_similar_trips(
    positions: DataFrame,
    cells_per_degree: int = 500,
    min_cells: int = 10,
    min_similarity: float = 0.5,
    exact: bool = False,
    guarantee_threshold: float = 0.7,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return at most one `match_trip` per trip, with an exact `similarity` of at least `min_similarity`.

    Nearly every trip whose best possible match reaches `guarantee_threshold` gets a match within
    `tolerance` of that best. Setting `exact` guarantees this, at a cost quadratic in the number of trips
    that share a street. Trips with fewer than `min_cells` cells are excluded.
    """
    cells = materialize(
        filter_valid_positions(positions, "trip")
        .withColumns(grid_cell(cells_per_degree))
        .select("trip", *_CELL_KEY)
        .distinct(),
        "footprints",
    )
    signatures = materialize(
        _minhash_signatures(cells).where(F.col("n_cells") >= min_cells), "signatures"
    )
    sizes = signatures.select("trip", "n_cells")
    bitmaps = _build_bitmaps(cells)

    approx_matches = _select_best_matches(
        _compute_similarity(_sorted_neighbour_candidates(signatures), bitmaps)
    )
    if not exact:
        return approx_matches.where(F.col("similarity") >= min_similarity)

    approx_matches = materialize(approx_matches, "first-matches")
    # The exact search needs only one representative of trips with identical footprints.
    is_duplicate = (F.col("similarity") == 1) & (F.col("match_trip") < F.col("trip"))
    thresholds = (
        sizes.join(approx_matches.drop("n_cells"), "trip", "left")
        .where(~F.coalesce(is_duplicate, F.lit(False)))
        .select(
            "trip",
            "n_cells",
            F.greatest(
                F.col("similarity") + tolerance, F.lit(guarantee_threshold)
            ).alias("goal"),
        )
    )
    refined_matches = _compute_similarity(
        _prefix_filter_candidates(cells.join(thresholds, "trip"), guarantee_threshold),
        bitmaps,
    )
    return _select_best_matches(approx_matches.unionByName(refined_matches)).where(
        F.col("similarity") >= min_similarity
    )


def _minhash_signatures(cells: DataFrame) -> DataFrame:
    """Compute each trip's cell count, MinHash signature and footprint digest."""
    min_hashes = (
        F.min(F.xxhash64(F.lit(seed), *_CELL_KEY)) for seed in range(_N_HASHES)
    )
    return cells.groupBy("trip").agg(
        F.count("*").alias("n_cells"),
        F.array(*min_hashes).alias("signature"),
        F.bit_xor(F.xxhash64(*_CELL_KEY)).alias("digest"),
    )


def _build_bitmaps(cells: DataFrame) -> DataFrame:
    """Encode footprints as one 64-bit mask per 8x8 block of cells, so they are cheap to compare."""
    bit = F.pmod("cell_y", F.lit(8)) * 8 + F.pmod("cell_x", F.lit(8))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    return cells.groupBy(
        "trip", *(F.shiftright(axis, 3).alias(axis) for axis in _CELL_KEY)
    ).agg(F.bit_or(mask).alias("mask"))


def _sorted_neighbour_candidates(signatures: DataFrame) -> DataFrame:
    """Return pairs of trips that are adjacent when sorted by one of the signature's overlapping bands."""
    doubled_signature = F.concat("signature", "signature")
    bands = F.array(
        *(
            F.slice(doubled_signature, offset + 1, _HASHES_PER_BAND)
            for offset in range(0, _N_HASHES, _N_HASHES // _N_BANDS)
        )
    )
    banded = signatures.select(
        "trip", "n_cells", "digest", F.explode(bands).alias("band")
    )
    bucketed = banded.withColumn("bucket", F.col("band")[0])
    with_previous = SkewAwareWindow.of(
        bucketed, ["bucket"], ["band", "digest", "trip"]
    ).add(before=lag_struct("trip", "n_cells"))
    pairs = with_previous.rows.where(F.isnotnull("before")).select(
        "trip",
        "n_cells",
        F.col("before.trip").alias("match_trip"),
        F.col("before.n_cells").alias("match_cells"),
    )
    return pairs.union(
        pairs.select("match_trip", "match_cells", "trip", "n_cells")
    ).distinct()


def _prefix_filter_candidates(cells: DataFrame, min_threshold: float) -> DataFrame:
    """Return all pairs that could meet the first trip's similarity threshold (`goal`).

    Uses prefix and positional filtering: with cells ordered by ascending frequency, two sufficiently
    similar footprints must share a cell in their prefixes and have enough cells remaining after it
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    cell_frequencies = cells.groupBy(*_CELL_KEY).agg(F.count("*").alias("n_trips"))
    window = SkewAwareWindow.of(
        materialize(cells.join(cell_frequencies, _CELL_KEY), "ranked-cells"),
        ["trip"],
        ["n_trips", *_CELL_KEY],
    )
    ranked = window.add(rank=running_count()).rows.withColumn(
        "n_left", F.col("n_cells") - F.col("rank") + 1
    )
    prefixes = ranked.where(
        F.col("n_left") >= min_threshold * F.col("n_cells") - _EPSILON
    )

    threshold = F.col("goal")
    probes = prefixes.where(
        (threshold < 1) & (F.col("n_left") >= threshold * F.col("n_cells") - _EPSILON)
    )
    inverted_index = prefixes.select(
        *_CELL_KEY,
        F.col("trip").alias("match_trip"),
        F.col("n_cells").alias("match_cells"),
        F.col("n_left").alias("match_left"),
    )
    min_overlap = (
        threshold / (1 + threshold) * (F.col("n_cells") + F.col("match_cells"))
        - _EPSILON
    )
    return (
        probes.join(inverted_index, _CELL_KEY)
        .where(
            (F.col("trip") != F.col("match_trip"))
            & (F.least("n_left", "match_left") >= min_overlap)
        )
        .select("trip", "n_cells", "match_trip", "match_cells")
        .distinct()
    )


def _compute_similarity(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair that shares at least one bitmap block."""
    match_bitmaps = bitmaps.withColumnsRenamed(
        {"trip": "match_trip", "mask": "match_mask"}
    )
    overlap = F.sum(F.bit_count(F.col("mask").bitwiseAND(F.col("match_mask"))))
    return (
        pairs.join(bitmaps, "trip")
        .join(match_bitmaps, ["match_trip", *_CELL_KEY])
        .groupBy("trip", "n_cells", "match_trip", "match_cells")
        .agg(
            (overlap / (F.col("n_cells") + F.col("match_cells") - overlap)).alias(
                "similarity"
            )
        )
        .drop("match_cells")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_match = F.min_by(
        F.struct("match_trip", "similarity"),
        F.struct(-F.col("similarity"), "match_trip"),
    )
    return (
        matches.groupBy("trip", "n_cells")
        .agg(best_match.alias("best"))
        .select("trip", "n_cells", "best.*")
    )
