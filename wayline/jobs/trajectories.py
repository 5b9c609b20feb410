"""Jobs that write the map's trajectory layer to an index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators import maps
from wayline.operators.documents import to_trajectory_documents
from wayline.operators.reports import filter_valid_positions
from wayline.scratch import materialize
from wayline.sources.indexes import Index
from wayline.sources.lookups import within

# Recommended sort order when the index is backed by a folder.
TRAJECTORY_SORT_COLUMNS = ("day", "id")


def _build_documents(positions: DataFrame) -> DataFrame:
    return to_trajectory_documents(
        maps.trajectories(positions), maps.TRAJECTORY_KEY, "geojson"
    )


def index_trajectories(positions: DataFrame, index: Index) -> None:
    """Overwrite `index` with exactly one trajectory per vehicle, trip and day in `positions`."""
    index.replace(_build_documents(positions))


def refresh_trajectories(positions: DataFrame, load_id: str, index: Index) -> None:
    """Rebuild only the trajectories that received a point in the given `PositionsTable` load.

    Reads only the affected days from `positions`, and only the affected documents from `index`.
    """
    new_positions = filter_valid_positions(
        positions.where(F.col("load_id") == load_id), "id"
    )
    affected_keys = materialize(
        new_positions.select(*maps.TRAJECTORY_KEY).distinct(), "touched-trajectories"
    )
    index.replace(
        _build_documents(within(positions, affected_keys, ["day"])), among=affected_keys
    )
