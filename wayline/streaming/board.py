"""The live departure board: when each vehicle is expected at each of its remaining stops."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import departures, messages
from wayline.operators.documents import with_doc_id
from wayline.scratch import materialize
from wayline.sources.folders import BatchFolder
from wayline.sources.indexes import Index
from wayline.streaming.job import StreamJob

# Recommended sort columns when the board's index is backed by a folder.
BOARD_SORT_COLUMNS = ("id",)


class DepartureBoard(StreamJob):
    """Maintains one document per vehicle and upcoming platform in `index`; see `wayline.operators.departures`.

    Paths between platforms are derived from the positions in `history` on the first run and persisted in
    `work_dir`, so expected times are stable across restarts. The state holds one row per vehicle. Each trigger
    replaces only the documents of vehicles that stopped or were removed.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, work_dir: str, index: Index, history: DataFrame
    ) -> None:
        super().__init__(spark, work_dir)
        self.index = index
        self.levels: list[DataFrame] = []
        jumps_folder = BatchFolder(spark, f"{work_dir}/jumps", departures.JUMPS_SCHEMA)
        for level in count():
            if not jumps_folder.has(level):
                jumps_folder.write(
                    (
                        departures.double_jumps(self.levels[-1])
                        if level
                        else departures.successors(history)
                    ),
                    level,
                )
            if (level_df := jumps_folder.read([level])).isEmpty():
                break
            self.levels.append(level_df)

    def transform(self, stream: DataFrame) -> DataFrame:
        columns = ["id", "current_status", "updated_at", *departures.PLATFORM_KEY]
        return departures.last_halts(messages.changes(stream, columns))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        vehicles_df = materialize(batch_df, "halted-vehicles")
        documents_df = with_doc_id(
            departures.board(vehicles_df, self.levels), ["id", "stops_ahead"]
        )
        self.index.replace(documents_df, among=vehicles_df.select("id"))
