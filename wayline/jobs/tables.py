"""Jobs that maintain the stored tables: daily positions, current fleet state and merged point counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline import schemas
from wayline.functions.times import report_time, utc_day
from wayline.jobs.quarantine import quarantine_invalid_messages
from wayline.operators import fleet, point_files
from wayline.operators.messages import changes
from wayline.schemas import REPORT_KEY
from wayline.sources.folders import BatchFolder, exists, empty_dataframe
from wayline.sources.keyed import KeyedTable


class PositionsTable:
    """A plain Parquet table under `<path>/days`, partitioned by the UTC day of the report time.

    Loads are append-only. An interrupted load is safe to rerun, because it inserts
    only the reports that are not already stored.
    """

    SCHEMA = f"{schemas.POSITIONS_SCHEMA}, load_id string, day date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not exists(self.spark, f"{self.path}/days"):
            return empty_dataframe(self.spark, self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/days")

    def insert(self, positions: DataFrame, load_id: str) -> None:
        """Deduplicate `positions` and append the reports not already in the table, tagged with `load_id`."""
        self._add(positions.distinct(), load_id)

    def load_messages(self, messages: DataFrame, load_id: str) -> None:
        """Insert the reports in `messages`. Malformed messages are quarantined in `incoming`."""
        self._add(
            quarantine_invalid_messages(messages, f"{self.path}/incoming").accepted,
            load_id,
        )

    def _add(self, reports: DataFrame, load_id: str) -> None:
        if exists(self.spark, f"{self.path}/days"):
            # Offsets increase over time, so this lower bound lets the scan skip files from older loads.
            min_offset = reports.agg(F.min("msg_offset")).first()[0]
            recent_reports = self.read().where(F.col("msg_offset") >= F.lit(min_offset))
            reports = reports.join(recent_reports, list(REPORT_KEY), "left_anti")
        output_df = reports.withColumns(
            {"load_id": F.lit(load_id), "day": utc_day(report_time())}
        )
        output_df.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(f"{self.path}/days")

    def day_totals(self, load_id: str) -> DataFrame:
        """Return daily counts of all rows, rows added by `load_id`, and distinct vehicles."""
        return (
            self.read()
            .groupBy("day")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("load_id") == load_id).alias("n_new"),
                F.count_distinct("id").alias("n_vehicles"),
            )
        )


class FleetTable:
    """The latest known state of every vehicle. An older change never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["id"], fleet.FLEET_SCHEMA)

    def apply_positions(self, positions: DataFrame) -> None:
        self._apply(fleet.to_fleet_rows(positions, "stored", has_removals=False))

    def apply_messages(self, messages: DataFrame) -> None:
        self._apply(fleet.to_fleet_rows(changes(messages), "topic"))

    def read(self) -> DataFrame:
        active_vehicles = self.table.read().where(~F.col("is_removed"))
        return active_vehicles.select(
            "id", "as_of", "source", "label", *fleet.VEHICLE_STATE_COLUMNS
        )

    def _apply(self, fleet_rows: DataFrame) -> None:
        self.table.synchronize(
            fleet.get_latest_per_vehicle(self.table.read().unionByName(fleet_rows))
        )


def merge_point_files(lines: DataFrame, path: str) -> DataFrame:
    """Merge exported snapshots into the table at `path`, and return its new version.

    `is_current` flags the points that are still present in the latest snapshot.
    """
    table = BatchFolder(lines.sparkSession, path, point_files.MERGED_POINTS_SCHEMA)
    merged = table.replace(point_files.merge_snapshots(table.latest(), lines))
    is_current = F.col("last_snapshot") == F.col("newest_snapshot")
    return merged.withColumn("is_current", is_current).drop("newest_snapshot")
