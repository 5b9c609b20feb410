"""Spark settings that the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Store streaming state on disk and upload only the changelog on each trigger.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows locally first, so a hot key shuffles partial sessions instead of raw rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULT_SETTINGS` to `spark` without overriding values that are already set."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "wayline",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **(settings or {}),
    }
    spark = builder.config(map=conf).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        # Stateful streams keep a state store per partition, and the default of 200 would overload one machine.
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return apply_defaults(spark)
