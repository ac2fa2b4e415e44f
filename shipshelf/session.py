"""Build a Spark session tuned for the jobs. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the planning time of wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These apply unless overridden by the cluster configuration or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep writes parallel for small batches that span many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use RocksDB because streaming state may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    session_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=session_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in session_conf and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark
