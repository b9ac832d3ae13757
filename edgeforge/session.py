"""A local SparkSession with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of
# sides that prove small, skew-join splitting of hot keys, partition
# coalescing), UTC timestamps, no web UI, and stream state (one row per
# gene pair for the running best score) kept in RocksDB off the JVM heap,
# checkpointed as changelogs.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "edgeforge",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Settings for large clusters: size-driven shuffle partitions (AQE coalesces
# toward 128 MB per partition instead of keeping parallelism), skew splitting
# from 256 MB, and the runtime broadcast limit for sides that prove small.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure_cluster(spark: SparkSession) -> SparkSession:
    """Apply :data:`CLUSTER_CONF` (runtime SQL settings) to an existing session."""
    for k, v in CLUSTER_CONF.items():
        if k != "spark.ui.enabled":
            spark.conf.set(k, v)
    return spark


def cluster_session(app: str = "edgeforge") -> SparkSession:
    """The session of an application started by ``spark-submit``.

    Master, executors and ``spark.checkpoint.dir`` (a folder every executor
    can reach) come from the submission; :data:`CLUSTER_CONF` is applied on
    top.
    """
    builder = SparkSession.builder.appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return configure_cluster(builder.getOrCreate())
