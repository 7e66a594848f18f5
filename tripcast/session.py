"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: naive timestamps read as written, adaptive execution
# (runtime broadcast of small join sides, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Starting points for a large cluster (hundreds of executors, inputs in the tens of TB):
# many initial shuffle partitions that adaptive execution coalesces to ~256 MB each, input
# splits of 256 MB, skewed partitions split above 5x the median, and small join sides
# broadcast only when their runtime size is under 64 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "tripcast", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; the web UI stays off."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that keep state (streams, staged writes, resumable backfills) write
    under it.  On a cluster it must be shared storage, so it is never invented
    there: a cluster session without it is an error.  A local-mode session
    runs on one machine, whose own folders are shared by every task; there a
    missing setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripcast-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")
