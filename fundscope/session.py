"""Session settings the library relies on, and the shared folder for stages and checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock timestamps are read in UTC, adaptive execution
# re-plans joins and coalesces or splits skewed shuffle partitions at run time, and stream state
# (one entry per application id for deduplication and rollups) lives in RocksDB on local disk
# with changelog checkpoints, not on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fundscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stages, as named by ``spark.checkpoint.dir``.

    The cluster's setting is used as is. Only when it is unset on a local master (local runs and
    tests) a fresh folder under the system temporary directory is created and registered; a
    cluster without the setting is an error, since a machine-local folder would not survive the
    loss of the machine and is not visible to other executors.
    """
    sc = spark.sparkContext
    # Spark adds a folder of its own for each session to the configured one; stages and models go
    # beside those, where later sessions find them.
    conf_dir = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster "
                         "(stages, stream state and checkpoints are written there)")
    import tempfile

    local = tempfile.mkdtemp(prefix="fundscope-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's stage or stream state inside the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "fundscope", job, run)
