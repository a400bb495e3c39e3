"""Session settings and shared-storage helpers."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew splitting), UTC times and Arrow transfer for the few pandas stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above; cluster deployments pass their own master."""
    builder = SparkSession.builder.master(master).appName("cragweave")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, so that a later application finds
    what an earlier one wrote; only without it from the context's checkpoint
    folder, which is new for each application.  There is no fallback: a job that must cut lineage or publish
    tables needs storage every executor can reach.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def output_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """Folder for a table published from ``base_dir``: under ``cragweave.output.dir``
    or <shared_dir>/tables, apart from what other sources give."""
    base = spark.conf.get("cragweave.output.dir", None) or shared_dir(spark) + "/tables"
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}-{source}"
