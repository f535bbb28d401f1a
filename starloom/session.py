"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC keeps landed_at days stable, AQE re-plans
# joins and aggregations from real shuffle sizes (broadcast only after measuring,
# split skewed join partitions, coalesce small ones).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Jobs cut long lineages with reliable checkpoints, which must live on storage
    every executor can reach.  The folder comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a local
    session that names none gets a new temporary one; on a cluster, where a
    machine-local folder would break, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="starloom-")
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared location")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
