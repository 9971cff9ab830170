"""Spark session helpers and the shared scratch folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "ordermart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    The cluster names it in ``spark.checkpoint.dir``; the SparkContext's
    checkpoint directory is used next.  Only a local-mode session without
    either gets a private temporary folder, which is then also set as its
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for written tables")
    root = tempfile.mkdtemp(prefix="ordermart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/ordermart/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """``df`` written once to the shared checkpoint folder and read from there.

    Later actions reuse the written rows instead of recomputing ``df`` or
    holding it in executor memory, and a lost executor costs a re-read.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
