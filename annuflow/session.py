"""Session settings and the shared workspace folder that stage tables and checkpoints use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Model answers and parser envelopes sometimes repeat a key; JSON allows it, so the
# variant parser must accept it (the last value is kept) instead of rejecting the row.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # What a Python worker gets at once; Spark's defaults take much memory where rows are long.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def builder(app_name: str = "annuflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings used for local runs and tests."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local
    session without the setting gets a fresh private folder, so that tests run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="annuflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/annuflow/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.removeprefix("file://"), exist_ok=True)
    return path
