"""Session construction and the shared storage locations a job may write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC wall clock for the zone-less
# timestamps, adaptive execution for runtime join selection, partition coalescing
# and skewed-partition splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "feira", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, or one below the warehouse when none is configured.

    Both are storage that all executors share.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for lineage cuts and job state."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), *parts])


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse folder, where jobs write their tables."""
    value = spark.conf.get("spark.sql.warehouse.dir")
    return value[len("file:"):] if value.startswith("file:") else value


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Later plans start from the stored rows instead of re-analysing and recomputing the
    whole lineage, and a lost executor re-reads them instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
