"""Session helpers: building a session for the command line and locating shared checkpoint storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and coalesces or
# splits shuffle partitions at run time; UTC keeps calendar days and months stable.
# Text stages (regular expressions over captions) cost far more CPU per byte than
# typical relational stages, so shuffle partitions aim at 16 MB rather than 64 MB.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # let Spark delete this application's checkpoint files once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "qalam", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the settings above; ``master`` is left to the launcher by default."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` as the cluster sets it. Only when the session has
    none does it fall back to a folder inside the session's warehouse, which a cluster
    keeps on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in reliable checkpoint storage and cut its lineage.

    Used where later steps must see exactly the same rows in exactly the same
    partitions (for example numbering rows of a range-partitioned sort); a lost
    executor then re-reads the checkpoint instead of recomputing a different split.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
