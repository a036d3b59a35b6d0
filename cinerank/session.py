"""Session helpers.

Library code never owns the session: it reads settings from the one it is
given.  ``ensure_checkpoint_dir`` applies the cluster's shared
``spark.checkpoint.dir`` to the SparkContext so that iterative jobs (ALS)
can cut their lineage there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at the configured checkpoint folder if it has none yet."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = configured_checkpoint_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
    return configured


def release_dropped(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of data that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which a large heap may
    put off until the disks are full.  Worth a call between fits of many models.
    """
    spark.sparkContext._jvm.System.gc()


def builder(app_name: str = "cinerank", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings these jobs expect.

    Adaptive execution re-plans joins from runtime sizes (a small side becomes
    a broadcast only after its size is measured) and splits skewed partitions,
    such as the one holding the most-rated movie.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
