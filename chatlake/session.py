"""Spark session settings that the jobs are tuned for.

On a cluster the session is normally created by the platform; ``configure``
applies the SQL settings the jobs rely on to an existing session, and
``build_session`` is a convenience for local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs assume. AQE coalesces the many small shuffle
# partitions of the narrow statistics and splits skewed join partitions (one
# author or one room can hold a third of all rows).
RUNTIME_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to ``spark``."""
    for key, value in RUNTIME_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "chatlake",
    shuffle_partitions: int = 8,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    The web UI stays off: batch jobs and tests read plans with ``explain``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RUNTIME_SQL_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return configure(spark)
