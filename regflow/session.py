"""A Spark session configured the way the jobs expect.

The jobs only need UTC as the session time zone (run dates and request times are UTC). The rest
is tuning: adaptive execution re-plans joins and coalesces small shuffles at run time, and splits
skewed join partitions, which matters because one company key can hold a large share of the
landed answers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "regflow", **conf: str) -> SparkSession:
    """Get or create a session with the defaults above; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
