"""A Spark session configured for the footfall jobs.

Adaptive execution re-plans joins and coalesces small shuffle partitions at
run time, and splits skewed join partitions; sketch aggregations are partial
(map-side) aggregations, so hot companies and crawler addresses are folded
per task before any shuffle. The shuffle partition count should be sized so a
partition of the widest shuffle (the hourly sketches) stays well within an
executor's memory; with AQE it can be generous and is coalesced down.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "footfall", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
