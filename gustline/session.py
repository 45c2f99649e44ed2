"""Session settings the jobs are tuned for.

The jobs run on any Spark session.  These settings are the ones they are
planned around: adaptive execution (runtime broadcast of small sides,
partition coalescing, skewed-join splitting even where it adds a shuffle,
since a hot device-day must not land in one task) and UTC as the session
zone for readable output (results do not depend on it).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(master: str | None = None, app_name: str = "gustline",
            extra: dict[str, str] | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b
