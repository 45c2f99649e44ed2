"""The log of expectation counts that daily refreshes leave behind."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import utc_date
from ..functions.rules import TELEMETRY_EXPECTATIONS
from ..operators import clean
from ..series import TELEMETRY
from ..sources.tables import landed_lines, shared_dir, table_exists
from .layers import typed


def expectation_changes(lines: DataFrame) -> DataFrame:
    """``refresh_date`` and how each day's lines change the number of readings
    (``total``) and of those that hold each expectation.

    Lines appended later replace earlier ones, so a reading's copy after a
    refresh is the best line of the latest day that brought one.  Each such
    line counts 1 on its day, and takes back what its forerunner counted.
    """
    rows = typed(lines.where("appended_at IS NOT NULL"), keep_raw=True).withColumn("refresh_date", utc_date("appended_at"))
    raw = tuple(f"{clean.RAW_PREFIX}{c}" for c in (TELEMETRY.time, *TELEMETRY.measures))
    best = clean.deduplicate(rows, ("turbine_id", TELEMETRY.time, "refresh_date"),
                             clean.survivor_order("appended_at", ("source_file", *raw)))
    holds = {e.name: e.column().cast("int") for e in TELEMETRY_EXPECTATIONS} | {"total": F.lit(1)}
    copies = Window.partitionBy("turbine_id", TELEMETRY.time).orderBy("refresh_date")
    counted = best.select("turbine_id", TELEMETRY.time, "refresh_date", *(c.alias(n) for n, c in holds.items()))
    changed = [(F.col(n) - F.coalesce(F.lag(n).over(copies), F.lit(0))).alias(n) for n in holds]
    return counted.select("refresh_date", *changed).groupBy("refresh_date").agg(*(F.sum(n).alias(n) for n in holds))


def expectation_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Passed and failed readings of each named expectation at every daily
    refresh, one for each UTC date on which lines were appended.

    The counts are those of the lines appended up to the end of that date.
    They go to the log at ``target`` (by default a new one below the shared
    folder); refreshes that the log already holds stay as they were recorded.
    """
    changes = expectation_changes(landed_lines(spark, root))
    so_far = Window.orderBy("refresh_date")  # one row per day
    names = [e.name for e in TELEMETRY_EXPECTATIONS]
    totals = changes.select("refresh_date", *(F.sum(n).over(so_far).alias(n) for n in (*names, "total")))
    rows = totals.select("refresh_date", F.inline(F.array(*(F.struct(
        F.lit(n).alias("expectation"), F.col(n).alias("passed"), (F.col("total") - F.col(n)).alias("failed")) for n in names))))
    path = target or f"{shared_dir(spark).rstrip('/')}/expectation_log-{uuid.uuid4().hex}"
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("refresh_date").distinct(), "refresh_date", "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
