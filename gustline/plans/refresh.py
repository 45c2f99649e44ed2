"""Rebuilding the layered tables from a snapshot of landed lines.

``full_refresh`` reads the landed lines once, publishes the bronze copy and
derives every later layer from the published tables, in dependency order:

    bronze -> (tagged) -> silver_valid, silver_quarantine -> silver_missing
    -> silver_imputed -> gold_summary -> gold_anomalies; gold_quality

Each layer is read back from storage before the next is built, so lineage
is cut at every table: a lost executor recomputes at most one layer, and
lines appended to the source files during the run cannot leak into later
layers.  Every table is overwritten in full, so a rerun after a stop
rebuilds everything and two runs over the same input give the same tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import TELEMETRY_EXPECTATIONS
from ..operators import quality as q
from ..sources.csv_snapshot import read_csv_snapshot
from ..sources.tables import landed_lines, remove_written, shared_dir, write_table
from . import layers as L

TABLES = (
    "bronze_snapshot",
    "silver_valid",
    "silver_quarantine",
    "silver_missing",
    "silver_imputed",
    "gold_summary",
    "gold_anomalies",
    "gold_quality",
)
# What each published table holds, stored as its catalog comment.
TABLE_COMMENTS = {
    "bronze_snapshot": "Landed telemetry lines with file lineage, farm id, snapshot time and run id",
    "silver_valid": "Deduplicated readings that pass every validation rule",
    "silver_quarantine": "Deduplicated readings that break a validation rule, with the first rule broken",
    "silver_missing": "Hourly slots without a reading between each device-day's first and last reading",
    "silver_imputed": "Valid readings plus placeholders for missing slots, short gaps forward-filled",
    "gold_summary": "Daily power statistics and two-sigma anomaly count per device-day",
    "gold_anomalies": "Readings more than two standard deviations from their device-day mean",
    "gold_quality": "Valid, quarantined and missing counts per farm and day",
}
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000000"
DEFAULT_SNAPSHOT_TS = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def default_target(spark: SparkSession) -> str:
    """A new folder for the tables of one run."""
    return f"{shared_dir(spark).rstrip('/')}/telemetry_tables-{uuid.uuid4().hex}"


def table_paths(target: str) -> dict[str, str]:
    """Where each of the eight tables lies below ``target``."""
    return {name: f"{target.rstrip('/')}/{name}" for name in TABLES}


def refresh_tables(spark: SparkSession, lines: DataFrame, target: str,
                   run_id: str, snapshot_ts: _dt.datetime,
                   metrics: dict[str, int] | None = None) -> dict[str, str]:
    """Write the eight tables below ``target``; returns their paths.

    When ``metrics`` is a dict it receives, for each named expectation, the
    number of deduplicated readings that fail it, observed while the tagged
    copy is written (no extra pass over the data).
    """
    paths = table_paths(target)
    read = spark.read.parquet

    write_table(L.bronze(lines, run_id, snapshot_ts), paths["bronze_snapshot"])
    bronze = read(paths["bronze_snapshot"])

    # Typing and deduplication run once; both silver halves come from one
    # stored, tagged copy.
    tagged_path = f"{target.rstrip('/')}/_staging/tagged-{uuid.uuid4().hex}"
    observation = Observation("expectations")
    failures = [
        F.count_if(~e.column()).alias(e.name) for e in TELEMETRY_EXPECTATIONS
    ]
    write_table(L.Layers(bronze).tagged.observe(observation, *failures), tagged_path)
    if metrics is not None:
        metrics.update(observation.get)
    tagged = read(tagged_path)
    write_table(q.valid_rows(tagged), paths["silver_valid"])
    write_table(q.quarantined_rows(tagged), paths["silver_quarantine"])
    remove_written(spark, tagged_path)
    write_dependents(spark, paths)
    return paths


def write_dependents(spark: SparkSession, paths: dict[str, str]) -> None:
    """Write the missing, imputed and gold tables that follow from the stored
    valid and quarantined readings."""
    read = spark.read.parquet
    valid = read(paths["silver_valid"])
    quarantine = read(paths["silver_quarantine"])

    # The fill plan has one row per missing slot; both gap tables come
    # from one stored copy of it.
    gaps = L.Layers(None, valid=valid, checkpoint=("fill_plan",))
    write_table(gaps.fill_plan.select(*gaps.spec.day_keys, "missing_timestamp"), paths["silver_missing"])
    write_table(gaps.imputed, paths["silver_imputed"])
    missing = read(paths["silver_missing"])
    imputed = read(paths["silver_imputed"])

    gold = L.Layers(None, imputed=imputed)
    write_table(gold.summary, paths["gold_summary"])
    summary = read(paths["gold_summary"])
    write_table(L.anomalies_from(imputed, summary), paths["gold_anomalies"])
    write_table(L.quality_counts(valid, quarantine, missing), paths["gold_quality"])


def refresh_from_csv(spark: SparkSession, folder: str, target: str, run_id: str,
                     snapshot_ts: _dt.datetime, metrics: dict[str, int] | None = None) -> dict[str, str]:
    """``refresh_tables`` for the CSV files below ``folder``.

    Every run reads all files anew.  Files do not say when a line was appended,
    so all lines count as appended at ``snapshot_ts``, and ``source_file`` is the
    path below the folder.
    """
    lines = read_csv_snapshot(spark, folder, strip_prefix=folder).withColumn("appended_at", F.lit(snapshot_ts).cast("timestamp"))
    return refresh_tables(spark, lines, target, run_id, snapshot_ts, metrics)


def register_tables(spark: SparkSession, schema: str, paths: dict[str, str]) -> None:
    """Publish written tables in the session catalog as ``schema.name``
    external tables, each with its comment; a rerun replaces the entries
    (the data stays where it was written)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for name, path in paths.items():
        comment = TABLE_COMMENTS[name].replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
        spark.sql(
            f"CREATE TABLE `{schema}`.`{name}` USING parquet LOCATION '{path}' COMMENT '{comment}'"
        )


def full_refresh(spark: SparkSession, root: str, target: str | None = None,
                 run_id: str = DEFAULT_RUN_ID,
                 snapshot_ts: _dt.datetime = DEFAULT_SNAPSHOT_TS,
                 catalog_schema: str | None = None) -> DataFrame:
    """Rebuild all eight tables from the current snapshot; one row per
    table with its row count.  Tables go below ``target``, by default a
    folder below the cluster's ``spark.checkpoint.dir``; with
    ``catalog_schema`` they are also published as commented catalog
    tables."""
    paths = refresh_tables(spark, landed_lines(spark, root), target or default_target(spark),
                           run_id, snapshot_ts)
    if catalog_schema:
        register_tables(spark, catalog_schema, paths)
    counts = [
        spark.read.parquet(paths[name]).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
        for name in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def default_cutoff(lines: DataFrame, days_back: int = 7) -> Column:
    """A cut-off a week before the latest appended line, as a scalar
    subquery so it is computed inside the job."""
    return lines.select(F.max("appended_at") - F.make_dt_interval(F.lit(days_back))).scalar()


def _cutoff_col(lines: DataFrame, cutoff: _dt.datetime | None) -> Column:
    return default_cutoff(lines) if cutoff is None else F.lit(cutoff).cast("timestamp")


def refresh_as_of_cutoff(spark: SparkSession, root: str,
                         cutoff: _dt.datetime | None = None) -> DataFrame:
    """The gold quality table as it stood for the lines appended up to
    ``cutoff`` (default: a week before the latest appended line)."""
    lines = landed_lines(spark, root)
    snapshot = lines.filter(F.col("appended_at") <= _cutoff_col(lines, cutoff))
    return L.Layers(snapshot, checkpoint=L.SHARED).quality


def late_line_impact(spark: SparkSession, root: str,
                     cutoff: _dt.datetime | None = None) -> DataFrame:
    """Device-day summaries added, removed or changed by the lines appended
    after ``cutoff``: a full outer join of the summary before and after.

    Only devices with a later line are rebuilt.  Days whose readings hold the
    same power values in both versions are left out, since their statistics
    can differ by rounding alone."""
    lines = landed_lines(spark, root)
    limit = _cutoff_col(lines, cutoff)
    late = lines.filter(F.col("appended_at") > limit).select("turbine_id").distinct()
    # A shuffle by device would bring all lines of a device into one task, and deduplication would keep them there.
    lines = lines.join(F.broadcast(late), "turbine_id", "left_semi")
    keys = ["data_group", "turbine_id", "date"]

    def summary(rows: DataFrame) -> DataFrame:
        lay = L.Layers(rows, checkpoint=L.SHARED)
        values = lay.imputed.groupBy(*keys).agg(
            F.sum(F.xxhash64("power_output").cast("decimal(20,0)")).alias("power_values"))
        return lay.summary.join(values, keys)

    before, after = summary(lines.filter(F.col("appended_at") <= limit)), summary(lines)
    compared = [*L.DAY_METRICS, "power_values"]
    b = before.select(*keys, *[F.col(m).alias(f"{m}_before") for m in compared], F.lit(True).alias("__b"))
    a = after.select(*keys, *[F.col(m).alias(f"{m}_after") for m in compared], F.lit(True).alias("__a"))
    joined = b.join(a, keys, "full")
    differs = F.lit(False)
    for m in L.DAY_METRICS:
        differs = differs | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    change = (
        F.when(F.col("__b").isNull(), F.lit("added"))
        .when(F.col("__a").isNull(), F.lit("removed"))
        .when(differs & (F.col("power_values_before") != F.col("power_values_after")), F.lit("changed"))
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *keys, "change", "reading_count_before", "reading_count_after", "avg_power_before", "avg_power_after"
    )
