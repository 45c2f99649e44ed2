"""Runnable jobs: each takes a Spark session and the folder holding the
stored tables, and returns a DataFrame.

Every job reads the whole landed-line table (and, where it needs them, the
device registry and the farm list) and declares its plan lazily; nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.rules import TELEMETRY_EXPECTATIONS
from ..operators import gaps, quality
from ..series import TELEMETRY
from ..sources.tables import landed_lines, shared_dir, write_table
from . import layers as L

# Fixed stamp values used when a job is run without explicit ones, so that
# reruns over the same input give identical tables.
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000000"
DEFAULT_SNAPSHOT_TS = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def layers_for(spark: SparkSession, root: str, shared: bool = True) -> L.Layers:
    """The preset over the landed lines.  ``shared`` checkpoints the tagged
    and imputed tables when built, for jobs that read them in several
    branches; single-branch jobs stay fully lazy."""
    return L.Layers(landed_lines(spark, root), checkpoint=L.SHARED if shared else ())


def _published(table: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write a table and return the stored one.  It replaces what ``target``
    holds; without a target it goes to a new folder below the shared one."""
    path = target or f"{shared_dir(table.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    write_table(table, path)
    return table.sparkSession.read.parquet(path)


# -- bronze ---------------------------------------------------------------

def bronze_snapshot(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID,
                    snapshot_ts: _dt.datetime = DEFAULT_SNAPSHOT_TS,
                    target: str | None = None) -> DataFrame:
    """Every landed line with its farm id from the path and one run stamp."""
    return _published(L.bronze(landed_lines(spark, root), run_id, snapshot_ts), "bronze_snapshot", target)


def bronze_snapshot_per_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with the query time and a fresh random id per row."""
    return L.bronze_per_row_ids(landed_lines(spark, root))


# -- silver ---------------------------------------------------------------

def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line typed: UTC time, double measures, UTC date."""
    return layers_for(spark, root, shared=False).typed


def deduplicated_readings(spark: SparkSession, root: str) -> DataFrame:
    """One typed reading per device and reading time (latest line wins)."""
    return layers_for(spark, root, shared=False).deduplicated


def silver_valid(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deduplicated readings that break none of the eleven rules."""
    return _published(layers_for(spark, root, shared=False).valid, "silver_valid", target)


def silver_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deduplicated readings that break a rule, with the first one broken."""
    return _published(layers_for(spark, root, shared=False).quarantine, "silver_quarantine", target)


def silver_valid_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated readings kept by the four named expectations alone."""
    return layers_for(spark, root, shared=False).valid_as_coded


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed counts of each named expectation."""
    m = quality.expectation_metrics(layers_for(spark, root, shared=False).deduplicated, TELEMETRY_EXPECTATIONS)
    return m.select("expectation", "passed", "failed")


def expectation_metrics_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Failed counts of each named expectation per farm and day."""
    m = quality.expectation_metrics(
        layers_for(spark, root, shared=False).deduplicated, TELEMETRY_EXPECTATIONS, ("data_group", "date")
    )
    return m.select("data_group", "date", "expectation", "failed", "total")


def silver_missing(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly slots with no valid reading inside each device-day's range."""
    return _published(layers_for(spark, root).missing, "silver_missing", target)


def silver_imputed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid readings plus placeholders, runs of up to three filled."""
    return _published(L.Layers(landed_lines(spark, root), checkpoint=("tagged",)).imputed, "silver_imputed", target)


# -- gold -----------------------------------------------------------------

def gold_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily power statistics and anomaly count over the imputed readings."""
    return _published(layers_for(spark, root).summary, "gold_summary", target)


def gold_anomalies(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Imputed readings more than two standard deviations from their day's mean."""
    return _published(layers_for(spark, root).anomalies, "gold_anomalies", target)


def gold_quality(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid, quarantined and missing counts per farm and day."""
    return _published(layers_for(spark, root).quality, "gold_quality", target)


# -- gap analysis ----------------------------------------------------------

def observed_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last valid reading and reading count per device-day."""
    return layers_for(spark, root, shared=False).bounds


def expected_time_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every expected hourly slot of each device-day, marked observed or not."""
    g = layers_for(spark, root).grid
    return g.select("data_group", "turbine_id", "date", "expected_timestamp", "observed")


def missing_intervals_by_step(spark: SparkSession, root: str, step_seconds: int = 3600) -> DataFrame:
    """Missing slots per device-day for a caller-given positive step."""
    if int(step_seconds) <= 0:
        raise ValueError(f"step must be a positive number of seconds, got {step_seconds}")
    spec = TELEMETRY.with_step(int(step_seconds))
    lay = L.Layers(landed_lines(spark, root), spec=spec, checkpoint=L.SHARED)
    return lay.missing


def gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of consecutive missing slots, with size and fill."""
    lay = layers_for(spark, root)
    runs = gaps.gap_runs(lay.fill_plan, lay.spec)
    return runs.select("data_group", "turbine_id", "date", "gap_start", "gap_end", "gap_size", "filled")


def last_observation_unlimited(spark: SparkSession, root: str) -> DataFrame:
    """Latest known value of each measure at every reading and missing slot."""
    lay = layers_for(spark, root)
    return gaps.carry_forward(lay.valid, lay.fill_plan, lay.spec)
