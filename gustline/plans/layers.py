"""The telemetry preset: bronze, silver and gold tables as DataFrames.

``Layers`` wraps one frame of landed lines and exposes every table as a
lazily built, memoised DataFrame.  Tables that depend on each other share
the very same DataFrame objects, so within one query Spark reuses the
shuffles they have in common (typing and deduplication are planned once and
feed both the valid and the quarantine half).

Only this module knows the telemetry column names, rules and limits; the
operators it calls take them as parameters.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_number, parse_utc_timestamp, utc_date
from ..functions.rules import TELEMETRY_EXPECTATIONS, TELEMETRY_RULES
from ..operators import clean, gaps, quality, stats
from ..series import RAW_TEXT_COLUMNS, TELEMETRY, TYPED_COLUMNS, SeriesSpec
from ..sources.lineage import farm_from_path, with_ingestion_stamp, with_per_row_ids
from ..sources.tables import stored

BRONZE_COLUMNS = (
    "source_file", *RAW_TEXT_COLUMNS, "appended_at", "data_group",
    "snapshot_ingestion_ts", "pipeline_run_id",
)
IMPUTED_COLUMNS = (*TYPED_COLUMNS, "is_missing_row", "is_imputed")
DAY_METRICS = ("min_power", "max_power", "avg_power", "std_power", "reading_count", "anomaly_count")
SUMMARY_COLUMNS = ("data_group", "turbine_id", "date", *DAY_METRICS)
MAX_GAP_STEPS = 3
SIGMAS = 2.0
# Tables that multi-branch jobs checkpoint (see ``Layers``).
SHARED = ("tagged", "imputed")


def bronze(lines: DataFrame, run_id: str, snapshot_ts: _dt.datetime | Column) -> DataFrame:
    """Landed lines unchanged, with the farm id from the path, one snapshot
    time and one run id for the whole run."""
    out = with_ingestion_stamp(lines.withColumn("data_group", farm_from_path("source_file")),
                               run_id, snapshot_ts)
    return out.select(*BRONZE_COLUMNS)


def bronze_per_row_ids(lines: DataFrame) -> DataFrame:
    """Landed lines stamped per row: the query's current time and a random
    id on every row, for consumers that expect a unique id per line."""
    out = with_per_row_ids(lines.withColumn("data_group", farm_from_path("source_file")))
    return out.select(*BRONZE_COLUMNS)


def typed(lines: DataFrame, spec: SeriesSpec = TELEMETRY, keep_raw: bool = False) -> DataFrame:
    """Typed readings: UTC time, double measures, UTC date, lineage kept."""
    if "data_group" not in lines.columns:
        lines = lines.withColumn("data_group", farm_from_path("source_file"))
    out = clean.standardize(lines, spec, keep_raw=keep_raw)
    raw = [c for c in out.columns if c.startswith(clean.RAW_PREFIX)] if keep_raw else []
    return out.select(*TYPED_COLUMNS, *raw)


def timed(lines: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """Landed lines with their time parsed and the other texts as they came,
    under ``_raw_`` names: all that deduplication needs to know of a line."""
    farm = ["data_group"] if "data_group" in lines.columns else []
    return lines.select(
        "source_file", *farm, "turbine_id", "appended_at",
        *[F.col(c).alias(f"{clean.RAW_PREFIX}{c}") for c in (spec.time, *spec.measures)],
        parse_utc_timestamp(spec.time).alias(spec.time),
    )


def survivors(rows: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """One typed reading per (device id, reading time) of ``timed`` rows, with
    its raw texts.

    Measures, date and farm follow from the texts, so they are derived for the
    survivors alone and do not take part in the shuffle.
    """
    raw = [f"{clean.RAW_PREFIX}{c}" for c in (spec.time, *spec.measures)]
    order = clean.survivor_order("appended_at", ("source_file", *raw))
    kept = clean.deduplicate(rows, ("turbine_id", spec.time), order)
    if "data_group" not in rows.columns:
        kept = kept.withColumn("data_group", farm_from_path("source_file"))
    measures = {m: parse_number(f"{clean.RAW_PREFIX}{m}") for m in spec.measures}
    return kept.withColumns({**measures, spec.date: utc_date(spec.time)})


def deduplicated(lines: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """One typed reading per (device id, reading time).

    The survivor is the line appended last; ties go to the smallest file
    path, then to the smallest raw time and measure texts (byte order, NULL
    last).  NULL keys are equal, so a device's unparseable-time lines
    collapse to one.
    """
    return survivors(timed(lines, spec), spec).select(*TYPED_COLUMNS)


class Layers:
    """Every table of the telemetry preset over one frame of landed lines.

    ``lines`` has the columns of a landed CSV line (``source_file``, the
    five text fields, ``appended_at``); a bronze frame works too.
    """

    def __init__(self, lines: DataFrame | None, spec: SeriesSpec = TELEMETRY,
                 max_gap_steps: int = MAX_GAP_STEPS, sigmas: float = SIGMAS,
                 checkpoint: tuple[str, ...] = (), **stored: DataFrame):
        """``stored`` seeds tables that were already materialised (for
        example ``valid=spark.read.parquet(...)``); downstream tables are
        then derived from them instead of from ``lines``.

        ``checkpoint`` names tables (``tagged``, ``fill_plan``, ``imputed``) to store
        below the checkpoint folder when first built.  A job whose plan reads a
        table in several branches otherwise recomputes it per branch:
        each branch keeps different columns, so Spark cannot share the
        shuffle.  The stored copy also cuts the lineage there.
        """
        self.lines = lines
        self.spec = spec
        self.max_gap_steps = max_gap_steps
        self.sigmas = sigmas
        self.checkpoint = tuple(checkpoint)
        for name, frame in stored.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown table {name!r}")
            self.__dict__[name] = frame

    def _kept(self, name: str, frame: DataFrame) -> DataFrame:
        return stored(frame) if name in self.checkpoint else frame

    # -- silver ---------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        return typed(self.lines, self.spec)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return deduplicated(self.lines, self.spec)

    @cached_property
    def tagged(self) -> DataFrame:
        """Deduplicated readings with the first broken rule (NULL if none)."""
        return self._kept("tagged", quality.tag_violations(self.deduplicated, TELEMETRY_RULES))

    @cached_property
    def valid(self) -> DataFrame:
        return quality.valid_rows(self.tagged)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantined_rows(self.tagged)

    @cached_property
    def valid_as_coded(self) -> DataFrame:
        """Rows kept by the four named expectations alone (no id rule)."""
        return quality.expect_or_drop(self.deduplicated, TELEMETRY_EXPECTATIONS)

    # -- gaps -----------------------------------------------------------
    @cached_property
    def bounds(self) -> DataFrame:
        return gaps.observed_bounds(self.valid, self.spec)

    @cached_property
    def slot_summary(self) -> DataFrame:
        return gaps.slot_summary(self.valid, self.spec)

    @cached_property
    def missing(self) -> DataFrame:
        return self.fill_plan.select(*self.spec.day_keys, "missing_timestamp")

    @cached_property
    def grid(self) -> DataFrame:
        return gaps.grid_with_observed(self.bounds, self.slot_summary, self.spec)

    @cached_property
    def fill_plan(self) -> DataFrame:
        return self._kept("fill_plan", gaps.fill_plan(self.slot_summary, self.spec, self.max_gap_steps))

    @cached_property
    def imputed(self) -> DataFrame:
        return self._kept("imputed", gaps.impute(self.valid, self.fill_plan, self.spec).select(*IMPUTED_COLUMNS))

    # -- gold -----------------------------------------------------------
    @cached_property
    def flagged(self) -> DataFrame:
        """Imputed rows with their day's statistics and the anomaly flag."""
        joined = stats.with_group_stats(self.imputed, self.spec.day_keys, "power_output")
        return joined.withColumn(
            "is_anomaly", stats.outlier_flag("power_output", "avg_power", "std_power", self.sigmas)
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Daily statistics and anomaly count per series-day.

        The flagged rows already lie together by series-day; the statistics ride along with ``any_value``.
        """
        return self.flagged.groupBy(*self.spec.day_keys).agg(
            *[F.any_value(c).alias(c) for c in ("min_power", "max_power", "avg_power", "std_power", "reading_count")],
            F.count_if(F.col("is_anomaly")).cast("bigint").alias("anomaly_count"),
        ).select(*SUMMARY_COLUMNS)

    @cached_property
    def anomalies(self) -> DataFrame:
        """Anomalous imputed rows with the six metrics of their day.  The
        day's anomalies are counted among these rows alone."""
        day = Window.partitionBy(*self.spec.day_keys)
        hits = self.flagged.filter(F.col("is_anomaly")).withColumn("anomaly_count", F.count(F.lit(1)).over(day))
        return hits.select(*IMPUTED_COLUMNS, *DAY_METRICS, F.lit(True).alias("is_anomaly"))

    @cached_property
    def quality(self) -> DataFrame:
        """Valid, quarantined and missing counts per farm and day."""
        return quality_counts(self.valid, self.quarantine, self.missing)


def anomalies_from(imputed: DataFrame, summary: DataFrame, spec: SeriesSpec = TELEMETRY,
                   sigmas: float = SIGMAS) -> DataFrame:
    """Imputed rows whose power is more than ``sigmas`` standard deviations
    from their day's mean, with the day's six metrics and ``is_anomaly``."""
    joined = imputed.join(summary, list(spec.day_keys), "inner")
    hit = stats.outlier_flag("power_output", "avg_power", "std_power", sigmas)
    return joined.filter(F.coalesce(hit, F.lit(False))).select(
        *IMPUTED_COLUMNS, *DAY_METRICS, F.lit(True).alias("is_anomaly")
    )


def quality_counts(valid: DataFrame, quarantine: DataFrame, missing: DataFrame) -> DataFrame:
    counts = quality.status_counts(
        {
            "valid_record_count": valid,
            "quarantine_record_count": quarantine,
            "missing_interval_count": missing,
        },
        ("data_group", "date"),
    )
    return counts.select("data_group", "date", "valid_record_count",
                         "quarantine_record_count", "missing_interval_count")
