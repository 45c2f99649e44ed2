"""Reports over the layered telemetry tables.

Each function takes a session and the folder holding the stored tables
(and sometimes parameters) and returns a lazily planned DataFrame.  They
reuse the layered frames of ``Layers``, so a report that needs valid rows,
gaps and anomalies plans typing and deduplication once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import MICROS_PER_SECOND, epoch_micros, local_date, month_start, utc_date, utc_truncate
from ..operators import curves, gaps, registry as reg, stats
from ..sources.lineage import farm_from_path
from ..sources.tables import farms, landed_lines, registry
from .layers import SHARED, Layers

SERIES = ("data_group", "turbine_id")
DAY = ("data_group", "turbine_id", "date")


def _layers(spark: SparkSession, root: str, shared: bool = True) -> Layers:
    """The preset; ``shared`` checkpoints tables read in several branches
    (see ``Layers``)."""
    return Layers(landed_lines(spark, root), checkpoint=SHARED if shared else ())


def registry_current_frame(spark: SparkSession, root: str) -> DataFrame:
    return reg.latest_per_key(registry(spark, root), "turbine_id", "updated_at")


# -- completeness and gaps -------------------------------------------------

def series_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Expected, observed, missing and filled hourly slots per device-day."""
    lay = _layers(spark, root)
    step = lay.spec.step_seconds * MICROS_PER_SECOND
    holes = lay.fill_plan.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("missing_count"),
        F.count_if("filled").alias("filled_count"),
    )
    expected = F.expr(f"(unix_micros(max_ts) - unix_micros(min_ts)) DIV {step} + 1")
    out = lay.bounds.join(holes, list(DAY), "left").select(
        *DAY,
        expected.cast("bigint").alias("expected_count"),
        F.col("reading_count").cast("bigint").alias("observed_count"),
        F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce("filled_count", F.lit(0)).cast("bigint").alias("filled_count"),
    )
    return out.withColumn(
        "completeness",
        (F.col("expected_count") - F.col("missing_count")) / F.col("expected_count"),
    )


def series_gaps_across_days(spark: SparkSession, root: str) -> DataFrame:
    """Gaps longer than an hour between consecutive valid readings of a
    device, across midnight and whole missing days too."""
    lay = _layers(spark, root)
    pairs = gaps.gaps_between_readings(lay.valid, lay.spec)
    secs = F.col("__gap_micros") / F.lit(MICROS_PER_SECOND)
    return pairs.select(
        *SERIES,
        "gap_after",
        "gap_before",
        F.floor(secs).cast("bigint").alias("gap_seconds"),
        (utc_date("gap_after") != utc_date("gap_before")).alias("crosses_midnight"),
        (F.ceil(secs / F.lit(3600.0)) - 1).cast("bigint").alias("missing_hours"),
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every device and reading time with several typed lines, and whether
    the copies disagree on the measures."""
    typed = _layers(spark, root, shared=False).typed.filter(
        F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull()
    )
    triple = F.struct("wind_speed", "wind_direction", "power_output")
    out = typed.groupBy("turbine_id", "timestamp").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct(triple).cast("bigint").alias("distinct_values"),
        F.count_distinct("data_group").cast("bigint").alias("group_count"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
    ).filter(F.col("copies") >= 2)
    return out.select(
        "turbine_id", "timestamp", "copies", "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"),
        "group_count", "first_appended_at", "last_appended_at",
    )


def hourly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each measure per device and UTC clock hour; direction is
    averaged as an angle."""
    valid = _layers(spark, root, shared=False).valid
    rad = F.radians("wind_direction")
    out = valid.groupBy(*SERIES, utc_truncate("timestamp", 3600).alias("hour_start")).agg(
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.sum(F.sin(rad)).alias("__s"),
        F.sum(F.cos(rad)).alias("__c"),
        F.avg("power_output").alias("avg_power_output"),
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
    )
    return out.select(
        *SERIES, "hour_start", "avg_wind_speed",
        stats.circular_mean_degrees(F.col("__s"), F.col("__c")).alias("avg_wind_direction"),
        "avg_power_output", "reading_count",
    )


# -- quality ----------------------------------------------------------------

def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined readings per farm, day and broken rule."""
    q = _layers(spark, root, shared=False).quarantine
    return q.groupBy("data_group", "date", "quarantine_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count")
    )


def quality_alerts(spark: SparkSession, root: str, max_quarantine_share: float = 0.05,
                   max_missing_share: float = 0.10) -> DataFrame:
    """Farm-days whose quarantined or missing share exceeds a threshold."""
    q = _layers(spark, root).quality.filter(F.col("date").isNotNull())
    total = F.col("valid_record_count") + F.col("quarantine_record_count") + F.col("missing_interval_count")
    shares = q.select(
        "data_group", "date",
        (F.col("quarantine_record_count") / total).alias("q_share"),
        (F.col("missing_interval_count") / total).alias("m_share"),
    )
    long = shares.select(
        "data_group", "date",
        F.expr(
            f"stack(2, 'quarantine', q_share, CAST({float(max_quarantine_share)} AS DOUBLE), "
            f"'missing', m_share, CAST({float(max_missing_share)} AS DOUBLE)) AS (alert, share, threshold)"
        ),
    )
    return long.filter(F.col("share") > F.col("threshold"))


def file_lineage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: farm id, line count, unparseable fields and append
    time range."""
    from .layers import typed as typed_rows

    rows = typed_rows(landed_lines(spark, root), keep_raw=True)
    bad_measure = (
        (F.col("_raw_wind_speed").isNotNull() & F.col("wind_speed").isNull())
        | (F.col("_raw_wind_direction").isNotNull() & F.col("wind_direction").isNull())
        | (F.col("_raw_power_output").isNotNull() & F.col("power_output").isNull())
    )
    return rows.groupBy("source_file").agg(
        farm_from_path(F.first("source_file")).alias("data_group"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if(F.col("_raw_timestamp").isNotNull() & F.col("timestamp").isNull()).cast("bigint").alias("bad_timestamp_count"),
        F.count_if(bad_measure).cast("bigint").alias("bad_measure_count"),
        F.count_if(F.col("turbine_id").isNull()).cast("bigint").alias("null_turbine_id_count"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
    )


def late_arrivals(spark: SparkSession, root: str, allowed_delay_hours: float = 48) -> DataFrame:
    """Per farm and reading day: lines, late lines and the largest delay."""
    typed = _layers(spark, root, shared=False).typed.filter(F.col("timestamp").isNotNull())
    delay_micros = epoch_micros("appended_at") - epoch_micros("timestamp")
    limit = int(allowed_delay_hours * 3600 * MICROS_PER_SECOND)
    return typed.groupBy("data_group", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if(delay_micros > F.lit(limit)).cast("bigint").alias("late_count"),
        F.floor(F.max(delay_micros) / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
    )


# -- statistics --------------------------------------------------------------

def daily_summary_valid(spark: SparkSession, root: str) -> DataFrame:
    """Power statistics per device-day over valid readings only."""
    return stats.summarize(_layers(spark, root, shared=False).valid, DAY, "power_output")


def daily_measure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every measure per device-day, one row per measure."""
    lay = _layers(spark, root, shared=False)
    return stats.long_form_stats(lay.valid, DAY, lay.spec.measures)


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every imputed reading with its day's mean, spread and anomaly flag."""
    f = _layers(spark, root).flagged
    return f.select(*SERIES, "timestamp", "date", "power_output", "is_imputed",
                    "avg_power", "std_power", "is_anomaly")


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Two-sigma anomalies per device-day, 0 when none."""
    return stats.count_flags(_layers(spark, root).flagged, DAY)


def monthly_device_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly roll-up per device of the imputed readings."""
    f = _layers(spark, root).flagged
    return f.groupBy(*SERIES, month_start("date").alias("month")).agg(
        F.count_distinct("date").cast("bigint").alias("day_count"),
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        F.count_if("is_imputed").cast("bigint").alias("filled_count"),
        F.count_if("is_anomaly").cast("bigint").alias("anomaly_count"),
        F.avg("power_output").alias("avg_power"),
        F.max("power_output").alias("max_power"),
    )


def anomaly_rate_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Share of each device's readings flagged as anomalies."""
    f = _layers(spark, root).flagged
    out = f.groupBy(*SERIES).agg(
        F.count("power_output").cast("bigint").alias("power_count"),
        F.count_if("is_anomaly").cast("bigint").alias("anomaly_count"),
        F.count_if(F.col("is_anomaly") & F.col("is_imputed")).cast("bigint").alias("filled_anomaly_count"),
    )
    return out.withColumn(
        "anomaly_rate",
        F.when(F.col("power_count") > 0, F.col("anomaly_count") / F.col("power_count")),
    )


def daily_summary_local_days(spark: SparkSession, root: str) -> DataFrame:
    """Power statistics per device on the farm's local calendar day."""
    valid = _layers(spark, root, shared=False).valid
    zones = farms(spark, root).select("data_group", "time_zone")
    with_zone = valid.join(F.broadcast(zones), "data_group", "left")
    day = local_date("timestamp", F.coalesce(F.col("time_zone"), F.lit("UTC")))
    return stats.summarize(with_zone.withColumn("local_date", day),
                           ("data_group", "turbine_id", "local_date"), "power_output")


def approx_daily_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of power per device-day.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error ``n / accuracy``, so a day of any size is summarised in
    parallel and the result is one of the day's values.
    """
    valid = _layers(spark, root, shared=False).valid
    out = valid.groupBy(*DAY).agg(
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        F.percentile_approx("power_output", [0.5, 0.95], accuracy).alias("__q"),
    )
    return out.select(*DAY, "reading_count", F.col("__q")[0].alias("p50_power"),
                      F.col("__q")[1].alias("p95_power"))


def approx_distinct_devices(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting devices per farm and day
    (HyperLogLog++ sketches merged across tasks)."""
    typed = _layers(spark, root, shared=False).typed.filter(
        F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull()
    )
    return typed.groupBy("data_group", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.approx_count_distinct("turbine_id", rsd).cast("bigint").alias("approx_devices"),
    )


# -- power curves --------------------------------------------------------------

def power_curve_baseline(spark: SparkSession, root: str, bin_width: float = 1.0) -> DataFrame:
    """Power statistics per device and one-metre-per-second speed bin."""
    return curves.curve_baseline(_layers(spark, root, shared=False).valid, bin_width=bin_width)


def power_curve_anomalies(spark: SparkSession, root: str, bin_width: float = 1.0) -> DataFrame:
    """Valid readings far from their device's power curve."""
    valid = _layers(spark, root).valid
    base = curves.curve_baseline(valid, bin_width=bin_width)
    out = curves.curve_outliers(valid, base, bin_width=bin_width)
    return out.select(*SERIES, "timestamp", "wind_speed", "power_output", "speed_bin",
                      "expected_power", "std_power", "deviation")


def underperformance_daily(spark: SparkSession, root: str, bin_width: float = 1.0) -> DataFrame:
    """Mean actual against mean expected power per device-day."""
    valid = _layers(spark, root).valid
    base = curves.curve_baseline(valid, bin_width=bin_width)
    joined = curves.with_expected_power(valid, base, bin_width=bin_width)
    out = joined.groupBy(*DAY).agg(
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        F.avg("expected_power").alias("mean_expected"),
        F.avg("power_output").alias("mean_actual"),
    )
    return out.withColumn(
        "performance_ratio",
        F.when(F.col("mean_expected") != 0, F.col("mean_actual") / F.col("mean_expected")),
    )


def device_power_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of power on wind speed per device (3-12 m/s)."""
    valid = _layers(spark, root, shared=False).valid.filter(F.col("wind_speed").between(3, 12))
    return curves.linear_fit(valid, "turbine_id", "wind_speed", "power_output")


# -- devices and farms --------------------------------------------------------

def busiest_device(valid: DataFrame) -> Column:
    """The device id with the most valid readings (ties: smallest id), as a
    scalar subquery."""
    ranked = valid.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("__n"))
    return ranked.orderBy(F.col("__n").desc(), F.col("turbine_id").asc()).limit(1).select("turbine_id").scalar()


def device_timeline(spark: SparkSession, root: str, turbine_id: str | None = None,
                    from_ts: _dt.datetime | None = None, to_ts: _dt.datetime | None = None) -> DataFrame:
    """One device's rows over a time range with their status: valid,
    filled, missing or quarantined.  Without ``turbine_id`` the device with
    the most valid readings is shown; a range end that is not given does not
    bound it.  The landed lines are filtered by device first, so only that
    device is deduplicated and filled."""
    lines = landed_lines(spark, root)
    device = F.lit(turbine_id) if turbine_id is not None else busiest_device(_layers(spark, root, shared=False).valid)
    lay = Layers(lines.filter(F.col("turbine_id") == device), checkpoint=SHARED)
    in_range = F.col("timestamp").isNotNull()
    if from_ts is not None:
        in_range = in_range & (F.col("timestamp") >= F.lit(from_ts).cast("timestamp"))
    if to_ts is not None:
        in_range = in_range & (F.col("timestamp") <= F.lit(to_ts).cast("timestamp"))
    imp = lay.imputed.filter(in_range).select(
        *SERIES, "timestamp",
        F.when(~F.col("is_missing_row"), F.lit("valid"))
        .when(F.col("is_imputed"), F.lit("filled"))
        .otherwise(F.lit("missing")).alias("status"),
        "wind_speed", "wind_direction", "power_output",
        F.lit(None).cast("string").alias("quarantine_reason"),
    )
    quar = lay.quarantine.filter(in_range).select(
        *SERIES, "timestamp", F.lit("quarantined").alias("status"),
        "wind_speed", "wind_direction", "power_output", "quarantine_reason",
    )
    return imp.unionByName(quar)


def device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid reading and latest appended line per device, and hours
    behind the fleet's latest reading (a scalar subquery, not a join)."""
    lay = _layers(spark, root)
    latest = lay.valid.select(F.max("timestamp")).scalar()
    seen = lay.valid.groupBy(*SERIES).agg(F.max("timestamp").alias("last_reading_ts"))
    appended = lay.typed.groupBy(*SERIES).agg(F.max("appended_at").alias("last_appended_at"))
    behind = F.floor((epoch_micros(latest) - epoch_micros("last_reading_ts")) / F.lit(3600 * MICROS_PER_SECOND))
    return seen.join(appended, list(SERIES), "left").select(
        *SERIES, "last_reading_ts", "last_appended_at", behind.cast("bigint").alias("hours_behind")
    )


def farm_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per farm id found in paths: files, devices, lines, time range,
    registered devices and whether the farm is known."""
    typed = _layers(spark, root, shared=False).typed
    per_farm = typed.groupBy("data_group").agg(
        F.count_distinct("source_file").cast("bigint").alias("file_count"),
        F.count_distinct("turbine_id").cast("bigint").alias("device_count"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.min("timestamp").alias("first_reading_ts"),
        F.max("timestamp").alias("last_reading_ts"),
    )
    registered = registry_current_frame(spark, root).groupBy("data_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("registered_count")
    )
    known = farms(spark, root).select("data_group", F.lit(True).alias("__known"))
    return per_farm.join(registered, "data_group", "left").join(known, "data_group", "left").select(
        "data_group", "file_count", "device_count", "line_count", "first_reading_ts", "last_reading_ts",
        F.coalesce("registered_count", F.lit(0)).cast("bigint").alias("registered_count"),
        F.coalesce("__known", F.lit(False)).alias("known_farm"),
    )


def farm_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Farm ids written in several text forms (``7`` and ``007``)."""
    lines = landed_lines(spark, root).withColumn("data_group", farm_from_path("source_file"))
    usable = lines.filter((F.length("data_group") >= 1) & (F.length("data_group") <= 18))
    per_text = usable.groupBy("data_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("source_file").cast("bigint").alias("file_count"),
    ).withColumn("farm_number", F.col("data_group").cast("bigint"))
    w = Window.partitionBy("farm_number")
    return per_text.withColumn("__forms", F.count(F.lit(1)).over(w)).filter("__forms >= 2").select(
        "farm_number", "data_group", "line_count", "file_count"
    )


def fleet_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide daily counts of devices and of valid, quarantined,
    missing, filled and anomalous readings."""
    lay = _layers(spark, root)
    # One pass over the flagged rows says all but the quarantined count.
    counts = {"devices": F.lit(1), "valid_count": F.count_if(~F.col("is_missing_row")), "quarantine_count": F.lit(0),
              "missing_count": F.count_if("is_missing_row"), "filled_count": F.count_if("is_imputed"),
              "anomaly_count": F.count_if("is_anomaly")}
    device_days = lay.flagged.groupBy(*DAY).agg(*(c.alias(n) for n, c in counts.items())).select("date", *counts)
    quarantined = lay.quarantine.where("date IS NOT NULL").groupBy("date").agg(F.count(F.lit(1)).alias("quarantine_count")).select(
        "date", *(F.col(n) if n == "quarantine_count" else F.lit(0).alias(n) for n in counts))
    return device_days.unionByName(quarantined).groupBy("date").agg(*(F.sum(n).cast("bigint").alias(n) for n in counts))


def worst_devices_top20(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The devices with the most missing hourly slots, with health counts.

    ``orderBy().limit()`` plans a top-k: every task keeps its own best
    ``top`` rows and only those are merged, so no task sees all series.
    """
    lay = _layers(spark, root)
    counts = _series_health(lay)
    best = counts.orderBy(F.col("missing_count").desc(), F.col("data_group").asc(),
                          F.col("turbine_id").asc()).limit(top)
    w = Window.orderBy(F.col("missing_count").desc(), F.col("data_group").asc(), F.col("turbine_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *SERIES, "missing_count",
                       "valid_count", "quarantine_count", "filled_count")


def _series_health(lay: Layers) -> DataFrame:
    tag = "__kind"
    parts = [
        lay.valid.select(*SERIES, F.lit("v").alias(tag)),
        lay.quarantine.select(*SERIES, F.lit("q").alias(tag)),
        lay.fill_plan.select(*SERIES, F.when(F.col("filled"), F.lit("mf")).otherwise(F.lit("m")).alias(tag)),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = union.groupBy(*SERIES).agg(
        F.count_if(F.col(tag).isin("m", "mf")).cast("bigint").alias("missing_count"),
        F.count_if(F.col(tag) == "v").cast("bigint").alias("valid_count"),
        F.count_if(F.col(tag) == "q").cast("bigint").alias("quarantine_count"),
        F.count_if(F.col(tag) == "mf").cast("bigint").alias("filled_count"),
    )
    return counts.filter(F.col("valid_count") > 0)


def unregistered_devices(spark: SparkSession, root: str) -> DataFrame:
    """Reporting devices with no registration or registered to another farm."""
    seen = _layers(spark, root, shared=False).valid.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("bigint").alias("reading_count")
    )
    current = registry_current_frame(spark, root).select(
        "turbine_id", F.col("data_group").alias("registered_group"), F.lit(True).alias("__reg")
    )
    joined = seen.join(current, "turbine_id", "left")
    issue = F.when(F.col("__reg").isNull(), F.lit("unregistered")).when(
        F.col("registered_group") != F.col("data_group"), F.lit("farm_mismatch")
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        *SERIES, "issue", "registered_group", "reading_count"
    )


def registry_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest registration of each device."""
    return registry_current_frame(spark, root).select(
        "turbine_id", "data_group", "model", "rated_power_mw", "hub_height_m", "commissioned_on",
        "latitude", "longitude", "status", "updated_at",
    )


def farm_daily_power(spark: SparkSession, root: str) -> DataFrame:
    """Devices, readings and mean and total power per farm and day."""
    valid = _layers(spark, root, shared=False).valid
    per_day = valid.groupBy("data_group", "date").agg(
        F.count_distinct("turbine_id").cast("bigint").alias("device_count"),
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        F.avg("power_output").alias("avg_power"),
        F.sum("power_output").alias("sum_power"),
    )
    names = farms(spark, root).select("data_group", "farm_name")
    return per_day.join(F.broadcast(names), "data_group", "left").select(
        "data_group", "date", "farm_name", "device_count", "reading_count", "avg_power", "sum_power"
    )


def capacity_factor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean power of each device as a share of its rated power."""
    daily = daily_summary_valid(spark, root)
    rated = registry_current_frame(spark, root).select("turbine_id", "rated_power_mw")
    out = daily.join(rated, "turbine_id", "left")
    cf = F.when((F.col("rated_power_mw").isNotNull()) & (F.col("rated_power_mw") != 0),
                F.col("avg_power") / F.col("rated_power_mw"))
    return out.select(*DAY, "avg_power", "rated_power_mw", cf.alias("capacity_factor"))


def farm_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy produced per farm and UTC day, in MWh: each device's mean
    power over a clock hour counts as that hour's energy, summed over the
    device-hours with valid readings (hours without any are not
    estimated).  Two partial aggregates: per device-hour, then per farm-day."""
    valid = _layers(spark, root, shared=False).valid
    hourly = valid.groupBy(*SERIES, utc_truncate("timestamp", 3600).alias("hour_start")).agg(
        F.avg("power_output").alias("mw")
    )
    return hourly.groupBy("data_group", utc_date("hour_start").alias("date")).agg(
        F.count_distinct("turbine_id").cast("bigint").alias("device_count"),
        F.count(F.lit(1)).cast("bigint").alias("device_hours"),
        F.sum("mw").alias("energy_mwh"),
    )
