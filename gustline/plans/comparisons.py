"""Jobs that compare readings with other readings: of the same device some
hours on, of devices of the same model, or of the whole farm."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import MICROS_PER_SECOND, epoch_micros, floor_div, month_start, utc_date, utc_truncate
from ..operators import gaps
from ..operators.sweep import crowded_spans
from ..series import TELEMETRY
from ..sources.tables import landed_lines
from .layers import Layers
from .reports import registry_current_frame

HOUR_MICROS = 3600 * MICROS_PER_SECOND


def farm_wide_outages(spark: SparkSession, root: str, longest_days: int = 30) -> DataFrame:
    """Spans in which more than half of a farm's devices, and at least two,
    are silent at every moment.

    A device is silent from an hour after a reading until its next one.  Two
    readings more than ``longest_days`` days apart have no silence between
    them: the device was away, not cut off.  Devices count for the farm of
    their current registration.
    """
    readings = Layers(landed_lines(spark, root)).typed.where("timestamp IS NOT NULL AND turbine_id IS NOT NULL")
    farm = registry_current_frame(spark, root).select("turbine_id", "data_group")
    devices = (readings.select("turbine_id").distinct().join(farm, "turbine_id")
               .groupBy("data_group").agg(F.count(F.lit(1)).alias("device_count")))
    silent = (gaps.gaps_between_readings(readings.drop("data_group"), replace(TELEMETRY, keys=("turbine_id",)))
              .where(F.col("__gap_micros") <= longest_days * 24 * HOUR_MICROS).join(farm, "turbine_id")
              .select("data_group", F.timestamp_micros(epoch_micros("gap_after") + HOUR_MICROS).alias("start"),
                      F.col("gap_before").alias("end")))
    least = devices.select("data_group", F.greatest(F.floor(F.col("device_count") / 2) + 1, F.lit(2)).alias("least"))
    return crowded_spans(silent, "data_group", "start", "end", least).join(devices, "data_group").select(
        "data_group", F.col("span_start").alias("outage_start"), F.col("span_end").alias("outage_end"),
        "device_count", F.col("most").alias("max_silent_count"))


def fill_error_by_distance(spark: SparkSession, root: str, max_hours: int = 12) -> DataFrame:
    """How far a reading is from the one 1 to ``max_hours`` whole hours later
    on the same day: the error that carrying it forward so long would make.

    A series has at most one reading at a given minute and second of each hour,
    so windows over these hold 24 rows at most, however often a device reports.
    """
    if max_hours < 1:
        raise ValueError(f"max_hours must be at least 1, got {max_hours}")
    valid = Layers(landed_lines(spark, root)).valid
    micros = epoch_micros("timestamp")
    same = Window.partitionBy("data_group", "turbine_id", "date", "past_hour").orderBy("hour")
    measures = TELEMETRY.measures
    later = [F.struct(F.lit(h).alias("hours_ahead"), F.first(F.struct(*measures)).over(same.rangeBetween(h, h)).alias("later"))
             for h in range(1, min(max_hours, 23) + 1)]
    pairs = (valid.select("data_group", "turbine_id", "date", *measures, floor_div(micros, HOUR_MICROS).alias("hour"),
                          F.pmod(micros, F.lit(HOUR_MICROS)).alias("past_hour"))
             .select(*measures, F.array(*later).alias("ahead")).select(*measures, F.inline("ahead")).where("later IS NOT NULL"))

    def error(measure: str) -> Column:
        off = F.abs(F.col(measure) - F.col(f"later.{measure}"))
        return F.least(off, 360 - off) if measure == "wind_direction" else off

    errors = pairs.select("hours_ahead", F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), error(m).alias("error")) for m in measures))))
    found = errors.groupBy("hours_ahead", "measure").agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg("error").alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    rows = spark.range(1, max_hours + 1).select(
        F.col("id").cast("int").alias("hours_ahead"), F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    return rows.join(found, ["hours_ahead", "measure"], "left").withColumn(
        "pair_count", F.coalesce("pair_count", F.lit(0)))


def hourly_means(valid: DataFrame) -> DataFrame:
    """Mean power and wind speed per device and UTC clock hour."""
    return valid.groupBy("turbine_id", utc_truncate("timestamp", 3600).alias("hour")).agg(
        F.avg("power_output").alias("power"), F.avg("wind_speed").alias("speed"))


def peer_comparison_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each device's monthly power against that of the devices of the same
    farm and model in the same hours.

    The peers' mean in an hour is the group's sum less the device's own value,
    so devices are never paired.  Hours without a peer do not count.
    """
    registered = registry_current_frame(spark, root).where("model IS NOT NULL").select("turbine_id", "data_group", "model")
    group = Window.partitionBy("data_group", "model", "hour")
    others = F.count(F.lit(1)).over(group) - 1
    hours = hourly_means(Layers(landed_lines(spark, root)).valid).join(registered, "turbine_id").select(
        "turbine_id", "data_group", "model", month_start(utc_date("hour")).alias("month"), "power", "speed", others.alias("others"),
        *((F.sum(c).over(group) - F.col(c)).alias(f"others_{c}") for c in ("power", "speed"))).where("others > 0")
    months = hours.groupBy("turbine_id", "month", "data_group", "model").agg(
        F.count(F.lit(1)).alias("hour_count"),
        F.avg("power").alias("mean_power"), F.avg(F.col("others_power") / F.col("others")).alias("peer_power"),
        F.avg("speed").alias("mean_speed"), F.avg(F.col("others_speed") / F.col("others")).alias("peer_speed"))
    return months.withColumn("power_ratio", F.when(F.col("peer_power") != 0, F.col("mean_power") / F.col("peer_power")))
