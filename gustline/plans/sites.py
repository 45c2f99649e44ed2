"""Jobs that need the registry's positions and ratings: wind sensors against
their neighbours, farm production, lasting drops in output, misspelled ids."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import epoch_micros, month_start, utc_date, utc_truncate
from ..operators import curves, registry as reg
from ..sources.tables import landed_lines, registry, shared_dir, stored, write_table
from .comparisons import HOUR_MICROS, hourly_means
from .layers import Layers
from .reports import registry_current_frame

EARTH_KM = 6371.0
#: Sums and ratios closer than this are equal.
ROUNDING = 1e-9


def close_pairs(places: DataFrame, key: str, within_km: float) -> DataFrame:
    """``key`` and ``neighbour`` of all places at most ``within_km`` apart on
    the sphere, in both directions.

    Places are points in space, dealt into cubes as wide as the distance.  Two
    close places lie in the same cube or in cubes that touch, wherever on the
    globe they are, so only these are compared.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = places.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        key, (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_KM * F.sin(lat)).alias("z"))
    cubes = [F.floor(F.col(c) / within_km) for c in "xyz"]
    own = point.select("*", *(c.alias(f"c{i}") for i, c in enumerate(cubes)))
    around = point.select(F.col(key).alias("neighbour"), *(F.col(c).alias(f"{c}2") for c in "xyz"), *(c.alias(f"c{i}") for i, c in enumerate(cubes)))
    for i in range(3):
        around = around.withColumn(f"c{i}", F.explode(F.array(*(F.col(f"c{i}") + step for step in (-1, 0, 1)))))
    chord = F.sqrt(sum((F.col(c) - F.col(f"{c}2")) ** 2 for c in "xyz"))
    longest = 2 * EARTH_KM * math.sin(min(within_km / (2 * EARTH_KM), math.pi / 2))
    return own.join(around, ["c0", "c1", "c2"]).where((F.col(key) != F.col("neighbour")) & (chord <= longest)).select(key, "neighbour")


def neighbour_wind_check(spark: SparkSession, root: str, within_km: float = 5.0, sigmas: float = 2.0) -> DataFrame:
    """Daily wind speed of each device against devices close by, in the same
    hours, and whether that day's ratio strays from the device's usual one."""
    pairs = close_pairs(registry_current_frame(spark, root), "turbine_id", within_km)
    beside = pairs.groupBy("neighbour").agg(F.collect_list("turbine_id").alias("beside"))
    hours = stored(hourly_means(Layers(landed_lines(spark, root)).valid).select("turbine_id", "hour", "speed"))
    # All devices of an hour lie together before each speed is handed to the
    # devices around it, so these many copies are averaged where they arise.
    hours = hours.repartition("hour")
    around = (hours.withColumnRenamed("turbine_id", "neighbour").join(F.broadcast(beside), "neighbour")
              .select("hour", F.explode("beside").alias("turbine_id"), "speed")
              .groupBy("turbine_id", "hour").agg(F.avg("speed").alias("around")))
    days = hours.join(around, ["turbine_id", "hour"]).groupBy("turbine_id", utc_date("hour").alias("date")).agg(
        F.count(F.lit(1)).alias("hour_count"), F.avg("speed").alias("mean_speed"), F.avg("around").alias("neighbour_speed"))
    device = Window.partitionBy("turbine_id")
    ratio = days.withColumn("speed_ratio", F.when(F.col("neighbour_speed") != 0, F.col("mean_speed") / F.col("neighbour_speed")))
    usual = ratio.select("*", F.avg("speed_ratio").over(device).alias("usual"), F.stddev_samp("speed_ratio").over(device).alias("spread"))
    strays = F.coalesce(F.abs(F.col("speed_ratio") - F.col("usual")) > sigmas * F.col("spread") + ROUNDING, F.lit(False))
    return usual.withColumn("is_anomaly", strays).drop("usual", "spread")


def performance_change_points(spark: SparkSession, root: str, least_score: float = 2.0) -> DataFrame:
    """The day after which each device gives less power than its own power
    curve, and how clear the drop is.

    A device's daily surplus over its curve is added up day by day; the sum
    turns down where output dropped.  Readings are reduced to sums per day and
    speed bin first, from which the curve follows, so they are never joined.
    """
    valid = Layers(landed_lines(spark, root)).valid
    bins = valid.groupBy("turbine_id", "date", curves.speed_bin().alias("speed_bin")).agg(
        F.sum("power_output").alias("power"), F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy("turbine_id", "speed_bin")
    expected = F.col("n") * (F.sum("power").over(same) / F.sum("n").over(same))
    days = bins.withColumn("expected", expected).groupBy("turbine_id", "date").agg(
        F.sum("power").alias("power"), F.sum("expected").alias("expected")).withColumn("surplus", F.col("power") - F.col("expected"))

    device = Window.partitionBy("turbine_id")
    running = F.sum("surplus").over(device.orderBy("date"))
    ahead = days.withColumn("running", F.when(F.col("date") < F.max("date").over(device), F.when(F.abs(running) > ROUNDING, running).otherwise(0.0)))
    ahead = ahead.withColumn("most", F.max("running").over(device))
    turning = F.min(F.when(F.col("running") >= F.col("most") - ROUNDING, F.col("date"))).over(device)
    ahead = ahead.withColumn("later", F.col("date") > turning)

    def ratio(later: bool):
        of = lambda c: F.sum(F.when(F.col("later") == later, F.col(c)))
        return F.when(of("expected") != 0, of("power") / of("expected"))

    even = F.max("surplus") - F.min("surplus") <= ROUNDING
    score = F.when(even, 0.0).otherwise(F.max("most") / (F.stddev_samp("surplus") * F.sqrt(F.count(F.lit(1)))))
    return ahead.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("day_count"), F.min(F.when(F.col("later"), F.col("date"))).alias("change_date"),
        ratio(False).alias("ratio_before"), ratio(True).alias("ratio_after"), score.alias("score"),
        (score > least_score).alias("dropped")).where("day_count > 1")


def farm_production_monthly(spark: SparkSession, root: str, longest_days: int = 30) -> DataFrame:
    """Metered and estimated energy per farm and month, and the capacity factor.

    Every device-hour counts with the registration in force at its start, so a
    later one leaves earlier months as they were.  An hour without readings,
    between two readings at most ``longest_days`` days apart, is estimated from
    the farm's load in that hour; without any metered device it stays open.
    """
    hours = Layers(landed_lines(spark, root)).valid.groupBy("turbine_id", utc_truncate("timestamp", 3600).alias("hour")).agg(
        F.avg("power_output").alias("metered"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    device = Window.partitionBy("turbine_id").orderBy("hour")
    after = epoch_micros(F.lead("first").over(device)) - epoch_micros("last")
    until = F.when(after <= longest_days * 24 * HOUR_MICROS, F.lead("hour").over(device)).otherwise(F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    # The hour itself, then those up to the next one with readings.
    slots = F.transform(F.sequence(F.lit(0), ((epoch_micros("until") - epoch_micros("hour")) / HOUR_MICROS - 1).cast("int")),
                        lambda i: F.struct(F.timestamp_micros(epoch_micros("hour") + i * HOUR_MICROS).alias("hour"),
                                           F.when(i == 0, F.col("metered")).alias("metered")))
    slot = hours.withColumn("until", until).select("turbine_id", F.inline(slots))

    columns = ("turbine_id", "data_group", "rated_power_mw", "status", "updated_at")
    versions = reg.merge_history(None, registry(spark, root), "turbine_id", "updated_at", columns)
    first = F.col("valid_from") == F.min("valid_from").over(Window.partitionBy("turbine_id"))
    versions = versions.withColumn("first", first)
    in_force = (F.col("first") | (F.col("valid_from") <= F.col("hour"))) & (F.col("valid_to").isNull() | (F.col("hour") < F.col("valid_to")))
    rated = F.col("rated_power_mw")
    known = slot.join(versions, "turbine_id").where(in_force & (rated > 0) & (rated < float("inf")))

    farm = Window.partitionBy("data_group", "hour")
    metered = F.col("metered").isNotNull()
    load = F.sum("metered").over(farm) / F.sum(F.when(metered, rated)).over(farm)
    rows = known.withColumn("load", load).where(metered | ~F.col("status").eqNullSafe("decommissioned")).select(
        "data_group", month_start(utc_date("hour")).alias("month"), rated.alias("rated"), "metered",
        F.when(~metered, rated * F.col("load")).alias("estimated"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    used = F.sum(F.when(F.coalesce("metered", "estimated").isNotNull(), F.col("rated")))
    return rows.groupBy("data_group", "month").agg(
        F.count("metered").alias("metered_hours"), F.count("estimated").alias("estimated_hours"),
        F.count_if(F.coalesce("metered", "estimated").isNull()).alias("open_hours"),
        total("metered").alias("metered_mwh"), total("estimated").alias("estimated_mwh"),
        ((total("metered") + total("estimated")) / used).alias("capacity_factor"))


def device_id_recovery(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid readings under a misspelled device id, and the registered device
    that each belongs to.

    Ids are alike if they differ only in blanks around them and in the case of
    A to Z.  A reading is ``recovered`` if the device has none at that time,
    else ``taken``; it is ``ambiguous`` if several devices are alike.  The
    recovered readings are also written to ``target`` under their registered id
    (by default to a new table below the shared folder).
    """
    plain = lambda c: F.translate(F.btrim(F.col(c), F.lit(" \t\r\n")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ids = registry(spark, root).select("turbine_id").distinct()
    alike = ids.groupBy(plain("turbine_id").alias("plain")).agg(
        F.min("turbine_id").alias("registered_id"), F.count(F.lit(1)).alias("devices"))
    valid = Layers(landed_lines(spark, root), checkpoint=("tagged",)).valid
    lost = (valid.join(ids, "turbine_id", "left_anti").withColumn("plain", plain("turbine_id")).join(alike, "plain")
            .withColumn("registered_id", F.when(F.col("devices") == 1, F.col("registered_id"))))
    held = valid.select(F.col("turbine_id").alias("registered_id"), "timestamp", F.lit(True).alias("held"))
    place = F.row_number().over(Window.partitionBy("registered_id", "timestamp").orderBy(F.desc_nulls_last("appended_at"), "turbine_id"))
    outcome = (F.when(F.col("registered_id").isNull(), "ambiguous").when(F.col("held") | (F.col("place") > 1), "taken")
               .otherwise("recovered"))
    judged = lost.join(held, ["registered_id", "timestamp"], "left").withColumn("place", place).select(
        "turbine_id", "timestamp", "registered_id", outcome.alias("outcome"), "wind_speed", "wind_direction", "power_output")
    path = target or f"{shared_dir(spark).rstrip('/')}/recovered_readings-{uuid.uuid4().hex}"
    judged = stored(judged)
    write_table(judged.where("outcome = 'recovered'").select(
        F.col("registered_id").alias("turbine_id"), "timestamp", "wind_speed", "wind_direction", "power_output"), path)
    return judged
