"""Power curves: binned baselines, deviations from them and linear fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import bounded_mean

from .stats import outlier_flag


def speed_bin(speed: str = "wind_speed", bin_width: float = 1.0) -> Column:
    """Integer bin of a speed: ``floor(speed / bin_width)``."""
    if bin_width <= 0:
        raise ValueError("bin width must be positive")
    return F.floor(F.col(speed) / F.lit(float(bin_width))).cast("int")


def curve_baseline(df: DataFrame, key: str = "turbine_id", speed: str = "wind_speed",
                   power: str = "power_output", bin_width: float = 1.0) -> DataFrame:
    """Power statistics per device and speed bin (one partial aggregate)."""
    return df.groupBy(F.col(key), speed_bin(speed, bin_width).alias("speed_bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        bounded_mean(power).alias("avg_power"),
        F.stddev_samp(power).alias("std_power"),
        F.min(power).alias("min_power"),
        F.max(power).alias("max_power"),
    )


def with_expected_power(df: DataFrame, baseline: DataFrame, key: str = "turbine_id",
                        speed: str = "wind_speed", bin_width: float = 1.0) -> DataFrame:
    """Readings with their bin and the bin's mean (``expected_power``) and
    spread, by an equi-join on device and bin."""
    binned = df.withColumn("speed_bin", speed_bin(speed, bin_width))
    base = baseline.select(key, "speed_bin", F.col("avg_power").alias("expected_power"),
                           F.col("std_power").alias("std_power"))
    return binned.join(base, [key, "speed_bin"], "inner")


def curve_outliers(df: DataFrame, baseline: DataFrame, sigmas: float = 2.0,
                   key: str = "turbine_id", speed: str = "wind_speed",
                   power: str = "power_output", bin_width: float = 1.0) -> DataFrame:
    """Readings more than ``sigmas`` bin standard deviations from their
    bin's mean power; bins with a single reading have no spread and flag
    nothing."""
    joined = with_expected_power(df, baseline, key, speed, bin_width)
    flag = outlier_flag(power, "expected_power", "std_power", sigmas)
    return joined.filter(F.col("std_power").isNotNull() & F.coalesce(flag, F.lit(False))).withColumn(
        "deviation", F.col(power) - F.col("expected_power")
    )


def linear_fit(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` per key, from one aggregate
    of moments.  Slope and intercept are NULL without two distinct ``x``;
    ``r2`` is the squared correlation, NULL when either side is constant."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        F.var_pop(x).alias("__vx"),
        F.var_pop(y).alias("__vy"),
        F.covar_pop(x, y).alias("__cxy"),
        F.avg(x).alias("__mx"),
        F.avg(y).alias("__my"),
    )
    slope = F.when(F.col("__vx") > 0, F.col("__cxy") / F.col("__vx"))
    return agg.select(
        F.col(key),
        F.col("reading_count"),
        slope.alias("slope"),
        (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
        F.when((F.col("__vx") > 0) & (F.col("__vy") > 0),
               F.pow(F.col("__cxy"), 2) / (F.col("__vx") * F.col("__vy"))).alias("r2"),
    )
