"""Daily statistics, baselines and two-sigma outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import with_group_values


def _keys(cols: tuple[str, ...]) -> list[Column]:
    return [F.col(c) for c in cols]


def bounded_mean(value: Column) -> Column:
    """Mean kept within the values' range, which rounding can leave: equal
    values have exactly that value as their mean."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def summarize(df: DataFrame, keys: tuple[str, ...], measure: str,
              prefix: str = "", suffix: str = "_power",
              count_name: str = "reading_count") -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of a measure,
    plus the group's row count, in one aggregate with a map-side partial
    step.  Statistics skip NULL values; the count counts every row.  The
    standard deviation is NULL for one value and 0 for equal values."""
    m = F.col(measure)
    return df.groupBy(*keys).agg(
        F.min(m).alias(f"{prefix}min{suffix}"),
        F.max(m).alias(f"{prefix}max{suffix}"),
        bounded_mean(m).alias(f"{prefix}avg{suffix}"),
        F.stddev_samp(m).alias(f"{prefix}std{suffix}"),
        F.count(F.lit(1)).cast("bigint").alias(count_name),
    )


def outlier_flag(value: Column | str, mean: Column | str, std: Column | str,
                 sigmas: float = 2.0) -> Column:
    """Three-valued test ``abs(value - mean) > sigmas * std``.

    False when ``std`` is NULL (too few values for a spread), NULL when the
    value is NULL and ``std`` is not, otherwise the strict comparison.
    """
    value = F.col(value) if isinstance(value, str) else value
    mean = F.col(mean) if isinstance(mean, str) else mean
    std = F.col(std) if isinstance(std, str) else std
    return F.when(std.isNull(), F.lit(False)).otherwise(
        F.abs(value - mean) > F.lit(sigmas) * std
    )


def with_group_stats(df: DataFrame, keys: tuple[str, ...], measure: str, suffix: str = "_power",
                     count_name: str = "reading_count") -> DataFrame:
    """Attach to each row the statistics that ``summarize`` gives for its group,
    without moving a very large group into one task (``joins.with_group_values``)."""
    low, high, mean = (f"{name}{suffix}" for name in ("min", "max", "avg"))
    found = with_group_values(df, keys, {
        low: F.min(measure), high: F.max(measure), mean: F.avg(measure),
        f"std{suffix}": F.stddev_samp(measure), count_name: F.count(F.lit(1)),
    })
    return found.withColumn(mean, F.least(F.greatest(mean, low), high))


def count_flags(flagged: DataFrame, keys: tuple[str, ...], flag: str = "is_anomaly",
                out: str = "anomaly_count") -> DataFrame:
    """Number of rows per group whose flag is true; 0 when none (false and
    NULL flags do not count)."""
    return flagged.groupBy(*keys).agg(F.count_if(F.col(flag)).cast("bigint").alias(out))


def long_form_stats(df: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Statistics of several measures in one aggregate, returned with one
    row per group and measure."""
    aggs: list[Column] = []
    for i, m in enumerate(measures):
        c = F.col(m)
        aggs += [
            F.min(c).alias(f"__min_{i}"), F.max(c).alias(f"__max_{i}"),
            bounded_mean(c).alias(f"__avg_{i}"), F.stddev_samp(c).alias(f"__std_{i}"),
            F.count(c).alias(f"__n_{i}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    parts = ", ".join(
        f"'{m}', `__min_{i}`, `__max_{i}`, `__avg_{i}`, `__std_{i}`, `__n_{i}`"
        for i, m in enumerate(measures)
    )
    return wide.select(
        *_keys(keys),
        F.expr(
            f"stack({len(measures)}, {parts}) AS (measure, min_value, max_value, avg_value, std_value, value_count)"
        ),
    ).withColumn("value_count", F.col("value_count").cast("bigint"))


def circular_mean_degrees(sin_sum: Column, cos_sum: Column) -> Column:
    """Direction of a sum of unit vectors, in degrees in ``[0, 360)``;
    NULL when the sum is the zero vector."""
    angle = F.degrees(F.atan2(sin_sum, cos_sum))
    norm = F.when(angle < 0, angle + F.lit(360.0)).otherwise(angle)
    return F.when((F.abs(sin_sum) < 1e-9) & (F.abs(cos_sum) < 1e-9), F.lit(None).cast("double")).otherwise(
        F.when(norm >= 360.0, norm - 360.0).otherwise(norm)
    )
