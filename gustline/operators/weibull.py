"""Maximum-likelihood Weibull distributions of many groups at once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_dir
from .joins import join_per_key

#: A fit ends when a step changes the spread by less than this share of it.
PRECISION = 1e-11
MAX_ROUNDS = 100


def fit_weibull(df: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """``shape`` and ``scale`` per group of the values above 0; groups with
    fewer than two distinct ones have no row.  Keys must not be NULL.

    With y the logarithm of a value over the group's largest, the spread
    u = 1 / shape solves  mean of y weighted by exp(y / u) - plain mean of y = u.
    Equal values are counted once and for all.  Each round then takes one Newton
    step for every open group, from sums that are added up map-side, and halves
    the interval known to hold u where the step would leave it.
    """
    shared_dir(df.sparkSession)
    v, top = F.col("v"), F.col("top")
    counted = (df.where((F.col(value) > 0) & (F.col(value) < float("inf")))
               .groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    groups = counted.groupBy(*keys).agg(F.max("v").alias("top"), F.count(F.lit(1)).alias("values")).where(F.col("values") > 1)
    # Close to the largest value, log1p keeps the digits that a quotient loses.
    y = F.when(v > top / 2, F.log1p((v - top) / top)).otherwise(F.log(v) - F.log(top))
    logs = join_per_key(counted, groups, keys, "values").select(*keys, "n", "top", "values", y.alias("y")).checkpoint()

    n, u, mean = F.sum("n"), F.col("u"), F.col("mean")
    average = F.sum(F.col("n") * F.col("y")) / n
    variance = F.sum(F.col("n") * F.col("y") ** 2) / n - average ** 2
    moments = logs.groupBy(*keys).agg(n.alias("total"), F.first("top").alias("top"), F.first("values").alias("values"),
                                      average.alias("mean"), variance.alias("variance"))
    # The weighted mean of y is at most 0, so u is at most minus its plain mean.
    start = F.when(F.col("variance") > 0, F.least(F.sqrt(6 * F.col("variance")) / math.pi, -mean)).otherwise(-mean / 2)
    open_groups = moments.select(*keys, "total", "top", "values", "mean", start.alias("u"),
                                 F.lit(0.0).alias("low"), (-mean).alias("high")).checkpoint()
    fitted = []
    for _ in range(MAX_ROUNDS):
        state = [c for c in open_groups.columns if c not in keys]
        weight = F.col("n") * F.exp(F.col("y") / u)
        sums = join_per_key(logs.select(*keys, "n", "y"), open_groups, keys, "values").groupBy(*keys).agg(
            *(F.first(c).alias(c) for c in state), F.sum(weight).alias("s0"),
            F.sum(weight * F.col("y")).alias("s1"), F.sum(weight * F.col("y") ** 2).alias("s2"))
        tilted = F.col("s1") / F.col("s0")
        excess = tilted - mean - u
        newton = u + excess / (1 + (F.col("s2") / F.col("s0") - tilted ** 2) / u ** 2)
        stepped = (sums.withColumns({"low": F.when(excess > 0, u).otherwise(F.col("low")),
                                     "high": F.when(excess > 0, F.col("high")).otherwise(u), "newton": newton})
                   .withColumn("next", F.when(F.col("newton").between(F.col("low"), F.col("high")), F.col("newton"))
                               .otherwise((F.col("low") + F.col("high")) / 2))
                   .withColumn("settled", F.abs(F.col("next") - u) <= PRECISION * u).checkpoint())
        fitted.append(stepped.where("settled").select(
            *keys, (1 / F.col("next")).alias("shape"), (top * (F.col("s0") / F.col("total")) ** F.col("next")).alias("scale")))
        open_groups = stepped.where("NOT settled").select(*keys, *(F.col("next").alias("u") if c == "u" else F.col(c) for c in state))
        if open_groups.isEmpty():
            break
    else:
        raise ArithmeticError(f"no Weibull fit after {MAX_ROUNDS} rounds")
    result = fitted[0]
    for more in fitted[1:]:
        result = result.unionByName(more)
    return result
