"""Where many intervals overlap, by a sweep over their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import utc_date


def crowded_spans(intervals: DataFrame, group: str, start: str, end: str, least: DataFrame) -> DataFrame:
    """Longest spans in which at least ``least`` intervals of a group overlap.

    ``intervals`` are half-open, ``[start, end)``; ``least`` has one row per
    ``group`` with its column ``least``.  Returns ``group``, ``span_start``,
    ``span_end`` and ``most``, the largest number that overlap at once.

    Every interval adds 1 at its start and takes 1 away at its end.  The sums
    per instant are turned into running totals day by day, with each day's
    opening total from the days before, so no task holds a group's whole
    history.  A day is reduced to its runs above and below the limit, and only
    these are put together across days.
    """
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
    steps = (intervals.select(group, F.inline(ends)).groupBy(group, "at").agg(F.sum("step").alias("step"))
             .where("step <> 0").withColumn("day", utc_date("at")))
    days = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = steps.groupBy(group, "day").agg(F.sum("step").alias("step")).select(
        group, "day", F.coalesce(F.sum("step").over(days), F.lit(0)).alias("opening"))

    within = Window.partitionBy(group, "day").orderBy("at")
    depth = F.col("opening") + F.sum("step").over(within)
    totals = (steps.join(opening, [group, "day"]).join(least, group)
              .select(group, "day", "at", depth.alias("depth"), (depth >= F.col("least")).alias("crowded")))
    turns = F.coalesce(F.col("crowded") != F.lag("crowded").over(within), F.lit(True))
    runs = (totals.withColumn("turn", turns.cast("int")).withColumn("run", F.sum("turn").over(within))
            .groupBy(group, "day", "run", "crowded").agg(F.min("at").alias("at"), F.max("depth").alias("depth")))

    whole = Window.partitionBy(group).orderBy("at")
    begins = F.col("crowded") & ~F.coalesce(F.lag("crowded").over(whole), F.lit(False))
    return (runs.select(group, "at", "depth", "crowded", begins.cast("int").alias("begins"), F.lead("at").over(whole).alias("until"))
            .withColumn("span", F.sum("begins").over(whole)).where("crowded").groupBy(group, "span")
            .agg(F.min("at").alias("span_start"), F.max("until").alias("span_end"), F.max("depth").alias("most")).drop("span"))
