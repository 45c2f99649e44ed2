"""Judge stored quarantined readings again after a rule has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import TELEMETRY_RULES, Rule, below_rule, first_broken
from ..sources.tables import append_table, write_table
from .refresh import table_paths, write_dependents

#: Power that a standing device draws, in MW.
IDLE_POWER = -0.02


def rules_with_least_power(min_power: float) -> tuple[Rule, ...]:
    """The validation rules, with ``min_power`` as the lower bound of power."""
    name = "negative_power_output"
    return tuple(below_rule("power_output", min_power, name) if r.name == name else r for r in TELEMETRY_RULES)


def replay_quarantine(spark: SparkSession, tables: str, min_power: float = IDLE_POWER) -> DataFrame:
    """Release the quarantined readings that now pass, and renew what depends
    on them; returns the new gold summary.

    ``tables`` is the folder of a full refresh.  Only stored tables are read.
    Released readings move to the valid table unchanged, the others keep their
    reason, and the missing, imputed and gold tables follow.  They are added to the
    valid table first, and readings it already holds are not added again, so a
    replay that was stopped can simply be repeated.
    """
    paths = table_paths(tables)
    valid = spark.read.parquet(paths["silver_valid"])
    held = spark.read.parquet(paths["silver_quarantine"]).withColumn("__broken", first_broken(rules_with_least_power(min_power)))
    released = held.where(F.col("__broken").isNull()).select(valid.columns)
    keys = ["turbine_id", "timestamp"]
    # The released readings are few, so they are looked up among the valid ones and not the other way round.
    added = valid.select(*keys).join(released.select(*keys), keys, "left_semi")
    append_table(released.join(added, keys, "left_anti"), paths["silver_valid"])
    if not released.isEmpty():
        write_table(held.where(F.col("__broken").isNotNull()).drop("__broken"), paths["silver_quarantine"])
    write_dependents(spark, paths)
    return spark.read.parquet(paths["gold_summary"])
