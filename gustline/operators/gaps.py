"""Expected time grids, missing slots, gap runs and forward fill.

A series-day's grid runs from its first reading by whole steps up to its
last reading, so a grid never has more than ``86400 / step + 1`` slots.
Everything that needs an order (runs of missing slots, the last reading
before a gap) is computed on frames whose size is bounded by the grid, never
on the raw readings:

1. ``slot_summary``: readings are placed on their series-day's grid (see
   ``joins.with_group_values``, which keeps days with very many readings out of
   a single task) and reduced to one row per occupied slot interval: whether a
   reading sits exactly on the slot, and the latest reading in
   ``[slot, next slot)``.
2. ``fill_plan``: a window over a series-day's occupied intervals (at most the
   grid size) finds the run of missing slots after each one, and the reading
   that precedes it.  The missing slots are generated from there, so the grid
   itself is neither built nor joined.

A device that sends thousands of readings an hour therefore costs the same
work per slot as an hourly device; only the placing of readings sees its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import MICROS_PER_SECOND, epoch_micros, floor_div
from ..series import TELEMETRY, SeriesSpec
from .joins import with_group_values

SLOT = "slot"


def _step_micros(spec: SeriesSpec) -> int:
    if spec.step_seconds <= 0:
        raise ValueError(f"step must be a positive number of seconds, got {spec.step_seconds}")
    return int(spec.step_seconds) * MICROS_PER_SECOND


def _keys(cols: tuple[str, ...]) -> list[Column]:
    return [F.col(c) for c in cols]


def observed_bounds(valid: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """First and last reading time and reading count per series-day."""
    return valid.groupBy(*spec.day_keys).agg(
        F.min(spec.time).alias("min_ts"),
        F.max(spec.time).alias("max_ts"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def place_on_grid(valid: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """Readings with their series-day's first time (``anchor``), the index of the
    grid slot at or before them and a flag telling whether they sit exactly on
    that slot."""
    step = _step_micros(spec)
    offset = f"(unix_micros(`{spec.time}`) - unix_micros(anchor))"
    readings = valid.select(*_keys(spec.day_keys), spec.time, *spec.measures)
    return with_group_values(readings, spec.day_keys, {"anchor": F.min(spec.time)}).withColumns(
        {
            SLOT: F.expr(f"CAST({offset} DIV {step} AS INT)"),
            "__on_slot": F.expr(f"{offset} % {step} = 0"),
        }
    )


def slot_summary(valid: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """One row per series-day and occupied slot interval.

    ``observed``: some reading sits exactly on the slot.  ``last_<measure>``:
    the latest reading in ``[slot, next slot)``.
    Measures are taken with ``max_by`` on the time, which has a fixed-width
    buffer, so Spark uses hash aggregation.
    """
    return place_on_grid(valid, spec).groupBy(*spec.day_keys, SLOT).agg(
        F.min("anchor").alias("anchor"),
        F.bool_or("__on_slot").alias("observed"),
        *[F.max_by(m, spec.time).alias(f"last_{m}") for m in spec.measures],
    )


def time_grid(bounds: DataFrame, spec: SeriesSpec = TELEMETRY,
              out: str = "expected_timestamp") -> DataFrame:
    """Every expected slot of each series-day: ``min_ts + k * step`` for
    ``k = 0, 1, ...`` while not after ``max_ts``."""
    step = _step_micros(spec)
    last_index = F.expr(
        f"CAST((unix_micros(max_ts) - unix_micros(min_ts)) DIV {step} AS INT)"
    )
    return bounds.select(
        *_keys(spec.day_keys),
        F.col("min_ts"),
        F.explode(F.sequence(F.lit(0), last_index)).alias(SLOT),
    ).select(
        *_keys(spec.day_keys),
        F.col(SLOT),
        F.timestamp_micros(epoch_micros("min_ts") + F.col(SLOT).cast("long") * F.lit(step)).alias(out),
    )


def grid_with_observed(bounds: DataFrame, summary: DataFrame,
                       spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """The grid with ``observed``: true when a reading sits on the slot."""
    grid = time_grid(bounds, spec)
    hits = summary.filter("observed").select(*_keys(spec.day_keys), F.col(SLOT), F.lit(True).alias("__hit"))
    return grid.join(hits, [*spec.day_keys, SLOT], "left").select(
        *_keys(spec.day_keys),
        F.col(SLOT),
        F.col("expected_timestamp"),
        F.coalesce(F.col("__hit"), F.lit(False)).alias("observed"),
    )


def find_missing(valid: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """Missing slots of every series-day: grid slots with no reading at exactly
    that time."""
    return fill_plan(slot_summary(valid, spec), spec).select(*_keys(spec.day_keys), F.col("missing_timestamp"))


def fill_plan(summary: DataFrame, spec: SeriesSpec = TELEMETRY, max_gap_steps: int | None = 3) -> DataFrame:
    """Every missing slot with its fill values.

    A run is a maximal stretch of missing slots with no reading between them.
    It follows an occupied interval and ends before the next one, or with that
    one's slot if its readings all come later than the slot.  ``run_id`` is the
    number of occupied intervals before the run.  Each missing slot gets the
    measures of the latest preceding reading (``carried_<m>``), and is
    ``filled`` when the run has at most ``max_gap_steps`` slots (``None``: no
    limit).
    """
    ordered = Window.partitionBy(*_keys(spec.day_keys)).orderBy(SLOT)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.lead(F.col(SLOT) - F.col("observed").cast("int")).over(ordered)
    runs = summary.withColumns(
        {
            "run_id": F.row_number().over(ordered).cast("bigint"),
            "gap_size": (end - F.col(SLOT)).cast("bigint"),
            **{f"carried_{m}": F.last(f"last_{m}", ignorenulls=True).over(so_far) for m in spec.measures},
        }
    ).filter(F.col("gap_size") > 0)
    holes = runs.withColumn(SLOT, F.explode(F.sequence(F.col(SLOT) + 1, F.col(SLOT) + F.col("gap_size").cast("int"))))
    at = epoch_micros("anchor") + F.col(SLOT).cast("long") * F.lit(_step_micros(spec))
    return holes.select(
        *_keys(spec.day_keys),
        F.col(SLOT),
        F.timestamp_micros(at).alias("missing_timestamp"),
        F.col("run_id"),
        F.col("gap_size"),
        (F.lit(True) if max_gap_steps is None else F.col("gap_size") <= max_gap_steps).alias("filled"),
        *[F.col(f"carried_{m}") for m in spec.measures],
    )


def placeholder_rows(plan: DataFrame, like: DataFrame, spec: SeriesSpec = TELEMETRY,
                     fill: bool = True) -> DataFrame:
    """Rows for missing slots shaped like the readings frame ``like``.

    Measures take the carried values where ``filled`` is true (and ``fill``
    is set), otherwise NULL; every other column of ``like`` is NULL.
    ``is_missing_row`` is true and ``is_imputed`` marks filled rows.
    """
    out: list[Column] = []
    types = dict(like.dtypes)
    keyset = set(spec.day_keys)
    for c in like.columns:
        if c in keyset:
            out.append(F.col(c))
        elif c == spec.time:
            out.append(F.col("missing_timestamp").alias(c))
        elif c in spec.measures:
            value = F.when(F.col("filled"), F.col(f"carried_{c}")) if fill else F.lit(None)
            out.append(value.cast(types[c]).alias(c))
        else:
            out.append(F.lit(None).cast(types[c]).alias(c))
    filled = F.col("filled") if fill else F.lit(False)
    return plan.select(*out, F.lit(True).alias("is_missing_row"), filled.alias("is_imputed"))


def impute(valid: DataFrame, plan: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """Readings plus one placeholder per missing slot, short runs filled.

    Readings pass through unchanged (``is_missing_row`` and ``is_imputed``
    false); they are never windowed or re-sorted.
    """
    real = valid.withColumns({"is_missing_row": F.lit(False), "is_imputed": F.lit(False)})
    return real.unionByName(placeholder_rows(plan, valid, spec))


def gap_runs(plan: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """One row per run of consecutive missing slots: first and last slot
    time, size, and whether it was filled."""
    return plan.groupBy(*spec.day_keys, "run_id").agg(
        F.min("missing_timestamp").alias("gap_start"),
        F.max("missing_timestamp").alias("gap_end"),
        F.count(F.lit(1)).cast("bigint").alias("gap_size"),
        F.bool_and("filled").alias("filled"),
    )


def carry_forward(valid: DataFrame, plan: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """Latest known value of each measure at every reading and missing slot,
    whatever the gap length.  Readings keep their own values."""
    real = valid.select(
        *_keys(spec.keys), F.col(spec.time), F.lit(False).alias("is_missing_row"),
        *[F.col(m).alias(f"last_{m}") for m in spec.measures],
    )
    holes = plan.select(
        *_keys(spec.keys), F.col("missing_timestamp").alias(spec.time), F.lit(True).alias("is_missing_row"),
        *[F.col(f"carried_{m}").alias(f"last_{m}") for m in spec.measures],
    )
    return real.unionByName(holes)


def gaps_between_readings(valid: DataFrame, spec: SeriesSpec = TELEMETRY) -> DataFrame:
    """Consecutive readings of a series more than one step apart, across
    midnight too.

    Readings are first reduced to the first and last reading of each
    series and absolute step bucket (``epoch // step``) by a partial
    aggregate.  Two readings in one bucket are less than a step apart, so a
    longer gap always runs from the last reading of a non-empty bucket to
    the first reading of the next non-empty one.  The window that pairs
    buckets sees at most one row per series and step of the time span,
    however many readings a device sends.
    """
    step = _step_micros(spec)
    buckets = valid.groupBy(
        *_keys(spec.keys), floor_div(epoch_micros(spec.time), step).alias("__bucket")
    ).agg(F.min(spec.time).alias("__first"), F.max(spec.time).alias("__last"))
    w = Window.partitionBy(*_keys(spec.keys)).orderBy(F.col("__bucket"))
    pairs = buckets.select(
        *_keys(spec.keys),
        F.lag("__last").over(w).alias("gap_after"),
        F.col("__first").alias("gap_before"),
    ).filter(F.col("gap_after").isNotNull())
    micros = epoch_micros("gap_before") - epoch_micros("gap_after")
    return pairs.withColumn("__gap_micros", micros).filter(F.col("__gap_micros") > F.lit(step))
