"""Typing and deduplication of landed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_number, parse_utc_timestamp, utc_date
from ..series import TELEMETRY, SeriesSpec

RAW_PREFIX = "_raw_"


def standardize(
    df: DataFrame,
    spec: SeriesSpec = TELEMETRY,
    keep_raw: bool = False,
) -> DataFrame:
    """Type text columns in one projection.

    The time column is parsed as UTC (NULL when unparseable), measures
    become doubles (NaN kept, junk NULL), key columns stay text unchanged
    and the UTC calendar date is added.  Other columns pass through.  With
    ``keep_raw`` the original texts of the time and measure columns are kept
    as ``_raw_<name>`` for later tie-breaks.
    """
    ts = parse_utc_timestamp(F.col(spec.time))
    typed: dict[str, Column] = {spec.time: ts}
    for m in spec.measures:
        typed[m] = parse_number(F.col(m))
    if keep_raw:
        typed = {
            **{f"{RAW_PREFIX}{c}": F.col(c) for c in (spec.time, *spec.measures)},
            **typed,
        }
    out = df.withColumns(typed)
    return out.withColumn(spec.date, utc_date(F.col(spec.time)))


def drop_raw(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(RAW_PREFIX)])


def survivor_order(
    recency: str = "appended_at",
    tie_breaks: tuple[str, ...] = ("source_file",),
) -> list[Column]:
    """Ordering that makes the first row of a key its survivor: the most
    recent line first, then the smallest tie-break values (byte order,
    NULL last)."""
    return [F.col(recency).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breaks]]


def deduplicate(
    df: DataFrame,
    keys: tuple[str, ...],
    order: list[Column],
) -> DataFrame:
    """Keep exactly one row per key: the first under ``order``.

    NULL keys are equal, as in ``GROUP BY``.  ``order`` must be total over
    the rows that differ, which makes the survivor independent of input
    order and partitioning.  Written as ``row_number() = 1`` so Spark plans
    a ``WindowGroupLimit``: every map task keeps one row per key before the
    shuffle, so a key with a huge number of copies never reaches one task
    whole.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__survivor_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
