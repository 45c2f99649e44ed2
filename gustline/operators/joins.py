"""Equi-joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is joined by broadcast instead of shuffle.
HOT_ROWS = 1_000_000
# Groups are counted by this many hash values to find out whether one may be hot.
HASH_VALUES = 1 << 16


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: tuple[str, ...], count_col: str,
                 hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``rows`` with one row of ``per_key`` per key, where
    ``per_key[count_col]`` is the number of ``rows`` with that key.

    Keys with more than ``hot_rows`` rows are hot.  There are at most
    ``total rows / hot_rows`` of them, so their ``per_key`` rows form a
    table of proven small size that is broadcast: hot rows are joined
    where they lie, without a shuffle.  The remaining rows (hot keys
    removed map-side by a broadcast anti-join) are joined by the usual
    shuffle, in which no key has more than ``hot_rows`` rows.  The result is
    the plain inner join.
    """
    hot = per_key.filter(F.col(count_col) > hot_rows)
    cold = per_key.filter(F.col(count_col) <= hot_rows)
    hot_part = rows.join(F.broadcast(hot), list(keys), "inner")
    cold_rows = rows.join(F.broadcast(hot.select(*keys)), list(keys), "left_anti")
    cold_part = cold_rows.join(cold, list(keys), "inner")
    return hot_part.unionByName(cold_part)


def with_group_values(rows: DataFrame, keys: tuple[str, ...], values: dict[str, Column],
                      hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows`` with the aggregates ``values`` of their group; rows with a NULL
    key are left out, as in a join.

    The rows are shuffled once, by a window, and later work by the same keys
    finds them in place.  Rows are first counted per hash value of the keys,
    which moves next to nothing.  If a count leaves room for a group of more than
    ``hot_rows`` rows, the aggregates are joined by ``join_per_key`` instead, so
    such a group never lands in one task.
    """
    rows = rows.filter(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]))
    counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(HASH_VALUES)).alias("hash")).count()
    if counts.filter(F.col("count") > hot_rows).isEmpty():
        group = Window.partitionBy(*keys)
        return rows.withColumns({name: value.over(group) for name, value in values.items()})
    per_key = rows.groupBy(*keys).agg(*[v.alias(n) for n, v in values.items()], F.count(F.lit(1)).alias("__rows"))
    return join_per_key(rows, per_key, keys, "__rows", hot_rows).drop("__rows")
