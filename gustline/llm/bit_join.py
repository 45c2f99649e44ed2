"""Fetch the rows of a large table whose keys are in a list, moving few others.

A bitmap of fixed size, built from the hashed keys, is broadcast to where the
large rows lie and drops nearly all that are not wanted; only the rest are
shuffled for the exact join.  However long the list, the bitmap stays at
``2**17`` words of 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with_keys(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys`` on the columns ``on``."""
    bit = F.pmod(F.xxhash64(*on), F.lit(1 << 23))
    words = (keys.select(bit.alias("__bit"))
             .groupBy(F.expr("shiftright(__bit, 6)").alias("__word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(__bit & 63 AS int)))").alias("__bits")))
    near = (rows.withColumn("__bit", bit).withColumn("__word", F.expr("shiftright(__bit, 6)"))
            .join(F.broadcast(words), "__word")
            .where("shiftright(__bits, cast(__bit & 63 AS int)) & 1 = 1").select(rows.columns))
    return near.join(keys, list(on))
