"""Mix documents of many sources to target shares of the words.

Every document gets a random key from its hash.  Within each source the keys
are dealt into ranges and sorted there, and running totals of the ranges and
inside them give each document its place in the source's stream of words.  A
source is taken from the start of that stream up to its exact budget; a budget
beyond the source's size repeats the stream.  No task sees more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.scratch import stored
from gustline.operators.joins import join_per_key

#: A source's weight by its place among all sources, repeated.
WEIGHTS = (1, 2, 3)
#: A source is used at most this many times over.
MOST_EPOCHS = 3
#: Documents in one range of random keys.
RANGE_ROWS = 4_000


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]++")), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """Append ``place``: the rank of each source by code point from 0, null last."""
    name = F.col("source").asc_nulls_last()
    ranged = stored(sources.repartitionByRange(name).withColumn("part", F.spark_partition_id()), "mix-sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1 + F.col("before")
    return ranged.join(F.broadcast(starts), "part").withColumn("place", place).drop("part", "before")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Append ``target`` to one row per ``source`` with its ``source_size``.

    All targets add up to all sizes.  They follow the weights, but none is over
    ``most_epochs`` times its source's size: the excess is shared out again by
    weight among the others until it fits.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    rows = stored(_numbered(sources).withColumn("weight", weight), "mix-weights")
    most = F.col("source_size") * most_epochs
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        over = most <= F.col("weight") * share
        used, free, count = rows.agg(F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("weight"))),
                                     F.count_if(over)).first()
        if count == full or not free:
            break
        share, full = (total - (used or 0)) / free, count
    return rows.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(share))).drop("weight", "place")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
                seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Say how many words the mix takes of every document.

    Returns ``doc_id``, ``size`` (its words), ``source``, ``source_size`` and
    ``target`` of its source, and ``taken``: whole repeats of the document, plus
    the first words of one more repeat where the source's budget ends inside it.
    The taken words of a source add up to its target, rounded.

    A null text has no words and nothing is taken of it.  A null source is a
    source of its own.  Rows that are equal stay separate documents.  The result
    depends on the rows and ``seed`` alone, not on their order.
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    docs = stored(documents.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
                                   order.alias("order")), "mix-documents")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = stored(source_targets(totals, weights, most_epochs)
                     .select(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"),
                             "source_size", "target", "rows"), "mix-targets")
    named = docs.select("doc_id", "size", "order", F.col("source").isNull().alias("unnamed"),
                        F.coalesce("source", F.lit("")).alias("name"))
    # Random keys are even, so equal steps of the top bits are ranges of equal size.
    ranges = F.ceil(F.col("rows") / RANGE_ROWS)
    rows = (join_per_key(named, targets, ("unnamed", "name"), "rows")
            .withColumn("range", F.floor(F.shiftrightunsigned("order", 33) * ranges / F.lit(float(1 << 31)))))

    within = Window.partitionBy("unnamed", "name", "range").orderBy("order", "doc_id", "size")
    placed = stored(rows.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))), "mix-places")
    sizes = placed.groupBy("unnamed", "name", "range").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("in_range"))
    before = Window.partitionBy("unnamed", "name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("unnamed", "name", "range", "in_range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - (F.col("before") + F.col("end") - F.col("size"))
    taken = F.col("size") * epochs + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return (placed.join(starts, ["unnamed", "name", "range"])
            .select("doc_id", "size", F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size", "target",
                    taken.cast("long").alias("taken")))
