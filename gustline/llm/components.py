"""Connected components of a large graph by alternating star contraction.

Every round links each node's neighbours to the smallest id known around it;
after a logarithmic number of rounds each node points straight at the
smallest id of its component.  No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.scratch import stored

#: A node's edges are joined in this many parts, so that a hub is shared out.
HUB_PARTS = 8


def _star(pairs: DataFrame, smaller: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of ``u`` to the smallest."""
    low = (pairs.groupBy("u").agg(F.min("v").alias("m"))
           .select("u", F.least("u", "m").alias("m"),
                   F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1))).alias("part")))
    met = pairs.withColumn("part", F.pmod(F.hash("v"), F.lit(HUB_PARTS))).join(low, ["u", "part"])
    if not smaller:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (met.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                         F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u <> v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    ``links`` has two columns of comparable ids; loops and nulls are ignored,
    and each component's smallest node is included.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_star(stored(_star(both, smaller=False), "links"), smaller=True), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
