"""Deal documents into shards of nearly equal size, equal texts together.

Texts are grouped by a hash into a fixed number of ordered atomic groups.
The smallest shard capacity that lets the ordered groups fall into the wanted
number of contiguous shards is found by binary search, with a greedy pass over
the group sizes as the check, and the shards are cut there.  Only the group
sizes (a fixed number of integers) reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Atomic groups; all documents with equal texts fall into one.
GROUPS = 1 << 16
#: Each shard's documents are numbered in this many independent parts.
SLOT_PARTS = 512


def shard_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, for the smallest feasible capacity.

    Shards are contiguous runs of groups.  Among the cuts that the capacity
    allows, each is the one nearest to an equal share, so that the last shards
    are not left short.
    """
    ends = [0, *accumulate(sizes)]
    total = ends[-1]

    def farthest(capacity: int) -> list[int]:
        """Greedy: every shard takes as many groups as fit."""
        cuts = [0]
        for _ in range(shards):
            cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
        return cuts

    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        if farthest(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    late, early = farthest(low), [len(sizes)]
    for _ in range(shards):  # the same from the other end
        early.append(bisect_left(ends, ends[early[-1]] - low))
    early.reverse()
    cuts = [0]
    for k in range(1, shards):
        share = total * k / shards
        at = bisect_left(ends, share)
        at -= at > 0 and share - ends[at - 1] < ends[min(at, len(sizes))] - share
        most = min(late[k], bisect_right(ends, ends[cuts[-1]] + low) - 1)
        cuts.append(max(cuts[-1], early[k], min(at, most)))
    return cuts[1:]


def shard_documents(documents: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    A null text counts as empty.  Equal texts share a shard.  Repeated ids and
    rows each keep their own slot.
    """
    raw = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = documents.select(
        F.col(key).alias("doc_id"), (F.length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.pmod(F.xxhash64(raw), F.lit(GROUPS)).cast("int").alias("group"))
    sizes = [0] * GROUPS
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = F.lit(0)
    for cut in shard_cuts(sizes, shards):
        shard = shard + (F.col("group") >= cut).cast("int")
    rows = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                       F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_PARTS)).cast("int").alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))
