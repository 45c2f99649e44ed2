"""Master data: current version per key and a history with validity
intervals that can be merged into repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    Rows equal in key and version are copies, so any of them will do.
    ``row_number() = 1`` lets Spark keep one row per key on the map side
    before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def merge_history(history: DataFrame | None, batch: DataFrame, key: str, version: str,
                  columns: tuple[str, ...]) -> DataFrame:
    """Merge a batch of versioned rows into a validity-interval history.

    The result has one row per distinct ``(key, version)`` over the old
    history and the batch, ``valid_from = version``, ``valid_to`` = the next
    greater version of the key (NULL for the latest) and ``is_current``.
    Because it is a function of the set of versions only, merging batches
    in any split or order, or merging one twice, gives the same table.  The
    window that closes intervals runs per key, over that key's versions.
    """
    incoming = batch.select(*columns).dropDuplicates([key, version])
    if history is not None:
        kept = history.select(*[F.col(c) for c in columns if c != version],
                              F.col("valid_from").alias(version)).select(*columns)
        # A version already stored wins over a repeated copy in the batch.
        incoming = kept.unionByName(incoming.join(kept.select(key, version), [key, version], "left_anti"))
    w = Window.partitionBy(key).orderBy(version)
    out = incoming.withColumn("valid_to", F.lead(version).over(w))
    return out.select(
        *[F.col(c) for c in columns if c != version],
        F.col(version).alias("valid_from"),
        F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )
