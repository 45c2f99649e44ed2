"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage of a long job and survives the loss of any
executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.tables import shared_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, those of the smallest hashes.  Only hashes are
    ranked, so no task sends more than the chosen rows themselves."""
    rank = F.xxhash64(*df.columns)
    last = df.select(rank.alias("rank")).orderBy("rank").limit(rows).agg(F.max("rank")).first()[0]
    return df.where(rank <= F.lit(last)).limit(rows)
