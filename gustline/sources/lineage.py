"""File lineage and ingestion stamps for landed lines."""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The farm id is the digit run after the leftmost 'data_group_' that is
# followed by a digit.
FARM_ID_PATTERN = r"data_group_(\d+)"


def farm_from_path(path: Column | str, pattern: str = FARM_ID_PATTERN) -> Column:
    """Farm id taken from a file path, as text with leading zeros kept.

    ``regexp_extract`` returns the empty string, never NULL, when the path
    has no match, so lines from files outside any farm folder form the farm
    ``''``.
    """
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, pattern, 1)


def with_farm(df: DataFrame, path_col: str = "source_file", out: str = "data_group",
              pattern: str = FARM_ID_PATTERN) -> DataFrame:
    return df.withColumn(out, farm_from_path(path_col, pattern))


def new_run_id() -> str:
    """A fresh identifier for one pipeline run."""
    return str(_uuid.uuid4())


def with_ingestion_stamp(df: DataFrame, run_id: str,
                         snapshot_ts: _dt.datetime | Column) -> DataFrame:
    """Stamp every row with one snapshot time and one run id.

    Both values are literals fixed for the whole run, so a recomputed
    partition (after a lost executor) gets the same stamp as the first try.
    """
    ts = snapshot_ts if isinstance(snapshot_ts, Column) else F.lit(snapshot_ts).cast("timestamp")
    return df.withColumns({"snapshot_ingestion_ts": ts, "pipeline_run_id": F.lit(run_id)})


def with_per_row_ids(df: DataFrame) -> DataFrame:
    """Stamp rows with the query's current time and a random UUID per row.

    Spark seeds ``uuid()`` once per query and partition, so a recomputed
    partition reproduces the same ids.
    """
    return df.withColumns(
        {"snapshot_ingestion_ts": F.current_timestamp(), "pipeline_run_id": F.expr("uuid()")}
    )
