"""Writing stored tables."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from gustline.sources.tables import WRITE_SETTINGS, stored


def test_tables_are_written_by_tasks_of_bounded_size(spark, scratch_dir):
    # Random numbers don't compress, so this is one file of 24 MB.
    spark.range(0, 3_000_000, 1, 1).select(F.rand(1).alias("x")).write.option("parquet.block.size", 4 << 20).parquet(f"{scratch_dir}/in")
    before = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        copy = stored(spark.read.parquet(f"{scratch_dir}/in"), f"{scratch_dir}/out")
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert copy.count() == 3_000_000
    assert len(glob.glob(f"{scratch_dir}/out/*.parquet")) == 2
    assert {key: spark.conf.get(key) for key in WRITE_SETTINGS} == before
