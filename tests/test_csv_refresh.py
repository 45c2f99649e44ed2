"""From a folder of CSV files to the eight stored tables."""

import datetime as dt

from gustline.plans.refresh import TABLES, refresh_from_csv

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output\n"


def test_csv_folder_gives_all_tables(spark, tmp_path):
    # made-up readings; the second file lies in a subfolder, has a space, a
    # percent and a plus sign in its name, a short and a long line
    (tmp_path / "in" / "data_group_4").mkdir(parents=True)
    (tmp_path / "in" / "data_group_3.csv").write_text(HEADER + "2025-03-01 00:00:00,T1,5,90,1.5\n")
    (tmp_path / "in" / "data_group_4" / "a b%+.csv").write_text(
        HEADER + "2025-03-01 00:00:00,T2,5,90,1.0\n2025-03-01 01:00:00,T2,5\n2025-03-01 03:00:00,T2,6,80,2.0,surplus\n")
    counts = {}
    paths = refresh_from_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), "run",
                             dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc), counts)
    tables = {name: spark.read.parquet(paths[name]) for name in TABLES}
    bronze = tables["bronze_snapshot"].collect()
    assert {r.source_file for r in bronze} == {"/data_group_3.csv", "/data_group_4/a b%+.csv"}
    assert len({r.appended_at for r in bronze}) == 1
    assert tables["bronze_snapshot"].count() == 4
    assert tables["silver_valid"].count() == 3 and tables["silver_quarantine"].count() == 1
    assert tables["gold_summary"].count() == 2
    assert sum(counts.values()) >= 1
