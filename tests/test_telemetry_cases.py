"""Small hand-built cases for typing, validation, gaps, fill and statistics.

All lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.operators import gaps
from gustline.plans.layers import Layers
from gustline.sources.tables import landed_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("wind_speed", T.StringType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("power_output", T.StringType()),
        T.StructField("appended_at", T.TimestampType()),
    ]
)
FILE = "/landing/telemetry/data_group_1/readings.csv"
T0 = dt.datetime(2025, 1, 2, 0, 0, 0)


def lines(spark, rows):
    """rows: (time text, device, speed, direction, power[, appended_at, file])."""
    full = []
    for r in rows:
        ts, dev, ws, wd, po = r[:5]
        appended = r[5] if len(r) > 5 else T0
        path = r[6] if len(r) > 6 else FILE
        full.append((path, ts, dev, ws, wd, po, appended))
    return spark.createDataFrame(full, LINE_SCHEMA)


def reading(hour, dev="T1", ws="10", wd="180", po="3", day="2025-01-01", minute="00"):
    return (f"{day} {hour:02d}:{minute}:00", dev, ws, wd, po)


def test_typing_parses_utc_and_numbers(spark):
    df = lines(
        spark,
        [
            ("2025-01-01 00:00:00", "T1", "10", "180", "3.2"),
            ("2025-01-01T05:30", "T2", " 1.5e1 ", "NaN", "nan"),
            ("2025-02-30 10:00:00", "T3", "n/a", "1,5", "-"),
            ("not-a-time", "T4", "ERR", "", None),
            ("2025-01-03", "T5", "+.5", "5.", "-0.02"),
            ("31/01/2025 10:00", "T6", "null", "1", "1"),
        ],
    )
    got = {r.turbine_id: r for r in Layers(df).typed.collect()}
    assert got["T1"].timestamp is not None and got["T1"].date == dt.date(2025, 1, 1)
    assert got["T1"].wind_speed == 10.0 and got["T1"].power_output == 3.2
    assert got["T2"].wind_speed == 15.0 and got["T2"].date == dt.date(2025, 1, 1)
    assert got["T2"].wind_direction != got["T2"].wind_direction  # NaN
    assert got["T3"].timestamp is None and got["T3"].date is None
    assert got["T3"].wind_speed is None and got["T3"].wind_direction is None and got["T3"].power_output is None
    assert got["T4"].timestamp is None and got["T4"].wind_speed is None
    assert got["T5"].wind_speed == 0.5 and got["T5"].wind_direction == 5.0 and got["T5"].power_output == -0.02
    assert got["T5"].date == dt.date(2025, 1, 3)
    assert got["T6"].timestamp is None and got["T6"].wind_speed is None


def test_dates_do_not_depend_on_session_zone(spark):
    df = lines(spark, [("2025-01-01 00:30:00", "T1", "1", "1", "1")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = Layers(df).typed.select("date", F.unix_seconds("timestamp").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.date == dt.date(2025, 1, 1)
    assert row.s == int(dt.datetime(2025, 1, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())


def test_deduplication_keeps_latest_then_smallest(spark):
    late = T0 + dt.timedelta(days=3)
    rows = [
        reading(0, po="3.2"),
        reading(0, po="3.2"),
        (*reading(1, po="5"), T0),
        (*reading(1, po="4"), late),
        (*reading(2, po="7"), T0, "/b.csv"),
        (*reading(2, po="6"), T0, "/a.csv"),
        (None, "T1", "1", "1", "1"),
        ("junk", "T1", "2", "2", "2"),
    ]
    out = Layers(lines(spark, rows)).deduplicated
    assert out.count() == 4
    by_hour = {r.timestamp.hour if r.timestamp else None: r for r in out.collect()}
    assert by_hour[1].power_output == 4.0
    assert by_hour[2].power_output == 6.0
    assert by_hour[None].wind_speed == 2.0  # a time text sorts before a NULL one
    # order independence: reversed input gives the same survivors
    again = Layers(lines(spark, list(reversed(rows)))).deduplicated
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))


#: One broken field each, and the reason that it gives.
BROKEN = {
    "missing_wind_speed": {"ws": "calm"},
    "missing_wind_direction": {"wd": None},
    "missing_power_output": {"po": "1,5"},
    "negative_wind_speed": {"ws": "-0.001"},
    "wind_speed_out_of_range": {"ws": "60.001"},
    "negative_wind_direction": {"wd": "-90"},
    "wind_direction_out_of_range": {"wd": "NaN"},
    "negative_power_output": {"po": "-0.02"},
    "power_output_out_of_range": {"po": "1e3"},
}


def test_each_rule_gives_its_reason(spark):
    rows = [reading(7, dev=reason, **field) for reason, field in BROKEN.items()]
    rows += [("soon", "missing_timestamp", "7", "7", "7"), reading(7, dev=None)]
    got = {r.turbine_id: r.quarantine_reason for r in Layers(lines(spark, rows)).quarantine.collect()}
    assert got == {**{reason: reason for reason in (*BROKEN, "missing_timestamp")}, None: "missing_turbine_id"}


def test_first_rule_wins_and_bounds_are_valid(spark):
    rows = [reading(4, dev="both", ws="-3", po="44")]
    rows += [reading(4, dev=f"{ws}/{wd}/{po}", ws=ws, wd=wd, po=po) for ws in ("0", "60") for wd in ("0", "360") for po in ("0", "10")]
    lay = Layers(lines(spark, rows))
    assert [r.quarantine_reason for r in lay.quarantine.collect()] == ["negative_wind_speed"]
    assert lay.valid.count() == 8


def test_expectations_do_not_check_the_device(spark):
    rows = [reading(13, dev=None), reading(13, dev="no speed", ws="")]
    assert [r.turbine_id for r in Layers(lines(spark, rows)).valid_as_coded.collect()] == [None]


@pytest.mark.parametrize("minute", ["00", "25"])
def test_slots_start_at_the_first_reading(spark, minute):
    hours = (6, 9, 10, 14)
    missing = Layers(lines(spark, [reading(h, minute=minute) for h in hours])).missing.collect()
    assert sorted((r.missing_timestamp.hour, r.missing_timestamp.minute) for r in missing) == [
        (h, int(minute)) for h in range(6, 15) if h not in hours]


def test_no_slots_across_midnight(spark):
    assert Layers(lines(spark, [reading(21), reading(2, day="2025-01-02")])).missing.count() == 0


@pytest.mark.parametrize("size", range(1, 6))
def test_runs_of_at_most_three_slots_are_filled(spark, size):
    rows = [reading(8, ws="6.5", wd="77", po="0.9"), reading(9 + size, ws="2", wd="3", po="4")]
    holes = [r for r in Layers(lines(spark, rows)).imputed.collect() if r.is_missing_row]
    value = (6.5, 77.0, 0.9) if size <= 3 else (None, None, None)
    assert [(r.wind_speed, r.wind_direction, r.power_output, r.is_imputed) for r in holes] == [(*value, size <= 3)] * size


def test_fill_with_half_hour_step(spark):
    rows = [reading(0), ("2025-01-01 02:30:00", "T1", "1", "1", "1")]
    lay = Layers(lines(spark, rows), spec=Layers(lines(spark, rows)).spec.with_step(1800))
    holes = lay.imputed.filter("is_missing_row").collect()
    assert len(holes) == 4 and not any(r.is_imputed for r in holes)


def test_fill_runs_split_by_off_grid_reading(spark):
    # grid 00:00..05:00; 01:30 is a reading between the missing 01:00 and 02:00
    rows = [reading(0, po="1"), reading(1, minute="30", po="2"), reading(5, po="5")]
    lay = Layers(lines(spark, rows))
    holes = {r.timestamp.hour: r for r in lay.imputed.filter("is_missing_row").collect()}
    assert sorted(holes) == [1, 2, 3, 4]
    assert holes[1].power_output == 1.0
    assert holes[2].power_output == 2.0 and holes[4].power_output == 2.0
    runs = sorted((r.gap_size, r.filled) for r in gaps.gap_runs(lay.fill_plan).collect())
    assert runs == [(1, True), (3, True)]


def test_summary_counts_placeholders(spark):
    rows = [reading(0, po="2"), reading(5, po="4")]
    lay = Layers(lines(spark, rows))
    s = lay.summary.first()
    assert s.reading_count == 6 and s.avg_power == 3.0 and s.anomaly_count == 0
    flags = [r.is_anomaly for r in lay.flagged.collect() if r.power_output is None]
    assert flags == [None] * 4


@pytest.mark.parametrize(
    "powers, expected",
    [(["1"], 0), (["1", "1", "1", "1", "9"], 0), (["1", "1", "1", "1", "1", "9"], 1)],
)
def test_two_sigma_needs_six_values(spark, powers, expected):
    rows = [reading(h, po=p) for h, p in enumerate(powers)]
    lay = Layers(lines(spark, rows))
    assert lay.summary.first().anomaly_count == expected
    assert lay.anomalies.count() == expected


def test_quality_keeps_null_dates(spark):
    rows = [(None, "T9", "1", "1", "1", T0, "/landing/telemetry/data_group_4/x.csv")]
    q = Layers(lines(spark, rows)).quality.collect()
    assert [(r.data_group, r.date, r.valid_record_count, r.quarantine_record_count,
             r.missing_interval_count) for r in q] == [("4", None, 0, 1, 0)]


def test_farm_id_from_path(spark):
    rows = [
        (*reading(0), T0, "/x/data_group_007/readings.csv"),
        (*reading(0, dev="T2"), T0, "/x/manual/other.csv"),
        (*reading(0, dev="T3"), T0, "/x/resend/data_group_25_resend.csv"),
    ]
    got = {r.turbine_id: r.data_group for r in Layers(lines(spark, rows)).typed.collect()}
    assert got == {"T1": "007", "T2": "", "T3": "25"}


def test_step_must_be_positive():
    from gustline.series import TELEMETRY

    with pytest.raises(ValueError):
        TELEMETRY.with_step(0)


def test_short_gaps_are_filled_as_in_plain_python(spark):
    hours = {0: 1.5, 2: 2.5, 6: 3.5, 11: 4.5}  # gaps of one, three and four slots
    imputed = Layers(lines(spark, [reading(h, po=str(p)) for h, p in hours.items()])).imputed.collect()
    want, last = {}, None
    for hour in range(12):
        last = hour if hour in hours else last
        ahead = min(h for h in hours if h >= hour)
        want[hour] = hours[last] if hour in hours or ahead - last - 1 <= 3 else None
    assert {r.timestamp.hour: r.power_output for r in imputed} == want


def test_time_text_edges(spark):
    rows = [(t, "T1", "1", "1", "1") for t in
            ("2025-01-01 00:00:00\n", "2025-01-01 00:00:00.5\n", "9999-12-31 23:59:59.999999")]
    out = Layers(lines(spark, rows)).typed.select(F.col("timestamp").isNull().alias("t"), F.col("date").cast("string").alias("d"))
    assert sorted((r.t, r.d or "") for r in out.collect()) == [(False, "9999-12-31"), (True, ""), (True, "")]


def test_gap_across_the_epoch(spark):
    rows = [("1969-12-31 23:10:00", "T1", "1", "1", "1"), ("1970-01-01 00:50:00", "T1", "1", "1", "1")]
    assert gaps.gaps_between_readings(Layers(lines(spark, rows)).typed).count() == 1


def test_join_per_key_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from gustline.operators.joins import join_per_key

    rows = spark.createDataFrame([(k, i) for k, n in (("a", 5), ("b", 1), ("c", 3)) for i in range(n)]
                                 + [(None, 9)], "k string, v int")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    plain = rows.join(per_key, ["k"], "inner")
    split = join_per_key(rows, per_key, ("k",), "n", hot_rows=2)
    assert sorted(map(tuple, split.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    assert "BroadcastHashJoin" in split._jdf.queryExecution().executedPlan().toString()


def test_deduplication_shuffles_texts_and_shared_tables_are_columnar(spark):
    rows = lines(spark, [reading(1), reading(1, po="4"), reading(2)])
    plan = Layers(rows).deduplicated._jdf.queryExecution().executedPlan().toString()
    above, exchange, below = plan.partition("Exchange")
    assert exchange and "as double" in above and "as double" not in below
    tagged = Layers(rows, checkpoint=("tagged",)).tagged
    assert tagged.count() == 2 and "FileScan parquet" in tagged._jdf.queryExecution().executedPlan().toString()


def test_group_values_move_the_rows_once(spark):
    from gustline.operators.joins import with_group_values

    rows = spark.range(60).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    want = sorted((v % 7, v, v % 7) for v in range(60))
    for hot_rows in (2, 1000):
        got = with_group_values(rows, ("k",), {"low": F.min("v")}, hot_rows=hot_rows)
        assert sorted(map(tuple, got.collect())) == want


def test_anomaly_flags_move_the_imputed_rows_once(spark, small):
    flagged = Layers(landed_lines(spark, small), checkpoint=("tagged", "imputed")).flagged
    assert flagged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
