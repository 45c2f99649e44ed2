"""Outages, replays, the expectation log and stored tables on small made-up cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gustline.operators import quality
from gustline.operators.sweep import crowded_spans
from gustline.plans import comparisons, expectation_log, refresh, replay, sites
from gustline.plans.layers import Layers
from gustline.sources.tables import landed_lines, write_table

from compare import assert_rows_equal, normalise

DAY0 = dt.datetime(2025, 1, 1)


def at(hours: float) -> dt.datetime:
    return DAY0 + dt.timedelta(hours=hours)


def stored_lines(spark, folder, readings, registry):
    """readings: (hours, device, power, day appended); registry: (device, farm)."""
    spark.createDataFrame(
        [("/data_group_1/x.csv", str(at(h)), d, "5", "90", p, DAY0 + dt.timedelta(days=a)) for h, d, p, a in readings],
        "source_file string, timestamp string, turbine_id string, wind_speed string, wind_direction string, "
        "power_output string, appended_at timestamp").write.parquet(os.path.join(folder, "turbine_csv_rows.parquet"))
    spark.createDataFrame([(d, f, "M", DAY0) for d, f in registry],
                          "turbine_id string, data_group string, model string, updated_at timestamp").write.parquet(
        os.path.join(folder, "turbine_registry.parquet"))


def test_crowded_spans_across_days(spark):
    spans = [("a", at(20), at(30)), ("a", at(22), at(26)), ("a", at(26), at(28)), ("a", at(40), at(90)), ("a", at(41), at(89)), ("b", at(1), at(2))]
    intervals = spark.createDataFrame(spans, "g string, s timestamp, e timestamp")
    least = spark.createDataFrame([("a", 2), ("b", 2)], "g string, least int")
    got = crowded_spans(intervals, "g", "s", "e", least).orderBy("span_start").collect()
    assert [tuple(r) for r in got] == [("a", at(22), at(28), 2), ("a", at(41), at(89), 2)]


def test_devices_that_take_turns_being_silent(spark, tmp_path):
    # A is silent from 1 to 5, B from 4 to 9, C from 1 to 4 and from 5 to 9: two of three from 1 to 9
    hours = {"A": [0, 5, 6, 7, 8, 9], "B": [0, 1, 2, 3, 9], "C": [0, 4, 9], "unknown": [0, 9]}
    stored_lines(spark, str(tmp_path), [(h, d, "1", 1) for d, own in hours.items() for h in own], [(d, "7") for d in "ABC"])
    got = comparisons.farm_wide_outages(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("7", at(1), at(9), 3, 2)]


def test_fill_errors_have_a_row_without_pairs(spark, tmp_path):
    stored_lines(spark, str(tmp_path), [(0, "A", "1", 1), (2, "A", "4", 1), (2.5, "A", "9", 1)], [("A", "7")])
    rows = {(r.hours_ahead, r.measure): tuple(r)[2:] for r in comparisons.fill_error_by_distance(spark, str(tmp_path)).collect()}
    assert len(rows) == 36 and rows[2, "power_output"] == (1, 3.0, 3.0) and rows[1, "power_output"] == (0, None, None)
    assert comparisons.fill_error_by_distance(spark, str(tmp_path), 30).count() == 90


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_a_rebuild_under_the_new_rule(spark, data_dir, scratch_dir, folder):
    lines, tables = landed_lines(spark, os.path.join(data_dir, folder)), os.path.join(scratch_dir, "tables")
    refresh.refresh_tables(spark, lines, tables, "run", DAY0)
    silver = lambda: [spark.read.parquet(os.path.join(tables, t)).count() for t in ("silver_valid", "silver_quarantine")]
    before, summary = silver(), spark.read.parquet(os.path.join(tables, "gold_summary")).collect()
    assert_rows_equal(normalise(replay.replay_quarantine(spark, tables, 0).collect()), normalise(summary))
    assert silver() == before
    got = replay.replay_quarantine(spark, tables).collect()
    tagged = quality.tag_violations(Layers(lines).deduplicated, replay.rules_with_least_power(replay.IDLE_POWER))
    want = Layers(None, tagged=tagged, checkpoint=("imputed",))
    assert_rows_equal(normalise(got), normalise(want.summary.collect()))
    after = silver()
    assert after[0] > before[0] and sum(after) == sum(before)
    assert_rows_equal(normalise(replay.replay_quarantine(spark, tables).collect()), normalise(got))
    assert silver() == after


def test_log_keeps_earlier_refreshes(spark, tmp_path):
    log = str(tmp_path / "log")
    first, second = tmp_path / "first", tmp_path / "second"
    stored_lines(spark, str(first), [(0, "A", "1", 1), (1, "A", "-5", 1)], [("A", "7")])
    stored_lines(spark, str(second), [(0, "A", "99", 1), (0, "A", "1", 2), (0, "A", "99", 4)], [("A", "7")])
    power = lambda df: [(r.refresh_date.day, r.passed, r.failed) for r in
                        df.where("expectation = 'valid_power_output_range'").orderBy("refresh_date").collect()]
    assert power(expectation_log.expectation_history(spark, str(first), log)) == [(2, 1, 1)]
    assert power(expectation_log.expectation_history(spark, str(second), log)) == [(2, 1, 1), (3, 1, 0), (5, 0, 1)]


def test_a_write_that_stops_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    write_table(spark.read.parquet(path).where("id > 0"), path)  # reads the table that it replaces
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_neighbours_speeds_are_averaged_before_they_are_shuffled(spark, tmp_path):
    places = [("A", 50.0), ("B", 50.01), ("C", 50.02), ("far", 60.0)]
    speeds = {"A": "4", "B": "6", "C": "11", "far": "20"}
    file = "/data_group_1/x.csv"
    spark.createDataFrame([(file, str(at(h)), d, s, "90", "1", DAY0) for d, s in speeds.items() for h in (0, 1)],
                          "source_file string, timestamp string, turbine_id string, wind_speed string, wind_direction string, "
                          "power_output string, appended_at timestamp").write.parquet(str(tmp_path / "turbine_csv_rows.parquet"))
    spark.createDataFrame([(d, "1", lat, 5.0, DAY0) for d, lat in places],
                          "turbine_id string, data_group string, latitude double, longitude double, updated_at timestamp"
                          ).write.parquet(str(tmp_path / "turbine_registry.parquet"))
    got = sites.neighbour_wind_check(spark, str(tmp_path))
    assert {r.turbine_id: (r.hour_count, r.mean_speed, r.neighbour_speed) for r in got.collect()} == {
        "A": (2, 4.0, 8.5), "B": (2, 6.0, 7.5), "C": (2, 11.0, 5.0)}
    # Read upwards from the step that hands speeds around: they are averaged before the next exchange.
    above, found, _ = got._jdf.queryExecution().executedPlan().toString().partition("Generate explode(beside")
    assert found and above.rsplit("Exchange", 1)[1].count("HashAggregate") == 2
