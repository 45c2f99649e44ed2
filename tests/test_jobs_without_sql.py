"""Jobs whose result SQL cannot state exactly: checked against laws,
brute-force computations in Python, or stated error bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gustline.plans import  jobs, refresh, reports
from gustline.plans.layers import Layers
from gustline.sources.tables import landed_lines

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_full_refresh_laws_and_rerun(spark, root, scratch_dir):
    target = os.path.join(scratch_dir, "tables")
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, root, target=target).collect()}
    assert list(counts) == list(refresh.TABLES)
    lay = Layers(landed_lines(spark, root))
    assert counts["bronze_snapshot"] == landed_lines(spark, root).count()
    assert counts["silver_valid"] + counts["silver_quarantine"] == lay.deduplicated.count()
    assert counts["silver_imputed"] == counts["silver_valid"] + counts["silver_missing"]
    summary = spark.read.parquet(os.path.join(target, "gold_summary"))
    totals = summary.agg(F.sum("reading_count"), F.sum("anomaly_count")).first()
    assert totals[0] == counts["silver_imputed"]
    assert totals[1] == counts["gold_anomalies"]
    before = sorted(map(tuple, summary.collect()))
    refresh.full_refresh(spark, root, target=target).collect()
    after = sorted(map(tuple, spark.read.parquet(os.path.join(target, "gold_summary")).collect()))
    assert before == after


def test_late_line_impact_matches_two_summaries(spark, root):
    lines = landed_lines(spark, root)
    cutoff = lines.select(F.max("appended_at")).first()[0] - dt.timedelta(days=7)
    before = {tuple(r[:3]): tuple(r[3:]) for r in Layers(lines.filter(F.col("appended_at") <= cutoff)).summary.collect()}
    after = {tuple(r[:3]): tuple(r[3:]) for r in Layers(lines).summary.collect()}

    def same(a, b):
        return all((x == y) or (isinstance(x, float) and isinstance(y, float)
                                and (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))))
                   for x, y in zip(a, b))

    expected = {}
    for k in before.keys() | after.keys():
        if k not in before:
            expected[k] = "added"
        elif k not in after:
            expected[k] = "removed"
        elif not same(before[k], after[k]):
            expected[k] = "changed"
    got = {tuple(r[:3]): r.change for r in refresh.late_line_impact(spark, root, cutoff).collect()}
    assert got == expected


def test_approx_quantiles_within_rank_error(spark, root):
    values = defaultdict(list)
    for r in Layers(landed_lines(spark, root)).valid.select("data_group", "turbine_id", "date", "power_output").collect():
        values[tuple(r[:3])].append(r[3])
    got = reports.approx_daily_quantiles(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.data_group, r.turbine_id, r.date)])
        n = len(xs)
        assert r.reading_count == n
        tol = max(1.0, 0.01 * n)
        for p, v in ((0.5, r.p50_power), (0.95, r.p95_power)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, "value must be one of the day's values"
            assert min(abs(k - target) for k in ranks) <= tol


def test_approx_distinct_devices_error(spark, root):
    typed = Layers(landed_lines(spark, root)).typed.filter("timestamp IS NOT NULL AND turbine_id IS NOT NULL")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in typed.groupBy("data_group", "date").agg(
        F.count(F.lit(1)), F.count_distinct("turbine_id")).collect()}
    got = reports.approx_distinct_devices(spark, root).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        lines, devices = exact[(r.data_group, r.date)]
        assert r.line_count == lines
        assert abs(r.approx_devices - devices) <= max(0.15 * devices, 2)
        close += abs(r.approx_devices - devices) <= 0.05 * devices
    assert close >= 0.95 * len(got)


def _clip_brute(xs, sigmas=2.0, max_rounds=20, min_values=3):
    kept = list(xs)
    rounds = 0
    while len(kept) >= min_values and rounds < max_rounds:
        n = len(kept)
        mean = sum(kept) / n
        std = math.sqrt(sum((x - mean) ** 2 for x in kept) / (n - 1))
        rounds += 1
        new = [x for x in kept if not abs(x - mean) > sigmas * std]
        dropped = len(new) < len(kept)
        kept = new
        if not dropped:
            break
    n = len(kept)
    mean = sum(kept) / n
    std = math.sqrt(sum((x - mean) ** 2 for x in kept) / (n - 1)) if n > 1 else None
    return rounds, n, len(xs) - n, mean, std


def test_per_row_ids_are_fresh_uuids(spark, small):
    df = jobs.bronze_snapshot_per_row_ids(spark, small)
    rows = df.select("pipeline_run_id", "snapshot_ingestion_ts").collect()
    ids = [r[0] for r in rows]
    assert len(set(ids)) == len(ids) == landed_lines(spark, small).count()
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(i) for i in ids)
    assert len({r[1] for r in rows}) == 1


def test_missing_slots_for_other_steps(spark, small):
    half = jobs.missing_intervals_by_step(spark, small, 1800)
    hourly = jobs.missing_intervals_by_step(spark, small, 3600)
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, jobs.silver_missing(spark, small).collect()))
    # every hourly slot of a device-day is also a half-hour slot
    assert hourly.join(half, list(hourly.columns), "left_anti").count() == 0
    with pytest.raises(ValueError):
        jobs.missing_intervals_by_step(spark, small, 0)


def test_refresh_publishes_commented_tables_and_observes_expectations(spark, small, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    metrics: dict = {}
    paths = refresh.refresh_tables(spark, landed_lines(spark, small), target, refresh.DEFAULT_RUN_ID,
                                   refresh.DEFAULT_SNAPSHOT_TS, metrics)
    expected = {r.expectation: r.failed for r in jobs.expectation_metrics(spark, small).collect()}
    assert metrics == expected
    refresh.register_tables(spark, "telemetry_test", paths)
    table = spark.catalog.getTable("telemetry_test.gold_summary")
    assert table.description == refresh.TABLE_COMMENTS["gold_summary"]
    assert spark.table("telemetry_test.gold_quality").count() == spark.read.parquet(paths["gold_quality"]).count()


@pytest.mark.parametrize("name", ["daily_summary_local_days", "hourly_resample", "series_gaps_across_days"])
def test_results_do_not_depend_on_session_zone(spark, small, name):
    def snapshot():
        df = getattr(reports, name)(spark, small)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(map(str, df.select(*cols).collect()))

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        runs = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            runs.append(snapshot())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert runs[0] == runs[1] == runs[2]
