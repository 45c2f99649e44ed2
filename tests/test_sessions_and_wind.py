"""Reporting sessions from a stream, and Weibull fits, against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from gustline.operators.weibull import fit_weibull

DAY0 = dt.datetime(2025, 1, 1)
LINE = ("source_file string, timestamp string, turbine_id string, wind_speed string, wind_direction string, "
        "power_output string, appended_at timestamp")


def made_up_lines(spark, readings):
    """readings: (hours after the first day began, device)."""
    return spark.createDataFrame([("/data_group_1/x.csv", str(DAY0 + dt.timedelta(hours=h)), d, "1", "1", "1", DAY0)
                                  for h, d in readings], LINE)


def plain_sessions(readings, silence=4):
    found = []
    for device in sorted({d for _, d in readings}):
        times = sorted({h for h, d in readings if d == device})
        runs = [[times[0]]]
        for t in times[1:]:
            if t - runs[-1][-1] > silence:
                runs.append([])
            runs[-1].append(t)
        found += [(device, DAY0 + dt.timedelta(hours=r[0]), DAY0 + dt.timedelta(hours=r[-1]), len(r)) for r in runs]
    return found


def stored(store):
    return [tuple(r) for r in store.sessions().orderBy("turbine_id", "session_start").collect()]


def test_weibull_fits_have_the_highest_likelihood(spark):
    rng = random.Random(3)
    groups = {"wide": [rng.weibullvariate(9, 0.4) for _ in range(300)], "narrow": [rng.weibullvariate(8, 60) for _ in range(300)],
              "rounded": [round(rng.weibullvariate(7, 2), 1) for _ in range(300)], "pair": [5.0, 5.000001],
              "one low": [6.0] * 500 + [0.001], "one high": [0.01] * 500 + [60.0],
              "calm": [0.0, 0.0, 3.0, 3.0], "still": [0.0], "odd": [float("nan"), -1.0, None, float("inf"), 4.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: (r.shape, r.scale) for r in fit_weibull(df, ("g",), "v").collect()}
    assert set(got) == {"wide", "narrow", "rounded", "pair", "one low", "one high"}

    def likelihood(values, shape, scale):
        z = [math.log(v / scale) for v in values]
        return math.fsum(math.log(shape / scale) + (shape - 1) * x - math.exp(shape * x) for x in z)

    for g, (shape, scale) in got.items():
        values = [v for v in groups[g] if v > 0]
        best = likelihood(values, shape, scale)
        for a, b in ((1.001, 1), (0.999, 1), (1, 1 + 0.01 / shape), (1, 1 - 0.01 / shape)):
            assert likelihood(values, shape * a, scale * b) < best, g


def test_weibull_scale_follows_the_unit(spark):
    df = spark.range(1, 40).select(F.lit("g").alias("g"), (F.col("id") % 13 + 0.5).alias("v"))
    metres, feet = (fit_weibull(df.withColumn("v", F.col("v") * by), ("g",), "v").first() for by in (1.0, 3.25))
    assert feet.shape == pytest.approx(metres.shape, rel=1e-9) and feet.scale == pytest.approx(3.25 * metres.scale, rel=1e-9)
