"""Unusual hours and recurring patterns, on made-up series with planted faults and cycles."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.operators.periods import autocorrelation, find_periods, phase_profile
from sentiflow.operators.usual import add_distance, learn_usual
from sentiflow.plans import patterns


def series(spark, values):
    return spark.createDataFrame([(m, i, v) for m, own in values.items() for i, v in enumerate(own)],
                                 "metric string, step long, value double")


def test_planted_cycles_are_named(spark):
    rng = random.Random(1)
    cycle = [10 + 3 * math.sin(2 * math.pi * (i - 2) / 24) + rng.gauss(0, 1) for i in range(600)]
    cycle[100:104] = [None] * 4
    week = [5.0 if i % 168 < 48 else rng.gauss(1, 0.2) for i in range(900)]
    noise, flat = [rng.gauss(0, 1) for _ in range(600)], [1.0] * 600
    rows = series(spark, {"day": cycle, "week": week, "noise": noise, "flat": flat})
    found = {r.metric: r for r in phase_profile(rows, find_periods(rows, 200)).collect()}
    assert {m: r.period for m, r in found.items()} == {"day": 24, "week": 168}
    assert abs(found["day"].high_phase - 8) <= 2 and abs(found["day"].low_phase - 20) <= 2


def test_autocorrelation_equals_the_formula(spark):
    values = [random.Random(2).random() for _ in range(1)] + [float((i * i) % 7) for i in range(40)]
    got = {r.lag: r.correlation for r in autocorrelation(series(spark, {"a": values}), 5).collect()}
    off = np.array(values) - np.mean(values)
    assert got == pytest.approx({k: np.mean(off[k:] * off[:-k]) / np.mean(off**2) for k in range(1, 6)})


def test_distance_equals_the_formula(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=300)
    rows = np.stack([a, a + rng.normal(size=300) / 5], 1)
    df = spark.createDataFrame([*map(tuple, rows.tolist()), (2.0, -2.0), (None, None)], "a double, b double")
    usual = learn_usual(df.limit(300), ["a", "b"])
    got = add_distance(df, usual).collect()
    off, inverse = rows - rows.mean(0), np.linalg.inv(np.cov(rows.T, bias=True) + 1e-4 * np.eye(2))
    assert [r.distance for r in got[:300]] == pytest.approx(np.einsum("ni,ij,nj->n", off, inverse, off))
    assert got[300].distance > 5 * max(r.distance for r in got[:300])  # each value is ordinary, both together are not
    assert got[301].distance == 0


def test_planted_hours_stand_out(spark, small, monkeypatch):
    """Two ordinary weeks, then an hour without records, a rush and an hour of late records."""
    rng, rows = random.Random(4), []
    for i in range(600):
        n = max(1, round(rng.gauss(60 + 40 * math.sin(i / 24 * 2 * math.pi), 5)))
        n, late = {400: (0, None), 450: (n * 5, 0.02), 500: (n, 0.6)}.get(i, (n, max(0.0, rng.gauss(0.03, 0.01))))
        rest = [None if n == 0 else max(0.0, rng.gauss(m, m / 20)) for m in (0.7, 0.1, 0.01, 70.0, 0.8, 1.0)]
        rows.append((1772409600 + i * 3600, n, rest[0], late, *rest[1:]))
    hours = spark.createDataFrame(rows, "s long, records long, " + ", ".join(f"{f} double" for f in patterns.QUALITY))
    monkeypatch.setattr(patterns, "hourly_figures", lambda *_: hours.select(F.timestamp_seconds("s").alias("window_start"), *hours.columns[1:]))
    top = patterns.learned_anomaly_detection(spark, small).orderBy(F.desc("score")).limit(3).collect()
    assert {(r.window_start.timestamp() - 1772409600) // 3600: r.figure for r in top} == {
        400: "traffic", 450: "traffic", 500: "late_share"} and all(r.anomalous for r in top)


def test_jobs_read_the_topic(spark, small):
    hours = patterns.learned_anomaly_detection(spark, small)
    assert hours.count() > 600 and hours.filter("score IS NULL OR anomalous IS NULL").count() == 0
    assert set(patterns.quality_pattern_analysis(spark, small).columns) >= {"metric", "period_hours", "strength"}
