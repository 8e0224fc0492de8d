"""Hourly forecasts against a plain version, and against repeating the value of the day before."""

import statistics

import pytest

from sentiflow.plans import forecasts, quality


def test_lags():
    assert forecasts.forecast_lags(1)[:4] == [23, 24, 25, 47] and len(forecasts.forecast_lags(1)) == 21
    assert forecasts.forecast_lags(24)[:3] == [25, 47, 48] and min(forecasts.forecast_lags(100)) == 119


@pytest.mark.parametrize("lead", [1, 30])
def test_forecasts_equal_the_plain_ones_and_ignore_later_hours(spark, lead):
    """A made-up series with gaps, longer than a week."""
    values = {i: None if i % 11 == 0 or 40 <= i < 70 else float((i * i) % 37) for i in range(260)}

    def plain(hour):
        near = [v for lag in forecasts.forecast_lags(lead) if (v := values.get(hour - lag)) is not None]
        known = [v for i, v in values.items() if i < hour - lead and v is not None]
        return statistics.median(near) if near else known[-1] if known else None
    for length in (260, 150):
        hours = spark.createDataFrame(list(values.items())[:length], "hour long, load double")
        got = {r.hour: r.expected_load for r in forecasts.forecast_hours(hours, ["load"], lead).collect()}
        assert got == {i: plain(i) for i in range(length)}


def test_errors_are_below_those_of_repeating_yesterday(spark, small):
    actual = {r.window_start.timestamp(): r for r in quality.quality_alerts(spark, small).collect()}
    rows = forecasts.proactive_quality_alerts(spark, small).collect()
    assert {r.window_start.timestamp() for r in rows} == {t for t in actual if t >= min(actual) + 86400}
    for metric in forecasts.METRICS:
        errors = [(abs(r[f"expected_{metric}"] - now), abs(before - now)) for r in rows
                  if (now := actual[r.window_start.timestamp()][metric]) is not None
                  and (before := actual[r.window_start.timestamp() - 86400][metric]) is not None]
        assert len(errors) > 100 and sum(e for e, _ in errors) <= sum(e for _, e in errors), metric
    for r in rows:
        assert ("score_below_90" in r.reasons) == (r.expected_score < 90) and ("p95_above_30s" in r.reasons) == (r.expected_p95 > 30)
        assert ("no_traffic" in r.reasons) == (r.expected_records < 0.5) and r.reasons == sorted(r.reasons)
        assert r.severity == "critical" or not {"score_below_90", "errors_above_10", "p95_above_30s", "no_traffic"} & set(r.reasons)
