"""Quality jobs over the smallest tables, checked against brute-force pandas versions."""

import json

import pandas as pd
import pytest

from sentiflow.plans import quality


@pytest.fixture(scope="module")
def records(spark, small):
    pdf = spark.read.parquet(f"{small}/broker_records.parquet").toPandas()
    pdf = pdf.drop_duplicates(["partition", "offset"]).reset_index(drop=True)

    def message(v):
        if v is None:
            return None
        try:
            text = bytes(v).decode("utf-8")
            obj = json.loads(text)
        except (UnicodeDecodeError, ValueError):
            return None
        return obj if isinstance(obj, dict) else None

    pdf["msg"] = pdf["value"].map(message)
    return pdf


def test_unique_id(spark, small, records):
    got = quality.validate_unique_id(spark, small).toPandas().set_index(["partition", "offset"])
    r = records.copy()
    r["id"] = r["msg"].map(lambda m: m.get("id") if m and isinstance(m.get("id"), str) and m.get("id") else None)
    r = r.sort_values(["timestamp", "partition", "offset"])
    seen, expected = set(), {}
    for _, row in r.iterrows():
        key = (row["partition"], row["offset"])
        if row["id"] is None:
            expected[key] = (False, "missing")
        elif row["id"] in seen:
            expected[key] = (False, "repeated")
        else:
            seen.add(row["id"])
            expected[key] = (True, None)
    for key, (ok, reason) in expected.items():
        assert got.loc[key, "id_ok"] == ok
        assert (got.loc[key, "reason"] if got.loc[key, "reason"] is not None else None) == reason


def test_out_of_order(spark, small):
    got = quality.out_of_order_events(spark, small, block_size=7).toPandas()
    ref = quality.out_of_order_events(spark, small).toPandas()
    merged = got.merge(ref, on=["partition", "offset"], suffixes=("", "_ref"))
    assert len(merged) == len(got) == len(ref)
    assert (merged["out_of_order"].fillna(-1) == merged["out_of_order_ref"].fillna(-1)).all()
    for p, g in got.sort_values("offset").groupby("partition"):
        best = None
        for _, row in g.iterrows():
            prior = row["max_prior_event_time"]
            assert (pd.isna(prior) and best is None) or prior == best
            if not pd.isna(row["event_time"]):
                best = row["event_time"] if best is None else max(best, row["event_time"])


def test_duplicate_content(spark, small, records):
    got = quality.duplicate_content_flags(spark, small).toPandas().set_index(["partition", "offset"])
    content = records["msg"].map(
        lambda m: " ".join(m["text"].lower().split()) if m and isinstance(m.get("text"), str) else None)
    content = content.map(lambda c: c if c else None)
    counts = content.value_counts()
    for (p, o), c in zip(zip(records["partition"], records["offset"]), content):
        expected = None if c is None else counts[c]
        assert (got.loc[(p, o), "copies"] if not pd.isna(got.loc[(p, o), "copies"]) else None) == expected


def test_routing_is_a_partition(spark, small):
    routes = quality.dead_letter_routing(spark, small).toPandas()
    total = spark.read.parquet(f"{small}/broker_records.parquet").dropDuplicates(["partition", "offset"]).count()
    assert len(routes) == total
    assert set(routes["route"]) <= {"valid", "dead"}
    assert routes.loc[routes.route == "valid", "error_type"].isna().all()
    assert routes.loc[routes.route == "dead", "error_message"].notna().all()
    score = quality.quality_score(spark, small).first()
    assert score["records"] == total and score["valid"] == (routes.route == "valid").sum()


def test_windows_and_histograms(spark, small):
    vol = quality.volume_anomalies(spark, small).toPandas()
    total = spark.read.parquet(f"{small}/broker_records.parquet").dropDuplicates(["partition", "offset"]).count()
    assert vol["messages"].sum() == total
    assert vol["window_start"].diff().dropna().dt.total_seconds().eq(60).all()
    hist = quality.latency_histogram(spark, small).toPandas()
    pct = quality.latency_percentiles(spark, small).first()
    assert hist["records"].sum() == pct["records"]
    drift = quality.distribution_drift(spark, small).toPandas()
    assert drift["drift"].between(0, 1).all()
