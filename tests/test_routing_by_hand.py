"""Routing, error rates and the daily trend over records built by hand, one per failing check."""

import datetime as dt
import json

import pytest

from sentiflow.plans import quality
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import SCHEMAS, table_path

START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _record(offset, after, delay=2, payload=None, drop=(), **fields):
    """A made-up record that arrives ``after`` seconds from the start, ``delay`` seconds after its event."""
    arrived = START + dt.timedelta(seconds=after)
    message = {"id": f"m{offset}", "text": f"made up text {offset}", "user": "ana",
               "timestamp": (arrived - dt.timedelta(seconds=delay)).isoformat(),
               "sentiment_label": "positive", "retweet_count": 0, "like_count": 1} | fields
    value = payload or json.dumps({k: v for k, v in message.items() if k not in drop}).encode()
    return (None, bytearray(value), "posts", 0, offset, arrived, 0)


# (record, first failed check)
CASES = [
    (_record(0, 0), None),
    (_record(1, 10, payload=b"\xff\xfe{"), "utf8"),
    (_record(2, 20, drop=["user"]), "schema"),
    (_record(3, 30, text="x" * 281), "text_length"),
    (_record(4, 40, timestamp="yesterday"), "timestamp"),
    (_record(5, 50, like_count=-1), "domains"),
    (_record(6, 60, id=""), "missing_id"),
    (_record(7, 70, id="m0"), "repeated_id"),
    (_record(8, 80, delay=360), "late"),
    (_record(9, 90, delay=-1), "future"),
    (_record(10, 100, text="ab"), "short_text"),
    (_record(11, 110, text="made\u0007up text"), "bad_chars"),
    (_record(12, 120, text="see http:// here"), "malformed_url"),
    (_record(13, 130, text="MADE up text 0"), "duplicate_content"),
    (_record(14, 7200, lang="en"), None),  # two hours later, with a field outside the contract
    (_record(15, 86400), None),  # the next day
]
SCHEMA_CHECKS = {"utf8", "schema", "text_length", "timestamp", "domains", "missing_id"}


@pytest.fixture(scope="module")
def base(spark):
    folder = run_folder(spark, "test_by_hand")
    records = [r for r, _ in CASES]
    spark.createDataFrame(records + records[-3:], SCHEMAS["broker_records"]).write.parquet(
        table_path(folder, "broker_records"))  # three records landed twice
    return folder


def test_each_record_takes_its_route(spark, base):
    got = {r["offset"]: (r["route"], r["error_type"], r["error_message"])
           for r in quality.dead_letter_routing(spark, base).collect()}
    kind = {c: "schema_validation" if c in SCHEMA_CHECKS else "anomaly_detection" for _, c in CASES if c}
    assert got == {i: ("dead", kind[c], c) if c else ("valid", None, None) for i, (_, c) in enumerate(CASES)}


def test_error_rates_and_score(spark, base):
    rates = {r["error_type"]: (r["dead"], r["records"], r["meets_target"])
             for r in quality.error_rate_by_type(spark, base).collect()}
    assert rates == {"schema_validation": (6, 16, None), "anomaly_detection": (7, 16, None), "all": (13, 16, False)}
    score = quality.quality_score(spark, base).first()
    assert (score["records"], score["valid"], score["score"], score["meets_target"]) == (16, 3, 18.75, False)


def test_daily_trend(spark, base):
    first, second = quality.daily_quality_trend(spark, base).orderBy("day").collect()
    assert (first["records"], first["valid"], first["delta"]) == (15, 2, None)
    assert second["score"] == 100 and second["delta"] == pytest.approx(100 - 200 / 15)
