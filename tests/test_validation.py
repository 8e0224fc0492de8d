"""Single-record rules over hand-built payloads (messages made up for the test)."""

import json

from pyspark.sql import functions as F

from sentiflow.functions.timeparse import parse_event_time
from sentiflow.functions.urls import malformed_count, url_tokens
from sentiflow.operators import validation as V
from sentiflow.operators.records import with_message


def _records(spark, payloads):
    rows = [(i, None if p is None else bytearray(p if isinstance(p, bytes) else p.encode())) for i, p in enumerate(payloads)]
    return with_message(spark.createDataFrame(rows, "offset long, value binary"))


def _msg(**fields):
    return json.dumps(fields)


def test_schema_violations(spark):
    good = _msg(id="1", text="hello", user="@u", timestamp="2026-03-02T00:00:00")
    payloads = [
        good,
        _msg(id=1, text="hello", user=None, timestamp="x", retweet_count="12", like_count=3.5),
        '{"id": "1", "text": "t"',
        "[]",
        b"\xff\xfe",
        _msg(id="1", text="t", user="u", timestamp="t", like_count=10 ** 12, sentiment_label=None),
    ]
    df = _records(spark, payloads)
    rows = df.select("offset", V.schema_violations().alias("v")).orderBy("offset").collect()
    assert rows[0]["v"] == []
    assert rows[1]["v"] == ["missing:user", "type:id", "type:like_count", "type:retweet_count"]
    assert rows[2]["v"] == ["malformed"]
    assert rows[3]["v"] == ["malformed"]
    assert rows[4]["v"] == ["malformed"]
    assert rows[5]["v"] == ["type:like_count"]


def test_text_length_bounds(spark):
    texts = ["", "a", "x" * 280, "x" * 281]
    df = _records(spark, [_msg(text=t) for t in texts] + [_msg(text=5)])
    rows = df.select("offset", V.text_length().alias("n")).withColumn("ok", V.text_ok(F.col("n"))).orderBy(
        "offset").collect()
    assert [r["ok"] for r in rows] == [False, True, True, False, False]
    assert rows[4]["n"] is None


def test_event_time_parsing(spark):
    cases = {
        "2026-03-02T10:00:00": "2026-03-02 10:00:00.000000",
        "2026-03-02T10:00:00Z": "2026-03-02 10:00:00.000000",
        "2026-03-02T10:00:00.1234567-03:00": "2026-03-02 13:00:00.123456",
        "2026-03-02T10:00:00+18:00": "2026-03-01 16:00:00.000000",
        "2026-03-02T10:00:00+18:01": None,
        "2026-02-30T10:00:00": None,
        "2026-03-02 10:00:00": None,
        "2026-03-02T24:00:00": None,
        "2026": None,
        "ayer": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", F.date_format(parse_event_time(F.col("s")),
                                                                  "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    assert got == cases


def test_domains(spark):
    payloads = [
        _msg(retweet_count=0, like_count=2147483647, sentiment_label="neutral"),
        _msg(retweet_count=-1),
        _msg(like_count=2147483648),
        _msg(sentiment_label="Positive"),
        _msg(sentiment_label=None, like_count=None),
        "PING",
    ]
    df = _records(spark, payloads)
    rows = df.select("offset", V.counts_ok().alias("c"), V.label_ok().alias("l")).orderBy("offset").collect()
    assert [(r["c"], r["l"]) for r in rows] == [
        (True, True), (False, True), (False, True), (True, False), (True, True), (None, None)]


def test_utf8(spark):
    df = _records(spark, [b"ok", b"", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82", None])
    rows = df.select("offset", V.utf8_ok().alias("u")).orderBy("offset").collect()
    assert [r["u"] for r in rows] == [True, True, False, False, False, False, False]


def test_url_checks(spark):
    texts = {
        "see http://a.example.com/x ok": (1, 0),
        "go www.shop.test now": (1, 0),
        "bad http:// and www. and ftp://a.b": (3, 3),
        "port https://a.b:65535/x https://a.b:65536": (2, 1),
        "HTTP://UPPER.EXAMPLE": (1, 0),
        "label https://-bad.example": (1, 1),
        "no links here": (0, 0),
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("u", url_tokens(F.col("t")))
    rows = df.select("t", F.size("u").alias("n"), malformed_count(F.col("u")).alias("m")).collect()
    for r in rows:
        assert (r["n"], r["m"]) == texts[r["t"]], r["t"]
