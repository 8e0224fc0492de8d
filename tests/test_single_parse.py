"""Jobs over large topics parse each message once, however many of their steps need it."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.urls import url_tokens
from sentiflow.operators import validation as V
from sentiflow.operators.records import with_message
from sentiflow.operators.routing import record_facts
from sentiflow.plans import quality
from sentiflow.sources.tables import SCHEMAS, read_table
from sentiflow.streaming import jobs


@pytest.fixture
def topic(spark, tmp_path):
    """A folder with one record, made up for the test."""
    record = (None, b'{"text": "a", "user": "b", "timestamp": "2026-01-02T03:04:05"}', "t", 0, 1, None, 0)
    spark.createDataFrame([record], SCHEMAS["broker_records"]).write.parquet(f"{tmp_path}/broker_records.parquet")
    return str(tmp_path)


def optimised_plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(True)
    return text.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].lower()


def parses(df):
    """How often the optimised plan of ``df`` parses messages."""
    return optimised_plan(df).count("parsejson(")


def test_latency_histogram(spark, topic):
    assert parses(quality.latency_histogram(spark, topic)) == 1


def test_latency_percentiles(spark, topic):
    assert parses(quality.latency_percentiles(spark, topic)) == 1


def test_user_mix(spark, topic):
    assert parses(quality.user_mix_drift(spark, topic)) <= 1


def test_duplicate_contents(spark, topic):
    assert parses(quality.duplicate_content_flags(spark, topic)) <= 1


def test_streamed_latencies(spark, topic):
    assert parses(jobs.arrival_latencies(read_table(spark, topic, "broker_records"))) == 1


def test_urls_are_found_in_one_pass(spark):
    texts = ["see http://a.b,WWW.c", "awww.b www", "x\u00a0www.b\u2003c://d\nHTTP:/e", "", None]  # made up for the test
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(url_tokens(F.col("text")).alias("urls"))
    assert [r.urls for r in found.collect()] == [["http://a.b,WWW.c"], [], ["www.b", "c://d"], [], []]
    assert "lambda" not in optimised_plan(found)


def test_record_checks_share_the_text(spark, topic):
    found = optimised_plan(record_facts(read_table(spark, topic, "broker_records")))
    assert found.count("$.text, stringtype") == 1


def test_schema_is_ok_without_violations(spark):
    good = '"id": "1", "text": "a", "user": "b", "timestamp": "c"'  # made up for the test, as are its faults
    values = [f"{{{good}}}", f'{{{good}, "like_count": 3, "sentiment_label": null}}', f'{{{good}, "like_count": "3"}}',
              f'{{{good}, "sentiment_label": 1}}', '{"id": 1}', "{}", "no object", None]
    rows = with_message(spark.createDataFrame([(v and v.encode(),) for v in values], "value binary"))
    found = rows.select(V.schema_ok().alias("ok"), (F.size(V.schema_violations()) == 0).alias("none")).collect()
    assert [r.ok for r in found] == [r.none for r in found] == [True, True] + [False] * 6
