"""Streams whose files arrive newest first, several batches in a run."""

import os

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.landing import merge_into
from sentiflow.plans.messages import process_message_stream, processed_stream
from sentiflow.sources.storage import input_signature, run_folder
from sentiflow.sources.tables import read_table, read_table_stream
from sentiflow.plans.quality import dead_letter_routing, out_of_order_events, validate_event_timestamp
from sentiflow.streaming import gate, jobs, ordering


@pytest.fixture(scope="module")
def newest_first(spark, small):
    """Folder with table broker_records in four files, the latest records in the oldest file."""
    base = run_folder(spark, "test_late")
    records = read_table(spark, small, "broker_records")
    cuts = records.select(F.percentile(F.unix_micros("timestamp"), [0.25, 0.5, 0.75])).first()[0]
    quarter = sum((F.unix_micros("timestamp") > c).cast("int") for c in cuts)
    for q in (3, 2, 1, 0):
        records.filter(quarter == q).coalesce(1).write.mode("append").parquet(os.path.join(base, "broker_records.parquet"))
    return "file://" + base


def test_no_late_record_is_lost(spark, small, newest_first, monkeypatch):
    monkeypatch.setattr(jobs, "read_table_stream", lambda s, b, n: read_table_stream(s, b, n, max_files_per_trigger=1))
    records = read_table(spark, small, "broker_records").select("partition", "offset").distinct().count()
    assert jobs.minute_message_counts(spark, newest_first).agg(F.sum("messages")).first()[0] == records
    assert jobs.stream_quality_metrics(spark, newest_first).agg(F.sum("records")).first()[0] == records


def test_gate_follows_arrival_order_over_batches_and_runs(spark, small, newest_first, monkeypatch):
    monkeypatch.setattr(gate, "read_table_stream", lambda s, b, n: read_table_stream(s, b, n, max_files_per_trigger=1))
    settled = []
    monkeypatch.setattr(gate, "settle", lambda s, r, settle=gate.settle: settled.append(settle(s, r)) or settled[-1])
    routes = dead_letter_routing(spark, small)
    valid = routes.filter("route = 'valid'").select("partition", "offset")
    root = run_folder(spark, "test_gate")
    for _ in range(2):  # the second run finds nothing new
        main = gate.quality_gated_stream(spark, newest_first, root=root)
        assert main.count() > 0 and main.join(valid, ["partition", "offset"], "left_anti").count() == 0
        dead = spark.read.parquet(f"{settled[-1]}/dead_letters").select("partition", "offset", "error_type", "error_message")
        expected = routes.filter("route = 'dead'").drop("route")
        assert dead.count() == expected.count() and dead.exceptAll(expected.select(dead.columns)).count() == 0
    assert gate.gate_metrics(spark, root).agg(F.sum("records")).first()[0] == routes.count()


def test_signature_follows_the_data(spark, newest_first):
    path = newest_first + "/broker_records.parquet"
    before = input_signature(spark, path)
    assert before == input_signature(spark, path)
    spark.read.parquet(path).limit(1).write.mode("append").parquet(path)
    assert input_signature(spark, path) != before


def test_repeated_load_with_unknown_day_adds_nothing(spark):
    path = run_folder(spark, "test_landing")
    rows = spark.createDataFrame([(1, None), (2, "2026-03-02"), (2, "2026-03-02")], "id long, day string")
    assert merge_into(spark, rows, path, ["id"]) == 2
    assert merge_into(spark, rows, path, ["id"]) == 0


def test_stream_jobs_go_on_where_they_ended(spark, small):
    base, root = run_folder(spark, "test_resume"), run_folder(spark, "test_resume_state")
    records = read_table(spark, small, "broker_records")
    for part in (0, 1):
        half = records.filter(F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == part)
        half.coalesce(1).write.mode("append").parquet(f"{base}/broker_records.parquet")
        for _ in range(2):  # the second run finds nothing new
            counts = jobs.minute_message_counts(spark, base, root=f"{root}/counts")
            processed = process_message_stream(spark, base, root=f"{root}/processed")
        seen = read_table(spark, base, "broker_records")
        assert counts.agg(F.sum("messages")).first()[0] == seen.select("partition", "offset").distinct().count()
        assert processed.count() == processed_stream(seen).count()


@pytest.mark.parametrize("block_size", [50, 1 << 16])
def test_order_flags_follow_offsets_not_files(spark, small, newest_first, monkeypatch, block_size):
    monkeypatch.setattr(ordering, "read_table_stream", lambda s, b, n: read_table_stream(s, b, n, max_files_per_trigger=1))
    flags = ordering.out_of_order_event_stream(spark, newest_first, block_size=block_size)
    expected = out_of_order_events(spark, small)
    assert flags.columns == expected.columns and flags.count() == expected.count()
    assert flags.exceptAll(expected).count() == 0 and flags.filter("out_of_order").count() > 0


def test_order_flags_equal_a_plain_walk(spark, small):
    latest, want = {}, {}
    events = validate_event_timestamp(spark, small).orderBy("partition", "offset").collect()
    for e in events:
        prior = latest.get(e.partition)
        want[e.partition, e.offset] = (prior, None if e.event_time is None else bool(prior and e.event_time < prior))
        if e.event_time and (prior is None or e.event_time > prior):
            latest[e.partition] = e.event_time
    got = ordering.out_of_order_event_stream(spark, small, block_size=37)
    assert {(r.partition, r.offset): (r.max_prior_event_time, r.out_of_order) for r in got.collect()} == want
