"""The flow from stream to score to monitoring, and the tracing of its records."""

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.monitoring import distinct_predictions, summary
from sentiflow.plans.messages import processed_stream
from sentiflow.plans.model import predict, saved_model
from sentiflow.plans.quality import dead_letter_routing
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table
from sentiflow.streaming import monitored, reconcile


@pytest.fixture(scope="module")
def halves(spark, small):
    """A topic that gets its second half, the earlier records, only when asked."""
    base, records = run_folder(spark, "test_flow"), read_table(spark, small, "broker_records")
    middle = records.select(F.percentile(F.unix_micros("timestamp"), 0.5)).first()[0]

    def add(late):
        records.filter((F.unix_micros("timestamp") > middle) != late).coalesce(1).write.mode("append").parquet(
            f"{base}/broker_records.parquet")
        return base
    read_table(spark, small, "train_corpus").write.parquet(f"{base}/train_corpus.parquet")
    return add


def plain_figures(spark, small):
    """Daily figures from the batch jobs, counted row by row."""
    records = {(r.partition, r.offset): r for r in read_table(spark, small, "broker_records").collect()}
    routes = {(r.partition, r.offset): r.route for r in dead_letter_routing(spark, small).collect()}
    scored = predict(saved_model(spark, small), processed_stream(read_table(spark, small, "broker_records").withColumn(
        "key", F.encode(F.concat_ws(":", "partition", "offset"), "UTF-8"))), "cleaned_text").collect()
    predicted = {tuple(map(int, r.kafka_key.split(":"))): (r.predicted, r.sentiment_label) for r in scored}
    days = {}
    for key, record in records.items():
        day = days.setdefault(record.timestamp.date(), [0] * 6)
        day[0] += 1
        if routes[key] == "dead":
            day[2] += 1
        elif key in predicted:
            guess, actual = predicted[key]
            for i, counts in ((1, True), (3, actual is not None), (4, guess == actual), (5, guess == "positive")):
                day[i] += counts
    return {d: (n, p, e, k, c / k if k else None, pos / p if p else None) for d, (n, p, e, k, c, pos) in days.items()}


def test_figures_survive_a_stop(spark, small, halves):
    root = run_folder(spark, "test_flow_state")
    expected = plain_figures(spark, small)
    for late in (False, True):
        figures = monitored.score_and_monitor_stream(spark, halves(late), root=root)
    in_one_go = monitored.score_and_monitor_stream(spark, small)
    for result in (figures, in_one_go):
        assert {r.day: tuple(r)[1:] for r in result.collect()} == expected
    assert spark.read.parquet(f"{root}/predictions").groupBy("partition", "offset").count().filter("count > 1").isEmpty()


def test_logs_serve_the_monitoring_jobs(spark, small, monkeypatch):
    folders = []
    monkeypatch.setattr(monitored, "run_gate", lambda *a, run=monitored.run_gate: folders.append(run(*a)) or folders[0])
    figures = monitored.score_and_monitor_stream(spark, small).agg(F.sum("predictions"), F.sum("errors")).first()
    predictions, errors = (read_table(spark, folders[0], t) for t in ("prediction_log", "error_log"))
    total = summary(distinct_predictions(predictions), errors).first()
    assert (total["predictions_made"], total["errors"]) == tuple(figures)


def test_nothing_is_lost_or_doubled(spark, small):
    rows = reconcile.reconcile_stream_outputs(spark, small).collect()
    assert len(rows) == 6 and sum(r.too_short for r in rows) >= 0
    for r in rows:
        assert (r.lost, r.doubled) == (0, 0) and r.processed + r.dead + r.too_short == r.records


def test_planted_losses_and_doubles_are_found(spark):
    def keys(*offsets, partition=0):
        return spark.createDataFrame([(partition, o) for o in offsets], "partition int, offset long")
    topic = keys(1, 1, 2, 3, 4, 7, 8, 9).union(keys(5, partition=1))
    got = reconcile.trace_records(topic, keys(1, 2, 2, 3, 99), keys(3, 4), keys(7)).orderBy("partition").collect()
    assert tuple(got[0]) == (0, 7, 3, 2, 1, 2, 2, 2)  # 8 and 9 lost, 2 and 3 doubled, 5 and 6 never sent
    assert tuple(got[1]) == (1, 1, 0, 0, 0, 1, 0, 0)
