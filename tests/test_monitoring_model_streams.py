"""Monitoring edge cases, model behaviour and batch-equals-stream checks."""

import os
import tempfile

from pyspark.sql import functions as F

from sentiflow.operators import monitoring as M
from sentiflow.operators.model import load_model, predict, save_model, train_classifier
from sentiflow.plans import messages, monitoring
from sentiflow.streaming import horizon, jobs

PRED_SCHEMA = "pred_id BIGINT, timestamp STRING, text STRING, predicted STRING, actual STRING, latency DOUBLE"
ERR_SCHEMA = "err_id BIGINT, timestamp STRING, type STRING, message STRING"


def test_empty_summary(spark):
    s = M.summary(spark.createDataFrame([], PRED_SCHEMA), spark.createDataFrame([], ERR_SCHEMA)).first()
    assert (s["predictions_made"], s["errors"], s["average_latency_seconds"], s["accuracy"]) == (0, 0, 0.0, None)
    assert s["sentiment_distribution"] == {}


def test_summary_and_latest(spark):
    rows = [(i, "2026-03-02T00:00:00", "t", "positive" if i % 2 else "negative",
             None if i % 3 else ("positive" if i % 2 else "Negative"), None if i == 0 else 1.0) for i in range(101)]
    preds = spark.createDataFrame(rows + rows[:5], PRED_SCHEMA)
    s = M.summary(M.distinct_predictions(preds), spark.createDataFrame([], ERR_SCHEMA)).first()
    assert s["predictions_made"] == 101 and s["recent_predictions_count"] == 100
    assert s["average_latency_seconds"] == round(100 / 101, 4)
    labelled = [r for r in rows if r[4]]
    correct = [r for r in labelled if r[3] == r[4]]
    assert s["accuracy"] == round(len(correct) / len(labelled), 4)
    latest = M.latest_rows(M.distinct_predictions(preds), "pred_id", 100).collect()
    assert [r["pred_id"] for r in latest] == list(range(1, 101))


def test_model_decodes_either_majority(spark):
    # Made-up separable corpus; the minority class flips between the two runs.
    for majority in (0, 1):
        rows = []
        for i in range(300):
            label = majority if i % 3 else 1 - majority
            text = "great lovely happy day" if label == 1 else "awful sad terrible day"
            rows.append((i, text, label))
        docs = spark.createDataFrame(rows, "line_no BIGINT, sentence STRING, sentiment INT")
        result = train_classifier(docs, ["line_no"], max_iter=20)
        assert result.accuracy == 1.0
        path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
        save_model(result.model, path)
        reloaded = load_model(path)
        probe = spark.createDataFrame([("so HAPPY and lovely",), ("terrible, awful",), (None,)], "text STRING")
        a = [r["predicted"] for r in predict(result.model, probe, "text").collect()]
        b = [r["predicted"] for r in predict(reloaded, probe, "text").collect()]
        assert a == b and a[0] == "positive" and a[1] == "negative"


def test_stream_equals_batch(spark, small):
    streamed = jobs.minute_message_counts(spark, small).toPandas().set_index("window_start")["messages"]
    records = spark.read.parquet(f"{small}/broker_records.parquet").dropDuplicates(["partition", "offset"])
    batch = records.groupBy(F.window("timestamp", "1 minute").start.alias("w")).count().toPandas()
    assert dict(zip(batch["w"], batch["count"])) == streamed.to_dict()

    running = jobs.stream_running_metrics(spark, small).toPandas().set_index("predicted")
    preds = M.distinct_predictions(spark.read.parquet(f"{small}/prediction_log.parquet"))
    expected = jobs.running_prediction_totals(preds).toPandas().set_index("predicted")
    assert (running["predictions"].sort_index() == expected["predictions"].sort_index()).all()


def test_processed_stream_matches_batch(spark, small):
    streamed = messages.process_message_stream(spark, small)
    usable = messages.usable_messages_by_sentiment(spark, small)
    assert streamed.count() == usable.agg(F.sum("messages")).first()[0]
    assert streamed.filter(F.col("text_length") <= 3).count() == 0


def test_compaction_is_idempotent(spark, small):
    out = monitoring.compact_prediction_log(spark, small)
    assert out.count() == out.select("pred_id").distinct().count()
    assert out.count() == spark.read.parquet(f"{small}/prediction_log.parquet").select("pred_id").distinct().count()


def test_landing_is_idempotent(spark, small):
    from sentiflow.plans import landing

    landed = landing.land_broker_records(spark, small)
    distinct = spark.read.parquet(f"{small}/broker_records.parquet").select("topic", "partition", "offset").distinct()
    assert landed.count() == distinct.count() == landed.select("topic", "partition", "offset").distinct().count()


def test_stream_dedupe_horizon(spark, small):
    kept = horizon.dedupe_message_stream(spark, small, horizon="5 minutes").toPandas()
    with_id = kept[kept["id"].notna()].sort_values(["id", "timestamp"])
    gaps = with_id.groupby("id")["timestamp"].diff().dropna().dt.total_seconds()
    assert (gaps > 300).all()
    no_id = spark.read.parquet(f"{small}/broker_records.parquet").dropDuplicates(["partition", "offset"])
    assert len(kept) <= no_id.count()
