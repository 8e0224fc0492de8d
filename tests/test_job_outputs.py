"""What jobs store besides their result: logs, topics, letters, exports, token ids."""

import json

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.messages import build_messages
from sentiflow.plans import deadletters, messages, model, monitoring, quality, subwords
from sentiflow.sources.corpus_files import write_corpus_csv
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table


def test_scoring_logs_feed_the_monitoring_jobs(spark, small):
    logs = run_folder(spark, "test_logs")
    scored = model.score_text_requests(spark, small, log_path=logs).toPandas()
    summary = monitoring.metrics_summary(spark, logs).first()
    assert summary["predictions_made"] == (scored["status"] == "success").sum()
    assert summary["errors"] == (scored["status"] == "error").sum()
    assert 0 < summary["average_latency_seconds"] < 600


def test_export_holds_summary_and_logs(spark, small):
    path = run_folder(spark, "test_export")
    monitoring.export_metrics(spark, small, path)
    document = json.loads(spark.read.text(path).first()[0])
    recent = monitoring.recent_predictions(spark, small).collect()
    assert document["predictions_made"] == monitoring.metrics_summary(spark, small).first()["predictions_made"]
    assert [r["text"] for r in document["recent_predictions"]] == [r["text"] for r in recent]


def test_dead_records_are_stored_with_their_payload(spark, small):
    path = run_folder(spark, "test_letters")
    dead = quality.dead_letter_routing(spark, small, store_path=path).filter("route = 'dead'")
    letters = spark.read.parquet(path)
    assert letters.count() == dead.count() == letters.select("partition", "offset").distinct().count()
    payloads = read_table(spark, small, "broker_records").select("partition", "offset", F.col("value").alias("v"))
    assert letters.join(payloads, ["partition", "offset"]).filter(~F.col("v").eqNullSafe(F.col("original_message"))).count() == 0


def test_recovered_letters_reach_the_processor(spark, small):
    root = run_folder(spark, "test_recovered")
    checked = deadletters.dead_letter_revalidate(spark, small, output_root=root)
    topic, kept = spark.read.parquet(f"{root}/topic"), read_table(spark, root, "dead_letters")
    assert topic.count() == checked.filter("recovered").count()
    assert kept.count() == checked.filter("not recovered").count() and kept.agg(F.min("retry_count")).first()[0] >= 1
    assert messages.run_message_pipeline(spark, None, root, mode="processor").count() <= topic.count()


def test_pipeline_modes(spark):
    # Made-up posts.
    corpus = spark.createDataFrame([(i, f"made up post {i}", i % 2) for i in range(6)],
                                   "line_no long, sentence string, sentiment int")
    root = run_folder(spark, "test_modes")
    assert messages.run_message_pipeline(spark, corpus, root, mode="producer", limit=4) is None
    for _ in range(2):  # the second run finds nothing new
        rows = messages.run_message_pipeline(spark, None, root, mode="processor").orderBy("id").collect()
        assert [r["id"] for r in rows] == [f"tweet_{i}" for i in range(4)]
    with pytest.raises(ValueError, match="unknown mode"):
        messages.run_message_pipeline(spark, corpus, root, mode="all")


def test_corpus_from_csv(spark, small):
    path = run_folder(spark, "test_csv")
    write_corpus_csv(read_table(spark, small, "train_corpus").filter("sentence = trim(sentence)"), path)
    published = messages.publish_corpus_messages(spark, small, csv_path=path)
    expected = build_messages(read_table(spark, small, "train_corpus").filter("sentence = trim(sentence)"))
    columns = ["id", "text", "sentiment"]
    assert published.select(columns).exceptAll(expected.select(columns)).count() == 0
    assert published.count() == expected.count()


def test_token_ids_and_padding_per_group(spark, small):
    vocab, _ = subwords.trained_vocabulary(spark, small)
    rows = subwords.encode_sentences(spark, small, "test_corpus").toPandas()
    for tokens, ids in zip(rows["tokens"], rows["token_ids"]):
        assert tokens is None or [vocab[i] for i in ids] == list(tokens)
    known = rows[rows["tokens"].notna()].set_index("line_no")
    longest = known.groupby("sentiment", dropna=False)["length"].transform("max")
    padded = subwords.pad_subword_sequences(spark, small, batch_col="sentiment").toPandas().set_index("line_no")
    assert len(padded) == len(known) and (padded["padded"].map(len) == longest.reindex(padded.index)).all()
