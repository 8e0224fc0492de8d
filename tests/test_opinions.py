"""Hashtags and doubtful labels against plain versions, and the named sinks and topic options."""

import re
from collections import defaultdict

import pytest
from plain import WHITE, message, social_clean, text_field

from sentiflow.operators.model import predict
from sentiflow.plans import messages, model, opinions
from sentiflow.sources import topic
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table


@pytest.fixture(scope="module")
def records(spark, small):
    return {(r.partition, r.offset): (r.timestamp, message(r.value)) for r in read_table(spark, small, "broker_records").collect()}


def readings(spark, small, texts):
    """The saved model's label of each text."""
    rows = spark.createDataFrame([(t,) for t in set(texts)], "text string")
    return {r.text: r.predicted for r in predict(model.saved_model(spark, small), rows, "text").collect()}


def test_hashtags(spark, small, records):
    found = [(at, m, text_field(m, "text")) for at, m in records.values() if len(social_clean(text_field(m, "text"))) > 3]
    read = readings(spark, small, [social_clean(t) for _, _, t in found])
    want = defaultdict(list)
    for at, m, text in found:
        for tag in {t.lower() for t in re.findall(r"#(\w+)", re.sub(rf"(?:http|www)[^{WHITE}]+", "", text))}:
            want[at.date(), tag].append((text_field(m, "user"), read[social_clean(text)] == "positive"))
    got = {(r.day, r.hashtag): tuple(r)[2:] for r in opinions.hashtag_sentiment(spark, small).collect()}
    assert got == {k: (len(v), len({u for u, _ in v if u}), sum(p for _, p in v), sum(p for _, p in v) / len(v)) for k, v in want.items()}


def test_doubtful_labels(spark, small, records):
    numbers, by_text = {"positive": 1, "negative": 0, "neutral": -1}, defaultdict(set)
    labelled = {k: m for k, (_, m) in records.items() if text_field(m, "sentiment_label") in numbers}

    def content(m):
        return re.sub(r"\s+", " ", (text_field(m, "text") or "").lower()).strip()
    for m in labelled.values():
        by_text[content(m)].add(m["sentiment_label"])
    got = {(r.partition, r.offset): r for r in opinions.audit_sentiment_labels(spark, small).collect()}
    assert got.keys() == labelled.keys()
    read = readings(spark, small, [t for m in labelled.values() if (t := text_field(m, "text")) is not None])
    for key, m in labelled.items():
        r, label, text = got[key], m["sentiment_label"], text_field(m, "text")
        assert r.label == label and r.text_conflict == (content(m) != "" and len(by_text[content(m)]) > 1)
        assert r.number_conflict == (type(m.get("sentiment")) is int and m["sentiment"] != numbers[label])
        if label == "neutral" or text is None:
            assert r.doubt is None
        else:
            assert r.doubt == pytest.approx(0.5, abs=1e-9) or (r.doubt > 0.5) == (read[text] != label)


def test_sinks_by_name(spark, small):
    base = run_folder(spark, "test_sinks")
    read_table(spark, small, "broker_records").limit(50).write.parquet(base)
    for sink in ("memory", "console"):
        query = messages.start_message_processor(spark, topic.read_topic_folder_stream(spark, base), sink, available_now=True)
        query.awaitTermination()
        assert sink in query.lastProgress["sink"]["description"].lower()
    expected = messages.processed_stream(spark.read.parquet(base)).count()
    assert spark.table("processed_tweets").count() == expected > 0
    with pytest.raises(ValueError, match="unknown sink"):
        messages.start_message_processor(spark, topic.read_topic_folder_stream(spark, base), "printer")


class Recorder:
    """Stands in for a reader or writer of a broker, which tests do not have; keeps what it is told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        return self.option("format", name)

    def option(self, name, value):
        self.told[name] = value
        return self

    def load(self):
        return self.told

    save = load


def test_broker_options():
    class Session:
        readStream = Recorder()

    told = topic.read_kafka_stream(Session, "host:1", "posts-raw", "earliest", 500)
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "posts-raw", "startingOffsets": "earliest",
                    "failOnDataLoss": "false", "maxOffsetsPerTrigger": "500"}

    class Frame:
        write = Recorder()

        def select(self, *columns):
            assert columns == ("key", "value")
            return self

    topic.publish_kafka(Frame(), "host:1", "posts-raw")
    assert Frame.write.told == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "topic": "posts-raw"}
