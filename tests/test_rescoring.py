"""Replacing the stored predictions of the message history, and the queue for labelling."""

import os
from collections import Counter

import pytest
from plain import message, social_clean, text_field

from sentiflow.operators.model import add_positive_probability, load_model, predict
from sentiflow.plans import rescoring
from sentiflow.plans.model import saved_model
from sentiflow.sources import day_versions
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table
from sentiflow.streaming import gate, labelling


def test_history_is_rescored_by_day(spark, small, monkeypatch):
    root, done = run_folder(spark, "test_rescoring"), []

    def stop_after_three_days(*args):
        if len(done) == 4:  # the first call names the stored predictions
            raise InterruptedError
        done.append(args)
        day_versions.name_versions(*args)
    monkeypatch.setattr(rescoring, "name_versions", stop_after_three_days)
    with pytest.raises(InterruptedError):
        rescoring.rescore_message_history(spark, small, root)
    monkeypatch.undo()
    before = day_versions.versions(spark, root)
    assert Counter(map(len, before.values())) == {2: 3, 1: len(before) - 3}
    got = {r.day: tuple(r)[1:] for r in rescoring.rescore_message_history(spark, small, root).collect()}
    after = day_versions.versions(spark, root)
    assert all(after[day][:len(paths)] == paths and len(after[day]) == 2 for day, paths in before.items())

    records = {(r.partition, r.offset): r for r in read_table(spark, small, "broker_records").collect()}.values()
    texts = [(r.timestamp.date(), t) for r in records if len(t := social_clean(text_field(message(r.value), "text"))) > 3]
    rows = spark.createDataFrame([(t,) for t in {t for _, t in texts}], "text string")
    old, new = ({r.text: r.predicted for r in predict(m, rows, "text").collect()}
                for m in (saved_model(spark, small), load_model(os.path.join(root, "retrained_model"))))
    turned = Counter((day, new[t]) for day, t in texts if old[t] != new[t])
    counts = Counter(day for day, _ in texts)
    want = {day: (n, turned[day, "positive"], turned[day, "negative"]) for day, n in counts.items()}
    assert got == {day: (*w, (w[1] + w[2]) / w[0]) for day, w in want.items()} and turned

    day_versions.undo_replacement(spark, root)
    assert {day: paths[-1] for day, paths in day_versions.versions(spark, root).items()} == {d: p[0] for d, p in after.items()}


def test_labelling_queue(spark, small):
    root = run_folder(spark, "test_queue")
    main = spark.read.parquet(os.path.join(gate.run_gate(spark, small, root), "main")).filter("sentiment_label IS NULL")
    scored = add_positive_probability(saved_model(spark, small), main, "text", "positive").collect()
    ranked = sorted(scored, key=lambda r: (-min(r.positive, 1 - r.positive), r.kafka_timestamp, r.partition, r.offset))
    want = [(i, r.partition, r.offset, r.text, "positive" if r.positive > 0.5 else "negative") for i, r in enumerate(ranked, 1)]
    for n in (5, 10_000):
        got = labelling.queue_messages_for_labelling(spark, small, n, root).collect()
        assert [tuple(r)[:5] for r in sorted(got)] == want[:n]
    assert len({" ".join(r.text.lower().split()) for r in got}) == len(got) > 5
