"""Corpus, feature and model jobs against plain row-by-row versions."""

import math
from collections import Counter

import pytest
from plain import content_words, corpus_clean

from sentiflow.operators.features import default_stop_words
from sentiflow.operators.model import predict
from sentiflow.plans import corpus, messages, model, quality, subwords
from sentiflow.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, small):
    return {name: [tuple(r) for r in read_table(spark, small, f"{name}_corpus").orderBy("line_no").collect()]
            for name in ("train", "test")}


@pytest.fixture(scope="module")
def prepared(raw):
    seen, train = set(), []
    for line, text, label in raw["train"]:
        row = corpus_clean(text), label
        if row[0] and row not in seen:
            seen.add(row)
            train.append((line, *row))
    return {"train": train, "test": [(n, corpus_clean(t), s) for n, t, s in raw["test"] if s is not None and s > -1]}


def test_prepared_corpora(spark, small, raw, prepared):
    jobs = {"train": corpus.prepare_training_corpus, "test": corpus.prepare_test_corpus}
    for name, job in jobs.items():
        assert sorted(map(tuple, job(spark, small).collect())) == prepared[name]
    labels = {(c, s): n for c, rows in prepared.items() for s, n in Counter(r[2] for r in rows).items() if s is not None}
    assert {(r.corpus, r.sentiment): r.rows for r in corpus.corpus_label_counts(spark, small).collect()} == labels
    stages = {(c, stage): rows[c] for stage, rows in (("raw", raw), ("prepared", prepared)) for c in raw}
    assert {(r.corpus, r.stage): (r.rows, r.duplicates) for r in corpus.corpus_duplicate_count(spark, small).collect()} == {
        k: (len(rows), len(rows) - len({r[1:] for r in rows})) for k, rows in stages.items()}


def test_terms_and_weights(spark, small, raw):
    stop = set(default_stop_words())
    docs = {n: Counter(content_words(t, stop)) for n, t, s in raw["train"] if t is not None and s is not None}
    held, total = Counter(w for d in docs.values() for w in d), sum(docs.values(), Counter())
    top = sorted((w for w in total if held[w] >= 2), key=lambda w: (-total[w], w))[:1000]
    got = corpus.term_vocabulary(spark, small).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(w, i, total[w], held[w]) for i, w in enumerate(top, 1)]
    weights = {(n, w): (c, c * math.log((len(docs) + 1) / (held[w] + 1))) for n, d in docs.items() for w, c in d.items() if w in set(top)}
    rows = {(r.line_no, r.term): (r.term_count, r.weight) for r in corpus.tfidf_features(spark, small).collect()}
    assert rows.keys() == weights.keys()
    assert all(rows[k] == (c, pytest.approx(w)) for k, (c, w) in weights.items())


def test_labels_and_split(spark, small, raw):
    usable = [(n, s) for n, t, s in raw["train"] if t is not None and s is not None]
    order = sorted(Counter(s for _, s in usable).items(), key=lambda x: (-x[1], str(x[0])))
    got = corpus.label_index_mapping(spark, small).orderBy("label_index").collect()
    assert [tuple(r) for r in got] == [(s, float(i), n) for i, (s, n) in enumerate(order)]
    split = {r.line_no: r.split for r in corpus.keyed_train_test_split(spark, small).collect()}
    assert split.keys() == {n for n, _ in usable} and set(split.values()) == {"train", "test"}
    some = corpus.FT.keyed_split("line_no").alias("split")
    again = read_table(spark, small, "train_corpus").filter("line_no % 3 = 0").repartition(5).select("line_no", some)
    assert all(split.get(r.line_no, r.split) == r.split for r in again.collect())


def test_evaluation_and_scores(spark, small, prepared):
    saved = model.saved_model(spark, small)
    rows = [(t, s) for _, t, s in prepared["test"] if t is not None and s in (0, 1)]
    guesses = predict(saved, spark.createDataFrame(rows, "text string, label int"), "text").collect()
    right = sum(g.predicted == ("positive" if g.label == 1 else "negative") for g in guesses)
    assert tuple(model.evaluate_on_test_corpus(spark, small).first()) == (len(rows), right, right / len(rows))
    columns = ["kafka_key", "id", "sentiment_label", "cleaned_text"]
    scored = model.score_message_stream(spark, small)
    processed = messages.processed_stream(read_table(spark, small, "broker_records")).select(columns)
    assert Counter(map(tuple, scored.select(columns).collect())) == Counter(map(tuple, processed.collect()))
    known = {r.cleaned_text: r.predicted for r in predict(saved, processed, "cleaned_text").collect()}
    assert all(known[r.cleaned_text] == r.predicted for r in scored.collect())


def test_retraining_takes_valid_labelled_messages(spark, small):
    valid = quality.dead_letter_routing(spark, small).filter("route = 'valid'").select("partition", "offset")
    broker = read_table(spark, small, "broker_records").dropDuplicates(["partition", "offset"])
    labels = messages.decode_messages(broker.join(valid, ["partition", "offset"])).filter(
        "sentiment_label IN ('positive', 'negative')").count()
    out = model.retrain_on_valid_messages(spark, small).first()
    assert out.total_rows == labels == out.train_rows + out.test_rows and 0 <= out.accuracy <= 1


def test_token_counts(spark, small, raw):
    rows = {r.line_no: r for r in subwords.encode_corpus_subwords(spark, small).collect()}
    lengths = [len(r.tokens) for r in rows.values() if r.tokens is not None]
    least, width = min(lengths), (max(lengths) - min(lengths)) / 10
    bins = Counter(min(int((n - least) / width), 9) + 1 for n in lengths)
    got = subwords.token_length_histogram(spark, small).orderBy("bin").collect()
    assert [(r.bin, r.rows) for r in got] == [(i, bins[i]) for i in range(1, 11)]
    assert [(r.lower, r.upper) for r in got] == [pytest.approx((least + i * width, least + (i + 1) * width)) for i in range(10)]
    texts = {c: sum(t is not None for _, t, _ in rows_) for c, rows_ in raw.items()}
    unknown = sum("[UNK]" in (r.tokens or []) for r in rows.values())
    assert {r.corpus: (r.rows, r.rows_with_unknown) for r in subwords.unknown_token_rows(spark, small).collect()} == {
        "train": (texts["train"], 0), "test": (texts["test"], unknown)}
