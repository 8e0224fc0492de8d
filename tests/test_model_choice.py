"""Choosing classifier settings, and putting a better model into service."""

import pytest

from sentiflow.operators.features import keyed_split
from sentiflow.operators.model import MODEL_INPUT, labelled_rows, learn_features
from sentiflow.operators.tuning import Candidate, choose, tune_classifier
from sentiflow.plans import model as M
from sentiflow.sources import model_service as S
from sentiflow.sources.storage import run_folder


def test_choice_and_ties():
    a, b, c, d = (Candidate(*x) for x in [(1000, 0.1), (1000, 0.01), (5000, 0.1), (5000, 0.001)])
    assert choose({a: [0.5, 0.7], b: [0.6, 0.6], c: [0.6, 0.6], d: [0.6, 0.5]}) == a
    assert choose({d: [0.6, 0.8], c: [0.7, 0.7], b: [0.1, None]}) == c
    assert choose({b: [None], a: [None]}) == a


@pytest.fixture(scope="module")
def tuned(spark, small):
    return M.tune_sentiment_model(spark, small, vocabularies=(20, 1000), regularisations=(0.01,)).collect()


def test_candidates_and_held_out_accuracy(spark, small, tuned):
    assert [(r.vocabulary, r.regularisation) for r in tuned] == [(20, 0.01), (1000, 0.01)]
    best = [r for r in tuned if r.best]
    assert len(best) == 1 and [r.test_accuracy is None for r in tuned] == [not r.best for r in tuned]
    assert best[0].mean_accuracy == max(r.mean_accuracy for r in tuned)
    trained = M.train_sentiment_model(spark, small).first()
    assert best[0].vocabulary != 1000 or best[0].test_accuracy == trained.accuracy


def test_test_rows_never_change_the_choice(spark):
    """Made-up posts; the test side gets every label turned round."""
    words = [("good", "fine", "nice"), ("bad", "sad", "poor")]
    rows = [(i, f"{words[i % 2][i % 3]} day {words[(i // 7) % 2][i % 3] if i % 5 == 0 else ''}", 1 - i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "line_no long, sentence string, sentiment int")
    side = docs.withColumn("split", keyed_split("line_no"))
    turned = side.selectExpr("line_no", "sentence", "IF(split = 'test', 1 - sentiment, sentiment) AS sentiment")
    candidates = [Candidate(2, 0.1), Candidate(50, 0.1)]
    first, second = (tune_classifier(d, ["line_no"], candidates) for d in (docs, turned))
    assert first.accuracies == second.accuracies and first.best == second.best
    assert abs(first.test_accuracy + second.test_accuracy - 1) < 1e-9


def test_switching_models_can_be_undone(spark):
    service, one, two = run_folder(spark, "test_service"), S.ServedModel("one", "/m/1"), S.ServedModel("two", "/m/2")
    assert S.active_model(spark, service) is None
    for model in (one, one, two):
        S.put_into_service(spark, service, model)
    assert S.history(spark, service) == [one, two]
    assert S.undo_switch(spark, service) == one == S.active_model(spark, service)
    with pytest.raises(ValueError):
        S.undo_switch(spark, run_folder(spark, "test_service"))


def test_scoring_follows_the_active_model(spark, small):
    service = run_folder(spark, "test_service")
    rows = {r.model: r for r in M.promote_retrained_model(spark, small, service).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert tuple(current)[1:4] == tuple(M.evaluate_on_test_corpus(spark, small).first())
    assert current.rows == retrained.rows and retrained.active == (retrained.accuracy > current.accuracy) != current.active
    active = S.active_model(spark, service)
    assert active.name == ("retrained" if retrained.active else "current")
    # a made-up model that reads every text as the other class
    texts = M.saved_model(spark, small).transform(spark.createDataFrame([("happy",)], f"{MODEL_INPUT} string"))
    other = M.train_and_save(spark.createDataFrame(
        [(i, "happy day" if i % 4 else "dull", int((i % 4 == 0) == (texts.first().predicted == "positive"))) for i in range(80)],
        "line_no long, sentence string, sentiment int"), ["line_no"], run_folder(spark, "test_models") + "/other")
    path = run_folder(spark, "test_models")
    M.save_model(other.model, path)
    S.put_into_service(spark, service, S.ServedModel("other", path))
    probe = spark.createDataFrame([("happy",)], "text string")
    assert M.predict(M.saved_model(spark, small, service), probe, "text").first().predicted != texts.first().predicted
    S.undo_switch(spark, service)
    assert S.active_model(spark, service) == active


def test_a_fit_does_not_run_a_task_for_every_small_partition(spark):
    rows = spark.createDataFrame([(i, "good day" if i % 2 else "bad night", i % 2) for i in range(200)],
                                 "line_no long, sentence string, sentiment int").repartition(50)
    features = learn_features(labelled_rows(rows, ["line_no"]), ["good", "bad"])
    assert features.rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert features.rows.count() == 200
    features.rows.unpersist()
