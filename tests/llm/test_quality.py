import os

import numpy as np
import pyarrow as pa

from sentiflow.llm.quality import fit, score_documents, score_texts, text_features, train


def test_scores_equal_the_trained_layers():
    texts = pa.array(["good words here", "bad### bad### words###", "", None, "x " * 500, "été à"])
    model = train(texts, np.array([1, 0, 1, 0, 0, 1]))
    slow = [1 / (1 + np.exp(-(shares @ model.evidence[ids] + model.bias))) for ids, shares in text_features(texts)]
    assert np.allclose(model.score(texts), slow, atol=1e-5)
    assert model.score(pa.array([], pa.string())).tolist() == []


def test_odd_tables(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None), (1, 1)], "doc_id long, quality int")
    docs = documents([(1, "fine text"), (2, None), (None, "x"), (3, ""), (1, "fine text")])
    rows = score_texts(docs, fit(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    untrained = fit(docs, labels.filter("false"))
    assert {r.score for r in score_texts(docs, untrained).collect()} == {0.5}
    named = score_texts(docs.withColumn("score", docs.doc_id), untrained, "quality")
    assert named.columns[-2:] == ["score", "quality"] and {r.score for r in named.collect()} == {1, 2, 3, None}


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality").dropna()
    rows = score_documents(spark, base).filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert len(own) > 20 and np.mean(own) > 0.95, (label, len(own), np.mean(own))
