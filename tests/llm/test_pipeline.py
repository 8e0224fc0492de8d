import os

import corpus_pipeline
import pytest


def test_stages_hand_on_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").filter("doc_id < 300")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), f"test_{name}")
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == count


#: Made-up rows: an encoded credential, null and empty texts, a very long one, repeats and a near copy.
LONG = " ".join(f"word{i % 977}" for i in range(200_000))
PROSE = "the river was high after the rain and the old bridge had to stay closed for the whole of that week"
ROWS = [(1, PROSE), (2, PROSE + " again"), (3, None), (4, ""), (5, LONG), (6, PROSE), (6, PROSE), (None, "one text without an id"),
        (7, "my password: hunter2hunter2 is here"), (8, "%E9%70%61%73%73%77%6F%72%64%3D%68%75%6E%74%65%72%32%32 stays")]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_stages_take_odd_rows_and_clashing_names(spark, data_dir, documents, monkeypatch, rows):
    monkeypatch.setattr(corpus_pipeline, "LEAST_QUALITY", 0.0)  # all stay for the next stages
    base = os.path.join(data_dir, "sf0.001")
    docs = documents(rows).selectExpr("*", "1 AS key", "2 AS _key", "3 AS quality", "4 AS component", "5 AS piece")
    (_, quality), (_, copies), (_, secrets), (_, packing) = corpus_pipeline.STAGES
    good = quality(spark, docs, base)
    assert good.columns == docs.columns and good.count() == len(rows)
    single = copies(spark, good, base)
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns and sorted(i or 0 for i in ids) == ([0, 1, 3, 4, 5, 7, 8] if rows else [])
    hidden = {r.doc_id: r for r in secrets(spark, single, base).collect()}
    if rows:
        assert hidden[7].text == "my [secret] is here" and hidden[8].text == "[secret] stays" and hidden[3].text is None
        assert hidden[5].text == LONG and tuple(hidden[1])[6:] == (1, 2, 3, 4, 5)
    packed = packing(spark, single, base)
    assert packed.select("doc_id").distinct().count() == len(ids)
