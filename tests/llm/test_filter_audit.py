"""Filter orders replayed document by document against the counted table."""

import re
from itertools import permutations

from sentiflow.llm.filter_audit import audit_text_filters

WORDS = " ".join(f"word{i}" for i in range(60))
TEXTS = [WORDS, WORDS, "short", "short", "", None, "A B C", "a # b", WORDS + " #", WORDS.upper(), "word " * 80, "word " * 80,
         "word " * 80 + "|", "x y \x0b z", WORDS + "É" * 40, "W" * 200_000 + " " + WORDS, WORDS + " w0 W1", WORDS]


def failures(rows):
    """Failed filters of each (doc_id, source, text)."""
    out = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(set("#$%&*|") & set(text)),
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows)}
        out.append({k for k, v in fails.items() if v})
    return out


def replayed(rows, labels):
    failed, want, shapley = failures(rows), {}, {}
    for part in {s or "" for _, s, _ in rows}:
        own = [(f, labels.get(i, (None, None))) for f, (i, s, _) in zip(failed, rows, strict=True) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, now in enumerate(order, 1):
                gone = [d for d in left if now in d[0]]
                left = [d for d in left if now not in d[0]]
                shapley[part, now] = shapley.get((part, now), 0) + len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(now in f for f, _ in own) - len(gone), sum(f == {now} for f, _ in own),
                    sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_steps_equal_a_replay(spark):
    rows = [(i if i != 7 else None, ("a", "b", None)[i % 3], t) for i, t in enumerate(TEXTS * 2)]
    labels = {i: (i % 2 if i % 5 else None, int(i % 4 == 0)) for i in range(0, 36, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, part int").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_text_filters(docs, marks).collect()}
    assert len(got) == 3 * 600 and got == replayed(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit_text_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
