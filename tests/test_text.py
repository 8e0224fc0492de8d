"""Cleaner behaviour on hand-derived examples (inputs made up for the test)."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.text import clean_corpus, clean_letters, clean_social, normalized_content

CASES = [
    ("Loving it!! http://t.co/x @bob #happy", "loving it", "loving it httptcox bob happy", "loving it happy"),
    ("I can't wait 4 it", "i cant wait it", "i cant wait  it", "i can t wait it"),
    ("awwww so cute", "a so cute", "awwww so cute", "awwww so cute"),
    ("@josé café a_b", "caf ab", "jos caf ab", "caf a_b"),
    ("x é y", "x y", "x  y", "x  y"),
    ("www.a.org ok", "ok", "wwwaorg ok", "www a org ok"),
    ("a\nb", "a b", "a\nb", "a\nb"),
    ("a b", "a b", "ab", "ab"),
    ("123 !!", "", " ", ""),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select("t", clean_social(F.col("t")).alias("social"), clean_letters(F.col("t")).alias("letters"),
                     clean_corpus(F.col("t")).alias("corpus")).collect()
    return {r["t"]: r for r in rows}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_cleaners(cleaned, case):
    text, social, letters, corpus = case
    row = cleaned[text]
    assert row["social"] == social
    assert row["letters"] == letters
    assert row["corpus"] == corpus


def test_null_handling(spark):
    row = spark.createDataFrame([(None,)], "t string").select(
        clean_social(F.col("t")).alias("s"), clean_corpus(F.col("t")).alias("c")).first()
    assert row["s"] == "" and row["c"] is None


def test_normalized_content_ignores_case_and_spacing(spark):
    rows = spark.createDataFrame([("  Buy NOW  cheap ",), ("buy now cheap",)], "t string").select(
        normalized_content(F.col("t")).alias("c")).collect()
    assert rows[0]["c"] == rows[1]["c"] == "buy now cheap"
