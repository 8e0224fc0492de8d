"""Repairs of refused messages; all payloads are made up, with planted faults."""

import json
from datetime import UTC, datetime

import pytest

from sentiflow.operators.repairs import correct_letters
from sentiflow.plans import deadletters, messages
from sentiflow.sources.storage import run_folder

GOOD = {"id": "2028278425545866264", "text": "hola", "user": "@a", "timestamp": "2026-03-02T01:16:20.5",
        "sentiment_label": "positive", "retweet_count": 1, "like_count": 0, "lang": "es", "extra": {"n": [1, None, 2.5]}}
MADE = datetime.fromtimestamp(((int(GOOD["id"]) >> 22) + 1288834974657) / 1000, UTC)
FROM_ID = MADE.isoformat(timespec="milliseconds").replace("+00:00", "Z")

CASES = {
    "valid": (GOOD, [], {}),
    "long text": ({**GOOD, "text": "é" * 400}, ["shorter_text"], {"text": "é" * 280}),
    "bad time": ({**GOOD, "timestamp": "2026-02-30T25:61:00"}, ["time_from_id"], {"timestamp": FROM_ID}),
    "no time": ({k: v for k, v in GOOD.items() if k != "timestamp"}, ["time_from_id"], {"timestamp": FROM_ID}),
    "space in time": ({**GOOD, "timestamp": "2026-03-02 01:16:20z"}, ["time_format"], {"timestamp": "2026-03-02T01:16:20Z"}),
    "time as number": ({**GOOD, "timestamp": 1772414180121}, ["time_from_number"], {"timestamp": "2026-03-02T01:16:20.121Z"}),
    "millis in id": ({**GOOD, "id": "tweet_1772414180121", "timestamp": ""}, ["time_from_id"],
                     {"timestamp": "2026-03-02T01:16:20.121Z"}),
    "number as id": ({**GOOD, "id": 77}, ["id_as_text"], {"id": "77"}),
    "counts": ({**GOOD, "retweet_count": "12", "like_count": -3}, ["retweet_count_as_number", "without_like_count"],
               {"retweet_count": 12, "like_count": None}),
    "large count": ({**GOOD, "like_count": 10**12}, ["without_like_count"], {"like_count": None}),
    "label": ({**GOOD, "sentiment_label": " Pos"}, ["label_name"], {"sentiment_label": "positive"}),
    "odd label": ({**GOOD, "sentiment_label": "mixed"}, ["without_label"], {"sentiment_label": None}),
    "several": ({**GOOD, "sentiment_label": "NEG", "timestamp": None, "text": "x" * 281},
                ["shorter_text", "time_from_id", "label_name"],
                {"sentiment_label": "negative", "timestamp": FROM_ID, "text": "x" * 280}),
    "no text": ({**GOOD, "text": None, "like_count": -1}, None, None),
    "no user": ({k: v for k, v in GOOD.items() if k != "user"}, None, None),
    "no time anywhere": ({**GOOD, "id": "abc", "timestamp": "ayer"}, None, None),
}
START = b'{"id": "2028278425545866264", "text": "a, \\"b\\" c", "user": "@a", '
BYTES = {
    "broken bytes": (START.replace(b"c", b"c\xff\xfe") + b'"timestamp": "2026-03-02T01:16:20"}', ["valid_bytes"]),
    "cut value": (START + b'"timestamp": "2026-03-0', ["closed_end", "time_from_id"]),
    "cut name": (START + b'"timest', ["closed_end", "time_from_id"]),
    "cut number": (START + b'"timestamp": "2026-03-02T01:16:20", "like_count": 1', ["closed_end"]),
    "cut before the user": (START[:60], None), "no object": (b"PING", None), "empty": (b"", None), "array": (b"[]", None),
}
LETTERS = "letter_id long, original_message binary, error_type string, error_message string, timestamp timestamp, retry_count int"


@pytest.fixture(scope="module")
def corrected(spark):
    payloads = [json.dumps(m, ensure_ascii=False).encode() for m, _, _ in CASES.values()] + [b for b, _ in BYTES.values()]
    letters = spark.createDataFrame([(i, p, "schema_validation", "", None, None) for i, p in enumerate(payloads)], LETTERS)
    rows = correct_letters(letters).orderBy("letter_id").collect()
    return dict(zip([*CASES, *BYTES], rows, strict=True))


@pytest.mark.parametrize("name", CASES)
def test_fewest_repairs(corrected, name):
    message, repairs, changed = CASES[name]
    row = corrected[name]
    if repairs is None:
        assert not row.recovered and row.repairs == [] and row.violations and row.value == row.original_message
    else:
        assert row.recovered and row.repairs == repairs
        assert json.loads(bytes(row.value)) == {k: v for k, v in {**message, **changed}.items() if changed.get(k, 0) is not None}


@pytest.mark.parametrize("name", BYTES)
def test_broken_payloads(corrected, name):
    row, repairs = corrected[name], BYTES[name][1]
    assert row.recovered == (repairs is not None) and row.repairs == (repairs or [])
    if row.recovered:
        assert json.loads(bytes(row.value))["text"] == 'a, "b" c'


def test_repaired_letters_reach_the_processor(spark, small):
    root = run_folder(spark, "test_repairs")
    out = deadletters.auto_correct_dead_letters(spark, small, root)
    recovered = out.filter("recovered").count()
    plain = deadletters.dead_letter_revalidate(spark, small).filter("recovered").count()
    topic = spark.read.parquet(f"{root}/topic")
    assert recovered > plain and topic.count() == recovered
    assert messages.processed_stream(topic).count() > 0
    assert spark.read.parquet(f"{root}/dead_letters.parquet").count() == out.count() - recovered
