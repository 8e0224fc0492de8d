"""Repairing refused messages with the fewest changes that make them valid.

A repair mends one thing: the bytes, an unfinished end, or one field.  Every check of a message
concerns one of these, so applying a repair only where its check fails, and the gentlest one that
works, changes as little as possible.  A message that still fails a check stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.functions.timeparse import parse_event_time
from sentiflow.operators import validation as V
from sentiflow.operators.deadletters import revalidate
from sentiflow.operators.records import with_message

#: Ids are numbers whose upper bits count milliseconds from this time, or hold them in plain digits.
ID_EPOCH_MS, ID_TIME_SHIFT = 1288834974657, 22
#: A last field that breaks off: its name, or its value.
UNFINISHED = r'(?s)^(\{.*?[^\\,]),\s*"[^"]*(?:"\s*(?::\s*(?:"(?:[^"\\]|\\.)*\\?|[^",{}\[\]]*))?)?$'
LABEL_WORDS = {"positive": ["positive", "pos", "positivo"], "negative": ["negative", "neg", "negativo"],
               "neutral": ["neutral", "neu", "neutro"]}


def _variant(value: Column) -> Column:
    return value.cast("variant")


def _text(name: str) -> Column:
    return J.string_value(F.col("_msg"), name)


def _iso(millis: Column) -> Column:
    """UTC time of milliseconds, if it is one that such messages can have."""
    seconds = F.floor(millis / 1000)
    parts = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")).cast("string")
    clock = F.format_string("T%02d:%02d:%02d.%03dZ", F.floor(seconds / 3600) % 24, F.floor(seconds / 60) % 60,
                            seconds % 60, millis % 1000)
    return F.when(millis.between(ID_EPOCH_MS, 4102444800000), F.concat(parts, clock))


def _time_in_id() -> Column:
    """When the message was made, by its id."""
    digits = F.regexp_extract(F.coalesce(_text("id"), F.lit("")), r"^(?:tweet_)?([0-9]{13,19})$", 1)
    number = digits.try_cast("bigint")
    return F.when(F.length(digits) == 13, _iso(number)).otherwise(
        _iso(F.shiftright(number, ID_TIME_SHIFT) + ID_EPOCH_MS))


def _time_repairs() -> list[tuple[str, Column]]:
    written = F.upper(F.regexp_replace(F.trim(_text("timestamp")), r"^(\S+) +(\S+)$", "$1T$2"))
    return [("time_format", F.when(parse_event_time(written).isNotNull(), written)),
            ("time_from_number", _iso(J.integer_value(F.col("_msg"), "timestamp"))),
            ("time_from_id", _time_in_id())]


def _count_repairs(name: str) -> list[tuple[str, Column]]:
    number = F.coalesce(_text(name), F.call_function("try_variant_get", F.col("_msg"), F.lit(f"$.{name}"), F.lit("string")))
    whole = F.regexp_extract(F.trim(number), r"^([0-9]+)(?:\.0*)?$", 1).try_cast("int")
    return [(f"{name}_as_number", whole), (f"without_{name}", F.lit("").cast("string"))]


def _label_repairs() -> list[tuple[str, Column]]:
    word, label = F.lower(F.trim(_text("sentiment_label"))), F.lit(None).cast("string")
    for name, words in LABEL_WORDS.items():
        label = F.when(word.isin(*words), name).otherwise(label)
    return [("label_name", label), ("without_label", F.lit("").cast("string"))]


def field_repairs() -> dict[str, tuple[Column, list[tuple[str, Column]]]]:
    """For each field, whether it fails its check, and the repairs with the value each would give
    (null where it can't), the gentlest first.  Repairs named ``without_`` remove an optional field."""
    number_id = J.integer_value(F.col("_msg"), "id").cast("string")
    return {
        "id": (~J.is_string(F.col("_msg"), "id"), [("id_as_text", number_id)]),
        "text": (F.coalesce(V.text_length() > V.MAX_TEXT_LENGTH, F.lit(False)),
                 [("shorter_text", F.substring(_text("text"), 1, V.MAX_TEXT_LENGTH))]),
        "timestamp": (V.event_time().isNull(), _time_repairs()),
        **{name: (~(J.absent_or_null(F.col("_msg"), name) | J.is_count(F.col("_msg"), name)), _count_repairs(name))
           for name in ("retweet_count", "like_count")},
        "sentiment_label": (~V.label_ok(), _label_repairs()),
    }


def repair_payloads(letters: DataFrame) -> DataFrame:
    """Add ``value``, the repaired payload, and ``repairs``, the names of the changes.  A payload that
    needs none, or is no message even after its end was mended, is unchanged."""
    whole = F.regexp_replace(J.lenient_text(F.col("original_message")), "�", "")
    text = F.when(J.utf8_ok(F.col("original_message")), F.col("original_message").cast("string")).otherwise(whole)
    broken = F.call_function("try_parse_json", F.col("_text")).isNull() & F.col("_text").rlike(UNFINISHED)
    closed = F.concat(F.regexp_replace("_text", UNFINISHED, "$1"), F.lit("}"))
    r = letters.withColumn("_text", text).withColumn("_broken", F.coalesce(broken, F.lit(False)))
    r = with_message(r.withColumn("value", F.encode(F.when(F.col("_broken"), closed).otherwise(F.col("_text")), "UTF-8")))

    fixes = {}
    for name, (fails, repairs) in field_repairs().items():
        fix = F.lit(None)
        for repair, new in reversed(repairs):
            value = F.lit(None).cast("variant") if repair.startswith("without_") else _variant(new)
            fix = F.when(new.isNotNull(), F.struct(
                F.lit(name).alias("field"), F.lit(repair).alias("repair"), value.alias("new"))).otherwise(fix)
        fixes[name] = F.when(F.col("_msg").isNotNull() & F.coalesce(fails, F.lit(False)), fix)
    r = r.withColumn("_fixes", F.array_compact(F.array(*fixes.values())))
    fields = F.call_function("try_variant_get", F.col("_msg"), F.lit("$"), F.lit("map<string,variant>"))
    kept = F.map_filter(fields, lambda k, v: ~F.exists("_fixes", lambda f: f["field"] == k))
    added = F.map_from_entries(F.transform(F.filter("_fixes", lambda f: f["new"].isNotNull()),
                                           lambda f: F.struct(f["field"], f["new"])))
    rebuilt = F.encode(F.to_json(F.map_concat(kept, added)), "UTF-8")
    payload = F.concat(F.when(~J.utf8_ok(F.col("original_message")), F.array(F.lit("valid_bytes"))).otherwise(F.array()),
                       F.when(F.col("_broken"), F.array(F.lit("closed_end"))).otherwise(F.array()))
    return (r.withColumn("repairs", F.concat(payload, F.transform("_fixes", lambda f: f["repair"])))
            .withColumn("value", F.when(F.size("repairs") == 0, F.col("original_message"))
                        .when(F.size("_fixes") > 0, rebuilt).otherwise(F.col("value")))
            .drop("_msg", "_text", "_broken", "_fixes"))


def correct_letters(letters: DataFrame) -> DataFrame:
    """Letters with the repaired payload ``value``, the ``repairs`` made, the ``violations`` left and
    whether the message is ``recovered``.  Where violations are left, no repair counts as made."""
    repaired = repair_payloads(letters)
    judged = revalidate(repaired.withColumn("_original", F.col("original_message")).withColumn(
        "original_message", F.col("value"))).withColumn("original_message", F.col("_original")).drop("_original")
    return (judged.withColumn("repairs", F.when(F.col("recovered"), F.col("repairs")).otherwise(F.array().cast("array<string>")))
            .withColumn("value", F.when(F.col("recovered"), F.col("value")).otherwise(F.col("original_message"))))
