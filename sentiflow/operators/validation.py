"""Per-record validation rules of the message quality contract.

Each rule is a Column over a frame with ``value`` (payload bytes) and ``_msg`` (the
parsed message, see ``records.with_message``).  They are pure expressions, so a whole
rule set evaluates in one projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.functions.timeparse import parse_event_time


# Seven-field quality contract: field -> kind.
QUALITY_CONTRACT = {
    "id": "required_string",
    "text": "required_string",
    "user": "required_string",
    "timestamp": "required_string",
    "sentiment_label": "optional_string",
    "retweet_count": "optional_int",
    "like_count": "optional_int",
}
# Five-field wire contract the producer sends.
WIRE_CONTRACT = {
    "id": "required_string",
    "text": "required_string",
    "timestamp": "required_string",
    "sentiment_label": "optional_string",
    "sentiment": "optional_int",
}
CRITICAL_FIELDS = ["id", "text", "user", "timestamp"]
SENTIMENT_LABELS = ["positive", "negative", "neutral"]
MAX_TEXT_LENGTH = 280


def utf8_ok() -> Column:
    return J.utf8_ok(F.col("value"))


def _field_violation(name: str, kind: str) -> Column:
    if kind == "required_string":
        return F.when(J.absent_or_null(F.col("_msg"), name), F.lit(f"missing:{name}")).when(
            ~J.is_string(F.col("_msg"), name), F.lit(f"type:{name}"))
    if kind == "optional_string":
        return F.when(J.present(F.col("_msg"), name) & ~J.is_string(F.col("_msg"), name), F.lit(f"type:{name}"))
    if kind == "optional_int":
        return F.when(J.present(F.col("_msg"), name) & ~J.is_int32(F.col("_msg"), name), F.lit(f"type:{name}"))
    raise ValueError(f"unknown field kind {kind}")


def schema_violations(contract: dict[str, str] = QUALITY_CONTRACT) -> Column:
    """Sorted distinct violations: 'malformed' alone when there is no message, else
    'missing:<field>' and 'type:<field>' entries."""
    checks = F.array(*[_field_violation(n, k) for n, k in contract.items()])
    return F.when(F.col("_msg").isNull(), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(checks))))


def schema_ok(contract: dict[str, str] = QUALITY_CONTRACT) -> Column:
    """True when ``schema_violations`` finds none; cheaper than naming them."""
    ok = F.col("_msg").isNotNull()
    for name, kind in contract.items():
        ok = ok & _field_violation(name, kind).isNull()
    return ok


def message_text() -> Column:
    """The message text when it is a JSON string, else null."""
    return J.string_value(F.col("_msg"), "text")


def text_length(text: Column | None = None) -> Column:
    """Code points of the message text when it is a JSON string, else null."""
    return F.length(message_text() if text is None else text).cast("int")


def text_ok(length: Column) -> Column:
    return F.coalesce(length.between(1, MAX_TEXT_LENGTH), F.lit(False))


def event_time() -> Column:
    return parse_event_time(J.string_value(F.col("_msg"), "timestamp"))


def counts_ok() -> Column:
    ok = F.lit(True)
    for name in ("retweet_count", "like_count"):
        ok = ok & (J.absent_or_null(F.col("_msg"), name) | J.is_count(F.col("_msg"), name))
    return F.when(F.col("_msg").isNotNull(), ok)


def label_ok() -> Column:
    name = "sentiment_label"
    valid = J.is_string(F.col("_msg"), name) & F.coalesce(J.string_value(F.col("_msg"), name).isin(*SENTIMENT_LABELS), F.lit(False))
    return F.when(F.col("_msg").isNotNull(), J.absent_or_null(F.col("_msg"), name) | valid)


def message_id() -> Column:
    """The message id when it is a non-empty JSON string."""
    return F.nullif(J.string_value(F.col("_msg"), "id"), F.lit(""))
