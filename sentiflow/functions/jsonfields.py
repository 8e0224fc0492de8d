"""Typed access to JSON message fields.

A broker value is a message only when it is valid UTF-8 holding a JSON object.  The
message is parsed once into a VARIANT column; field types are then read with
``schema_of_variant`` so the quality rules can tell the JSON string ``"12"`` from the
number ``12``, an absent field from an explicit ``null``, and an integer from ``3.5``.
Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def utf8_ok(value: Column) -> Column:
    """True when a binary payload is non-null, valid UTF-8 (the empty value included)."""
    return F.coalesce(_is_valid_utf8(value), F.lit(False))


def _is_valid_utf8(value: Column) -> Column:
    return F.call_function("is_valid_utf8", value)


def payload_text(value: Column) -> Column:
    """The payload as a string when it is valid UTF-8, else null."""
    return F.when(_is_valid_utf8(value), value.cast("string"))


def lenient_text(value: Column) -> Column:
    """The payload decoded as UTF-8 with invalid bytes replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def message_variant(value: Column) -> Column:
    """VARIANT of the payload when it is valid UTF-8 holding a JSON object, else null."""
    s = payload_text(value)
    return F.call_function("try_parse_json", F.when(s.rlike(r"^[ \t\n\r]*\{"), s))


def field(msg: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level field (null when absent)."""
    return F.call_function("try_variant_get", msg, F.lit(f"$.{name}"))


def field_type(msg: Column, name: str) -> Column:
    """JSON type of a field: null when absent, 'VOID' for JSON null, else e.g. 'STRING',
    'BIGINT', 'DECIMAL(2,1)', 'DOUBLE', 'BOOLEAN', 'OBJECT<...>', 'ARRAY<...>'."""
    return F.call_function("schema_of_variant", field(msg, name))


def present(msg: Column, name: str) -> Column:
    """Field present with a non-null value of any type."""
    t = field_type(msg, name)
    return t.isNotNull() & (t != "VOID")


def absent_or_null(msg: Column, name: str) -> Column:
    t = field_type(msg, name)
    return t.isNull() | (t == "VOID")


def is_string(msg: Column, name: str) -> Column:
    return F.coalesce(field_type(msg, name) == "STRING", F.lit(False))


def string_value(msg: Column, name: str) -> Column:
    """Field value when it is a JSON string, else null."""
    return F.when(is_string(msg, name), F.call_function("try_variant_get", msg, F.lit(f"$.{name}"), F.lit("string")))


def integer_value(msg: Column, name: str) -> Column:
    """Field as BIGINT when it is a JSON integer (no fraction, no exponent), else null."""
    return F.when(
        field_type(msg, name) == "BIGINT",
        F.call_function("try_variant_get", msg, F.lit(f"$.{name}"), F.lit("bigint")),
    )


def is_int32(msg: Column, name: str) -> Column:
    """Field is a JSON integer within 32 bits."""
    v = integer_value(msg, name)
    return F.coalesce(v.between(INT32_MIN, INT32_MAX), F.lit(False))


def is_count(msg: Column, name: str) -> Column:
    """Field is a JSON integer from 0 to 2^31 - 1."""
    v = integer_value(msg, name)
    return F.coalesce(v.between(0, INT32_MAX), F.lit(False))


def object_keys(value: Column) -> Column:
    """Top-level field names of a JSON object payload (null when not valid UTF-8)."""
    return F.call_function("json_object_keys", payload_text(value))
