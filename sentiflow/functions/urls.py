"""URL-like token detection and well-formedness, as native higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow.functions.text import UNICODE_WS

_LABEL = r"[a-z0-9](?:[a-z0-9-]{0,61}[a-z0-9])?"
#: A word that starts with www. or holds ://
URL_LIKE = rf"(?i)(?<![^{UNICODE_WS}])(?:www\.[^{UNICODE_WS}]*|[^{UNICODE_WS}]*?://[^{UNICODE_WS}]*)"
HOST = rf"(?i)^{_LABEL}(?:\.{_LABEL})+$"


def _is_well_formed(t: Column) -> Column:
    lt = F.lower(t)
    sep = F.instr(lt, "://")
    has_scheme = sep > 0
    scheme = F.call_function("substring", lt, F.lit(1), sep - 1)
    scheme_ok = F.when(has_scheme, scheme.isin("http", "https")).otherwise(F.lit(True))
    rest = F.when(has_scheme, F.call_function("substring", t, sep + 3)).otherwise(t)
    hostport = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    host = F.substring_index(hostport, ":", 1)
    has_port = F.instr(hostport, ":") > 0
    port = F.call_function("substring", hostport, F.instr(hostport, ":") + 1)
    port_ok = port.rlike(r"^[0-9]{1,10}$") & (F.when(port.rlike(r"^[0-9]{1,10}$"), port.cast("long")) <= 65535)
    return scheme_ok & host.rlike(HOST) & (~has_port | F.coalesce(port_ok, F.lit(False)))


def url_tokens(text: Column) -> Column:
    """URL-like whitespace-separated tokens of a text (empty array for null text)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(URL_LIKE), F.lit(0))


def malformed_count(tokens: Column) -> Column:
    """Number of tokens that are not well-formed http(s) URLs."""
    return F.size(F.filter(tokens, lambda t: ~_is_well_formed(t)))
