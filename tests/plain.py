"""What jobs should return, worked out row by row in plain Python."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta, timezone

ISO = re.compile(r"(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(Z|[+-]\d\d:\d\d)?", re.ASCII)
CONTRACT = ["id", "text", "user", "timestamp", "sentiment_label", "retweet_count", "like_count"]
WHITE = r"\s\x1c-\x1f"


def naive(t):
    """UTC time without zone, as Spark hands rows over in a UTC session."""
    return t.astimezone(UTC).replace(tzinfo=None)


def message(value):
    try:
        found = json.loads(bytes(value).decode()) if value is not None else None
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def text_field(msg, name):
    value = (msg or {}).get(name)
    return value if isinstance(value, str) else None


def event_time(msg):
    m = ISO.fullmatch(text_field(msg, "timestamp") or "")
    if not m:
        return None
    try:
        t = datetime.fromisoformat(m[1]) + timedelta(microseconds=int((m[3] or "0").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if m[4] not in (None, "Z"):
        hours, minutes = int(m[4][1:3]), int(m[4][4:])
        if hours * 60 + minutes > 18 * 60 or minutes > 59:
            return None
        t = t.replace(tzinfo=timezone((1 if m[4][0] == "+" else -1) * timedelta(hours=hours, minutes=minutes)))
        return naive(t)
    return t


def violations(msg, required, optional_text, optional_int):
    if msg is None:
        return ["malformed"]
    out = set()
    for name in required + optional_text:
        value = msg.get(name)
        if value is None:
            out |= {f"missing:{name}"} if name in required else set()
        elif not isinstance(value, str):
            out.add(f"type:{name}")
    for name in optional_int:
        value = msg.get(name)
        if value is not None and (type(value) is not int or not -2**31 <= value < 2**31):
            out.add(f"type:{name}")
    return sorted(out)


def social_clean(text):
    t = re.sub(rf"(?:http|www)[^{WHITE}]+", "", text or "")
    t = re.sub(rf"[^a-zA-Z{WHITE}]", "", re.sub(r"[@#]\w+", "", t))
    return re.sub(rf"[{WHITE}]+", " ", t).lower().strip(" ")


def corpus_clean(text):
    if text is None:
        return None
    t = re.sub(rf"https?://[^{WHITE}]+", "", text)
    t = re.sub(rf"@[^{WHITE}]+", "", re.sub(rf" www[^{WHITE}]+", "", t))
    t = re.sub(rf"[{WHITE}]{{2,}}", " ", re.sub(rf"[^\w{WHITE}]|\d", " ", t))
    return "".join(c for c in t.strip().lower() if c.isascii())


def content_words(text, stop_words):
    return [w for w in re.split(r"[ \t\n\x0b\f\r]", re.sub(r"[^a-z \t\n\x0b\f\r]", "", text.lower())) if w and w not in stop_words]


def minute(t):
    return t.replace(second=0, microsecond=0)


def total_variation(observed: Counter, shares: dict):
    total = observed.total()
    return round(1 - sum(min(n / total, shares.get(c, 0.0)) for c, n in observed.items()), 12)
