"""Quality jobs over the message topic against plain row-by-row versions."""

import math
from collections import Counter, defaultdict

import pytest
from plain import (
    CONTRACT,
    event_time,
    message,
    minute,
    social_clean,
    text_field,
    total_variation,
    violations,
)

from sentiflow.plans import deadletters, messages, quality
from sentiflow.sources.tables import read_table
from sentiflow.streaming import jobs


@pytest.fixture(scope="module")
def records(spark, small):
    """Distinct records by (partition, offset): broker time, payload and message."""
    rows = read_table(spark, small, "broker_records").collect()
    return {(r.partition, r.offset): (r.timestamp, r.value, message(r.value)) for r in rows}


@pytest.fixture(scope="module")
def flags(spark, small, records):
    """Anomaly flags of each record; those with jobs of their own are taken from there."""
    urls = {(r.partition, r.offset): not r.urls_ok for r in quality.malformed_url_flags(spark, small).collect()}
    copies = {(r.partition, r.offset): r.duplicate for r in quality.duplicate_content_flags(spark, small).collect()}
    latest, out = {}, {}
    for key, (at, value, msg) in sorted(records.items()):
        text, event, prior = text_field(msg, "text"), event_time(msg), latest.get(key[0])
        try:
            readable = value is not None and bytes(value).decode() is not None
        except UnicodeDecodeError:
            readable = False
        control = text and any((ord(c) < 32 and c not in "\t\n\r") or 127 <= ord(c) < 160 or c == "\ufffd" for c in text)
        out[key] = {
            "short_text": text is None or len(text) < 3, "bad_chars": not readable or bool(control),
            "duplicate": copies[key], "malformed_url": urls[key],
            "late": bool(event) and (at - event).total_seconds() > 300, "future": bool(event) and event > at,
            "invalid": event is None, "out_of_order": bool(event and prior and event < prior)}
        if event and (prior is None or event > prior):
            latest[key[0]] = event
    return out


def rates(records, flags, names, threshold):
    windows = defaultdict(list)
    for key, (at, _, _) in records.items():
        windows[minute(at)].append([flags[key][n] for n in names])
    out = {}
    for start, rows in windows.items():
        odd = sum(map(any, rows))
        out[start] = (len(rows), *map(sum, zip(*rows, strict=True)), odd, odd / len(rows), odd / len(rows) > threshold)
    return out


def test_anomaly_rates(spark, small, records, flags):
    content, temporal = ["short_text", "bad_chars", "duplicate", "malformed_url"], ["late", "future", "invalid", "out_of_order"]
    for job, names, threshold in ((quality.content_anomaly_rates, content, 0.05), (quality.temporal_anomaly_rates, temporal, 0.01)):
        assert {r[0]: tuple(r)[1:] for r in job(spark, small).collect()} == rates(records, flags, names, threshold)
    counts = {n: sum(f[n] for f in flags.values()) for n in content + temporal} | {"any": sum(any(f.values()) for f in flags.values())}
    got = {r.anomaly: (r.flagged, r.records, r.meets_target) for r in quality.anomaly_rate_by_type(spark, small).collect()}
    total = len(records)
    assert got == {n: (c, total, 100 * c / total < 2 if n == "any" else None) for n, c in counts.items()}


def test_volume_and_throughput(spark, small, records):
    counts = Counter(minute(at) for at, _, _ in records.values())
    windows = round((max(counts) - min(counts)).total_seconds() / 60) + 1
    mean = len(records) / windows
    volume, rate = quality.volume_anomalies(spark, small).collect(), quality.throughput_per_window(spark, small).collect()
    assert len(volume) == len(rate) == windows
    for v in volume:
        n = counts[v.window_start]
        assert (v.messages, v.status) == (n, "drop" if n < 0.8 * mean else "spike" if n > 1.2 * mean else "normal")
        assert v.baseline == pytest.approx(mean)
    for r in rate:
        n = counts[r.window_start]
        assert (r.messages, r.per_second, r.ratio) == (n, n / 60, pytest.approx(n / mean))


def is_near_rank(value, ordered, q):
    low, high = math.floor((q - 0.01) * len(ordered)), math.ceil((q + 0.01) * len(ordered))
    return ordered[max(low, 1) - 1] <= value <= ordered[min(max(high, 1), len(ordered)) - 1]


def test_latencies(spark, small, records):
    waits = [(at, (at - event_time(m)).total_seconds()) for at, _, m in records.values() if event_time(m)]
    ordered = sorted(w for _, w in waits)
    p = quality.latency_percentiles(spark, small).first()
    assert p.records == len(ordered) and p.meets_target == (p.p95 < 5)
    assert all(is_near_rank(v, ordered, q) for v, q in ((p.p50, 0.5), (p.p95, 0.95), (p.p99, 0.99)))
    edges = [-math.inf, 0.0, 1.0, 5.0, 30.0, 300.0, math.inf]
    assert [(r.bucket, r.records) for r in quality.latency_histogram(spark, small).orderBy("bucket").collect()] == [
        (i, sum(a <= w < b for w in ordered)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    hours = defaultdict(list)
    for at, wait in waits:
        hours[minute(at).replace(minute=0)].append(wait)
    got = jobs.stream_latency_percentiles(spark, small).collect()
    assert {r.window_start: r.records for r in got} == {h: len(w) for h, w in hours.items()}
    assert all(is_near_rank(v, sorted(hours[r.window_start]), q) for r in got for v, q in ((r.p50, 0.5), (r.p95, 0.95)))


def test_fields_and_schemas(spark, small, records):
    found = [m for _, _, m in records.values() if m is not None]
    drift = Counter((k, "unexpected") for m in found for k in m if k not in CONTRACT)
    drift += Counter((k, "missing") for m in found for k in CONTRACT if k not in m)
    assert {(r.field, r.kind): r.records for r in quality.schema_drift_fields(spark, small).collect()} == drift
    filled = {f: sum(m.get(f) is not None for m in found) for f in CONTRACT}
    for r in quality.field_completeness(spark, small).collect():
        share = 100 * filled[r.field] / len(records)
        critical = r.field in CONTRACT[:4]
        assert (r.critical, r.filled, r.records, r.meets_target) == (
            critical, filled[r.field], len(records), share > 98 if critical else None) and r.pct == pytest.approx(share)
    wire = {k: violations(m, ["id", "text", "timestamp"], ["sentiment_label"], ["sentiment"]) for k, (_, _, m) in records.items()}
    got = quality.validate_wire_schema(spark, small).collect()
    assert {(r.partition, r.offset): r.violations for r in got} == wire and all(r.valid == (not r.violations) for r in got)


def test_distribution_drift(spark, small, records):
    baseline = defaultdict(dict)
    for r in read_table(spark, small, "quality_baseline").collect():
        baseline[r.dimension][r.category] = r.share
    seen = defaultdict(Counter)
    for at, _, m in records.values():
        for dimension in baseline:
            if text_field(m, dimension) is not None:
                seen[at.date(), dimension][m[dimension]] += 1
    got = {(r.day, r.dimension): r for r in quality.distribution_drift(spark, small).collect()}
    assert got.keys() == seen.keys()
    for key, counts in seen.items():
        drift = total_variation(counts, baseline[key[1]])
        assert got[key].records == counts.total() and got[key].drift == pytest.approx(drift) and got[key].breach == (drift > 0.3)


def test_quality_alerts(spark, small, records, flags):
    routes = {(r.partition, r.offset): r.route for r in quality.dead_letter_routing(spark, small).collect()}
    shares = {r.category: r.share for r in read_table(spark, small, "quality_baseline").collect() if r.dimension == "sentiment_label"}
    hours = defaultdict(list)
    for key, (at, _, _) in records.items():
        hours[minute(at).replace(minute=0)].append(key)
    got = quality.quality_alerts(spark, small).collect()
    assert len(got) == round((max(hours) - min(hours)).total_seconds() / 3600) + 1
    for r in got:
        keys = hours.get(r.window_start, [])
        if not keys:
            assert (r.records, r.score, r.p95, r.severity, r.reasons) == (0, None, None, "critical", ["no_traffic"])
            continue
        valid, odd = sum(routes[k] == "valid" for k in keys), sum(any(flags[k].values()) for k in keys)
        score, anomalies = 100 * valid / len(keys), 100 * odd / len(keys)
        waits = sorted((records[k][0] - event_time(records[k][2])).total_seconds() for k in keys if event_time(records[k][2]))
        p95 = None
        if waits:
            place = 0.95 * (len(waits) - 1)
            low = int(place)
            p95 = waits[low] + (place - low) * (waits[min(low + 1, len(waits) - 1)] - waits[low])
        labels = Counter(text_field(records[k][2], "sentiment_label") for k in keys)
        labels.pop(None, None)
        drift = total_variation(labels, shares) if labels else None
        assert (r.records, r.score, r.error_pct, r.anomaly_pct) == pytest.approx((len(keys), score, 100 - score, anomalies))
        assert r.p95 == pytest.approx(p95) and r.drift == pytest.approx(drift)
        critical = {"score_below_90": score < 90, "errors_above_10": 100 - score > 10, "p95_above_30s": (p95 or 0) > 30}
        warning = {"score_below_95": score < 95, "errors_above_5": 100 - score > 5, "anomalies_above_2": anomalies > 2,
                   "drift_above_30": (drift or 0) > 0.3}
        assert r.reasons == sorted(n for n, met in {**critical, **warning}.items() if met)
        assert r.severity == ("critical" if any(critical.values()) else "warning" if any(warning.values()) else "info")


def test_processed_messages(spark, small):
    rows, mix = [], defaultdict(list)
    for r in read_table(spark, small, "broker_records").collect():
        try:
            found = message(bytes(r.value or b"").decode("utf-8", "replace").encode())
        except ValueError:
            found = None
        value = (found or {}).get("text")
        cleaned = social_clean(value if isinstance(value, str) or value is None else str(value))
        if len(cleaned) > 3:
            label = (found or {}).get("sentiment_label")
            rows.append((r.timestamp, label, cleaned))
            mix[minute(r.timestamp).replace(minute=0), label].append(len(cleaned))
    got = messages.process_message_stream(spark, small).select("kafka_timestamp", "sentiment_label", "cleaned_text").collect()
    assert Counter(map(tuple, got)) == Counter(rows)
    hourly = {(r.window_start, r.sentiment_label): (r.messages, r.mean_text_length) for r in jobs.hourly_sentiment_mix(spark, small).collect()}
    assert hourly == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in mix.items()}


def test_dead_letter_breakdown(spark, small):
    groups = defaultdict(list)
    for r in read_table(spark, small, "dead_letters").collect():
        groups[r.timestamp.date(), r.error_type, r.error_message].append((bytes(r.original_message), r.retry_count))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in deadletters.dead_letter_breakdown(spark, small).collect()}
    assert got == {k: (len(v), len({p for p, _ in v}), max((n for _, n in v if n is not None), default=None)) for k, v in groups.items()}
