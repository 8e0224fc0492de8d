"""Data-quality jobs over the landed message topic (``broker_records``).

Validation, anomaly flags, rates per window, drift, dead-letter routing and alerts.
Window metrics are computed on broker time, so late events are counted in the window
they arrived in and never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.functions.timeparse import MICROS_PER_SECOND, bucket_start, seconds_between, utc_day
from sentiflow.operators import anomalies as A
from sentiflow.operators import validation as V
from sentiflow.operators.quantiles import exact_percentile
from sentiflow.operators.records import ARRIVAL, RECORD_KEY, distinct_records, message_records, with_message
from sentiflow.operators.routing import assess, compare_arrivals, compare_contents, record_facts, route, stored_facts
from sentiflow.operators.windows import count_spine, window_spine
from sentiflow.sources.storage import run_folder, stored_once
from sentiflow.sources.tables import read_table



def _broker(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "broker_records")


def _found_in_messages(spark: SparkSession, base: str, **columns: Column) -> DataFrame:
    """Distinct records with ``columns`` over the record and its message ``_msg``.  They are worked out
    in the scan, so later filters and joins neither parse a message again nor move it."""
    r = with_message(_broker(spark, base).select(*ARRIVAL, "value"))
    return distinct_records(r.select(*ARRIVAL, *[c.alias(name) for name, c in columns.items()]))


# ---------------------------------------------------------------- per-record checks

def validate_utf8_payload(spark: SparkSession, base: str) -> DataFrame:
    r = message_records(_broker(spark, base))
    return r.select("partition", "offset", V.utf8_ok().alias("utf8_ok"))


def validate_message_schema(spark: SparkSession, base: str) -> DataFrame:
    """Seven-field quality contract: id, text, user, timestamp required strings."""
    r = message_records(_broker(spark, base))
    v = V.schema_violations(V.QUALITY_CONTRACT)
    return r.select("partition", "offset", v.alias("violations")).withColumn("valid", F.size("violations") == 0)


def validate_wire_schema(spark: SparkSession, base: str) -> DataFrame:
    """Five-field wire contract the producer sends."""
    r = message_records(_broker(spark, base))
    v = V.schema_violations(V.WIRE_CONTRACT)
    return r.select("partition", "offset", v.alias("violations")).withColumn("valid", F.size("violations") == 0)


def validate_text_length(spark: SparkSession, base: str) -> DataFrame:
    r = message_records(_broker(spark, base)).withColumn("text_length", V.text_length())
    return r.select("partition", "offset", "text_length", V.text_ok(F.col("text_length")).alias("text_ok"))


def validate_event_timestamp(spark: SparkSession, base: str) -> DataFrame:
    r = message_records(_broker(spark, base)).withColumn("event_time", V.event_time())
    return r.select("partition", "offset", "event_time", F.col("event_time").isNotNull().alias("timestamp_ok"))


def validate_field_domains(spark: SparkSession, base: str) -> DataFrame:
    r = message_records(_broker(spark, base))
    return r.select("partition", "offset", V.counts_ok().alias("counts_ok"), V.label_ok().alias("label_ok"))


def validate_unique_id(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one record per distinct id passes: the earliest to arrive."""
    r = message_records(_broker(spark, base)).withColumn("id", V.message_id())
    r = A.add_first_arrival(r, "id", "id_ok")
    reason = F.when(F.col("id").isNull(), F.lit("missing")).when(~F.col("id_ok"), F.lit("repeated"))
    return r.select("partition", "offset", "id", "id_ok", reason.alias("reason"))


def schema_drift_fields(spark: SparkSession, base: str) -> DataFrame:
    """Messages carrying fields outside the quality contract, and messages lacking
    contract fields (a field present with null is not missing)."""
    r = message_records(_broker(spark, base)).filter(F.col("_msg").isNotNull())
    keys = F.array_distinct(J.object_keys(F.col("value")))
    contract = F.array(*[F.lit(f) for f in V.QUALITY_CONTRACT])
    unexpected = r.select(F.explode(F.array_except(keys, contract)).alias("field")).withColumn("kind", F.lit("unexpected"))
    missing = r.select(F.explode(F.array_except(contract, keys)).alias("field")).withColumn("kind", F.lit("missing"))
    return unexpected.unionByName(missing).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("records"))


def duplicate_content_flags(spark: SparkSession, base: str) -> DataFrame:
    r = A.add_duplicate_content(stored_once(_found_in_messages(spark, base, _content=A.content()), "message_contents"))
    return r.select("partition", "offset", "copies", "duplicate")


def malformed_url_flags(spark: SparkSession, base: str) -> DataFrame:
    r = A.add_url_checks(message_records(_broker(spark, base)))
    return r.select("partition", "offset", "url_tokens", "malformed_urls", "urls_ok")


def out_of_order_events(spark: SparkSession, base: str, block_size: int = 1 << 20) -> DataFrame:
    r = A.add_out_of_order(A.add_event_time(message_records(_broker(spark, base))), block_size)
    return r.select("partition", "offset", "event_time", "max_prior_event_time", "out_of_order")


# ---------------------------------------------------------------- rates per window

def _rate_table(flagged: DataFrame, flags: list[str], threshold: float, seconds: int = 60) -> DataFrame:
    anomalous = A.any_flag(flags)
    agg = [F.count(F.lit(1)).alias("records")]
    agg += [F.count_if(F.col(f)).alias(f) for f in flags]
    agg += [F.count_if(anomalous).alias("anomalous")]
    out = flagged.groupBy(bucket_start(F.col("timestamp"), seconds).alias("window_start")).agg(*agg)
    return (
        out.withColumn("rate", F.col("anomalous") / F.col("records"))
        .withColumn("breach", F.col("rate") > threshold)
    )


def _with_order(facts: DataFrame) -> DataFrame:
    """Findings with ``out_of_order``, false for records without event time."""
    return A.add_out_of_order(facts).withColumn("out_of_order", F.coalesce("out_of_order", F.lit(False)))


def _anomaly_facts(spark: SparkSession, base: str) -> DataFrame:
    """What the anomaly flags need of each record, stored; no other rule is worked out for them."""
    flags = ["short_text", "bad_chars", "malformed_url", "late", "future", "invalid"]
    facts = record_facts(_broker(spark, base)).select(*ARRIVAL, "event_time", "_content", *flags)
    return stored_once(distinct_records(facts), "anomaly_facts")


def content_anomaly_rates(spark: SparkSession, base: str, threshold: float = 0.05) -> DataFrame:
    return _rate_table(compare_contents(_anomaly_facts(spark, base)), A.CONTENT_FLAGS, threshold)


def temporal_anomaly_rates(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    return _rate_table(_with_order(_anomaly_facts(spark, base)), A.TEMPORAL_FLAGS, threshold)


def anomaly_rate_by_type(spark: SparkSession, base: str, target_pct: float = 2.0) -> DataFrame:
    r = _with_order(compare_contents(_anomaly_facts(spark, base)))
    flags = A.CONTENT_FLAGS + A.TEMPORAL_FLAGS
    totals = r.agg(F.count(F.lit(1)).alias("records"),
                   *[F.count_if(F.col(f)).alias(f) for f in flags],
                   F.count_if(A.any_flag(flags)).alias("any"))
    names = flags + ["any"]
    long = totals.select(
        "records",
        F.explode(F.array(*[F.struct(F.lit(n).alias("anomaly"), F.col(n).alias("flagged")) for n in names])).alias("s"),
    ).select("s.anomaly", "s.flagged", "records")
    pct = F.try_divide(100.0 * F.col("flagged"), F.col("records"))
    return long.withColumn("pct", pct).withColumn(
        "meets_target", F.when(F.col("anomaly") == "any", F.col("pct") < target_pct))


# ---------------------------------------------------------------- volume and latency

def volume_anomalies(spark: SparkSession, base: str, window_seconds: int = 60,
                     low: float = 0.8, high: float = 1.2) -> DataFrame:
    r = message_records(_broker(spark, base))
    counts = count_spine(spark, r, "timestamp", window_seconds)
    baseline = counts.agg(F.avg("messages").alias("baseline"))
    out = counts.crossJoin(baseline)
    status = (F.when(F.col("messages") < low * F.col("baseline"), F.lit("drop"))
              .when(F.col("messages") > high * F.col("baseline"), F.lit("spike"))
              .otherwise(F.lit("normal")))
    return out.select("window_start", "messages", "baseline", status.alias("status"))


def throughput_per_window(spark: SparkSession, base: str, baseline_rate: float | None = None,
                          window_seconds: int = 60) -> DataFrame:
    r = message_records(_broker(spark, base))
    counts = count_spine(spark, r, "timestamp", window_seconds)
    per_second = F.col("messages") / float(window_seconds)
    out = counts.withColumn("per_second", per_second)
    if baseline_rate is None:
        out = out.crossJoin(out.agg(F.avg("per_second").alias("_b")))
    else:
        out = out.withColumn("_b", F.lit(float(baseline_rate)))
    ratio = F.when(F.col("_b") != 0, F.col("per_second") / F.col("_b"))
    return out.select("window_start", "messages", "per_second", ratio.alias("ratio"))


def _latencies(spark: SparkSession, base: str) -> DataFrame:
    r = _found_in_messages(spark, base, event_time=V.event_time()).filter(F.col("event_time").isNotNull())
    return r.withColumn("latency", seconds_between(F.col("timestamp"), F.col("event_time")))


def latency_percentiles(spark: SparkSession, base: str, target_p95: float = 5.0) -> DataFrame:
    r = _latencies(spark, base)
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], 10000)
    out = r.agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select(
        "records",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
        F.col("_q")[2].cast("double").alias("p99"),
    ).withColumn("meets_target", F.col("p95") < target_p95)


DEFAULT_LATENCY_EDGES = (0.0, 1.0, 5.0, 30.0, 300.0)


def latency_histogram(spark: SparkSession, base: str, edges=DEFAULT_LATENCY_EDGES) -> DataFrame:
    edges = [float(e) for e in edges]
    r = _latencies(spark, base)
    edge_arr = F.array(*[F.lit(e) for e in edges])
    bucket = F.size(F.filter(edge_arr, lambda e: e <= F.col("latency"))).cast("int")
    counts = r.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))
    bounds = [(0, None, edges[0])] + [
        (k, edges[k - 1], edges[k] if k < len(edges) else None) for k in range(1, len(edges) + 1)]
    spine = spark.createDataFrame(bounds, "bucket INT, lower DOUBLE, upper DOUBLE")
    return spine.join(counts, "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))


def field_completeness(spark: SparkSession, base: str, target_pct: float = 98.0) -> DataFrame:
    r = message_records(_broker(spark, base))
    fields = list(V.QUALITY_CONTRACT)
    totals = r.agg(F.count(F.lit(1)).alias("records"),
                   *[F.count_if(J.present(F.col("_msg"), f)).alias(f) for f in fields])
    long = totals.select(
        "records",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])).alias("s"),
    ).select("s.field", "records", "s.filled")
    critical = F.col("field").isin(*V.CRITICAL_FIELDS)
    pct = F.try_divide(100.0 * F.col("filled"), F.col("records"))
    return long.select(
        "field", critical.alias("critical"), "records", "filled", pct.alias("pct"),
    ).withColumn("meets_target", F.when(F.col("critical"), F.col("pct") > target_pct))


# ---------------------------------------------------------------- drift

def _baseline(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quality_baseline").dropDuplicates(["dimension", "category"])


def category_drift(observed: DataFrame, baseline: DataFrame, group_cols: list[str]) -> DataFrame:
    """Total variation distance 1 - sum(min(p, q)) between observed shares q of
    (group_cols..., dimension, category, n) rows and baseline shares p."""
    keys = group_cols + ["dimension"]
    w = Window.partitionBy(*keys)
    q = observed.withColumn("records", F.sum("n").over(w)).withColumn("q", F.col("n") / F.col("records"))
    overlap = (
        q.join(baseline.select("dimension", "category", F.col("share").alias("p")), ["dimension", "category"], "left")
        .groupBy(*keys)
        .agg(F.first("records").alias("records"),
             F.sum(F.least(F.coalesce("p", F.lit(0.0)), F.col("q"))).alias("_overlap"))
    )
    # rounded, so that a drift of exactly the threshold does not exceed it by an error of summation
    return overlap.withColumn("drift", F.round(F.greatest(F.lit(0.0), 1.0 - F.col("_overlap")), 12)).drop("_overlap")


def distribution_drift(spark: SparkSession, base: str, threshold: float = 0.30) -> DataFrame:
    """Daily sentiment, language and place mix against the stored baseline shares."""
    baseline = _baseline(spark, base)
    dims = [row["dimension"] for row in baseline.select("dimension").distinct().collect()]
    r = message_records(_broker(spark, base)).withColumn("day", utc_day(F.col("timestamp")))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), J.string_value(F.col("_msg"), d).alias("category")) for d in dims])
    obs = (
        r.select("day", F.explode(pairs).alias("s"))
        .select("day", "s.dimension", "s.category")
        .filter(F.col("category").isNotNull())
        .groupBy("day", "dimension", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = category_drift(obs, baseline, ["day"])
    return out.select("day", "dimension", "records", "drift", (F.col("drift") > threshold).alias("breach"))


def user_mix_drift(spark: SparkSession, base: str, threshold: float = 0.30) -> DataFrame:
    """Daily sender mix against the whole period, with the day's dominant sender."""
    r = _found_in_messages(spark, base, user=J.string_value(F.col("_msg"), "user"))
    users = stored_once(
        r.filter(F.col("user") != "")
        .groupBy(utc_day(F.col("timestamp")).alias("day"), "user").agg(F.count(F.lit(1)).alias("n")), "daily_users")
    total = users.agg(F.sum("n").alias("_all"))
    overall = users.groupBy("user").agg(F.sum("n").alias("_un")).crossJoin(total).select(
        "user", (F.col("_un") / F.col("_all")).alias("p"))
    per_day = users.groupBy("day").agg(F.sum("n").alias("records"))
    daily = users.join(per_day, "day").withColumn("q", F.col("n") / F.col("records"))
    out = daily.join(overall, "user").groupBy("day").agg(
        F.first("records").alias("records"),
        F.sum(F.least("p", "q")).alias("_overlap"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("user"), F.col("q"))).alias("_top"),
    )
    drift = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_overlap"))
    return out.select(
        "day", "records", drift.alias("drift"), (drift > threshold).alias("breach"),
        F.col("_top.user").alias("top_user"), F.col("_top.q").alias("top_share"),
    )


# ---------------------------------------------------------------- routing and scores

def dead_letter_routing(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """The route of each record.  Dead records are added to the dead-letter store with their
    payload, which is read again for them alone; processing takes the records routed valid."""
    routes = stored_once(route(assess(_broker(spark, base))).select(
        "partition", "offset", "route", "error_type", "error_message"), "record_routes")
    dead = routes.filter("route = 'dead'").drop("route")
    letters = distinct_records(_broker(spark, base).select("partition", "offset", "value").join(dead, RECORD_KEY))
    letters.select(
        "partition", "offset", F.col("value").alias("original_message"), "error_type", "error_message",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("retry_count"),
    ).write.mode("append").parquet(store_path or run_folder(spark, "dead_letters"))
    return routes


def quality_score(spark: SparkSession, base: str, target: float = 95.0) -> DataFrame:
    r = route(assess(_broker(spark, base)))
    out = r.agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("route") == "valid").alias("valid"))
    score = F.try_divide(100.0 * F.col("valid"), F.col("records"))
    return out.select("records", "valid", score.alias("score")).withColumn("meets_target", F.col("score") > target)


def error_rate_by_type(spark: SparkSession, base: str, target_pct: float = 5.0) -> DataFrame:
    """Dead letters per error type and overall (``all``), as a share of all records."""
    r = route(assess(_broker(spark, base)))
    by_type = r.groupBy("error_type").agg(F.count(F.lit(1)).alias("n"))  # at most one row per type, one for valid
    total = by_type.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("records"),
                        F.coalesce(F.sum(F.when(F.col("error_type").isNotNull(), F.col("n"))), F.lit(0)).alias("dead"),
                        F.collect_list(F.when(F.col("error_type").isNotNull(), F.struct("error_type", F.col("n").alias("dead")))).alias("types"))
    overall = F.array(F.struct(F.lit("all").alias("error_type"), F.col("dead")))
    out = total.select("records", F.inline(F.concat("types", overall))).select("error_type", "dead", "records")
    pct = F.try_divide(100.0 * F.col("dead"), F.col("records"))
    return out.withColumn("pct", pct).withColumn(
        "meets_target", F.when(F.col("error_type") == "all", F.col("pct") < target_pct))


def daily_quality_trend(spark: SparkSession, base: str) -> DataFrame:
    r = route(assess(_broker(spark, base)))
    days = r.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("route") == "valid").alias("valid"))
    days = days.withColumn("score", 100.0 * F.col("valid") / F.col("records"))
    prev = Window.orderBy("day")
    return days.withColumn("delta", F.col("score") - F.lag("score").over(prev))


def alert_rules(no_traffic: Column, *, score: Column, error_pct: Column, anomaly_pct: Column, p95: Column,
                drift: Column) -> tuple[Column, Column]:
    """Severity of an hour with these figures, and all reasons for it; a null figure gives none."""
    critical = {"no_traffic": no_traffic, "score_below_90": score < 90, "errors_above_10": error_pct > 10,
                "p95_above_30s": p95 > 30}
    warning = {"score_below_95": score < 95, "errors_above_5": error_pct > 5, "anomalies_above_2": anomaly_pct > 2,
               "drift_above_30": drift > 0.30}
    serious, all_met = (F.array_compact(F.array(*[F.when(met, F.lit(name)) for name, met in rules.items()]))
                        for rules in (critical, critical | warning))
    severity = F.when(F.size(serious) > 0, "critical").when(F.size(all_met) > 0, "warning").otherwise("info")
    return severity, F.array_sort(all_met)


def quality_alerts(spark: SparkSession, base: str, window_seconds: int = 3600) -> DataFrame:
    """Per-hour severity and reasons from score, error rate, traffic, latency P95,
    anomaly rate and sentiment drift."""
    facts = stored_facts(_broker(spark, base), sentiment_label=J.string_value(F.col("_msg"), "sentiment_label"))
    r = route(_with_order(compare_arrivals(facts)))
    flags = A.CONTENT_FLAGS + A.TEMPORAL_FLAGS
    window = bucket_start(F.col("timestamp"), window_seconds).alias("window_start")
    hourly = r.groupBy(window).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("route") == "valid").alias("_valid"),
        F.count_if(F.col("route") == "dead").alias("_dead"),
        F.count_if(A.any_flag(flags)).alias("_anom"),
    )
    waits = facts.select(window, (F.unix_micros("timestamp") - F.unix_micros("event_time")).alias("wait"))
    p95 = exact_percentile(waits, "window_start", "wait", 0.95).select(
        "window_start", (F.col("percentile") / MICROS_PER_SECOND).alias("p95"))
    baseline = _baseline(spark, base).filter(F.col("dimension") == "sentiment_label")
    obs = facts.filter(F.col("sentiment_label").isNotNull()).groupBy(
        window, F.lit("sentiment_label").alias("dimension"), F.col("sentiment_label").alias("category")).agg(
        F.count(F.lit(1)).alias("n"))
    drift = category_drift(obs, baseline, ["window_start"]).select("window_start", "drift")
    m = window_spine(spark, facts, "timestamp", window_seconds)
    for part in (hourly, p95, drift):
        m = m.join(part, "window_start", "left")
    m = m.withColumn("records", F.coalesce(F.col("records"), F.lit(0)))
    m = (
        m.withColumn("score", F.try_divide(100.0 * F.col("_valid"), F.col("records")))
        .withColumn("error_pct", F.try_divide(100.0 * F.col("_dead"), F.col("records")))
        .withColumn("anomaly_pct", F.try_divide(100.0 * F.col("_anom"), F.col("records")))
    )
    severity, reasons = alert_rules(F.col("records") == 0, **{c: F.col(c) for c in ("score", "error_pct", "anomaly_pct", "p95", "drift")})
    return m.select(
        "window_start", F.col("records").cast("long").alias("records"), "score", "error_pct", "anomaly_pct",
        F.col("p95").cast("double").alias("p95"), "drift", severity.alias("severity"), reasons.alias("reasons"))
