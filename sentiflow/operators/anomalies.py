"""Content and temporal anomaly flags, including the ones that compare records.

Cross-record checks never collect a group into one task:

* repeated ids and duplicate content aggregate per key (partial aggregation absorbs hot
  keys such as one spammer's text); only keys that repeat are joined back, a join that
  adaptive execution can split when one key is hot, and records without a key are spread;
* out-of-order events use a two-level running maximum: per partition the offsets are
  cut into blocks of bounded size, block maxima are scanned over the small block
  table, and each block is scanned on its own.  A broker partition that holds a third
  of all rows is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import normalized_content
from sentiflow.functions.timeparse import MICROS_PER_SECOND
from sentiflow.functions.urls import malformed_count, url_tokens
from sentiflow.operators import validation as V
from sentiflow.operators.records import RECORD_KEY, arrival_key

LATE_AFTER_SECONDS = 300
MIN_TEXT_CHARS = 3
# Control characters other than tab, line feed and carriage return, plus U+FFFD.
BAD_CHARS = r"[\x{00}-\x{08}\x{0B}\x{0C}\x{0E}-\x{1F}\x{7F}-\x{9F}\x{FFFD}]"

CONTENT_FLAGS = ["short_text", "bad_chars", "duplicate", "malformed_url"]
TEMPORAL_FLAGS = ["late", "future", "invalid", "out_of_order"]


def add_first_arrival(df: DataFrame, key: str, flag: str) -> DataFrame:
    """``flag`` is true for the earliest-arriving record of each non-null ``key`` (a string,
    never empty) and ``_copies_<key>`` holds how many records share that key."""
    repeated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.min(arrival_key()).alias("_earliest"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .withColumn("_salt", F.lit(0).cast("long"))
    )
    salted = df.withColumn("_key", F.coalesce(F.col(key), F.lit(""))).withColumn(
        "_salt", F.when(F.col(key).isNull(), F.xxhash64(*RECORD_KEY)).otherwise(F.lit(0)))
    return (
        salted.join(repeated, ["_key", "_salt"], "left")
        .withColumn(flag, F.col(key).isNotNull() & F.coalesce(arrival_key() == F.col("_earliest"), F.lit(True)))
        .withColumn(f"_copies_{key}", F.when(F.col(key).isNotNull(), F.coalesce("_n", F.lit(1).cast("long"))))
        .drop("_key", "_salt", "_earliest", "_n")
    )


def add_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", V.event_time())


def add_block_order(df: DataFrame, block_size: int) -> DataFrame:
    """``_blk``, the block of offsets, and ``_within``, the greatest event time at lower offsets of
    the partition in the same block."""
    within = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_blk", F.floor(F.col("offset") / F.lit(block_size))).withColumn(
        "_within", F.max("event_time").over(within))


def block_maxima(ordered: DataFrame) -> DataFrame:
    """The greatest event time ``_bmax`` of each block."""
    return ordered.groupBy("partition", "_blk").agg(F.max("event_time").alias("_bmax"))


def judge_order(ordered: DataFrame, blocks: DataFrame) -> DataFrame:
    """``max_prior_event_time`` and ``out_of_order`` from the order within blocks and the maxima of
    all blocks."""
    before = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("partition", "_blk", F.max("_bmax").over(before).alias("_before"))
    prior = F.greatest(F.col("_within"), F.col("_before"))
    return (
        ordered.join(blocks, ["partition", "_blk"], "left")
        .withColumn("max_prior_event_time", prior)
        .withColumn("out_of_order", F.when(F.col("event_time").isNotNull(),
                                           F.coalesce(F.col("event_time") < prior, F.lit(False))))
        .drop("_blk", "_within", "_before")
    )


def add_out_of_order(df: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """``max_prior_event_time``: greatest event time at lower offsets in the partition;
    ``out_of_order``: event time earlier than that (null without event time)."""
    ordered = add_block_order(df, block_size)
    return judge_order(ordered, block_maxima(ordered))


def content(text: Column | None = None) -> Column:
    """Digest of the normalised text for duplicate detection, null when empty or missing."""
    return F.sha2(F.nullif(normalized_content(V.message_text() if text is None else text), F.lit("")), 256)


def add_content(df: DataFrame) -> DataFrame:
    return df.withColumn("_content", content())


def add_duplicate_content(df: DataFrame) -> DataFrame:
    """``copies`` (records with the same ``_content``) and ``duplicate`` (copies >= 2).  ``df`` is
    read twice."""
    out = add_first_arrival(df, "_content", "_first_content")
    return (
        out.withColumn("copies", F.col("_copies__content"))
        .withColumn("duplicate", F.coalesce(F.col("copies") >= 2, F.lit(False)))
        .drop("_copies__content")
    )


def add_url_checks(df: DataFrame, text: Column | None = None) -> DataFrame:
    tokens = url_tokens(V.message_text() if text is None else text)
    return (
        df.withColumn("_urls", tokens)
        .withColumn("url_tokens", F.size("_urls").cast("int"))
        .withColumn("malformed_urls", malformed_count(F.col("_urls")).cast("int"))
        .withColumn("urls_ok", F.col("malformed_urls") == 0)
        .drop("_urls")
    )


def short_text(text: Column | None = None) -> Column:
    length = V.text_length(text)
    return F.coalesce(length < MIN_TEXT_CHARS, F.lit(True))


def bad_chars(text: Column | None = None) -> Column:
    has_bad = F.coalesce((V.message_text() if text is None else text).rlike(BAD_CHARS), F.lit(False))
    return ~V.utf8_ok() | has_bad


def late(event_time: Column, broker_time: Column) -> Column:
    delay = F.unix_micros(broker_time) - F.unix_micros(event_time)
    return F.coalesce(delay > LATE_AFTER_SECONDS * MICROS_PER_SECOND, F.lit(False))


def future(event_time: Column, broker_time: Column) -> Column:
    return F.coalesce(event_time > broker_time, F.lit(False))


def any_flag(names: list[str]) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | F.col(n)
    return out
