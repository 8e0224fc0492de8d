"""Corpus rows to keyed JSON messages, and broker records back to processed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.jsonfields import lenient_text
from sentiflow.functions.text import clean_social, text_length
from sentiflow.operators.ordering import row_index

# The five fields the producer sends, as the processor decodes them.
WIRE_SCHEMA = "id STRING, text STRING, sentiment_label STRING, sentiment INT, timestamp STRING"
WIRE_FIELDS = ["id", "text", "sentiment_label", "sentiment", "timestamp"]

LOCAL_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def label_name(sentiment: Column) -> Column:
    """1 -> 'positive'; anything else, null included -> 'negative'."""
    return F.when(sentiment == 1, F.lit("positive")).otherwise(F.lit("negative"))


def build_messages(corpus: DataFrame, order_key: str = "line_no", limit: int | None = None,
                   clock: Column | None = None) -> DataFrame:
    """One message per corpus row: id ``tweet_<position>``, text, label name, sentiment and
    the publish time as local ISO 8601 without zone.  ``limit`` keeps the first n rows."""
    indexed = row_index(corpus, order_key, "_pos")
    if limit:
        indexed = indexed.filter(F.col("_pos") < limit)
    now = clock if clock is not None else F.current_timestamp()
    return indexed.select(
        F.concat(F.lit("tweet_"), F.col("_pos").cast("string")).alias("id"),
        F.col("sentence").alias("text"),
        label_name(F.col("sentiment")).alias("sentiment_label"),
        F.col("sentiment").cast("int").alias("sentiment"),
        F.date_format(now, LOCAL_ISO).alias("timestamp"),
    )


def encode_messages(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Message -> (key, value) records.  Key is the id as UTF-8; an absent id gets key
    ``tweet_<epoch ms>``, an empty id a null key.  Value is the JSON object of the five
    wire fields with nulls written out."""
    now = clock if clock is not None else F.current_timestamp()
    key = (
        F.when(F.col("id").isNull(), F.concat(F.lit("tweet_"), F.unix_millis(now).cast("string")))
        .when(F.col("id") == "", F.lit(None))
        .otherwise(F.col("id"))
    )
    value = F.to_json(F.struct(*[F.col(c) for c in WIRE_FIELDS]), {"ignoreNullFields": "false"})
    return messages.select(F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def decode_messages(records: DataFrame, **more: Column) -> DataFrame:
    """Broker records -> wire fields, keeping key and broker time, and ``more`` columns over the record.

    Invalid UTF-8 bytes become U+FFFD; a value that is not a JSON object leaves all five
    fields null; a non-integer ``sentiment`` is null without affecting the other fields.
    """
    data = F.from_json(lenient_text(F.col("value")), WIRE_SCHEMA)
    return records.select(
        lenient_text(F.col("key")).alias("kafka_key"),
        data.alias("_data"),
        F.col("timestamp").alias("kafka_timestamp"),
        *[c.alias(name) for name, c in more.items()],
    ).select("kafka_key", *[F.col(f"_data.{c}").alias(c) for c in WIRE_FIELDS], "kafka_timestamp", *more)


def process_messages(decoded: DataFrame, min_length: int = 3, clock: Column | None = None) -> DataFrame:
    """Clean each message's text, keep those whose cleaned text is longer than
    ``min_length`` characters, and stamp the processing time.  Works on streams too."""
    now = clock if clock is not None else F.current_timestamp()
    cleaned = clean_social(F.col("text"))
    return (
        decoded.withColumn("cleaned_text", cleaned)
        .withColumn("text_length", text_length(F.col("cleaned_text")).cast("int"))
        .filter(F.col("text_length") > min_length)
        .withColumn("processing_timestamp", now)
    )
