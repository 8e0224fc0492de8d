"""What people post about and how they feel about it, and which labels to doubt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.functions.text import hashtags, normalized_content
from sentiflow.functions.timeparse import utc_day
from sentiflow.operators.messages import decode_messages, process_messages
from sentiflow.operators.model import add_positive_probability, predict
from sentiflow.operators.records import distinct_records, message_records
from sentiflow.plans.model import saved_model
from sentiflow.sources.tables import read_table

LABEL_NUMBERS = {"positive": 1, "negative": 0, "neutral": -1}


def hashtag_sentiment(spark: SparkSession, base: str, service: str | None = None) -> DataFrame:
    """Messages, senders and positive messages per day and hashtag, by the saved model's reading (or
    that of the active model of ``service``)."""
    broker = distinct_records(read_table(spark, base, "broker_records"))
    message = J.message_variant(F.encode(J.lenient_text(F.col("value")), "UTF-8"))
    decoded = decode_messages(broker, user=F.nullif(J.string_value(message, "user"), F.lit("")))
    scored = predict(saved_model(spark, base, service), process_messages(decoded), "cleaned_text")
    tagged = scored.select(utc_day(F.col("kafka_timestamp")).alias("day"), F.explode(hashtags(F.col("text"))).alias("hashtag"),
                           "user", (F.col("predicted") == "positive").cast("long").alias("positive"))
    # one row for each sender first, so that a busy hashtag is counted in many tasks
    senders = tagged.groupBy("day", "hashtag", "user").agg(F.count("*").alias("messages"), F.sum("positive").alias("positive"))
    out = senders.groupBy("day", "hashtag").agg(
        F.sum("messages").alias("messages"), F.count("user").alias("users"), F.sum("positive").alias("positive"))
    return out.withColumn("positive_share", F.col("positive") / F.col("messages"))


def audit_sentiment_labels(spark: SparkSession, base: str, service: str | None = None) -> DataFrame:
    """For each labelled message, whether its own number or the label of an equal text contradicts its
    label, and the probability that the saved model gives to the opposite label."""
    label, text = J.string_value(F.col("_msg"), "sentiment_label"), J.string_value(F.col("_msg"), "text")
    number = F.lit(None).cast("long")
    for name, value in LABEL_NUMBERS.items():
        number = F.when(label == name, value).otherwise(number)
    content = F.nullif(normalized_content(text), F.lit(""))
    rows = message_records(read_table(spark, base, "broker_records")).filter(label.isin(*LABEL_NUMBERS)).select(
        "partition", "offset", label.alias("label"), text.alias("text"),
        F.coalesce(J.integer_value(F.col("_msg"), "sentiment") != number, F.lit(False)).alias("number_conflict"),
        # a text without content equals no other
        F.coalesce(F.sha2(content, 256), F.concat_ws(":", "partition", "offset")).alias("content"))
    disputed = rows.groupBy("content").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a <> b").select(
        "content", F.lit(True).alias("disputed"))
    scored = add_positive_probability(saved_model(spark, base, service), rows, "text", "positive")
    doubt = (F.when(F.col("label") == "positive", 1 - F.col("positive")).when(F.col("label") == "negative", F.col("positive")))
    return scored.join(disputed, "content", "left").select(
        "partition", "offset", "label", "number_conflict", F.coalesce("disputed", F.lit(False)).alias("text_conflict"),
        F.when(F.col("text").isNotNull(), doubt).alias("doubt"))
