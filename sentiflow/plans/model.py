"""Training, saving and applying the sentiment model."""

from __future__ import annotations

import os
import time
from collections.abc import Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.operators import corpus as C
from sentiflow.operators.messages import LOCAL_ISO
from sentiflow.operators.model import TrainResult, load_model, predict, save_model, train_classifier
from sentiflow.operators.routing import assess, route
from sentiflow.operators.tuning import Candidate, tune_classifier
from sentiflow.plans.messages import processed_stream
from sentiflow.sources.corpus_files import read_corpus
from sentiflow.sources.model_service import ServedModel, active_model, load_active_model, put_into_service
from sentiflow.sources.storage import input_signature, keyed_folder, path_exists, run_folder, stored_once
from sentiflow.sources.tables import read_table, read_table_stream, table_path
from sentiflow.streaming.runner import drain_to_parquet

EMPTY_TEXT_ERROR = "Parámetro 'text' requerido"


def _metrics_frame(spark: SparkSession, r: TrainResult) -> DataFrame:
    return spark.createDataFrame(
        [(r.total_rows, r.train_rows, r.test_rows, r.accuracy)],
        "total_rows BIGINT, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE")


def train_and_save(docs: DataFrame, key_cols: list[str], model_path: str) -> TrainResult:
    """Train on labelled docs, save the whole pipeline (overwriting) and its metrics."""
    result = train_classifier(docs, key_cols)
    save_model(result.model, model_path)
    spark = docs.sparkSession
    _metrics_frame(spark, result).coalesce(1).write.mode("overwrite").json(os.path.join(model_path, "_train_metrics"))
    return result


def _default_model_path(spark: SparkSession, base: str) -> str:
    return keyed_folder(spark, "models", "sentiment", input_signature(spark, table_path(base, "train_corpus")))


def train_sentiment_model(spark: SparkSession, base: str, model_path: str | None = None,
                          csv_path: str | None = None) -> DataFrame:
    """Train on the labelled corpus (a headed CSV when ``csv_path`` is given), save the fitted
    model and report hold-out accuracy.  A model from a CSV needs a ``model_path`` of its own."""
    if csv_path and not model_path:
        raise ValueError("name a model_path for a model trained on a CSV")
    docs = C.drop_null_rows(read_corpus(spark, base, "train_corpus", csv_path))
    path = model_path or _default_model_path(spark, base)
    return _metrics_frame(spark, train_and_save(docs, ["line_no"], path))


def saved_model_path(spark: SparkSession, base: str) -> str:
    """Where the model trained on ``base``'s corpus is saved; it is trained first if need be."""
    path = _default_model_path(spark, base)
    if not path_exists(spark, os.path.join(path, "metadata")):
        train_sentiment_model(spark, base, path)
    return path


def saved_model(spark: SparkSession, base: str, service: str | None = None) -> PipelineModel:
    """The active model of ``service``, else the one trained on ``base``'s corpus."""
    return load_active_model(spark, service) if service else load_model(saved_model_path(spark, base))


def request_text(payload) -> F.Column:
    """Text of a scoring request: top-level ``text`` when a non-empty JSON string, else
    ``body.text`` (body an object or a string holding one) when non-empty, else ''."""
    v = F.call_function("try_parse_json", payload)
    top = F.nullif(J.string_value(v, "text"), F.lit(""))
    body_obj = F.when(J.field_type(v, "body").startswith("OBJECT"), J.field(v, "body"))
    body_str = F.call_function("try_parse_json", J.string_value(v, "body"))
    body = F.coalesce(body_obj, body_str)
    nested = F.nullif(J.string_value(body, "text"), F.lit(""))
    return F.coalesce(top, nested, F.lit(""))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Validate and score each request: 400 for empty text, else 200 with the prediction."""
    df = requests.select("request_id", "received_at", request_text(F.col("payload")).alias("text"))
    scored = predict(model, df, "text")
    empty = F.col("text") == ""
    return scored.select(
        "request_id", "received_at", "text",
        F.when(empty, 400).otherwise(200).alias("status_code"),
        F.when(empty, "error").otherwise("success").alias("status"),
        F.when(~empty, F.col("predicted")).alias("sentiment"),
        F.when(empty, F.lit(EMPTY_TEXT_ERROR)).alias("error"),
    )


def prediction_log_records(scored: DataFrame, latency_seconds: float) -> DataFrame:
    """Prediction-log rows for successful replies: id, time, first 100 characters, prediction, latency."""
    return scored.filter(F.col("status") == "success").select(
        F.col("request_id").alias("pred_id"),
        F.date_format("received_at", LOCAL_ISO).alias("timestamp"),
        F.substring("text", 1, 100).alias("text"),
        F.col("sentiment").alias("predicted"),
        F.lit(None).cast("string").alias("actual"),
        F.lit(float(latency_seconds)).alias("latency"),
    )


def error_log_records(scored: DataFrame) -> DataFrame:
    """Error-log rows for refused requests: id, time, type and message."""
    return scored.filter(F.col("status") == "error").select(
        F.col("request_id").alias("err_id"),
        F.date_format("received_at", LOCAL_ISO).alias("timestamp"),
        F.lit("validation_error").alias("type"), F.col("error").alias("message"))


def score_text_requests(spark: SparkSession, base: str, log_path: str | None = None,
                        service: str | None = None) -> DataFrame:
    """Score every request with the saved model (the active one of ``service`` if given); append prediction and error logs as the
    monitoring jobs read them (tables under ``log_path``).  All requests of a batch are
    answered together, so each one's latency is the time that scoring the batch took."""
    model = saved_model(spark, base, service)
    started = time.monotonic()
    scored = stored_once(score_requests(model, read_table(spark, base, "score_requests")), "scored_requests")
    latency = time.monotonic() - started
    logs = log_path or run_folder(spark, "scoring_logs")
    prediction_log_records(scored, latency).write.mode("append").parquet(table_path(logs, "prediction_log"))
    error_log_records(scored).write.mode("append").parquet(table_path(logs, "error_log"))
    return scored.select("request_id", "text", "status_code", "status", "sentiment", "error")


def score_message_stream(spark: SparkSession, base: str, root: str | None = None,
                         service: str | None = None) -> DataFrame:
    """Apply the saved model (the active one of ``service`` if given) to the processed message
    stream, appending scored rows.  A later run with the same ``root`` goes on where this one ended."""
    model = saved_model(spark, base, service)
    processed = processed_stream(read_table_stream(spark, base, "broker_records"))
    scored = predict(model, processed, "cleaned_text").select(
        "kafka_key", "id", "sentiment_label", "cleaned_text", "predicted")
    out = drain_to_parquet(spark, scored, root or run_folder(spark, "score_message_stream"))
    return spark.read.schema(scored.schema).parquet(out)


def corpus_accuracy(spark: SparkSession, base: str, model: PipelineModel) -> DataFrame:
    """One row: labelled rows of the prepared test corpus, those ``model`` reads correctly, and their share."""
    rows = C.prepare_test(read_table(spark, base, "test_corpus")).filter(
        F.col("sentence").isNotNull() & F.col("sentiment").isin(0, 1))
    scored = predict(model, rows, "sentence")
    expected = F.when(F.col("sentiment") == 1, "positive").otherwise("negative")
    out = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted") == expected).alias("correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def evaluate_on_test_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the saved model on the prepared, labelled test corpus."""
    return corpus_accuracy(spark, base, saved_model(spark, base))


def retrain_on_valid_messages(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Retrain on records the quality gate routes 'valid' whose label is exactly
    'positive' or 'negative'; the new model goes to a new path."""
    message = {name: J.string_value(F.col("_msg"), name) for name in ("text", "sentiment_label")}
    routed = route(assess(read_table(spark, base, "broker_records"), **message))
    label = F.col("sentiment_label")
    docs = routed.filter((F.col("route") == "valid") & label.isin("positive", "negative")).select(
        "partition", "offset", F.col("text").alias("sentence"),
        F.when(label == "positive", 1).otherwise(0).alias("sentiment"),
    )
    path = model_path or run_folder(spark, "models_retrained")
    return _metrics_frame(spark, train_and_save(docs, ["partition", "offset"], path))


def tune_sentiment_model(spark: SparkSession, base: str, vocabularies: Sequence[int] = (1000, 5000),
                         regularisations: Sequence[float] = (0.001, 0.01, 0.1),
                         model_path: str | None = None) -> DataFrame:
    """Judge every pair of settings by cross-validation on the train rows, save the best model
    fitted on all of them, and measure that one on the test rows."""
    docs = C.drop_null_rows(read_table(spark, base, "train_corpus"))
    candidates = [Candidate(v, float(r)) for v, r in product(vocabularies, regularisations)]
    tuning = tune_classifier(docs, ["line_no"], candidates)
    save_model(tuning.model, model_path or run_folder(spark, "models_tuned"))
    return spark.createDataFrame(
        [(c.vocabulary, c.regularisation, tuning.mean(c), c == tuning.best,
          tuning.test_accuracy if c == tuning.best else None) for c in candidates],
        "vocabulary INT, regularisation DOUBLE, mean_accuracy DOUBLE, best BOOLEAN, test_accuracy DOUBLE")


def promote_retrained_model(spark: SparkSession, base: str, service: str | None = None) -> DataFrame:
    """Retrain on valid messages and put the new model into service if it reads the labelled test
    corpus better than the one trained on the corpus.

    Scoring jobs that name the same ``service`` folder then use the active model; the other one
    stays saved, and ``model_service.undo_switch`` brings it back.
    """
    service = service or run_folder(spark, "model_service")
    retrained = run_folder(spark, "models_retrained")
    retrain_on_valid_messages(spark, base, retrained)
    paths = {"current": saved_model_path(spark, base), "retrained": retrained}
    scores = {name: corpus_accuracy(spark, base, load_model(path)).first() for name, path in paths.items()}
    old, new = (scores[name]["accuracy"] for name in ("current", "retrained"))
    if active_model(spark, service) is None:  # so that there is a model to return to
        put_into_service(spark, service, ServedModel("current", paths["current"]))
    active = "retrained" if old is not None and new is not None and new > old else "current"
    put_into_service(spark, service, ServedModel(active, paths[active]))
    return spark.createDataFrame([(name, *row, name == active) for name, row in scores.items()],
                                 "model STRING, rows BIGINT, correct BIGINT, accuracy DOUBLE, active BOOLEAN")
