"""The bag-of-words sentiment classifier as one saved Spark ML pipeline.

The saved pipeline holds the cleaner, tokenizer, stop-word filter, the fitted
vocabulary and IDF, the classifier and the label decoding, so serving cleans exactly as
training did and decodes predictions through the fitted label order (index 0 is the
most frequent training label, whichever that is).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.features import (
    MIN_DOC_FREQ,
    VOCAB_SIZE,
    default_stop_words,
    doc_term_counts,
    keyed_split,
    term_vocabulary,
)

MODEL_INPUT = "_score_text"
#: Rows that a task of the fit reads, once there are more than all cores share.
FIT_ROWS = 50_000
# Trainer cleaner: lowercase, then keep only a-z and ASCII whitespace.
CLEANER_SQL = (
    "SELECT *, regexp_replace(lower(coalesce(" + MODEL_INPUT + ", '')), '[^a-z\\\\s]', '') AS _clean "
    "FROM __THIS__"
)
DECODE_SQL = (
    "SELECT *, CASE _pred_label WHEN '1' THEN 'positive' WHEN '0' THEN 'negative' ELSE 'neutral' END "
    "AS predicted FROM __THIS__"
)
_INTERNAL = ["_clean", "_words", "_filtered", "_tf", "_features", "_raw", "_prob", "_prediction", "_pred_label"]


@dataclass
class TrainResult:
    model: PipelineModel
    total_rows: int
    train_rows: int
    test_rows: int
    accuracy: float | None


def _feature_stages(vocabulary: list[str], stop_words: list[str]):
    return [
        SQLTransformer(statement=CLEANER_SQL),
        RegexTokenizer(inputCol="_clean", outputCol="_words", pattern="\\s", gaps=True, minTokenLength=1,
                       toLowercase=False),
        StopWordsRemover(inputCol="_words", outputCol="_filtered", stopWords=stop_words),
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_filtered", outputCol="_tf"),
    ]


def labelled_rows(docs: DataFrame, key_cols: list[str], text_col: str = "sentence", label_col: str = "sentiment",
                  test_share: float = 0.2) -> DataFrame:
    """Keys, text and label of ``docs`` as the classifier reads them, with their side of the keyed split."""
    return docs.select(*key_cols, F.col(text_col).alias(MODEL_INPUT), F.col(label_col).alias("_label_value"),
                       keyed_split(*key_cols, test_share=test_share).alias("_split"))


@dataclass
class Features:
    """Features and label order learned from rows, and those rows ready for fitting (persisted)."""
    stages: list
    labels: list[str]
    rows: DataFrame

    def fit(self, reg_param: float, max_iter: int = 100) -> PipelineModel:
        """The whole model, from raw text to decoded label."""
        lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=reg_param,
                                rawPredictionCol="_raw", probabilityCol="_prob", predictionCol="_prediction")
        return PipelineModel(stages=[
            *self.stages, lr.fit(self.rows),
            IndexToString(inputCol="_prediction", outputCol="_pred_label", labels=self.labels),
            SQLTransformer(statement=DECODE_SQL),
        ])


def ranked_terms(train: DataFrame, vocab_size: int, min_doc_freq: int = MIN_DOC_FREQ) -> list[str]:
    """The vocabulary of labelled rows, most frequent terms first."""
    keyed = train.withColumn("_doc", F.monotonically_increasing_id())
    doc_terms = doc_term_counts(keyed, doc_key="_doc", text_col=MODEL_INPUT, stop_words=default_stop_words())
    return [r["term"] for r in term_vocabulary(doc_terms, vocab_size, min_doc_freq).orderBy("rank").collect()]


def learn_features(train: DataFrame, vocabulary: list[str]) -> Features:
    """Term weights and label order from labelled rows; unpersist ``rows`` after the last fit."""
    stages = _feature_stages(vocabulary, default_stop_words())
    train_tf = PipelineModel(stages=stages).transform(
        train.withColumn("_label_text", F.col("_label_value").cast("string")))
    idf = IDF(inputCol="_tf", outputCol="_features").fit(train_tf)
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label", stringOrderType="frequencyDesc").fit(train_tf)
    # every step of the fit runs a task for each partition, so small ones are put together
    partitions = max(train.sparkSession.sparkContext.defaultParallelism, idf.numDocs // FIT_ROWS + 1)
    ready = indexer.transform(idf.transform(train_tf)).select("_features", "_label").coalesce(partitions).persist()
    return Features([*stages, idf], indexer.labels, ready)


def accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    """Share of labelled rows whose prediction equals their label."""
    expected = F.when(F.col("_label_value") == 1, "positive").when(F.col("_label_value") == 0, "negative")
    return model.transform(rows).agg(F.avg((F.col("predicted") == expected).cast("double"))).first()[0]


def train_classifier(docs: DataFrame, key_cols: list[str], text_col: str = "sentence", label_col: str = "sentiment",
                     max_iter: int = 100, reg_param: float = 0.01, vocab_size: int = VOCAB_SIZE,
                     min_doc_freq: int = MIN_DOC_FREQ, test_share: float = 0.2) -> TrainResult:
    """Fit features and classifier on the train side of a keyed split and measure
    accuracy on the test side.  ``docs`` holds rows with non-null text and label."""
    data = labelled_rows(docs, key_cols, text_col, label_col, test_share).persist()
    try:
        by_split = {r["_split"]: r["count"] for r in data.groupBy("_split").count().collect()}
        train, test = (data.filter(F.col("_split") == side) for side in ("train", "test"))
        features = learn_features(train, ranked_terms(train, vocab_size, min_doc_freq))
        model = features.fit(reg_param, max_iter)
        features.rows.unpersist()
        n_train, n_test = by_split.get("train", 0), by_split.get("test", 0)
        return TrainResult(model, n_train + n_test, n_train, n_test, accuracy(model, test))
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, text_col: str) -> DataFrame:
    """Add ``predicted`` ('positive'/'negative') for ``text_col``; null text scores as ''."""
    out = model.transform(df.withColumn(MODEL_INPUT, F.coalesce(F.col(text_col), F.lit(""))))
    return out.drop(MODEL_INPUT, *_INTERNAL)


def add_positive_probability(model: PipelineModel, df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the probability, 0 to 1, that ``text_col`` is positive; null text counts as ''."""
    labels = next(s for s in model.stages if isinstance(s, IndexToString)).getLabels()
    out = model.transform(df.withColumn(MODEL_INPUT, F.coalesce(F.col(text_col), F.lit(""))))
    positive = vector_to_array("_prob")[labels.index("1")] if "1" in labels else F.lit(0.0)
    return out.withColumn(name, positive).drop(MODEL_INPUT, "predicted", *_INTERNAL)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
