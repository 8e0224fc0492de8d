"""Choosing the classifier's settings by cross-validation.

Everything that a candidate learns (vocabulary, term weights, label order and classifier) comes
from the fitting folds alone.  Candidates share what is the same for them: a fold's terms are
counted once, and its features once for each vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.features import SPLIT_SEED
from sentiflow.operators.model import accuracy, labelled_rows, learn_features, ranked_terms


@dataclass(frozen=True)
class Candidate:
    vocabulary: int
    regularisation: float


@dataclass
class Tuning:
    #: Accuracy on each held-out fold, by candidate.
    accuracies: dict[Candidate, list[float | None]]
    best: Candidate
    model: PipelineModel
    test_accuracy: float | None

    def mean(self, candidate: Candidate) -> float | None:
        return mean(self.accuracies[candidate])


def mean(values: Sequence[float | None]) -> float | None:
    """The mean of the known values; an empty fold has none."""
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def choose(accuracies: dict[Candidate, list[float | None]]) -> Candidate:
    """The greatest mean accuracy; of equal ones the smaller vocabulary, then the greater regularisation."""
    return min(accuracies, key=lambda c: (-(mean(accuracies[c]) or 0.0), c.vocabulary, -c.regularisation))


def fold_accuracies(fitting: DataFrame, held: DataFrame, candidates: Sequence[Candidate]) -> dict[Candidate, float | None]:
    """Accuracy on ``held`` of each candidate learned from ``fitting``."""
    terms = ranked_terms(fitting, max(c.vocabulary for c in candidates))
    settings = {c: (min(c.vocabulary, len(terms)), c.regularisation) for c in candidates}  # few terms: equal candidates
    found = {}
    for size in {size for size, _ in settings.values()}:
        features, own = learn_features(fitting, terms[:size]), sorted({r for s, r in settings.values() if s == size})

        def judge(regularisation: float) -> float | None:
            return accuracy(features.fit(regularisation), held)
        with ThreadPoolExecutor(len(own)) as pool:  # small fits leave cores idle
            judged = pool.map(inheritable_thread_target(fitting.sparkSession)(judge), own)
            found |= {(size, r): a for r, a in zip(own, judged, strict=True)}
        features.rows.unpersist()
    return {c: found[s] for c, s in settings.items()}


def tune_classifier(docs: DataFrame, key_cols: list[str], candidates: Sequence[Candidate], folds: int = 3) -> Tuning:
    """Judge ``candidates`` on the train side of the keyed split, fit the best one on all of it and
    measure that one on the test side.  A row's fold depends on its key alone."""
    data = labelled_rows(docs, key_cols).withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit(SPLIT_SEED + 1), *key_cols), F.lit(folds))).persist()
    try:
        train, test = (data.filter(F.col("_split") == side) for side in ("train", "test"))
        by_fold = [fold_accuracies(train.filter(F.col("_fold") != i), train.filter(F.col("_fold") == i), candidates)
                   for i in range(folds)]
        accuracies = {c: [fold[c] for fold in by_fold] for c in candidates}
        best = choose(accuracies)
        features = learn_features(train, ranked_terms(train, best.vocabulary))
        model = features.fit(best.regularisation)
        features.rows.unpersist()
        return Tuning(accuracies, best, model, accuracy(model, test))
    finally:
        data.unpersist()
