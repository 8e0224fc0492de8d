"""What is usual for a row of figures, learned from past rows, and how far a row is from it.

The model is the mean of every figure and how figures vary together, so a figure counts by how
unusual its value is given the others (the squared Mahalanobis distance).  It is a few numbers,
whatever the number of rows it was learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Added to the variances, so that a figure that never varied does not decide alone.
LEAST_VARIANCE = 1e-4


@dataclass
class Usual:
    figures: list[str]
    mean: np.ndarray
    inverse: np.ndarray

    def parts(self) -> dict[str, Column]:
        """What each figure adds to the distance; a figure without a value adds nothing."""
        off = [F.coalesce(F.col(f) - float(m), F.lit(0.0)) for f, m in zip(self.figures, self.mean, strict=True)]
        return {f: own * sum((o * float(w) for o, w in zip(off, row, strict=True)), F.lit(0.0))
                for f, own, row in zip(self.figures, off, self.inverse, strict=True)}


def learn_usual(rows: DataFrame, figures: list[str]) -> Usual:
    """The model of ``rows``; those without a value for some figure do not count for it."""
    pairs = [(i, j) for i in range(len(figures)) for j in range(i + 1)]
    found = rows.agg(*[F.avg(f) for f in figures], *[F.covar_pop(figures[i], figures[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(figures), len(figures)))
    for (i, j), value in zip(pairs, found[len(figures):], strict=True):
        covariance[i, j] = covariance[j, i] = value or 0.0
    return Usual(figures, np.array([m or 0.0 for m in found[:len(figures)]]),
                 np.linalg.inv(covariance + LEAST_VARIANCE * np.eye(len(figures))))


def add_distance(rows: DataFrame, usual: Usual) -> DataFrame:
    """``distance`` from the usual, and ``figure``, the name of the one that adds most to it."""
    parts = usual.parts()
    largest = F.array_max(F.array(*[F.struct(part.alias("part"), F.lit(f).alias("figure")) for f, part in parts.items()]))
    return rows.withColumn("distance", sum(parts.values(), F.lit(0.0))).withColumn("figure", largest["figure"])
