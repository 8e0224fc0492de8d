"""Exact percentiles against numpy."""

import random

import numpy as np
import pytest

from sentiflow.operators.quantiles import exact_percentile


@pytest.mark.parametrize("cell", [1, 7, 1 << 20])
def test_percentiles_equal_numpy(spark, cell):
    rng = random.Random(cell)
    groups = {"many": [rng.randrange(-50, 400) for _ in range(999)], "one": [5], "two": [1, 1000], "same": [3] * 50,
              "hot": [7] * 500 + [rng.randrange(10**7) for _ in range(100)]}
    rows = spark.createDataFrame([(k, v) for k, own in groups.items() for v in [*own, None]] + [("none", None)], "k string, v long")
    for share in (0.0, 0.5, 0.95, 1.0):
        got = {r.k: r.percentile for r in exact_percentile(rows, "k", "v", share, cell).collect()}
        assert got == pytest.approx({k: np.percentile(v, 100 * share) for k, v in groups.items()})
