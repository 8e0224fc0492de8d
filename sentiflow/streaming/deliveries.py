"""Recognising records that the topic delivers again, with state that grows only with gaps.

Offsets run on within a partition, so the ones already seen are kept as intervals: a block of
offsets that has arrived in full is one interval, however many records it holds.  Blocks are
separate groups, which spreads a busy partition over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 20


def add_offsets(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Intervals (rows of first and last offset, sorted) with distinct new ``offsets`` added."""
    both = np.concatenate([seen, np.stack([offsets, offsets], 1)])
    both = both[np.argsort(both[:, 0])]
    gaps = both[1:, 0] > both[:-1, 1] + 1
    return np.stack([both[np.r_[True, gaps], 0], both[np.r_[gaps, True], 1]], 1) if len(both) else both


def is_seen(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the intervals."""
    if not len(seen):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(seen[:, 0], offsets, side="right") - 1
    return (at >= 0) & (offsets <= seen[at, 1])


def _pass_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for rows in batches:
        rows = rows.drop_duplicates("offset")
        rows = rows[~is_seen(seen, rows["offset"].to_numpy())]
        if len(rows):
            seen = add_offsets(seen, rows["offset"].to_numpy())
            yield rows.drop(columns="_block")
    state.update((seen.tobytes(),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records of a stream without those whose (``partition``, ``offset``) came before, in the
    same batch or in any earlier one.

    Rows pass through Python, so select the few columns that are needed first; ``partition`` and
    ``offset`` are never null.  A copy is recognised however late it is.
    """
    grouped = records.withColumn("_block", F.floor(F.col("offset") / BLOCK)).groupBy("partition", "_block")
    return grouped.applyInPandasWithState(
        _pass_new, records.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
