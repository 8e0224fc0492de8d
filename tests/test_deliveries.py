"""Repeated deliveries: seen offsets as intervals, and the time horizon of a message id."""

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from sentiflow.sources.storage import run_folder
from sentiflow.streaming import deliveries, horizon, jobs

START = datetime(2026, 3, 2, 10)
RECORD = "partition int, offset long, id string, timestamp timestamp"


def test_intervals_hold_exactly_the_seen_offsets():
    rng = random.Random(1)
    seen, known = np.zeros((0, 2), np.int64), set()
    for _ in range(60):
        some = np.array(rng.sample(range(400), rng.randrange(12)), np.int64)
        assert deliveries.is_seen(seen, some).tolist() == [o in known for o in some.tolist()]
        seen = deliveries.add_offsets(seen, some[~deliveries.is_seen(seen, some)])
        known |= set(some.tolist())
        assert {o for a, b in seen.tolist() for o in range(a, b + 1)} == known
        assert (seen[1:, 0] > seen[:-1, 1] + 1).all()  # neighbours are one interval
    assert len(deliveries.add_offsets(np.zeros((0, 2), np.int64), np.arange(100_000))) == 1


def plainly_kept(rows, seconds=300):
    """One arrival after the other; ids stay within a partition."""
    kept, last = set(), {}
    for p, o, i, t in sorted(set(rows), key=lambda r: r[:2]):
        if i is None or i not in last or t > last[i] + timedelta(seconds=seconds):
            kept.add((p, o, i, t))
            if i is not None:
                last[i] = t
    return kept


def arrivals(count, ids, step):
    """Made-up arrivals; broker times sometimes step back."""
    rng = random.Random(count)
    rows = []
    for o in range(count):
        i = rng.choice([None, *ids])
        t = START + timedelta(seconds=o * step + rng.choice([0, 0, 0, -90, 200]))
        rows.append((ord(i[-1]) % 3 if i else o % 3, o, i, t))
    return rows + rng.sample(rows, count // 10)


@pytest.mark.parametrize("count, ids, step", [(600, ["a"], 7), (900, [f"m{i}" for i in range(200)], 20), (3, ["x"], 3600)])
def test_horizon_equals_a_plain_walk(spark, count, ids, step):
    rows = arrivals(count, ids, step)
    random.Random(2).shuffle(rows)
    got = horizon.keep_spaced(spark.createDataFrame(rows, RECORD).repartition(5))
    assert {tuple(r) for r in got.collect()} == plainly_kept(rows)


def test_no_arrivals(spark):
    assert horizon.keep_spaced(spark.createDataFrame([], RECORD)).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_file_order_changes_nothing(spark, order):
    """One id at 10:00, 11:00 and 12:00 stays three times, and copies of a record count once."""
    base, root = (run_folder(spark, "test_order") for _ in range(2))
    counts = None
    for n in order:
        row = (b"k", b'{"id": "one"}', "posts-raw", 0, n, START + timedelta(hours=n), 0)
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
        spark.createDataFrame([row, row], schema).coalesce(1).write.mode("append").parquet(
            os.path.join(base, "broker_records.parquet"))
        kept = horizon.dedupe_message_stream(spark, base, root=f"{root}/ids")
        counts = jobs.minute_message_counts(spark, base, root=f"{root}/minutes")
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 2]
    assert [r.messages for r in counts.collect()] == [1, 1, 1]


def test_streams_wait_for_a_first_file(spark):
    base = run_folder(spark, "test_no_file")
    spark.createDataFrame([], "a int").write.parquet(base)
    assert jobs.minute_message_counts(spark, base).count() == 0
    assert jobs.stream_latency_percentiles(spark, base).count() == 0
    assert jobs.stream_running_metrics(spark, base).count() == 0
