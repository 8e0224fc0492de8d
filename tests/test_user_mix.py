import json
from collections import Counter, defaultdict

import pytest

from sentiflow.plans.quality import user_mix_drift
from sentiflow.sources.tables import read_table


def _senders(spark, base):
    """Day and sender of every record that names one, each record once."""
    rows = read_table(spark, base, "broker_records").selectExpr(
        "partition", "offset", "value", "date_format(timestamp, 'yyyy-MM-dd') AS day").distinct().collect()
    for row in {(r.partition, r.offset): r for r in rows}.values():
        try:
            message = json.loads(bytes(row.value or b"").decode())
        except ValueError:
            continue
        user = message.get("user") if isinstance(message, dict) else None
        if isinstance(user, str) and user:
            yield row.day, user


def test_user_mix_equals_a_count_by_hand(spark, small):
    by_day, overall = defaultdict(Counter), Counter()
    for day, user in _senders(spark, small):
        by_day[day][user] += 1
        overall[user] += 1
    found = {str(r.day): r for r in user_mix_drift(spark, small).collect()}
    assert found.keys() == by_day.keys()
    for day, users in by_day.items():
        row, n = found[day], users.total()
        overlap = sum(min(c / n, overall[u] / overall.total()) for u, c in users.items())
        top = min(users, key=lambda u: (-users[u], u))
        assert (row.records, row.top_user) == (n, top)
        assert row.drift == pytest.approx(1 - overlap, abs=1e-9)
        assert row.top_share == pytest.approx(users[top] / n)
