"""Landing of topic records in parts, and jobs over tables without rows."""

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import landing, monitoring, subwords
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import SCHEMAS, read_table


def keys(df):
    return sorted(map(tuple, df.select("topic", "partition", "offset").collect()))


def test_landing_goes_on_from_stored_offsets(spark, small, monkeypatch):
    records = read_table(spark, small, "broker_records")
    first = records.filter("partition < 3 AND offset < 20 + partition")
    root = run_folder(spark, "test_landing")
    landing.land(spark, first, root)
    seen = []
    monkeypatch.setattr(landing, "merge_into", lambda s, rows, *a, f=landing.merge_into: seen.append(rows.count()) or f(s, rows, *a))
    rows = {r.partition: r for r in landing.resume_landing(spark, records, root).collect()}
    assert seen == [records.filter("partition > 2 OR offset > 19 + partition").count()]
    whole = landing.land_broker_records(spark, small)
    assert keys(landing.landed_records(spark, root)) == keys(whole)
    counts = {r.partition: r for r in whole.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last")).collect()}
    for p, r in rows.items():
        before = first.filter(F.col("partition") == p).select("offset").distinct().count()
        assert (r.stored_offset, r.landed_before) == ((19 + p, before) if p < 3 else (None, 0))
        assert (r.landed_before + r.landed_now, r.last_offset) == (counts[p].n, counts[p].last)
    again = landing.resume_landing(spark, records, root).collect()
    assert [r.landed_now for r in again] == [0] * len(counts) and all(r.stored_offset == r.last_offset for r in again)


def test_a_crash_before_offsets_are_stored_repeats_nothing(spark, small, monkeypatch):
    records, root = read_table(spark, small, "broker_records"), run_folder(spark, "test_landing")
    with monkeypatch.context() as patch:
        patch.setattr(landing, "record_offsets", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing.land(spark, records.filter("offset < 50"), root)
    landing.resume_landing(spark, records, root)
    assert keys(landing.landed_records(spark, root)) == keys(landing.land_broker_records(spark, small))


def test_empty_tables(spark):
    base = run_folder(spark, "test_empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    assert landing.land_broker_records(spark, base).count() == 0
    assert monitoring.compact_prediction_log(spark, base).count() == 0
    assert subwords.train_subword_vocabulary(spark, base).count() == 0
    assert subwords.trained_vocabulary(spark, base) == (["[PAD]", "[UNK]"], [])
