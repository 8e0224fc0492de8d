"""A table by days in which a whole day can be replaced at once, and brought back.

Each version of a day is a folder that is written once.  A log names the version that counts, so a
reader sees a day from before or after a replacement, and a version that a stopped job left
unfinished is never named.  One job at a time may write.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import SparkSession

from sentiflow.sources.storage import path_exists

LOG = "number BIGINT, day DATE, path STRING"


def versions(spark: SparkSession, root: str) -> dict[dt.date, list[str]]:
    """The versions of each day in the order in which they came to count; the last one does."""
    log, found = os.path.join(root, "log"), defaultdict(list)
    if path_exists(spark, log):
        for row in spark.read.schema(LOG).parquet(log).orderBy("day", "number").collect():
            found[row["day"]].append(row["path"])
    return dict(found)


def name_versions(spark: SparkSession, root: str, paths: dict[dt.date, str]) -> None:
    """Let the versions at ``paths`` count from now on."""
    known = versions(spark, root)
    rows = [(len(known.get(day, ())), day, path) for day, path in paths.items()]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(os.path.join(root, "log"))


def undo_replacement(spark: SparkSession, root: str) -> None:
    """Return every replaced day to the version before the present one."""
    earlier = {day: paths[-2] for day, paths in versions(spark, root).items() if len(paths) > 1}
    if earlier:
        name_versions(spark, root, earlier)
