"""Where jobs keep checkpoints, models and landed tables.

All durable state goes under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage.  Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints and stored tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job (sinks, checkpoints of a one-off stream)."""
    return os.path.join(checkpoint_root(spark), "sentiflow", purpose, uuid.uuid4().hex)


def keyed_folder(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A stable folder for state that later runs reuse (a saved model for given inputs)."""
    digest = hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "sentiflow", purpose, digest)


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that several consumers compute it once."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's FileSystem and path object, which reach any store that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_signature(spark: SparkSession, path: str) -> str:
    """Identity of an input file or folder: its path, total size and latest change."""
    fs, hpath = file_system(spark, path)
    total = latest = 0
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            total += status.getLen()
            latest = max(latest, status.getModificationTime())
    return f"{fs.makeQualified(hpath)}|{total}|{latest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
