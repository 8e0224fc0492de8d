"""Starting streaming queries with explicit checkpoints and named sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

SINKS = ("console", "memory", "parquet")


def start_sink(stream: DataFrame, sink: str = "console", *, checkpoint: str | None = None,
               path: str | None = None, query_name: str = "processed_tweets",
               output_mode: str = "append", available_now: bool = False,
               trigger_interval: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a sink chosen by name.

    ``console`` prints each micro-batch untruncated; ``memory`` appends to an in-memory
    table named ``query_name``; ``parquet`` appends files under ``path``.  Progress is
    kept under ``checkpoint`` so a restart loses and repeats no row.  Any other sink
    name raises ``ValueError``.
    """
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; expected one of {', '.join(SINKS)}")
    w = stream.writeStream.outputMode(output_mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if sink == "console":
        w = w.format("console").option("truncate", "false")
    elif sink == "memory":
        w = w.format("memory").queryName(query_name)
    else:
        if path is None:
            raise ValueError("the parquet sink needs a path")
        w = w.format("parquet").option("path", path)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_interval:
        w = w.trigger(processingTime=trigger_interval)
    return w.start()


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def sink_paths(root: str) -> tuple[str, str]:
    """(output path, checkpoint path) under one run folder."""
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def drain_to_parquet(spark: SparkSession, stream: DataFrame, root: str, output_mode: str = "append") -> str:
    """Run ``stream`` over all available input into parquet under ``root``; return the
    output path."""
    out, ck = sink_paths(root)
    q = start_sink(stream, "parquet", checkpoint=ck, path=out, output_mode=output_mode, available_now=True)
    run_to_completion(q)
    return out
