"""Which saved model is in service: a folder that jobs share.

Putting a model into service adds a small numbered file that names it; the highest number counts.
A file appears complete or not at all, so a scoring job sees the model from before or after a
switch.  Models themselves are never changed or removed, and an earlier one can return.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sentiflow.sources.storage import file_system


@dataclass(frozen=True)
class ServedModel:
    name: str
    path: str


def history(spark: SparkSession, service: str) -> list[ServedModel]:
    """Models in the order in which they came into service; the last one is active."""
    fs, folder = file_system(spark, os.path.join(service, "switches"))
    if not fs.exists(folder):
        return []
    names = sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.getPath().getName().isdigit())
    if not names:
        return []
    lines = spark.read.text([os.path.join(service, "switches", n) for n in names]).selectExpr(
        "_metadata.file_name AS name", "value").collect()
    return [ServedModel(**json.loads(r["value"])) for r in sorted(lines, key=lambda r: r["name"])]


def active_model(spark: SparkSession, service: str) -> ServedModel | None:
    served = history(spark, service)
    return served[-1] if served else None


def put_into_service(spark: SparkSession, service: str, model: ServedModel) -> None:
    """Make ``model`` the active one; nothing changes if it is already."""
    served = history(spark, service)
    if served and served[-1] == model:
        return
    fs, part = file_system(spark, os.path.join(service, "switches", f"_{uuid.uuid4().hex}"))
    out = fs.create(part)
    out.write(bytearray(json.dumps(vars(model)).encode()))
    out.close()
    _, numbered = file_system(spark, os.path.join(service, "switches", f"{len(served) + 1:010d}"))
    if fs.exists(numbered) or not fs.rename(part, numbered):
        raise RuntimeError(f"another job has switched the model of {service}; decide again")


def undo_switch(spark: SparkSession, service: str) -> ServedModel:
    """Return to the model that was active before the present one."""
    served = history(spark, service)
    if len(served) < 2:
        raise ValueError(f"no earlier model in {service}")
    put_into_service(spark, service, served[-2])
    return served[-2]


def load_active_model(spark: SparkSession, service: str) -> PipelineModel:
    model = active_model(spark, service)
    if model is None:
        raise ValueError(f"no model in service in {service}")
    return PipelineModel.load(model.path)
