"""Run Arrow functions on the executors, which receive this package with the job."""

from __future__ import annotations

import os
import tempfile
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

import demandkit
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_shipped: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the Python workers of the session, once."""
    context = spark.sparkContext
    if context in _shipped:
        return
    root = Path(demandkit.__file__).parent
    if root.is_dir():  # else it already comes from an archive that was shipped
        archive = os.path.join(tempfile.mkdtemp(prefix="demandkit-"), "demandkit-source.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
            for path in sorted(root.rglob("*.py")):
                out.write(path, path.relative_to(root.parent))
        context.addPyFile(archive)
    _shipped.add(context)


def map_arrow(df: DataFrame, work: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on every worker."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def with_columns(part: pa.RecordBatch, more: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch with further columns at its end, which replace those of the same name."""
    kept = [n for n in part.schema.names if n not in more]
    return pa.record_batch([*(part.column(n) for n in kept), *more.values()], names=[*kept, *more])


def extended_schema(df: DataFrame, more: str) -> StructType:
    """The schema that ``with_columns`` leaves, for further columns given as ``name type, ...``."""
    added = StructType.fromDDL(more)
    return StructType([f for f in df.schema if f.name not in added.names] + added.fields)
