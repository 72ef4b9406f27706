"""Session-level helpers: shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables larger than this many rows are joined by shuffle instead of
# being broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage, and it is required: a
    machine-local folder would not be visible to other executors.  Only a
    local-mode session without the setting (a test) gets a fresh local folder,
    registered as its checkpoint dir.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="demandkit-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/demandkit/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created under the shared folder (staging output).

    Only paths below ``<shared folder>/demandkit/`` are accepted, so no path
    that came from an argument, a setting or the data can be removed.
    """
    root = f"{shared_dir(spark)}/demandkit/"
    if not path.startswith(root):
        raise ValueError(f"refusing to remove {path!r}: not a folder made under {root!r}")
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small enough.

    The count is one cheap job over a dimension table.  Above the bound the
    frame is returned unchanged and the planner (with AQE) picks a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """The path of one Parquet table for streams, which must not care whether it is a file or a folder of files.

    Spark streams a single file only when its path is a pattern.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register each table ``<folder>/<name>.parquet`` as a temporary view named ``name``.

    Spark SQL over the views plans exactly like the DataFrame API (the same
    optimizer, pushdown and pruning).
    """
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used where one intermediate result feeds several branches of a plan (for
    example both sides of a self-join): the branches then read the written
    files instead of each recomputing the lineage, and a lost executor costs
    a re-read rather than a recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
