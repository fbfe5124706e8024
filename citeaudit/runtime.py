"""Session-level helpers: size-checked broadcasts and lineage cuts."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A lookup broadcast to every task must stay well inside executor memory.
MAX_BROADCAST_ROWS = 2_000_000
# Folders that `materialize` has written in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/citeaudit-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing `df` as a table in the shared checkpoint folder and reading it back.

    The result is a plain file scan: it survives executor loss, and unlike a
    checkpointed Dataset it carries no reference to the plan that produced
    it, so iterative jobs keep a constant-size plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `materialize` returned, once nothing will read it again.

    Any other DataFrame is left alone.
    """
    written = _written.pop(table, None)
    if written:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows, else leave it to the planner.

    The count is one small job over an already-materialized lookup.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
