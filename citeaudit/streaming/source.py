"""Reading the revision stream and running a stream to the end of its input.

The stream source is a folder of Parquet files named `revisions*.parquet`
(files or folders).  Every job keeps its progress in a checkpoint folder, so
a stopped job resumes where it stopped without loss or duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citeaudit import schemas
from citeaudit.runtime import scratch_path

ARRIVED = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("arrival_day", T.DateType())])


def revision_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The revision events under `root` as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.REVISIONS).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(root, "revisions*.parquet"))


def revision_table(spark: SparkSession, root: str) -> DataFrame:
    """The same revision files read as a batch table."""
    return (spark.read.schema(schemas.REVISIONS).option("basePath", root)
            .parquet(os.path.join(root, "revisions*.parquet")))


def utc_day(moment: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def new_events(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """One row for each event of a micro-batch that no earlier batch held.

    Redelivered copies are identical, arrival time included, so only ids that
    arrived on the days of this batch are searched.  Files may come in any
    order and any time late.  The ids are kept under `state`, one folder per
    batch, so a replayed batch finds the same events again.
    """
    day = F.coalesce(utc_day("received_at"), F.to_date(F.lit("1970-01-01")))
    ids = batch.select("event_id", day.alias("arrival_day")).distinct()
    write_batch(ids, f"{state}/events", batch_id, "arrival_day")
    held = read_batches(batch.sparkSession, f"{state}/events", ARRIVED)
    days = [r.arrival_day for r in held.where(F.col("batch_id") == batch_id).select("arrival_day").distinct().collect()]
    earlier = held.where((F.col("batch_id") < batch_id) & F.col("arrival_day").isin(days)).select("event_id")
    return batch.dropDuplicates(["event_id"]).join(earlier, "event_id", "left_anti").select(batch.columns)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: the given ones, or new folders below the checkpoint root."""
    if out is None:
        base = scratch_path(spark, name)
        return f"{base}/out", checkpoint or f"{base}/checkpoint"
    return out, checkpoint or f"{out.rstrip('/')}_checkpoint"


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written per micro-batch under `path/batch_id=N`, with `batch_id`; empty if none yet."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:  # a job that has not committed a batch yet has no folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")
