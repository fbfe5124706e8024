"""Streaming jobs over revision events: landing, tagging, hourly hits, lag, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeaudit import params, schemas
from citeaudit.operators.citations import page_hits, tag_pages
from citeaudit.operators.lookup import load_rated_sources
from citeaudit.runtime import materialize
from citeaudit.sources.tables import Tables
from citeaudit.streaming.source import (new_events, paths, read_batches, revision_stream,
                                        run_to_end, utc_day, write_batch)

EVENT_KEYS = ["event_id", "wiki_db", "page_id", "revision_id", "rev_timestamp"]


def _lookup(spark: SparkSession, root: str, list_id: int) -> DataFrame:
    """The validated catalog lookup, materialized once before a stream starts."""
    return materialize(load_rated_sources(Tables(spark, root).rating_rows, list_id))


def streaming_revision_dedup(spark: SparkSession, root: str, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Land the revision stream in a Parquet table exactly once, dropping redelivered events."""
    out, checkpoint = paths(spark, "revision-dedup", out, checkpoint)
    state = f"{out.rstrip('/')}_state"

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_events(batch, batch_id, state), out, batch_id)

    q = (revision_stream(spark, root).writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_batches(spark, out, schemas.REVISIONS).drop("batch_id")


TAGGED = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("wiki_db", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("revision_id", T.LongType()),
    T.StructField("rev_timestamp", T.TimestampType()), T.StructField("perennial", T.ArrayType(schemas.HIT)),
])


def streaming_tag_revisions(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                            list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Tag each distinct incoming article revision with the rated sources its citations hit.

    Each micro-batch is tagged by the batch operators and written to its own
    folder, so a replayed batch replaces its earlier attempt.
    """
    out, checkpoint = paths(spark, "tag-revisions", out, checkpoint)
    state = f"{out.rstrip('/')}_state"
    lookup = _lookup(spark, root, list_id)

    def tag_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(tag_pages(new_events(batch, batch_id, state), lookup, EVENT_KEYS), out, batch_id)

    events = revision_stream(spark, root).where(F.col("page_namespace") == params.ARTICLE_NAMESPACE)
    q = (events.writeStream.foreachBatch(tag_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_batches(spark, out, TAGGED).drop("batch_id")


def _lag_micros() -> F.Column:
    """Delay between edit and arrival at full precision; limits are compared with this, not with whole seconds."""
    return F.unix_micros("received_at") - F.unix_micros("rev_timestamp")


HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("source_id", T.IntegerType()), T.StructField("category", T.IntegerType()),
    T.StructField("hits", T.LongType()), T.StructField("revisions", T.LongType()),
])


REVISION_HITS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("source_id", T.IntegerType()),
    T.StructField("category", T.IntegerType()), T.StructField("wiki_db", T.StringType()),
    T.StructField("revision_id", T.LongType()), T.StructField("hits", T.LongType()),
    T.StructField("day", T.DateType()),
])
CLOCK = T.StructType([T.StructField("newest", T.TimestampType())])


def _hourly(hits: DataFrame) -> DataFrame:
    """Hits and citing revisions per hour and source, from rows of REVISION_HITS."""
    per_revision = hits.groupBy("window_start", "source_id", "category", "wiki_db", "revision_id").agg(F.sum("hits").alias("h"))
    per_source = per_revision.groupBy("window_start", "source_id", "category").agg(
        F.sum("h").alias("hits"), F.count("*").alias("revisions"))
    return per_source.select("window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                             "source_id", "category", "hits", "revisions")


def streaming_hourly_source_hits(spark: SparkSession, root: str, out: str | None = None,
                                 checkpoint: str | None = None, list_id: int = params.CATALOG_LIST_ID,
                                 max_lag_hours: int = 24) -> DataFrame:
    """Rated-source hits per hour of edit time, ignoring events that arrive over a day late.

    An hour is written to `out` once the newest arrival is `max_lag_hours`
    past its end.  Should a file that was held up still bring hits for it, the
    whole hour is written again; its latest batch counts.  The returned table
    adds the hours that are still open.
    """
    out, checkpoint = paths(spark, "hourly-hits", out, checkpoint)
    state = f"{out.rstrip('/')}_state"
    lookup = _lookup(spark, root, list_id)
    start = F.unix_micros("window_start")

    def closed_until(before_batch: int) -> int:
        """Start of the last hour that was closed before a batch, in microseconds."""
        clock = read_batches(spark, f"{state}/clock", CLOCK).where(F.col("batch_id") < before_batch)
        newest = clock.select(F.coalesce(F.unix_micros(F.max("newest")), F.lit(0))).first()[0]
        return newest - (max_lag_hours + 1) * 3_600_000_000

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        timely = new_events(batch, batch_id, state).where(_lag_micros() <= max_lag_hours * 3_600_000_000)
        hits = page_hits(timely, lookup, ["event_id", "wiki_db", "revision_id", "rev_timestamp"])
        hits = hits.groupBy(F.window("rev_timestamp", "1 hour")["start"].alias("window_start"), "source_id", "category",
                            "wiki_db", "revision_id").agg(F.count("*").alias("hits"))
        write_batch(hits.withColumn("day", utc_day("window_start")), f"{state}/hits", batch_id, "day")
        write_batch(batch.select(F.max("received_at").alias("newest")), f"{state}/clock", batch_id)
        known = read_batches(spark, f"{state}/hits", REVISION_HITS).where(F.col("batch_id") <= batch_id)
        due = known.where((start <= closed_until(batch_id + 1)) & (
            (start > closed_until(batch_id)) | (F.col("batch_id") == batch_id))).select("day", "window_start").distinct()
        write_batch(_hourly(known.join(due, ["day", "window_start"], "left_semi")), out, batch_id)

    q = (revision_stream(spark, root).writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    written = read_batches(spark, out, HOURLY)
    latest = written.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    closed = written.join(latest, ["window_start", "batch_id"], "left_semi").drop("batch_id")
    still_open = read_batches(spark, f"{state}/hits", REVISION_HITS).where(start > closed_until(1 << 62))
    return closed.unionByName(_hourly(still_open))


LAG = T.StructType([
    T.StructField("wiki_db", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("deliveries", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("redeliveries", T.LongType()), T.StructField("late_events", T.LongType()),
    T.StructField("max_lag_seconds", T.LongType()),
])


DELIVERED = T.StructType([
    T.StructField("wiki_db", T.StringType()), T.StructField("event_id", T.LongType()),
    T.StructField("copies", T.LongType()), T.StructField("lag", T.LongType()), T.StructField("day", T.DateType()),
])


def _lag(delivered: DataFrame, late_seconds: int) -> DataFrame:
    """Delays and redeliveries per edition and day, from rows of DELIVERED."""
    per_event = delivered.groupBy("wiki_db", "day", "event_id").agg(F.sum("copies").alias("copies"), F.max("lag").alias("lag"))
    return per_event.groupBy("wiki_db", "day").agg(
        F.sum("copies").alias("deliveries"), F.count("*").alias("events"),
        (F.sum("copies") - F.count("*")).alias("redeliveries"),
        F.count(F.when(F.col("lag") > late_seconds * 1_000_000, 1)).alias("late_events"),
        F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


def stream_lag_monitor(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                       late_seconds: int = 3600) -> DataFrame:
    """Delivery delay and redeliveries per edition and arrival day (UTC).

    Each micro-batch writes the current figures of the days that it touches;
    a day's latest batch counts.
    """
    out, checkpoint = paths(spark, "lag-monitor", out, checkpoint)
    state = f"{out.rstrip('/')}_state"

    def measure_batch(batch: DataFrame, batch_id: int) -> None:
        delivered = batch.groupBy("wiki_db", "event_id", utc_day("received_at").alias("day")).agg(
            F.count("*").alias("copies"), F.max(_lag_micros()).alias("lag"))
        write_batch(delivered, state, batch_id, "day")
        known = read_batches(spark, state, DELIVERED).where(F.col("batch_id") <= batch_id)
        touched = known.where(F.col("batch_id") == batch_id).select(F.col("day").alias("of")).distinct()
        write_batch(_lag(known.join(touched, F.col("day").eqNullSafe(F.col("of")), "left_semi"), late_seconds), out, batch_id)

    q = (revision_stream(spark, root).writeStream.foreachBatch(measure_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    figures = [c for c in LAG.fieldNames() if c not in ("wiki_db", "day")]
    latest = read_batches(spark, out, LAG).groupBy("wiki_db", "day").agg(
        F.max_by(F.struct(*figures), "batch_id").alias("f"))
    return latest.select("wiki_db", "day", "f.*")


ALERT = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("wiki_db", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("revision_id", T.LongType()),
    T.StructField("rev_timestamp", T.TimestampType()), T.StructField("source_id", T.IntegerType()),
    T.StructField("category", T.IntegerType()),
])
SOURCE_SET = T.ArrayType(schemas.HIT)
SEEN = T.StructType([
    T.StructField("wiki_db", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("revision_id", T.LongType()), T.StructField("has_text", T.BooleanType()),
    T.StructField("s", SOURCE_SET),
])
PENDING = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("wiki_db", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("revision_id", T.LongType()),
    T.StructField("parent_revision_id", T.LongType()), T.StructField("rev_timestamp", T.TimestampType()),
    T.StructField("s", SOURCE_SET),
])


def distrusted_sets(rows: DataFrame, lookup: DataFrame, keys: list[str], max_category: int) -> DataFrame:
    """Per row: `has_text` and `s`, the sorted set of (source_id, category) hits at or below `max_category`."""
    hits = page_hits(rows, lookup, keys).where(F.col("category") <= max_category)
    sets = hits.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("source_id", "category"))).alias("_s"))
    left = rows.select(*keys, F.col("revision_text").isNotNull().alias("has_text")).alias("r")
    right = sets.alias("h")
    # Keys may hold nulls (a creation has no parent), so they are compared null-safely.
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys]
    return (left.join(right, cond, "left")
            .select(*[F.col(f"r.{k}") for k in keys], "r.has_text",
                    F.coalesce("h._s", F.array().cast(SOURCE_SET)).alias("s")))


def streaming_unreliable_additions(spark: SparkSession, root: str, out: str | None = None,
                                   checkpoint: str | None = None, list_id: int = params.CATALOG_LIST_ID,
                                   max_category: int = params.DEPRECATED_MAX) -> DataFrame:
    """Alert on revisions adding a deprecated or blacklisted source absent from their parent revision.

    The parent is looked up among the article rows (any snapshot) and every
    event seen so far.  Revisions whose parent has not arrived yet wait in a
    pending table and are resolved when it arrives, so arrival order and
    lateness do not change the alerts.  The per-page state (seen revisions,
    pending events) lives in the job folder, one folder per micro-batch, so
    a restart resumes from it and a replayed batch replaces its own output.
    """
    out, checkpoint = paths(spark, "unreliable-additions", out, checkpoint)
    state = f"{out.rstrip('/')}_state"
    tables = Tables(spark, root)
    lookup = _lookup(spark, root, list_id)
    page_rev = ["wiki_db", "page_id", "revision_id"]
    article_index = materialize(
        distrusted_sets(tables.articles.select(*page_rev, "revision_text"), lookup, page_rev, max_category)
        .groupBy(*page_rev).agg(F.max("has_text").alias("has_text"), F.first("s").alias("s")))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        events = new_events(batch, batch_id, state).select(*EVENT_KEYS, "parent_revision_id", "revision_text")
        sets = materialize(distrusted_sets(events, lookup, [*EVENT_KEYS, "parent_revision_id"], max_category))
        write_batch(sets.select(*SEEN.fieldNames()), f"{state}/seen", batch_id)
        # Each batch writes all that still waits, so the one before holds the whole set, even if that is empty.
        pending = read_batches(spark, f"{state}/pending", PENDING).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        candidates = sets.where("has_text").select(*PENDING.fieldNames()).unionByName(pending)
        seen = read_batches(spark, f"{state}/seen", SEEN).where(F.col("batch_id") <= batch_id).drop("batch_id")
        # Only the pages of this batch's candidates can hold their parents.
        wanted = candidates.select("wiki_db", "page_id").distinct()
        parents = (seen.unionByName(article_index).join(wanted, ["wiki_db", "page_id"], "left_semi")
                   .groupBy(*page_rev)
                   .agg(F.max("has_text").alias("p_text"), F.first("s").alias("p_s"))
                   .withColumnRenamed("revision_id", "parent_revision_id"))
        matched = candidates.join(parents, ["wiki_db", "page_id", "parent_revision_id"], "left")
        created = F.col("parent_revision_id").isNull()
        resolved = matched.where(created | F.col("p_text").isNotNull())
        added = F.array_except("s", F.coalesce("p_s", F.array().cast(SOURCE_SET)))
        alerts = (resolved.where(created | F.col("p_text"))
                  .select(*EVENT_KEYS, F.explode(added).alias("h"))
                  .select(*EVENT_KEYS, "h.source_id", "h.category"))
        write_batch(alerts, out, batch_id)
        still = matched.where(~created & F.col("p_text").isNull()).select(*PENDING.fieldNames())
        write_batch(still, f"{state}/pending", batch_id)

    events = revision_stream(spark, root).where(F.col("page_namespace") == params.ARTICLE_NAMESPACE)
    q = (events.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_batches(spark, out, ALERT).drop("batch_id")
