"""Streaming rating events: de-duplication, running per-book statistics and reader sessions.

A redelivered copy repeats an event exactly (same ``event_id`` and
``loaded_at``), however long after the original it arrives.  The table of
distinct events is therefore its own memory: it is partitioned by load day,
and a micro-batch is compared with the stored events of the days it touches.
Nothing is too late: a backfill of old events is stored like any other, and no
state builds up between batches.

Per-book statistics are kept as changes: each micro-batch adds the counts and
sums of its new events.  Every ``SUMMARY_EVERY`` batches the changes so far are
summed up, so a reader adds one summary and few changes.

Sessions are kept the same way: events of one reader that lie close enough form a
piece of a session, and pieces join into sessions however late they come.  A
reader's events of one day are always one piece, so even a reader with most of all
events leaves a row a day.

Micro-batch ``b`` writes only folders named ``batch_id=b``, in overwrite mode, and
reads only those of earlier batches.  A batch that is run again after a failure
thus replaces its own rows, and every event counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.functions.text import clean_text

EVENT_COLUMNS = ("event_id", "user_id", "isbn", "rating", "rated_at", "loaded_at", "source")
STORED_EVENTS = ("event_id long, user_id long, isbn string, rating int, rated_at timestamp, loaded_at timestamp, "
                 "source string, batch_id long, loaded_on date")
STORED_STATS = "isbn string, rating_count long, rating_sum double, summary boolean, batch_id long"
STORED_SESSIONS = ("user_id long, session_start timestamp, session_end timestamp, n_events long, n_explicit long, "
                   "summary boolean, batch_id long")
SUMMARY_EVERY = 16
SESSION_GAP_HOURS = 24  # at least a day's length, or a day's events would not be one piece


def rating_event_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of rating events in the landing folder, as a stream."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir)


def _new_events(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Distinct events of a micro-batch that no earlier batch has stored."""
    events = (batch.select(*EVENT_COLUMNS, F.to_date("loaded_at").alias("loaded_on"))
              .dropDuplicates(["event_id", "loaded_at"]))
    if not batch_id:
        return events
    first, last = batch.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
    stored = (batch.sparkSession.read.schema(STORED_EVENTS).parquet(table_dir)
              .where((F.col("batch_id") < batch_id)
                     & (F.col("loaded_on").between(F.lit(first), F.lit(last)) | F.col("loaded_on").isNull()))
              .select(F.col("event_id").alias("stored_id"), F.col("loaded_at").alias("stored_at")))
    return events.join(stored, F.col("event_id").eqNullSafe(F.col("stored_id"))
                       & F.col("loaded_at").eqNullSafe(F.col("stored_at")), "left_anti")


def _store_events(table_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # a day's events come together first, or every task would write a file for every day
        (_new_events(batch, batch_id, table_dir).hint("rebalance", "loaded_on").write.mode("overwrite").partitionBy("loaded_on")
         .parquet(f"{table_dir}/batch_id={batch_id}"))
    return write


def _start(events: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_event_dedup(events: DataFrame, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append each event once to the table in ``table_dir``."""
    return _start(events, _store_events(table_dir), checkpoint_dir, available_now)


def distinct_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored events."""
    return spark.read.schema(STORED_EVENTS).parquet(table_dir).select(*EVENT_COLUMNS)


def book_sums(events: DataFrame) -> DataFrame:
    """Count and sum of the explicit ratings per clean isbn."""
    return (events.select("user_id", clean_text("isbn").alias("isbn"), F.col("rating").cast("double").alias("rating"))
            .where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull() & (F.col("rating") > 0))
            .groupBy("isbn").agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum")))


def _current(log: DataFrame) -> DataFrame:
    """Rows of the latest summary and of the changes after it."""
    latest = log.where("summary").agg(F.max("batch_id")).first()[0]
    latest = -1 if latest is None else latest
    return log.where((F.col("summary") & (F.col("batch_id") == latest)) | (~F.col("summary") & (F.col("batch_id") > latest))
                     ).drop("summary", "batch_id")


def _totals(log: DataFrame) -> DataFrame:
    """Sums per book of the latest summary and the changes after it."""
    return (_current(log).groupBy("isbn")
            .agg(F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum")))


def start_item_stats(events: DataFrame, table_dir: str, stats_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Store each event once in ``table_dir`` and keep rating counts and sums per book in ``stats_dir``."""
    store = _store_events(table_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store(batch, batch_id)
        added = spark.read.schema(STORED_EVENTS).parquet(table_dir).where(F.col("batch_id") == batch_id)
        book_sums(added).write.mode("overwrite").parquet(f"{stats_dir}/summary=false/batch_id={batch_id}")
        if (batch_id + 1) % SUMMARY_EVERY == 0:
            log = spark.read.schema(STORED_STATS).parquet(stats_dir)
            log = log.where((F.col("batch_id") < batch_id) | (~F.col("summary") & (F.col("batch_id") == batch_id)))
            _totals(log).write.mode("overwrite").parquet(f"{stats_dir}/summary=true/batch_id={batch_id}")

    return _start(events, write, checkpoint_dir, available_now)


def current_item_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """The latest statistics of every book: isbn, rating_count, avg_rating."""
    return _totals(spark.read.schema(STORED_STATS).parquet(stats_dir)).select(
        "isbn", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))


def session_pieces(events: DataFrame) -> DataFrame:
    """Per reader and day: first and last event, events, and explicit ratings; undated events are left out."""
    return (events.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
            .groupBy("user_id", F.floor(F.unix_seconds("rated_at") / 86_400).alias("day"))
            .agg(F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("rating") > 0).alias("n_explicit")).drop("day"))


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Sessions from pieces: a piece belongs to the one before it if the gap between them is short enough."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > before + F.expr(f"INTERVAL {SESSION_GAP_HOURS} HOURS"), F.lit(True))
    numbered = pieces.withColumn("begins", begins.cast("int")).withColumn(
        "number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("n_events").alias("n_events"), F.sum("n_explicit").alias("n_explicit")).drop("number"))


def start_reader_sessions(events: DataFrame, table_dir: str, sessions_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Store each event once in ``table_dir`` and keep the readers' sessions in ``sessions_dir``."""
    store = _store_events(table_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store(batch, batch_id)
        added = spark.read.schema(STORED_EVENTS).parquet(table_dir).where(F.col("batch_id") == batch_id)
        joined_sessions(session_pieces(added)).write.mode("overwrite").parquet(f"{sessions_dir}/summary=false/batch_id={batch_id}")
        if (batch_id + 1) % SUMMARY_EVERY == 0:
            log = spark.read.schema(STORED_SESSIONS).parquet(sessions_dir)
            log = log.where((F.col("batch_id") < batch_id) | (~F.col("summary") & (F.col("batch_id") == batch_id)))
            joined_sessions(_current(log)).write.mode("overwrite").parquet(f"{sessions_dir}/summary=true/batch_id={batch_id}")

    return _start(events, write, checkpoint_dir, available_now)


def current_sessions(spark: SparkSession, sessions_dir: str) -> DataFrame:
    """All sessions as of now: user_id, session_start, session_end, n_events, n_explicit."""
    return joined_sessions(_current(spark.read.schema(STORED_SESSIONS).parquet(sessions_dir)))
