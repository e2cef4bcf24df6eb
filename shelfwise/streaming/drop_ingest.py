"""Continuous ingestion of rating CSV drops landing in a folder.

The stream reads the landing folder with the text source and a fixed
schema (one ``value`` per line, split on line feeds only, so a trailing
carriage return reaches the parser, which drops exactly one).  Each
micro-batch is a static DataFrame of whole files -- the file source never
splits a file across batches -- so line numbers are derived per batch with
:func:`shelfwise.sources.drops.lines_from_text_files`, and lines are parsed
exactly as the batch loader parses them.

Exactly once: the checkpoint records which files belong to which batch id.
Accepted rows and quarantined lines of batch ``b`` are written, in overwrite
mode, to ``batch_id=b`` folders of the ratings and quarantine tables.  A
batch re-run after a failure (same id, same files) replaces its own output,
and a committed batch is never re-run, so every line lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources import drops


def _write_batch(table_dir: str, quarantine_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = drops.lines_from_text_files(batch)
        parsed = drops.parse_rating_lines(lines).persist()
        drops.accepted_ratings(parsed).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        drops.rejected_ratings(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        parsed.unpersist()
    return write


def start_drop_ingest(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once caught up."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(landing_dir).select("value", "_metadata")
    writer = (lines.writeStream.foreachBatch(_write_batch(table_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested ratings table: file_name, line_no, user_id, isbn, rating."""
    return (spark.read.parquet(table_dir)
            .select("file_name", "line_no", "user_id", "isbn", "rating"))
