"""Structured Streaming ingestion of delay reports.

Two streaming queries read the delay table as a file stream:

* :func:`stream_delay_reports` upserts every micro-batch into the published
  current table with the same merge as the batch job. Because the merge keeps
  the latest load per cell whatever the arrival order, a report that arrives
  years late is merged like any other; nothing is dropped for lateness.
* :func:`stream_delay_windowed_counts` counts reports per carrier and UTC load
  day. Every micro-batch appends its own counts, and a day's result is their
  sum, so late rows still count and no state grows with the days seen.

Both use a checkpoint folder, so a stopped query restarts where it left off,
and both sinks are idempotent for a replayed micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_date
from tarmac.plans.jobs import merge_into_delay_table, read_delay_table
from tarmac.sources.sinks import job_folder, write_table
from tarmac.sources.tables import DELAY_SCHEMA, DELAY_TABLE, conform


def delay_files(tables_dir: str) -> str:
    """Glob of the delay report files in ``tables_dir``; new files that match join the stream."""
    return os.path.join(tables_dir, f"{DELAY_TABLE}*.parquet")


def read_delay_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Delay reports in the Parquet files matching ``path`` (a folder or glob) as a stream.

    All files that are there make one micro-batch unless ``files_per_batch``
    limits it: each batch rewrites stored partitions, so few are better.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(path), DELAY_SCHEMA)


def run_delay_report_stream(spark: SparkSession, source: str, table: str, quarantine: str,
                            checkpoint: str, files_per_batch: int | None = None) -> None:
    """Upsert each micro-batch of ``source`` into ``table`` until the input is drained."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_delay_table(spark, table, batch, quarantine, batch_id)

    query = (
        read_delay_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current delay table up to date from the delay table read as a stream."""
    root = job_folder(spark, "delay_stream", tables_dir)
    table = os.path.join(root, "current")
    run_delay_report_stream(
        spark,
        delay_files(tables_dir),
        table,
        os.path.join(root, "quarantine"),
        os.path.join(root, "_checkpoint"),
    )
    return read_delay_table(spark, table)


def windowed_counts(stream: DataFrame) -> DataFrame:
    """Reports and delayed arrivals per UTC load day and carrier (null carrier kept)."""
    return stream.groupBy(utc_date("loaded_at").alias("load_day"), "carrier").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("arr_del15").alias("delayed")
    )


def run_windowed_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_batch: int | None = None) -> None:
    """Append the per-day counts of each micro-batch of ``source`` until the input is drained.

    A batch writes ``table/batch=<id>`` and overwrites it when it is replayed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(windowed_counts(batch), os.path.join(table, f"batch={batch_id}"))

    query = (
        read_delay_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_windowed_counts(spark: SparkSession, table: str) -> DataFrame:
    """Counts per load day and carrier over all batches written so far."""
    return spark.read.parquet(table).groupBy("load_day", "carrier").agg(
        F.sum("reports").alias("reports"), F.sum("delayed").alias("delayed")
    )


def stream_delay_windowed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per carrier and UTC load day, from the delay table read as a stream."""
    root = job_folder(spark, "delay_windowed_counts", tables_dir)
    table = os.path.join(root, "counts")
    run_windowed_count_stream(
        spark, delay_files(tables_dir), table, os.path.join(root, "_checkpoint")
    )
    return read_windowed_counts(spark, table)
