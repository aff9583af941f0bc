"""Batch jobs that publish tables: ingestion, merging revisions, and the
exploration, forecast and dashboard runs.

Every job writes complete results with overwrite semantics (or, for merges,
rewrites only the touched ``year`` partitions), so rerunning a job or
restarting it after a failure leaves the same tables. Output folders come
from :func:`tarmac.sources.sinks.job_folder`, one per job and input.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators import (
    delay_ranges, distributions, level_shifts, models, prepare, quality, quantile_sketches, summaries,
)
from tarmac.operators.fleet import fleet_delays
from tarmac.operators.ranking import top_airports_by_year
from tarmac.operators.segments import clean_segments, rejected_segments
from tarmac.plans import forecasts
from tarmac.sources.sinks import job_folder, write_table
from tarmac.sources.tables import (
    DELAY_SCHEMA,
    SEGMENT_SCHEMA,
    load_aircraft_types,
    load_delays,
    load_segments,
)

HISTORY_SCHEMA = StructType([DELAY_SCHEMA[c] for c in quality.DELAY_KEY])
for _name, _type in (
    ("version", "integer"), ("valid_from", "timestamp"), ("valid_to", "timestamp"), ("arr_delay", "double"), ("change", "double"),
):
    HISTORY_SCHEMA.add(_name, _type)

# Loads before this instant form the stored table in the revision-merge job.
DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _file(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system it is on."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file(spark, path)
    return fs.exists(hpath.suffix("/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.globStatus(hpath.suffix("/year=*"))) > 0
    )


def read_delay_table(spark: SparkSession, path: str) -> DataFrame:
    """A published current delay table, columns in declared order."""
    return spark.read.schema(DELAY_SCHEMA).parquet(path).select(*DELAY_SCHEMA.names)


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output string, row_count long")


def _write_and_count(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> int:
    write_table(df, path, partition_by)
    return spark.read.parquet(path).count()


# Delay reports ---------------------------------------------------------------


def publish_delay_reports(spark: SparkSession, raw: DataFrame, table_path: str,
                          quarantine_path: str) -> DataFrame:
    """Validate raw reports, quarantine rejects and publish the current table.

    The current table is partitioned by ``year``; both outputs are
    overwritten, so the job is idempotent. What an earlier merge had staged for
    the old table is void.
    """
    _mark_applied(spark, table_path)
    write_table(quality.quarantine_delay_reports(raw), quarantine_path)
    write_table(quality.ingest_delay_rows(raw), table_path, ["year"])
    return read_delay_table(spark, table_path)


def _apply_staged(spark: SparkSession, table_path: str, schema: StructType) -> None:
    """Replace the table's partitions by the staged ones, then mark them applied."""
    staged_path = _staging(table_path)
    (
        spark.read.schema(schema).parquet(staged_path).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(table_path)
    )
    _mark_applied(spark, table_path)


def _mark_applied(spark: SparkSession, table_path: str) -> None:
    """Say that the staged rows beside a table, if there are any, are not needed any more."""
    staged, fs = _file(spark, _staging(table_path))
    if fs.exists(staged):
        fs.create(staged.suffix("/_APPLIED")).close()


def _staging(table_path: str) -> str:
    return table_path.rstrip("/") + "-staging"


def finish_staged_merge(spark: SparkSession, table_path: str, schema: StructType = DELAY_SCHEMA) -> None:
    """Apply the last staged merge if it is complete and a stopped run has not applied it.

    Replacing a partition deletes the old one before the new one is in place,
    so a stop in between leaves a gap. The staged rows fill it.
    """
    staged, fs = _file(spark, _staging(table_path))
    if fs.exists(staged.suffix("/_SUCCESS")) and not fs.exists(staged.suffix("/_APPLIED")):
        _apply_staged(spark, table_path, schema)


def start_table(spark: SparkSession, table_path: str, schema: StructType) -> None:
    """Put an empty table, partitioned by ``year``, in the place of whatever was at ``table_path``."""
    _mark_applied(spark, table_path)
    write_table(spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)), table_path, ["year"])


def merge_staged(spark: SparkSession, table_path: str, schema: StructType, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the years of a table that ``merged`` returns when given the table, empty if there is none.

    The new rows are first written whole beside the table, and a merge that was
    stopped while it replaced the old ones is finished by the next.
    """
    finish_staged_merge(spark, table_path, schema)
    if not _exists(spark, table_path):
        start_table(spark, table_path, schema)
    table = spark.read.schema(schema).parquet(table_path).select(*schema.names)
    write_table(merged(table), _staging(table_path), ["year"])
    _apply_staged(spark, table_path, schema)


def merge_into_delay_table(spark: SparkSession, table_path: str, batch_raw: DataFrame,
                           quarantine_path: str, batch_id: int | str = 0) -> None:
    """Upsert a raw batch into the published current table in place.

    Rejected batch rows go to ``quarantine_path/batch=<id>`` (overwritten, so a
    replayed batch does not duplicate them). Only the ``year`` partitions that
    the batch touches are merged and rewritten. The merged partitions are first
    written whole beside the table, in ``<table>-staging``; a merge that was
    stopped while it replaced them is finished from there by the next one, which
    then uses the folder again. Repeating a batch after a failure gives the same table.
    """
    finish_staged_merge(spark, table_path)
    batch_raw = batch_raw.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(
            quality.quarantine_delay_reports(batch_raw),
            os.path.join(quarantine_path, f"batch={batch_id}"),
        )
        merged = quality.accepted_reports(batch_raw).select(*DELAY_SCHEMA.names)
        if _exists(spark, table_path):
            years = merged.select("year").distinct()
            touched = read_delay_table(spark, table_path).join(years, "year", "left_semi")
            merged = touched.unionByName(merged)
        write_table(quality.current_reports(merged), _staging(table_path), ["year"])
    finally:
        batch_raw.unpersist()
    _apply_staged(spark, table_path, DELAY_SCHEMA)


def quarantine_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw delay rows that ingestion rejects, each with its reason, as a table."""
    path = os.path.join(job_folder(spark, "delay_reports", tables_dir), "quarantine")
    write_table(quality.quarantine_delay_reports(load_delays(spark, tables_dir)), path)
    return spark.read.parquet(path)


def ingest_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current delay table and its quarantine from ``tables_dir``."""
    root = job_folder(spark, "delay_reports", tables_dir)
    return publish_delay_reports(
        spark, load_delays(spark, tables_dir),
        os.path.join(root, "current"), os.path.join(root, "quarantine"),
    )


def merge_delay_revisions(spark: SparkSession, tables_dir: str,
                          cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from loads before ``cutoff``, then merge the later loads in place."""
    raw = load_delays(spark, tables_dir)
    cut = int(cutoff.timestamp() * 1_000_000)
    before = raw.where(F.unix_micros("loaded_at") < F.lit(cut))
    after = raw.where(~(F.unix_micros("loaded_at") < F.lit(cut)))
    root = job_folder(spark, "delay_revisions", tables_dir)
    table = os.path.join(root, "current")
    quarantine = os.path.join(root, "quarantine")
    publish_delay_reports(spark, before, table, os.path.join(quarantine, "initial"))
    merge_into_delay_table(spark, table, after, quarantine, batch_id="cutoff")
    return read_delay_table(spark, table)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A published history of report versions, columns in declared order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_SCHEMA.names)


def add_to_history(spark: SparkSession, path: str, batch_raw: DataFrame) -> None:
    """Add the loads of a raw batch to the history at ``path``; no version is lost.

    Only the years that the batch touches are numbered anew and rewritten, by
    way of a staging folder as in :func:`merge_into_delay_table`, so a batch can
    be repeated after a failure.
    """
    loads = quality.accepted_reports(batch_raw).select(*quality.DELAY_KEY, "loaded_at", "arr_delay")

    def renumbered(history: DataFrame) -> DataFrame:
        known = history.join(loads.select("year").distinct(), "year", "left_semi")
        return quality.report_versions(loads.unionByName(
            known.select(*quality.DELAY_KEY, F.col("valid_from").alias("loaded_at"), "arr_delay")
        ))

    merge_staged(spark, path, HISTORY_SCHEMA, renumbered)


def delay_report_history(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish every version of each report anew: loads before ``cutoff`` first, the later ones added."""
    raw = load_delays(spark, tables_dir)
    early = F.coalesce(F.unix_micros("loaded_at") < F.lit(int(cutoff.timestamp() * 1_000_000)), F.lit(False))
    path = os.path.join(job_folder(spark, "delay_history", tables_dir), "versions")
    start_table(spark, path, HISTORY_SCHEMA)
    for batch in (raw.where(early), raw.where(~early)):
        add_to_history(spark, path, batch)
    return read_history(spark, path)


# Segments and lookup ---------------------------------------------------------


def ingest_flight_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish distinct valid segment rows, partitioned by year and month."""
    raw = load_segments(spark, tables_dir)
    root = job_folder(spark, "flight_segments", tables_dir)
    write_table(rejected_segments(raw), os.path.join(root, "quarantine"))
    # Large months are split over several tasks and small ones share one, so
    # there are few files and none of them is huge.
    write_table(clean_segments(raw, by_month=True), os.path.join(root, "current"), ["year", "month"])
    names = [c.lower() for c in SEGMENT_SCHEMA.names]
    schema = ", ".join(f"{c.lower()} {f.dataType.simpleString()}" for c, f in zip(SEGMENT_SCHEMA.names, SEGMENT_SCHEMA.fields))
    return spark.read.schema(schema).parquet(os.path.join(root, "current")).select(*names)


def ingest_aircraft_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the aircraft lookup with repeated ids flagged."""
    path = job_folder(spark, "aircraft_types", tables_dir)
    write_table(quality.ingest_aircraft_types(load_aircraft_types(spark, tables_dir)), path)
    return spark.read.parquet(path)


# Features --------------------------------------------------------------------


def carrier_features(kept: DataFrame) -> DataFrame:
    """Split rows with the carrier index fitted on the train rows only.

    Carriers seen only in test rows get a null index.
    """
    rows = prepare.complete_rows(kept, ("carrier", "month", "arr_delay"), keep_only=False)
    split = models.train_test_split(rows).select(
        "year", "month", "carrier", "airport", "arr_delay", "split"
    )
    dictionary = models.category_index_table(
        split.where(F.col("split") == models.TRAIN), "carrier", "carrier_index"
    ).select("carrier", "carrier_index")
    return split.join(dictionary, "carrier", "left").select(
        "year", "month", "carrier", "airport", "carrier_index", "arr_delay", "split"
    )


def save_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the carrier model's feature table (overwritten on rerun) and read it back."""
    path = job_folder(spark, "carrier_features", tables_dir)
    write_table(carrier_features(prepare.exclude_years(load_delays(spark, tables_dir))), path)
    return spark.read.parquet(path)


# End-to-end runs -------------------------------------------------------------


def delay_exploration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five exploration results and report their row counts.

    The delay table is read once; the columns the results need are persisted
    (memory, spilling to disk) for the five writes and released afterwards.
    """
    raw = load_delays(spark, tables_dir)
    raw.printSchema()
    needed = raw.select("year", "month", "arr_del15", *summaries.DELAY_MEASURES).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        kept = prepare.exclude_years(needed)
        root = job_folder(spark, "exploration", tables_dir)
        results = {
            "total_row_count": summaries.row_count(needed),
            "monthly_delay_counts": summaries.monthly_delay_counts(kept),
            "yearly_row_counts": summaries.yearly_row_counts(kept),
            "delay_histograms": distributions.delay_histograms(kept),
            "weather_delay_histogram": distributions.histogram(kept, "weather_delay", 50),
        }
        counts = [(name, _write_and_count(spark, df, os.path.join(root, name))) for name, df in results.items()]
        total = spark.read.parquet(os.path.join(root, "total_row_count")).first()["total_rows"]
        print(f"total rows: {total}")
    finally:
        needed.unpersist()
    return _report(spark, counts)


def carrier_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear carrier model on every year and score the six 2025 scenarios."""
    delays = load_delays(spark, tables_dir)
    out = forecasts.carrier_forecast_from(
        forecasts.carrier_training_rows(delays), forecasts.carrier_scenarios(spark, (6, 7))
    )
    return out.select("carrier", F.col("month").cast("long").alias("month"), "prediction")


def carrier_airport_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each carrier's monthly delay at each airport it reports, with a saved model.

    Writes the model's error on the latest year beside a plain mean's, refits it
    on all years, saves it with its dictionaries, and scores with the saved copy.
    """
    root = job_folder(spark, "carrier_airport_forecast", tables_dir)
    rows = forecasts.carrier_airport_rows(prepare.exclude_years(load_delays(spark, tables_dir))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        write_table(forecasts.carrier_airport_test(rows), os.path.join(root, "test_error"))
        path = os.path.join(root, "model")
        forecasts.fit_carrier_airport(rows).write().overwrite().save(path)
        forecast = os.path.join(root, "forecast")
        write_table(forecasts.carrier_airport_forecast(PipelineModel.load(path), rows), forecast)
    finally:
        rows.unpersist()
    return spark.read.parquet(forecast)


def airport_forecast_interval(spark: SparkSession, tables_dir: str, year: int = forecasts.GRID_YEAR) -> DataFrame:
    """Forecast each airport's monthly delay in ``year`` with a range, beside a test on the latest year.

    Writes the monthly totals, the test's error and share of totals in range, the
    model fitted on all years, and the forecast that the saved model gives. The
    forecast holds the tested months too, with the ``actual`` totals.
    """
    root = job_folder(spark, "airport_forecast_interval", tables_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, os.path.join(root, name))
        return spark.read.parquet(os.path.join(root, name))

    accepted = quality.accepted_reports(prepare.exclude_years(load_delays(spark, tables_dir)).where(F.col("year") < year))
    totals = stored(level_shifts.monthly_series(quality.current_reports(accepted.drop("carrier_name", "airport_name"))), "totals")
    latest = totals.agg(F.max("year")).first()[0]
    earlier = totals.where(F.col("year") < F.lit(latest))
    months = totals.where(F.col("year") == F.lit(latest)).withColumnRenamed("minutes", "actual")
    tested = delay_ranges.forecast_ranges(delay_ranges.fit_ranges(earlier), months)
    stored(delay_ranges.range_test(tested, earlier.agg(F.avg("minutes")).first()[0]), "test_error")

    fitted = delay_ranges.fit_ranges(totals)
    saved = delay_ranges.RangeModel(stored(fitted.levels, "model/levels"), stored(fitted.factors, "model/factors"))
    grid = totals.select("airport").distinct().select(
        "airport", F.lit(year).alias("year"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), F.lit(None).cast("double").alias("actual")
    )
    columns = ("airport", "year", "month", "lower", "prediction", "upper", "actual")
    return stored(delay_ranges.forecast_ranges(saved, grid).select(*columns).unionByName(tested.select(*columns)), "forecast")


def delay_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the nine dashboard results and report their row counts.

    Each table is read once: the columns of the delay reports that the results
    and both models need are persisted. Each model is fitted once and reused:
    the forest's monthly forecast feeds the annual table, the top ten and their
    monthly curves.
    """
    kept = prepare.exclude_years(load_delays(spark, tables_dir)).select(
        "year", "month", "carrier", "airport", *summaries.DELAY_MEASURES
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _publish_dashboard(spark, tables_dir, kept)
    finally:
        kept.unpersist()


def _publish_dashboard(spark: SparkSession, tables_dir: str, kept: DataFrame) -> DataFrame:
    segments = load_segments(spark, tables_dir)
    types = load_aircraft_types(spark, tables_dir)
    root = job_folder(spark, "dashboard", tables_dir)

    forest = forecasts.fit_airport_forest(kept)
    monthly = forecasts.airport_forecast_monthly(kept, model=forest)
    counts = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(root, name)
        counts.append((name, _write_and_count(spark, df, path)))
        return spark.read.parquet(path)

    publish("arrival_delay_rounded_histogram", distributions.rounded_histogram(kept, "arr_delay", 50))
    publish("yearly_average_delays", summaries.yearly_average_delays(kept))
    publish("carrier_forecast", forecasts.carrier_forecast(kept))
    publish("fleet_delays", fleet_delays(segments, types, kept))
    publish("top_airports_by_year", top_airports_by_year(kept, 10))
    monthly_t = publish("airport_forecast_monthly", monthly)
    annual_t = publish("airport_forecast_annual", forecasts.airport_forecast_annual(monthly_t))
    top_t = publish("airport_forecast_top", forecasts.airport_forecast_top(annual_t))
    publish("airport_forecast_top_monthly", forecasts.airport_forecast_top_monthly(monthly_t, top_t))
    return _report(spark, counts)


def delay_quantiles_any_span(
    spark: SparkSession, tables_dir: str, spans: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Median and high quantiles of each airport's delay reports over any spans of months.

    Stores a mergeable sketch per airport and month, then answers from that table
    alone; see :func:`tarmac.operators.quantile_sketches.span_quantiles`, which
    answers later questions from the stored table too. Without ``spans`` these are
    each year, the latest twelve months and all months.
    """
    path = os.path.join(job_folder(spark, "delay_quantiles_any_span", tables_dir), "months")
    accepted = quality.accepted_reports(load_delays(spark, tables_dir)).drop("carrier_name", "airport_name")
    write_table(quantile_sketches.monthly_sketches(quality.current_reports(accepted)), path)
    stored = spark.read.parquet(path)
    return quantile_sketches.span_quantiles(stored, spans or quantile_sketches.usual_spans(stored))
