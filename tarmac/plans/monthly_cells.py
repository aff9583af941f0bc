"""Delay reports and traffic per carrier, airport and month, stored so that they join in place.

Many reports ask both sources about the same cells. Each such join moves both
tables across the network. Here both are summed to one row per cell once and
stored in buckets of the cell's key. Equal keys then lie in buckets of the same
number, so Spark joins bucket by bucket and moves neither table. As the whole
cell is the key, a busy airport is spread over all buckets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import quality
from tarmac.operators.segments import clean_segments
from tarmac.sources.sinks import job_folder
from tarmac.sources.tables import load_delays, load_segments

CELL = ("carrier", "airport", "year", "month")
#: Should grow with the tables: a bucket is read by one task.
BUCKETS = 32


def store_in_buckets(cells: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``cells`` to ``path`` as the catalog's ``table``, one file for each bucket of :data:`CELL`.

    An earlier version is replaced. Tables that are to be joined need equal ``buckets``.
    """
    (
        cells.repartition(buckets, *CELL).write.mode("overwrite").format("parquet")
        .bucketBy(buckets, *CELL).option("path", path).saveAsTable(table)
    )
    return cells.sparkSession.table(table)


def delay_cells(current: DataFrame) -> DataFrame:
    """Flights and delay of each cell of current reports, which have one row per cell."""
    return current.select(*CELL, "arr_flights", "arr_delay")


def traffic_cells(flown: DataFrame) -> DataFrame:
    """Departures and passengers that each carrier flew into each airport per month.

    Segments without a carrier belong to no cell.
    """
    known = flown.where(F.col("carrier").isNotNull())
    return known.groupBy("carrier", F.col("dest").alias("airport"), "year", "month").agg(
        F.sum("departures_performed").alias("departures"), F.sum("passengers").alias("passengers")
    )


def monthly_cells_bucketed(spark: SparkSession, tables_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Delay and traffic side by side for every cell that either source knows; the other's columns are null.

    Leaves the tables ``delay_cells_*`` and ``traffic_cells_*`` in the session's
    catalog, named after the input, for further joins.
    """
    root = job_folder(spark, "monthly_cells", tables_dir)
    suffix = os.path.basename(root)
    accepted = quality.accepted_reports(load_delays(spark, tables_dir))
    current = quality.current_reports(accepted.drop("carrier_name", "airport_name"))
    delays = store_in_buckets(delay_cells(current), f"delay_cells_{suffix}", os.path.join(root, "delays"), buckets)
    flown = clean_segments(load_segments(spark, tables_dir))
    traffic = store_in_buckets(traffic_cells(flown), f"traffic_cells_{suffix}", os.path.join(root, "traffic"), buckets)
    return delays.join(traffic, list(CELL), "full")
