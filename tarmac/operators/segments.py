"""Validation and quality reporting for segment totals."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import month_index, normalise_code

# Columns of counts, weights, distances and times that may not be negative.
SEGMENT_MEASURES = (
    "DEPARTURES_SCHEDULED",
    "DEPARTURES_PERFORMED",
    "PAYLOAD",
    "SEATS",
    "PASSENGERS",
    "FREIGHT",
    "MAIL",
    "DISTANCE",
    "RAMP_TO_RAMP",
    "AIR_TIME",
)

SEGMENT_CODES = ("CARRIER", "ORIGIN", "DEST")

#: A task that looks for copies keeps its different rows in memory, about 700 bytes each.
ROWS_PER_TASK = 250_000
#: Fewer rows are not worth a task of their own.
LEAST_ROWS_PER_TASK = 10_000


def normalise_segments(segments: DataFrame) -> DataFrame:
    """Trim and upper-case the carrier and airport codes."""
    out = segments
    for c in SEGMENT_CODES:
        out = out.withColumn(c, normalise_code(c))
    return out


def segment_rejection_reason(df: DataFrame) -> Column:
    """The first rule a segment row breaks, or null."""
    negative = F.lit(False)
    for m in SEGMENT_MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    month = F.col("MONTH")
    return (
        F.when(F.col("ORIGIN") == F.col("DEST"), "same_origin_dest")
        .when(month.isNull() | (month < 1) | (month > 12), "bad_month")
        .when(negative, "negative_value")
    )


def _more_partitions(segments: DataFrame) -> list[int]:
    """The number of partitions that large tables need for :data:`ROWS_PER_TASK`; empty if the session's will do.

    Counts the rows, which Parquet files state without being read.
    """
    needed = -(-segments.count() // ROWS_PER_TASK)
    usual = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [needed] if needed > usual else []


def copies_together(segments: DataFrame, *by: str) -> DataFrame:
    """The same rows, with all copies of a row in one partition.

    Grouping whole rows without this first looks for copies within each input
    task. Copies are rare, so the task then holds nearly all rows it reads in
    memory, and still has to send them on. Larger tables get more partitions,
    not larger ones. ``by`` names columns that decide the partition, if not all do.
    """
    return segments.repartition(*_more_partitions(segments), *(by or segments.columns))


def row_hashes(columns: list[str]) -> dict[str, Column]:
    """Two hashes of a whole row, 128 bits that copies share and different rows do not.

    ``xxhash64`` passes over nulls, so it is also told where they are.
    """
    parts = [*map(F.isnull, columns), *map(F.col, columns)]
    return {"_hash": F.xxhash64(*parts), "_hash_back": F.xxhash64(*reversed(parts))}


def distinct_by_hash(segments: DataFrame) -> DataFrame:
    """Valid rows once, codes normalised. Only columns that are used later are shuffled.

    ``distinct`` has to move and compare every column. Here copies are told by the
    hashes of the row, so Spark drops the aggregates of columns that nobody asks for.
    """
    hashes = row_hashes(segments.columns)
    norm = normalise_segments(copies_together(segments.withColumns(hashes), "_hash"))
    ok = norm.where(segment_rejection_reason(norm).isNull())
    # Filters on these columns are applied before the shuffle.
    keys = [*SEGMENT_CODES, "YEAR", "MONTH"]
    # Copies have equal values, so the largest is the value; adding zero makes minus zero zero.
    values = {c: F.col(c) + 0.0 if c in SEGMENT_MEASURES else F.col(c) for c in segments.columns if c not in keys}
    return ok.groupBy(*keys, *hashes).agg(*(F.max(v).alias(c) for c, v in values.items())).drop(*hashes)


def _month_ranges(segments: DataFrame, month: Column) -> list[float]:
    """Bounds of ranges of ``month`` with equally many rows, as many as there should be tasks.

    A bound of 7.25 lies after a quarter of the rows of month 7. Only the columns
    behind ``month`` are read, and one row for each month is collected.
    """
    bounds, rows = [0.0], [0]
    for number, count in segments.groupBy(month).count().sort(month).collect():
        bounds += [number, number + 1]
        rows += [rows[-1], rows[-1] + count]
    small = min(segments.sparkSession.sparkContext.defaultParallelism, rows[-1] // LEAST_ROWS_PER_TASK)
    tasks = max(2, small, -(-rows[-1] // ROWS_PER_TASK))
    inner = np.interp(np.arange(1, tasks) * rows[-1] / tasks, rows, bounds)
    return [-np.inf, *np.unique(inner).tolist(), np.inf]


def distinct_by_month(segments: DataFrame) -> DataFrame:
    """Every row once, and each task's rows from one month or a few neighbouring ones.

    One shuffle serves both, so the rows can be written by month as they are. A
    large month is shared by several tasks; copies of a row still meet in one,
    as the row's hash decides which. Counting the months first is cheaper than
    ``repartitionByRange``, which reads all columns once more to find its ranges.
    """
    month = F.coalesce(month_index(F.col("YEAR").cast("long"), F.col("MONTH").cast("long")), F.lit(0))
    ranges = _month_ranges(segments, month)
    share = F.pmod(F.xxhash64(*segments.columns), F.lit(1 << 20)) / (1 << 20)
    placed = segments.withColumn("_place", month + share)
    ranged = Bucketizer(splits=ranges, inputCol="_place", outputCol="_range").transform(placed)
    dealt = ranged.withColumn("_task", F.col("_range").cast("int")).drop("_place", "_range")
    return dealt.repartitionById(len(ranges) - 1, "_task").distinct().drop("_task")


def clean_segments(segments: DataFrame, by_month: bool = False) -> DataFrame:
    """One row per distinct valid input row, with normalised codes and lower-case column names.

    Rows that differ only in how a code is written are different input rows.
    ``by_month`` deals them out as :func:`distinct_by_month` does.
    """
    if by_month:
        norm = normalise_segments(distinct_by_month(segments))
        ok = norm.where(segment_rejection_reason(norm).isNull())
    else:
        ok = distinct_by_hash(segments)
    return ok.select(*[F.col(c).alias(c.lower()) for c in segments.columns])


def rejected_segments(segments: DataFrame) -> DataFrame:
    """Invalid rows with a ``reason``, codes normalised, repeats kept."""
    norm = normalise_segments(segments)
    tagged = norm.withColumn("reason", segment_rejection_reason(norm))
    return tagged.where(F.col("reason").isNotNull()).select(
        "reason", *[F.col(c).alias(c.lower()) for c in segments.columns]
    )


# Findings reported per year, in report order.
SEGMENT_FINDINGS = (
    "exact_repeat",
    "null_carrier",
    "null_aircraft_type",
    "unknown_aircraft_type",
    "passengers_over_seats",
    "performed_without_schedule",
)


def segment_quality_report(segments: DataFrame, types: DataFrame) -> DataFrame:
    """Rows per (YEAR, finding) with at least one row; a row may count several times.

    Identical rows are collapsed first (their copy count gives the repeats),
    so the lookup join and the flag sums run over distinct rows.
    """
    distinct = copies_together(segments).groupBy(*segments.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ids = types.select(F.col("AC_TYPEID").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    flagged = distinct.join(ids, distinct["AIRCRAFT_TYPE"] == ids["_id"], "left")
    copies = F.col("_copies")

    def count_when(cond: Column) -> Column:
        return F.sum(F.when(cond, copies).otherwise(F.lit(0)))

    agg = flagged.groupBy("YEAR").agg(
        F.sum(copies - 1).alias("exact_repeat"),
        count_when(F.col("CARRIER").isNull()).alias("null_carrier"),
        count_when(F.col("AIRCRAFT_TYPE").isNull()).alias("null_aircraft_type"),
        count_when(F.col("AIRCRAFT_TYPE").isNotNull() & F.col("_id").isNull()).alias("unknown_aircraft_type"),
        count_when(F.col("PASSENGERS") > F.col("SEATS")).alias("passengers_over_seats"),
        count_when((F.col("DEPARTURES_SCHEDULED") == 0) & (F.col("DEPARTURES_PERFORMED") > 0)).alias(
            "performed_without_schedule"
        ),
    )
    long = agg.unpivot("YEAR", list(SEGMENT_FINDINGS), "finding", "n")
    return long.where(F.col("n") > 0).select("YEAR", "finding", F.col("n").cast("long").alias("n"))
