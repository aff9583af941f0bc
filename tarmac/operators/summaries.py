"""Counts, totals and averages of delay reports.

Two kinds of grouping appear here on purpose. The exploration summaries keep a
null key as its own group and report an all-null sum as null (SQL semantics).
The carrier and airport totals drop rows with a null key and report an
all-null sum as 0, which is what the dashboard tables show.

Every aggregate is a plain ``groupBy``, so Spark combines partial sums on the
map side before the shuffle; a hub airport holding a third of all rows costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import DELAY_MEASURES, sum_or_zero


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``total_rows``: every row, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def monthly_delay_counts(df: DataFrame) -> DataFrame:
    """Delayed arrivals (``arr_del15``) per calendar month, years pooled, by month."""
    return (
        df.groupBy("month")
        .agg(F.sum("arr_del15").alias("total_delays"))
        .orderBy("month")
    )


def yearly_row_counts(df: DataFrame) -> DataFrame:
    """Report rows per year (rows, not flights)."""
    return df.groupBy("year").agg(F.count(F.lit(1)).alias("count"))


def yearly_average_delays(df: DataFrame, measures: Sequence[str] = DELAY_MEASURES) -> DataFrame:
    """Unweighted mean of each measure per year, each over its own non-null rows."""
    return df.groupBy("year").agg(*[F.avg(m).alias(f"avg_{m}") for m in measures])


def yearly_delay_series(averages: DataFrame, measures: Sequence[str] = DELAY_MEASURES) -> DataFrame:
    """Reshape :func:`yearly_average_delays` to ``year, measure, avg_minutes``.

    The ``arr_delay`` series is the total of the five causes, so the six
    series must not be summed.
    """
    renamed = averages.select("year", *[F.col(f"avg_{m}").alias(m) for m in measures])
    return renamed.unpivot("year", list(measures), "measure", "avg_minutes")


def carrier_delay_totals(df: DataFrame, value: str = "arr_delay") -> DataFrame:
    """Delay minutes per non-null carrier; 0 when every value is null."""
    return (
        df.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(sum_or_zero(value).alias(value))
    )


def airport_year_totals(df: DataFrame) -> DataFrame:
    """Delay minutes per non-null airport and year; 0 when every value is null."""
    return (
        df.where(F.col("airport").isNotNull() & F.col("year").isNotNull())
        .groupBy("airport", "year")
        .agg(sum_or_zero("arr_delay").alias("total_arr_delay"))
    )


def airport_totals(airport_years: DataFrame) -> DataFrame:
    """Re-aggregate :func:`airport_year_totals` over years."""
    return airport_years.groupBy("airport").agg(
        F.sum("total_arr_delay").alias("total_arr_delay")
    )
