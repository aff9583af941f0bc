"""Forecasts of an airport's monthly delay with a range that should hold the true total.

The model is two small tables. An airport has a level, its mean monthly total,
and a calendar month a factor that all airports share. How far totals stray from
level times factor is measured on years that had no part in the level: each year
of an airport is compared with the mean of its other years. The range spans the
middle share of these ratios, the airport's own if it has enough of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import ratio

#: Months that a factor needs to count as much as "no effect of the month".
CAUTION = 50
#: Ratios from which on an airport has a range of its own.
OWN_RATIOS = 24


class RangeModel(NamedTuple):
    """``levels``: airport, level, low, high. ``factors``: month, factor."""

    levels: DataFrame
    factors: DataFrame


def _other_years(totals: DataFrame) -> DataFrame:
    """Totals with the mean ``level`` of the airport's other years, or of all if there is only one."""
    airport, year = Window.partitionBy("airport"), Window.partitionBy("airport", "year")
    rest = F.count("minutes").over(airport) - F.count("minutes").over(year)
    minutes = F.sum("minutes").over(airport) - F.sum("minutes").over(year)
    return totals.withColumn("level", F.coalesce(ratio(minutes, rest), F.avg("minutes").over(airport)))


def fit_ranges(totals: DataFrame, share: float = 0.8) -> RangeModel:
    """Learn levels, factors and ranges from ``airport, year, month, minutes``, one row per month."""
    held_out = _other_years(totals)
    factors = held_out.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), ratio(F.sum("minutes"), F.sum("level")).alias("raw")
    ).select("month", ((F.col("n") * F.coalesce("raw", F.lit(1.0)) + CAUTION) / (F.col("n") + CAUTION)).alias("factor"))
    # Three decimals keep the number of different ratios small for the exact percentiles.
    strayed = held_out.join(factors, "month").select(
        "airport", F.round(ratio("minutes", F.col("level") * F.col("factor")), 3).alias("ratio")
    )
    ends = [(1 - share) / 2, (1 + share) / 2]
    middle = F.percentile("ratio", F.array(*map(F.lit, ends)))
    overall = strayed.agg(middle.alias("overall"))
    own = strayed.groupBy("airport").agg(F.when(F.count("ratio") >= OWN_RATIOS, middle).alias("own"))
    # One row, joined to all airports.
    spans = own.join(F.broadcast(overall)).select("airport", F.coalesce("own", "overall").alias("span"))
    levels = totals.groupBy("airport").agg(F.avg("minutes").alias("level")).join(spans, "airport").select(
        "airport", "level", F.least(F.coalesce(F.col("span")[0], F.lit(1.0)), F.lit(1.0)).alias("low"),
        F.greatest(F.coalesce(F.col("span")[1], F.lit(1.0)), F.lit(1.0)).alias("high"),
    )
    return RangeModel(levels, factors)


def forecast_ranges(model: RangeModel, cells: DataFrame) -> DataFrame:
    """``cells`` (with airport and month) of known airports with ``lower``, ``prediction`` and ``upper``.

    A month that the model has not seen has no effect.
    """
    scored = cells.join(model.levels, "airport").join(model.factors, "month", "left").withColumn(
        "prediction", F.col("level") * F.coalesce("factor", F.lit(1.0))
    )
    return scored.select(
        *cells.columns, F.round(F.col("prediction") * F.col("low"), 6).alias("lower"),
        F.round("prediction", 6).alias("prediction"), F.round(F.col("prediction") * F.col("high"), 6).alias("upper"),
    )


def range_test(tested: DataFrame, mean: float | None) -> DataFrame:
    """``n, rmse, mean_rmse, in_range``: the forecast's error, that of a plain ``mean``, and the share of totals in range."""
    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual") - guess, F.lit(2))))

    return tested.agg(
        F.count(F.lit(1)).alias("n"), error(F.col("prediction")).alias("rmse"), error(F.lit(mean).cast("double")).alias("mean_rmse"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("in_range"),
    )
