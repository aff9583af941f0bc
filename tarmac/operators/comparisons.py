"""Delay reports read against local levels, an airport's past, and the traffic flown.

``current`` holds current reports (see :func:`tarmac.operators.quality.current_reports`)
and ``flown`` clean segments (see :func:`tarmac.operators.segments.clean_segments`).
Segments are summed per carrier, airport and month before they meet the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import PANDEMIC_YEARS, month_index, ratio
from tarmac.operators.prepare import exclude_years

# Ordered as current reports are grouped, so that totals dealt out by cell join them as they are.
_CELL = ("year", "month", "carrier", "airport")
_ROUNDING = 1e-12


def _with_flights(current: DataFrame) -> DataFrame:
    """Reports with flights and a known delay."""
    return current.where((F.col("arr_flights") > 0) & F.col("arr_delay").isNotNull())


def carrier_delay_vs_expected(current: DataFrame) -> DataFrame:
    """Each carrier's yearly delay beside the delay usual at the places and times it flew.

    The usual delay per flight of an airport and month pools all carriers. A
    ``ratio`` above 1 means more delay than that.
    """
    reports = _with_flights(current)
    local = reports.groupBy("airport", "year", "month").agg(
        (F.sum("arr_delay") / F.sum("arr_flights")).alias("_rate")
    )
    totals = reports.join(local, ["airport", "year", "month"]).groupBy("carrier", "year").agg(
        F.sum("arr_flights").alias("flights"), F.sum("arr_delay").alias("minutes"),
        F.sum(F.col("arr_flights") * F.col("_rate")).alias("expected_minutes"),
    )
    return totals.withColumn("ratio", ratio("minutes", "expected_minutes"))


def airport_delay_alerts(current: DataFrame, months: int = 24, least_months: int = 12,
                         deviations: float = 3.0) -> DataFrame:
    """Months whose delay per flight is far above the airport's own recent past.

    The past is the ``months`` calendar months before; it counts from
    ``least_months`` reported ones on. Later months never change a row.
    """
    monthly = _with_flights(current).groupBy("airport", "year", "month").agg(
        (F.sum("arr_delay") / F.sum("arr_flights")).alias("rate")
    )
    past = Window.partitionBy("airport").orderBy(month_index()).rangeBetween(-months, -1)
    known = monthly.withColumn("history_months", F.count("rate").over(past).cast("int"))
    enough = F.col("history_months") >= least_months
    judged = known.withColumn("usual", F.when(enough, F.avg("rate").over(past))).withColumn(
        "spread", F.when(enough, F.stddev_samp("rate").over(past))
    )
    # Equal rates can have a mean that differs from them in the last digits.
    above = F.col("rate") > (F.col("usual") + deviations * F.col("spread")) * (1 + _ROUNDING)
    return judged.select(
        "airport", "year", "month", "rate", "history_months", "usual", "spread",
        F.coalesce(above, F.lit(False)).alias("alert"),
    )


def passenger_delay_minutes(current: DataFrame, flown: DataFrame) -> DataFrame:
    """Minutes that passengers lose to late arrivals, per airport and year.

    A report's average delay is weighted with the passengers its carrier flew
    there that month. ``coverage`` is the share of flights whose reports have
    any segments.
    """
    carried = flown.groupBy("carrier", F.col("dest").alias("airport"), "year", "month").agg(
        F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("_passengers")
    )
    reports = _with_flights(current).join(carried, list(_CELL), "left")
    lost = F.col("_passengers") * F.col("arr_delay") / F.col("arr_flights")
    covered = F.when(F.col("_passengers").isNotNull(), F.col("arr_flights")).otherwise(0.0)
    totals = reports.groupBy("airport", "year").agg(
        F.coalesce(F.sum("_passengers"), F.lit(0.0)).alias("passengers"),
        F.coalesce(F.sum(lost), F.lit(0.0)).alias("passenger_minutes"),
        (F.sum(covered) / F.sum("arr_flights")).alias("coverage"),
    )
    return totals.select(
        "airport", "year", "passengers", "passenger_minutes",
        ratio("passenger_minutes", "passengers").alias("minutes_per_passenger"), "coverage",
    )


def route_carrier_ranking(current: DataFrame, flown: DataFrame, excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Carriers of each route and calendar month, the least delayed at the destination first."""
    rates = exclude_years(current, excluded_years).where(
        F.col("arr_flights").isNotNull() & F.col("arr_delay").isNotNull()
    ).groupBy("carrier", F.col("airport").alias("dest"), "month").agg(
        F.sum("arr_delay").alias("_minutes"), F.sum("arr_flights").alias("_flights")
    ).select("carrier", "dest", "month", ratio("_minutes", "_flights").alias("delay_per_flight"))
    routes = exclude_years(flown, excluded_years).where(
        F.col("carrier").isNotNull() & (F.col("passengers") > 0)
    ).select("origin", "dest", "month", "carrier").distinct()
    # One row per carrier, so a route's month is a small window.
    order = Window.partitionBy("origin", "dest", "month").orderBy(F.col("delay_per_flight").asc_nulls_last(), "carrier")
    return routes.join(rates, ["carrier", "dest", "month"], "left").select(
        "origin", "dest", "month", "carrier", "delay_per_flight", F.row_number().over(order).alias("rank")
    )


def aircraft_delay_estimate(current: DataFrame, flown: DataFrame, types: DataFrame,
                            excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Delay minutes of each carrier's aircraft types, shared out by departures.

    ``types`` has one row per ``AC_TYPEID``. A report's minutes go to the types
    its carrier flew into that airport that month; reports without any, and
    types without a name, count under a null name.
    """
    reports = exclude_years(current, excluded_years).where(F.col("arr_delay").isNotNull()).select(*_CELL, "arr_delay")
    names = types.select(F.col("AC_TYPEID").alias("aircraft_type"), F.col("SSD_NAME").alias("ssd_name"))
    used = flown.where(F.col("departures_performed") > 0).withColumnRenamed("dest", "airport")
    per_type = used.groupBy(*_CELL, "aircraft_type").agg(F.sum("departures_performed").alias("_own"))
    # One row per type, so a cell is a small window.
    fleet = per_type.withColumn("_all", F.sum("_own").over(Window.partitionBy(*_CELL))).join(names, "aircraft_type", "left")
    shared = reports.join(fleet, list(_CELL), "left")
    share = F.coalesce(F.col("_own") / F.col("_all"), F.lit(1.0))
    totals = shared.groupBy("carrier", "ssd_name").agg(
        F.sum(F.col("arr_delay") * share).alias("minutes"), F.coalesce(F.sum("_own"), F.lit(0.0)).alias("departures")
    )
    return totals.withColumn("minutes_per_departure", ratio("minutes", "departures"))


def delay_change_drivers(current: DataFrame) -> DataFrame:
    """What an airport's yearly change in delay minutes comes from.

    ``traffic`` is what more or fewer flights would have changed at the earlier
    year's delay per flight, ``mix`` the shift between carriers that are late more
    and less often, and ``service`` the carriers' own change. A carrier that is
    new counts as average for the earlier year. The three add up to ``change``.
    """
    cells = _with_flights(current).where(~F.isnan("arr_delay") & ~F.isnan("arr_flights")).groupBy("airport", "carrier", "year").agg(
        F.sum("arr_flights").alias("flights"), F.sum("arr_delay").alias("minutes")
    )
    # Every cell is this year's for its own year, and last year's for the next.
    sides = cells.select("airport", "carrier", F.inline(F.array(
        F.struct("year", F.col("flights").alias("f1"), F.col("minutes").alias("d1"), F.lit(None).cast("double").alias("f0"), F.lit(None).cast("double").alias("d0")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("f1"), F.lit(None).cast("double").alias("d1"), F.col("flights").alias("f0"), F.col("minutes").alias("d0")),
    )))
    carriers = sides.groupBy("airport", "year", "carrier").agg(*(F.max(c).alias(c) for c in ("f0", "d0", "f1", "d1")))
    totals = carriers.groupBy("airport", "year").agg(
        *(F.sum(c).alias(c) for c in ("f0", "d0", "f1", "d1")),
        F.coalesce(F.sum(F.col("f1") * F.col("d0") / F.col("f0")), F.lit(0.0)).alias("_known"),
        F.coalesce(F.sum(F.when(F.col("f0").isNull(), F.col("f1"))), F.lit(0.0)).alias("_new"),
    ).where(F.col("f0").isNotNull() & F.col("f1").isNotNull())
    rate = F.col("d0") / F.col("f0")
    # This year's flights at last year's delay per flight of each carrier.
    as_before = F.col("_known") + F.col("_new") * rate
    return totals.select(
        "airport", "year", F.round(F.col("d1") - F.col("d0"), 3).alias("change"),
        F.round((F.col("f1") - F.col("f0")) * rate, 3).alias("traffic"),
        F.round(as_before - F.col("f1") * rate, 3).alias("mix"), F.round(F.col("d1") - as_before, 3).alias("service"),
    )
