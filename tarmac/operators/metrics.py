"""Rates, trends and roll-ups over the current delay table.

Inputs are current reports (one row per year, month, carrier and airport; see
:func:`tarmac.operators.quality.current_reports`). Each operator aggregates
first, so any window afterwards runs over small per-carrier or per-airport
series rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import CAUSES, PANDEMIC_YEARS, month_index, ratio, sum_or_zero


def on_time_rate_by_carrier_year(current: DataFrame) -> DataFrame:
    """Share of arriving flights not 15 minutes late, per carrier and year."""
    both = F.col("arr_flights").isNotNull() & F.col("arr_del15").isNotNull()
    agg = current.groupBy("carrier", "year").agg(
        F.sum(F.when(both, F.col("arr_flights"))).alias("flights"),
        F.sum(F.when(both, F.col("arr_del15"))).alias("delayed"),
    )
    return agg.withColumn("on_time_rate", 1 - ratio("delayed", "flights"))


def cause_share_by_carrier(current: DataFrame) -> DataFrame:
    """Minutes and share of each of the five causes per carrier and year.

    Only rows with all five cause minutes present count.
    """
    complete = current
    for _, c in CAUSES:
        complete = complete.where(F.col(c).isNotNull())
    agg = complete.groupBy("carrier", "year").agg(*[F.sum(c).alias(c) for _, c in CAUSES])
    total = None
    for _, c in CAUSES:
        total = F.col(c) if total is None else total + F.col(c)
    causes = F.array(*[
        F.struct(F.lit(name).alias("cause"), F.col(c).alias("minutes")) for name, c in CAUSES
    ])
    long = agg.select("carrier", "year", total.alias("_total"), F.inline(causes))
    return long.select(
        "carrier", "year", "cause", "minutes", ratio("minutes", "_total").alias("share")
    )


def delay_cause_trend_by_airport(current: DataFrame, excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Yearly share of each delay cause at each airport, with its change from the year before.

    Kept years only; rows count when all five cause minutes are present.
    ``share_change`` is the share minus the same airport's share of that cause
    in the previous calendar year (null when that year has no row). The
    ``lag`` runs over one short series per airport and cause.
    """
    complete = current.where(~F.col("year").isin(*excluded_years))
    for _, c in CAUSES:
        complete = complete.where(F.col(c).isNotNull())
    agg = complete.groupBy("airport", "year").agg(*[F.sum(c).alias(c) for _, c in CAUSES])
    total = None
    for _, c in CAUSES:
        total = F.col(c) if total is None else total + F.col(c)
    causes = F.array(*[
        F.struct(F.lit(name).alias("cause"), F.col(c).alias("minutes")) for name, c in CAUSES
    ])
    long = agg.select("airport", "year", total.alias("_total"), F.inline(causes)).withColumn(
        "share", ratio("minutes", "_total")
    )
    w = Window.partitionBy("airport", "cause").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("share").over(w))
    return long.select(
        "airport", "year", "cause", "minutes", "share", (F.col("share") - prev).alias("share_change")
    )


def delay_per_arrival_by_airport_month(current: DataFrame) -> DataFrame:
    """Delay minutes per arriving flight per airport, year and month (carriers pooled)."""
    both = F.col("arr_flights").isNotNull() & F.col("arr_delay").isNotNull()
    agg = current.groupBy("airport", "year", "month").agg(
        F.sum(F.when(both, F.col("arr_flights"))).alias("flights"),
        F.sum(F.when(both, F.col("arr_delay"))).alias("minutes"),
    )
    return agg.withColumn("minutes_per_flight", ratio("minutes", "flights"))


def cancellation_rate_by_carrier_month(current: DataFrame) -> DataFrame:
    """Cancelled and diverted arrivals as shares of arriving flights."""
    agg = current.groupBy("carrier", "year", "month").agg(
        F.sum("arr_flights").alias("flights"),
        F.sum("arr_cancelled").alias("cancelled"),
        F.sum("arr_diverted").alias("diverted"),
    )
    return agg.withColumn("cancel_rate", ratio("cancelled", "flights")).withColumn(
        "divert_rate", ratio("diverted", "flights")
    )


def airport_delay_year_over_year(current: DataFrame) -> DataFrame:
    """Each airport's yearly minutes beside the previous calendar year's.

    ``lag`` over the airport's yearly totals (a handful of rows per airport)
    gives the previous row; it counts only when that row is exactly the year
    before, so a gap gives null.
    """
    yearly = current.groupBy("airport", "year").agg(sum_or_zero("arr_delay").alias("minutes"))
    w = Window.partitionBy("airport").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("minutes").over(w))
    out = yearly.withColumn("prev_minutes", prev)
    return out.select(
        "airport",
        "year",
        "minutes",
        "prev_minutes",
        (F.col("minutes") - F.col("prev_minutes")).alias("change"),
        ratio(F.col("minutes") - F.col("prev_minutes"), "prev_minutes").alias("pct_change"),
    )


def carrier_rolling_12_months(current: DataFrame) -> DataFrame:
    """Trailing twelve-month flights and minutes per carrier and reported month.

    Months without rows count as zero; the window is a range over a month
    index, so gaps in the series are handled without generating rows.
    """
    monthly = current.groupBy("carrier", "year", "month").agg(
        sum_or_zero("arr_flights").alias("flights"),
        sum_or_zero("arr_delay").alias("minutes"),
    ).withColumn("_m", month_index())
    w = Window.partitionBy("carrier").orderBy("_m").rangeBetween(-11, 0)
    out = monthly.select(
        "carrier",
        "year",
        "month",
        F.sum("flights").over(w).alias("flights_12m"),
        F.sum("minutes").over(w).alias("minutes_12m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_12m"),
    )
    return out.withColumn("minutes_per_flight_12m", ratio("minutes_12m", "flights_12m"))


def carrier_rank_by_year(current: DataFrame) -> DataFrame:
    """Carriers ranked per year by minutes per arriving flight, worst first (1, 1, 3)."""
    both = F.col("arr_flights").isNotNull() & F.col("arr_delay").isNotNull()
    agg = current.where(both).groupBy("year", "carrier").agg(
        F.sum("arr_flights").alias("flights"), F.sum("arr_delay").alias("minutes")
    )
    agg = agg.where(F.col("flights") != 0).withColumn(
        "minutes_per_flight", F.col("minutes") / F.col("flights")
    )
    w = Window.partitionBy("year").orderBy(F.col("minutes_per_flight").desc())
    return agg.select(
        "year", "carrier", "minutes_per_flight", F.rank().over(w).cast("int").alias("rank")
    )


def airport_seasonality(current: DataFrame, excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Each calendar month's delay per flight at an airport over its overall level.

    The airport's overall level is a window sum over its (at most twelve)
    monthly rows, so the monthly totals are computed once.
    """
    rows = current.where(
        ~F.col("year").isin(*excluded_years)
        & F.col("arr_flights").isNotNull()
        & F.col("arr_delay").isNotNull()
    )
    monthly = rows.groupBy("airport", "month").agg(
        F.sum("arr_delay").alias("_min"), F.sum("arr_flights").alias("_fl")
    )
    w = Window.partitionBy("airport")
    out = monthly.select(
        "airport",
        "month",
        ratio("_min", "_fl").alias("month_rate"),
        ratio(F.sum("_min").over(w), F.sum("_fl").over(w)).alias("overall_rate"),
    )
    return out.withColumn("index", ratio("month_rate", "overall_rate"))


def pandemic_recovery_by_airport(current: DataFrame, base_year: int = 2019) -> DataFrame:
    """Flights per airport and year relative to the airport's ``base_year``.

    The base is picked from the airport's yearly rows with a window, so the
    yearly totals are computed once.
    """
    yearly = current.groupBy("airport", "year").agg(sum_or_zero("arr_flights").alias("flights"))
    base = F.max(F.when(F.col("year") == base_year, F.col("flights"))).over(Window.partitionBy("airport"))
    out = yearly.withColumn("base_2019", base).where(F.col("base_2019").isNotNull())
    return out.select(
        "airport", "year", "flights", "base_2019", ratio("flights", "base_2019").alias("ratio")
    )


# Grouping levels of the roll-up, finest first; each is a set of grouped columns.
ROLLUP_LEVELS = (
    ("carrier", "airport", "year"),
    ("carrier", "year"),
    ("airport", "year"),
    ("year",),
    ("carrier",),
    (),
)


def delay_rollup(current: DataFrame, levels=ROLLUP_LEVELS) -> DataFrame:
    """Flights and minutes at each grouping level, in one ``GROUPING SETS`` pass.

    ``level`` names the grouped columns ('carrier,year', or 'all' for the grand
    total). Spark expands each row once per level and aggregates them all in
    the same shuffle, with map-side partial sums.
    """
    dims = ("carrier", "airport", "year")
    sets = [[F.col(c) for c in lv] for lv in levels]
    agg = current.groupingSets(sets, *[F.col(c) for c in dims]).agg(
        sum_or_zero("arr_flights").alias("flights"),
        sum_or_zero("arr_delay").alias("minutes"),
        F.grouping_id(*[F.col(c) for c in dims]).alias("_gid"),
    )
    name = F.lit(None).cast("string")
    for lv in levels:
        gid = sum(1 << (len(dims) - 1 - dims.index(c)) for c in dims if c not in lv)
        name = F.when(F.col("_gid") == gid, F.lit(",".join(lv) or "all")).otherwise(name)
    return agg.select(name.alias("level"), *dims, "flights", "minutes")


def missing_report_months(current: DataFrame) -> DataFrame:
    """Months with no report inside each carrier-airport pair's reporting span.

    The span of a pair is at most the table's time range, so the generated
    month list per pair is bounded by it, not by the data volume.
    """
    months = current.select("carrier", "airport", month_index().alias("_m"))
    spans = months.groupBy("carrier", "airport").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last")
    ).where(F.col("_last") - F.col("_first") > 1)
    inside = spans.select(
        "carrier", "airport",
        F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("_m"),
    )
    gaps = inside.join(months, ["carrier", "airport", "_m"], "left_anti")
    return gaps.select(
        "carrier",
        "airport",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("_m"), F.lit(12)) + 1).cast("int").alias("month"),
    )
