"""Traffic analyses over segment totals, alone or beside delay reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import ratio, sum_or_zero
from tarmac.operators.segments import copies_together
from tarmac.sources.sinks import checkpoint_root

# The ten hub airports that reachability is measured from.
HUBS = ("JFK", "BOS", "ABE", "HXA", "KRM", "TQV", "LPZ", "WDN", "CYF", "MUB")


def load_factor_by_carrier_month(segments: DataFrame) -> DataFrame:
    """Departures, seats, passengers and passenger load factor per carrier-month.

    Exact repeat rows count once. The load factor is distance-weighted:
    revenue passenger miles over available seat miles.
    """
    rows = copies_together(segments.where(F.col("CARRIER").isNotNull())).distinct()
    agg = rows.groupBy("CARRIER", "YEAR", "MONTH").agg(
        F.sum("DEPARTURES_PERFORMED").alias("departures"),
        F.sum("SEATS").alias("seats"),
        F.sum("PASSENGERS").alias("passengers"),
        F.sum(F.col("PASSENGERS") * F.col("DISTANCE")).alias("revenue_miles"),
        F.sum(F.col("SEATS") * F.col("DISTANCE")).alias("seat_miles"),
    )
    return agg.withColumn("load_factor", ratio("revenue_miles", "seat_miles"))


def route_traffic(segments: DataFrame) -> DataFrame:
    """Traffic per directional airport pair and year, with distinct carriers."""
    agg = segments.groupBy(
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), F.col("YEAR").alias("year")
    ).agg(
        F.sum("DEPARTURES_PERFORMED").alias("departures"),
        F.sum("SEATS").alias("seats"),
        F.sum("PASSENGERS").alias("passengers"),
        F.count_distinct("CARRIER").alias("carriers"),
    )
    return agg.withColumn("load_factor", ratio("passengers", "seats"))


def route_count_approx(segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct flown routes per carrier and year (HyperLogLog++).

    The sketch is merged across tasks, so no distinct set is ever built.
    """
    route = F.when(
        F.col("DEPARTURES_PERFORMED") > 0, F.concat_ws("\u0001", "ORIGIN", "DEST")
    )
    return (
        segments.where(F.col("CARRIER").isNotNull())
        .groupBy("CARRIER", "YEAR")
        .agg(F.approx_count_distinct(route, rsd).alias("routes"))
    )


def top_routes_by_passengers(segments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` routes with the most passengers in each year.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so only k candidates per year and task are exchanged.
    """
    per_route = segments.groupBy("YEAR", "ORIGIN", "DEST").agg(
        F.sum("PASSENGERS").alias("passengers")
    )
    w = Window.partitionBy("YEAR").orderBy(F.col("passengers").desc(), "ORIGIN", "DEST")
    ranked = per_route.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("YEAR", F.col("rank").cast("int").alias("rank"), "ORIGIN", "DEST", "passengers")


def hub_traffic_share(segments: DataFrame) -> DataFrame:
    """Each origin's share of the year's departures, ranked within the year."""
    per_origin = copies_together(segments).distinct().groupBy("YEAR", "ORIGIN").agg(
        F.sum("DEPARTURES_PERFORMED").alias("departures")
    )
    year = Window.partitionBy("YEAR")
    w = year.orderBy(F.col("departures").desc(), F.col("ORIGIN").asc())
    return per_origin.select(
        "YEAR",
        "ORIGIN",
        "departures",
        ratio("departures", F.sum("departures").over(year)).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def carrier_year_delay_and_traffic(delays: DataFrame, segments: DataFrame) -> DataFrame:
    """Delay minutes beside departures and passengers per carrier and year.

    Both sides are aggregated before the full outer join, so the join sees one
    row per carrier-year from each table.
    """
    d = (
        delays.where(F.col("carrier").isNotNull() & F.col("year").isNotNull())
        .groupBy("carrier", "year")
        .agg(sum_or_zero("arr_delay").alias("arr_delay"), sum_or_zero("arr_flights").alias("arr_flights"))
    )
    s = (
        segments.where(F.col("CARRIER").isNotNull())
        .groupBy(F.col("CARRIER").alias("carrier"), F.col("YEAR").alias("year"))
        .agg(
            F.sum("DEPARTURES_PERFORMED").alias("departures"),
            F.sum("PASSENGERS").alias("passengers"),
        )
    )
    out = d.join(s, ["carrier", "year"], "full")
    return out.select(
        "carrier", "year", "arr_delay", "arr_flights", "departures", "passengers",
        ratio("arr_delay", "departures").alias("minutes_per_departure"),
    )


def airport_traffic_vs_reports(segments: DataFrame, current: DataFrame) -> DataFrame:
    """Arrivals flown into each airport beside the arrivals its reports claim."""
    flown = (
        copies_together(segments.where(F.col("CARRIER").isNotNull() & (F.col("CLASS") == "F")))
        .distinct()
        .groupBy(
            F.col("CARRIER").alias("carrier"), F.col("DEST").alias("airport"),
            F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
        )
        .agg(F.sum("DEPARTURES_PERFORMED").alias("flown"))
    )
    reported = current.groupBy("carrier", "airport", "year", "month").agg(
        F.sum("arr_flights").alias("reported")
    )
    out = reported.join(flown, ["carrier", "airport", "year", "month"], "full")
    return out.select(
        "carrier", "airport", "year", "month", "flown", "reported",
        ratio("reported", "flown").alias("ratio"),
    )


def airport_reach(segments: DataFrame, hubs: Sequence[str] = HUBS, max_hops: int = 3) -> DataFrame:
    """Airports reachable from each hub within ``max_hops`` flown segments per year.

    Breadth-first search as joins: each round joins the newly reached
    airports to the year's edge list and keeps only airports not reached in
    fewer hops. The frontier holds at most hubs x airports rows per year.
    """
    spark = segments.sparkSession
    edges = (
        segments.where(F.col("DEPARTURES_PERFORMED") > 0)
        .select("YEAR", F.col("ORIGIN").alias("node"), F.col("DEST").alias("next"))
        .distinct()
    )
    # Every hop and the hubs' years use the edges; stored, the segments are read once.
    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    hub_df = spark.createDataFrame([(h,) for h in hubs], "hub string")
    frontier = hub_df.join(
        edges.select("YEAR", F.col("node").alias("hub")).distinct(), "hub"
    ).select("YEAR", "hub", F.col("hub").alias("node"))
    reached = frontier.select("YEAR", "hub", F.col("node").alias("airport"), F.lit(0).alias("hops"))
    for hop in range(1, max_hops + 1):
        step = (
            frontier.join(edges, ["YEAR", "node"])
            .select("YEAR", "hub", F.col("next").alias("airport"))
            .distinct()
        )
        new = step.join(reached.select("YEAR", "hub", "airport"), ["YEAR", "hub", "airport"], "left_anti")
        reached = reached.unionByName(new.withColumn("hops", F.lit(hop)))
        frontier = new.select("YEAR", "hub", F.col("airport").alias("node"))
    return reached.where(F.col("hops") > 0).select(
        "YEAR", "hub", "airport", F.col("hops").cast("int").alias("hops")
    )
