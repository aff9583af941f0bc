"""Delays that arrive with late aircraft, traced back to the airports where they arose.

An airport's minutes are its *own* or *inbound*: they came with aircraft that
were already late. Inbound minutes go back to the airports the flights came
from, where they are again own or inbound, and so on. All airports' minutes are
followed together, as one vector over the flight network that is multiplied
with it until nothing is left to follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import CAUSES, PANDEMIC_YEARS, fill_missing, ratio
from tarmac.operators.prepare import exclude_years
from tarmac.sources.sinks import checkpoint_root

#: Steps back between two looks at what is left.
STEPS = 8
#: The share of all minutes that may be left unfollowed.
TOLERANCE = 1e-13


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its history cut off."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _traceable(airports: DataFrame, links: DataFrame) -> DataFrame:
    """Airports from which some minutes get back to where they arose.

    At the others minutes circulate for ever.
    """
    found = _stored(airports.where("own > 0").select("airport"))
    count = found.count()
    while True:
        reached = links.join(found.withColumnRenamed("airport", "origin"), "origin", "left_semi").select("airport")
        found = _stored(found.union(reached).distinct())
        before, count = count, found.count()
        if count == before:
            return found


def delay_spread_between_airports(current: DataFrame, flown: DataFrame, excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Each airport's own and inbound minutes beside all minutes that it ``caused`` anywhere.

    Inbound minutes are shared out over the origins of the flights into the
    airport by departures; only origins with delay count. Without any, they are
    the airport's own. Minutes that circulate for ever count nowhere.
    """
    minutes = {name: F.sum(fill_missing(column)) for name, column in CAUSES}
    own = sum((minutes[name] for name in minutes if name != "late_aircraft"), F.lit(0.0))
    delayed = exclude_years(current, excluded_years).groupBy("airport").agg(
        own.alias("own"), minutes["late_aircraft"].alias("inbound")
    ).where("own + inbound > 0")
    airports = _stored(delayed)
    routes = exclude_years(flown, excluded_years).groupBy(F.col("dest").alias("airport"), "origin").agg(
        F.sum(fill_missing("departures_performed")).alias("departures")
    ).where("departures > 0")
    routes = routes.join(airports.select("airport"), "airport", "left_semi").join(
        airports.select(F.col("airport").alias("origin")), "origin", "left_semi"
    )
    all_in = routes.groupBy("airport").agg(F.sum("departures").alias("all_departures"))
    stuck = F.col("all_departures").isNull()
    airports = _stored(airports.join(all_in, "airport", "left").select(
        "airport", "all_departures", F.when(stuck, F.col("own") + F.col("inbound")).otherwise(F.col("own")).alias("own"),
        F.when(stuck, 0.0).otherwise(F.col("inbound")).alias("inbound"),
    ))
    # The share of an airport's minutes that goes back to each origin.
    links = _stored(routes.join(airports.where("inbound > 0"), "airport").select(
        "airport", "origin", (F.col("inbound") / (F.col("own") + F.col("inbound")) * F.col("departures") / F.col("all_departures")).alias("share")
    ))
    live = _traceable(airports, links)
    links = _stored(links.join(live, "airport", "left_semi").join(live.withColumnRenamed("airport", "origin"), "origin", "left_semi"))
    start = _stored(airports.join(live, "airport", "left_semi").select("airport", (F.col("own") + F.col("inbound")).alias("minutes")))

    # Minutes that were ever followed to an airport; every step back adds to them.
    passed, total = start, start.agg(F.sum("minutes")).first()[0] or 0.0
    while total:
        for _ in range(STEPS):
            back = passed.join(links, "airport").select(F.col("origin").alias("airport"), (F.col("minutes") * F.col("share")).alias("minutes"))
            passed = start.union(back).groupBy("airport").agg(F.sum("minutes").alias("minutes"))
        passed = _stored(passed)
        before, total = total, passed.agg(F.sum("minutes")).first()[0]
        if total - before <= TOLERANCE * total:
            break
    caused = F.coalesce(F.col("minutes") * F.col("own") / (F.col("own") + F.col("inbound")), F.lit(0.0))
    return airports.join(passed, "airport", "left").select("airport", "own", "inbound", caused.alias("caused")).withColumn(
        "ratio", ratio("caused", F.col("own") + F.col("inbound"))
    )
