"""Fleet mix: segment totals matched to the aircraft type lookup.

Segments are aggregated to one row per (carrier, aircraft type, ...) *before*
they meet the lookup, so the join sees a few thousand pre-summed rows instead
of the whole fact table, and a very common aircraft type cannot skew it. The
lookup itself is left to Catalyst, which broadcasts it when its file statistics
show it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import fill_missing, string_key
from tarmac.operators.summaries import carrier_delay_totals


def attach_aircraft(segments: DataFrame, types: DataFrame, how: str = "inner") -> DataFrame:
    """Join segments to every lookup row with ``AC_TYPEID = AIRCRAFT_TYPE``.

    Ids match whether they were read as numbers or as text such as ``612.0``. A
    null type matches nothing; repeated lookup ids multiply the matches.
    """
    lookup = types.select("AC_TYPEID", "SSD_NAME")
    return segments.join(lookup, string_key(segments["AIRCRAFT_TYPE"]) == string_key(lookup["AC_TYPEID"]), how)


def fleet_counts(segments: DataFrame, types: DataFrame) -> DataFrame:
    """Segment rows per carrier and aircraft type name: ``carrier, ssd_name, num_flights``.

    These are row counts, not departures. Unmatched segments and pairs with a
    null carrier or name are dropped.
    """
    per_type = (
        segments.where(F.col("CARRIER").isNotNull() & F.col("AIRCRAFT_TYPE").isNotNull())
        .groupBy("CARRIER", "AIRCRAFT_TYPE")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = types.where(F.col("SSD_NAME").isNotNull())
    return (
        attach_aircraft(per_type, names)
        .groupBy(F.col("CARRIER").alias("carrier"), F.col("SSD_NAME").alias("ssd_name"))
        .agg(F.sum("n").cast("long").alias("num_flights"))
    )


def attach_carrier_delay(fleet: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join each fleet row to its carrier's delay total; missing gives 0."""
    return fleet.join(totals, "carrier", "left").withColumn(
        "arr_delay", fill_missing("arr_delay", 0.0)
    )


def fleet_delays(segments: DataFrame, types: DataFrame, kept_delays: DataFrame) -> DataFrame:
    """Each carrier's fleet mix beside the carrier's whole delay total.

    ``arr_delay`` repeats on every aircraft row of a carrier; it is not a
    per-aircraft figure and must not be summed across types.
    """
    fleet = fleet_counts(segments, types)
    totals = carrier_delay_totals(kept_delays)
    return attach_carrier_delay(fleet, totals).select(
        "carrier", "ssd_name", "num_flights", "arr_delay"
    )


def unmatched_aircraft_segments(segments: DataFrame, types: DataFrame) -> DataFrame:
    """Segments with a null or unknown aircraft type, per carrier and type id."""
    per_type = segments.groupBy("CARRIER", "AIRCRAFT_TYPE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("DEPARTURES_PERFORMED").alias("departures"),
    )
    ids = types.select("AC_TYPEID").where(F.col("AC_TYPEID").isNotNull()).distinct()
    unmatched = per_type.join(ids, per_type["AIRCRAFT_TYPE"] == ids["AC_TYPEID"], "left_anti")
    return unmatched.select(
        F.col("CARRIER").alias("carrier"),
        F.col("AIRCRAFT_TYPE").alias("aircraft_type"),
        "rows",
        "departures",
    )


def fleet_departures_by_type(segments: DataFrame, types: DataFrame) -> DataFrame:
    """Departures, seats and passengers per carrier, year and aircraft type name.

    An id listed under several names counts under each, once per name however
    often the lookup repeats it.
    """
    per_type = (
        segments.where(F.col("CARRIER").isNotNull() & F.col("AIRCRAFT_TYPE").isNotNull())
        .groupBy("CARRIER", "YEAR", "AIRCRAFT_TYPE")
        .agg(
            F.sum("DEPARTURES_PERFORMED").alias("d"),
            F.sum("SEATS").alias("s"),
            F.sum("PASSENGERS").alias("p"),
        )
    )
    lookup = types.where(F.col("SSD_NAME").isNotNull()).select("AC_TYPEID", "SSD_NAME").distinct()
    return (
        attach_aircraft(per_type, lookup)
        .groupBy(
            F.col("CARRIER").alias("carrier"),
            F.col("YEAR").alias("year"),
            F.col("SSD_NAME").alias("ssd_name"),
        )
        .agg(
            F.sum("d").alias("departures"),
            F.sum("s").alias("seats"),
            F.sum("p").alias("passengers"),
        )
    )
