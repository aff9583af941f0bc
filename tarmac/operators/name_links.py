"""Links between names that are spelled alike, such as a report's airport and a segment's city.

Two names are linked if few edits (a letter put in, taken out or replaced) turn
one into the other: one for every five letters of the shorter name, capitals and
outer spaces aside. Names are not compared with all others. An edit changes at most
two pairs of neighbouring letters, so k edits leave at least one of any 2k + 1 pairs
as it was. Names are compared if they share one of their 2k + 1 rarest pairs, which
few other names have. No link is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import normalise_code

LETTERS_PER_EDIT = 5


def plain_name(name: str | Column) -> Column:
    """``name`` in lower case without outer spaces; null if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def city_of(airport_name: str | Column) -> Column:
    """``City, ST`` of an airport called ``City, ST: Airport Name``; all of a name without a colon."""
    return F.trim(F.substring_index(airport_name, ":", 1))


def _edits_allowed(name: str) -> Column:
    return F.floor(F.length(name) / LETTERS_PER_EDIT).cast("int")


def _rarest_pairs(names: DataFrame) -> DataFrame:
    """``names`` once for each letter pair (``pair, nth``) that a linked name could share.

    A pair that a name has twice counts as two, the first and the second one.
    """
    framed = F.concat(F.lit(" "), "name", F.lit(" "))
    pairs = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda at: F.substring(framed, at, F.lit(2)))
    counted = names.select("*", F.explode(pairs).alias("pair")).groupBy(*names.columns, "pair").agg(F.count(F.lit(1)).alias("n"))
    numbered = counted.select(*names.columns, "pair", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("nth"))
    common = numbered.groupBy("pair", "nth").agg(F.count(F.lit(1)).alias("names"))
    # One name's pairs make a small window.
    rarest_first = Window.partitionBy("name").orderBy("names", "pair", "nth")
    return (
        numbered.join(common, ["pair", "nth"]).withColumn("place", F.row_number().over(rarest_first))
        .where(F.col("place") <= 2 * _edits_allowed("name") + 1).select(*names.columns, "pair", "nth")
    )


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``name, other, edits`` for all linked names of two tables with a column ``name``.

    Names should come from :func:`plain_name`. Null and empty names have no links,
    and repeated ones count once.
    """
    sides = left.select("name", F.lit(True).alias("left"), F.lit(False).alias("right")).unionByName(
        right.select("name", F.lit(False).alias("left"), F.lit(True).alias("right"))
    )
    names = sides.where(F.length("name") > 0).groupBy("name").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    pairs = _rarest_pairs(names)
    others = pairs.where("right").select(F.col("name").alias("other"), "pair", "nth")
    allowed = F.least(_edits_allowed("name"), _edits_allowed("other"))
    close = F.abs(F.length("name") - F.length("other")) <= allowed
    candidates = pairs.where("left").join(others, ["pair", "nth"]).where(close).select("name", "other").distinct()
    return candidates.withColumn("edits", F.levenshtein("name", "other")).where(F.col("edits") <= allowed)


def airport_name_links(reports: DataFrame, segments: DataFrame) -> DataFrame:
    """The cities of segment data that each airport name of delay reports may stand for.

    ``airport`` is the code in the reports, null where a report has a name only,
    and ``linked_airport`` the segments' code of ``city``. Codes play no part in
    the links, so a null code can be filled in and two differing ones show a
    mix-up. Names without a link stay, with nulls.
    """
    named = reports.where(F.col("airport_name").isNotNull()).groupBy(
        normalise_code("airport").alias("airport"), "airport_name"
    ).agg(F.count(F.lit(1)).alias("reports")).withColumn("name", plain_name(city_of("airport_name")))
    ends = F.array(
        F.struct(normalise_code("ORIGIN").alias("linked_airport"), F.col("ORIGIN_CITY_NAME").alias("city")),
        F.struct(normalise_code("DEST").alias("linked_airport"), F.col("DEST_CITY_NAME").alias("city")),
    )
    # Flown routes are far fewer than segments.
    routes = segments.select("ORIGIN", "ORIGIN_CITY_NAME", "DEST", "DEST_CITY_NAME").distinct()
    cities = routes.select(F.inline(ends)).distinct().withColumn("other", plain_name("city"))
    links = similar_names(named.select("name"), cities.select(F.col("other").alias("name"))).join(cities, "other")
    return named.join(links, "name", "left").select("airport", "airport_name", "reports", "city", "linked_airport", "edits")
