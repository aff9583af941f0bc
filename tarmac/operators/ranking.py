"""Airport rankings and top-k selections.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a distributed
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge. Full rankings number rows with a range-partitioned sort
instead of a window over the whole table. Ties are always broken by the key,
ascending, so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.ranking import global_row_number
from tarmac.operators.summaries import airport_totals, airport_year_totals


def rank_descending(df: DataFrame, value: str, key: str, name: str = "rank") -> DataFrame:
    """Add a gap-free 1..n ``name`` by ``value`` descending, ties by ``key``."""
    return global_row_number(df, [F.col(value).desc(), F.col(key).asc()], name)


def top_k(df: DataFrame, value: str, key: str, k: int = 10, name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties by ``key``), numbered 1..k."""
    best = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    # At most k rows remain, so numbering them in one task is bounded by k.
    return best.withColumn(
        name,
        F.row_number()
        .over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
        .cast("int"),
    )


def keep_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys`` (a semi-join).

    Spark broadcasts ``keys`` if it turns out to be small.
    """
    return df.join(keys.select(on), on, "left_semi")


def airport_delay_ranking(kept: DataFrame) -> DataFrame:
    """Every airport ranked by total delay, worst first: ``rank, airport, total``."""
    totals = airport_totals(airport_year_totals(kept))
    ranked = rank_descending(totals, "total_arr_delay", "airport")
    return ranked.select("rank", "airport", "total_arr_delay")


def top_airports(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with the largest total delay: ``rank, airport, total``."""
    totals = airport_totals(airport_year_totals(kept))
    return top_k(totals, "total_arr_delay", "airport", k).select(
        "rank", "airport", "total_arr_delay"
    )


def top_airports_by_year(kept: DataFrame, k: int = 10) -> DataFrame:
    """Yearly totals of the ``k`` airports worst over all kept years.

    The airports are chosen once overall, not per year.
    """
    yearly = airport_year_totals(kept)
    best = top_k(airport_totals(yearly), "total_arr_delay", "airport", k)
    return keep_keys(yearly, best, "airport").select("airport", "year", "total_arr_delay")
