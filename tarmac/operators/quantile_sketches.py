"""Delay quantiles over any span of months, from small stored sketches.

A quantile can't be worked out from the quantiles of parts, so each new span
would mean reading all its reports again. KLL sketches can be merged: one per
airport and month is stored, and a span's quantiles come from merging those of
its months. A sketch has a few hundred values at most, however many reports it
stands for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import month_index, present

#: Values that a sketch keeps in its largest layer. A quantile's rank is off by
#: about 0.7 % of the reports then, mostly less.
DETAIL = 400

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketches(current: DataFrame, measure: str = "arr_delay", detail: int = DETAIL) -> DataFrame:
    """``airport, year, month, reports, sketch`` of the reports with a known ``measure``."""
    return current.where(present(measure) & F.col("airport").isNotNull()).groupBy("airport", "year", "month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.kll_sketch_agg_double(F.col(measure).cast("double"), detail).alias("sketch"),
    )


def span_quantiles(
    sketches: DataFrame, spans: Sequence[tuple[int, int]], quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Quantiles of each airport's reports in every span, read from the sketches alone.

    A span has its first and last month, both as ``year * 100 + month``. Spans may
    overlap. Returns ``first_month, last_month, airport, reports`` and a column
    per quantile; an airport without reports in a span has no row for it.
    """
    if not spans:
        return sketches.selectExpr(
            "0 AS first_month", "0 AS last_month", "airport", "reports", *(f"0D AS {name}" for name in quantiles)
        ).limit(0)
    asked = F.array(*(F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in spans))
    month = F.col("year") * 100 + F.col("month")
    # Every month joins the spans around it; the list of spans is short.
    inside = F.array_distinct(F.filter(asked, lambda span: (span["first_month"] <= month) & (month <= span["last_month"])))
    merged = (
        sketches.select(F.inline(inside), "airport", "reports", "sketch")
        .groupBy("first_month", "last_month", "airport")
        .agg(F.sum("reports").alias("reports"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    return merged.select(
        "first_month", "last_month", "airport", "reports",
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()),
    )


def usual_spans(sketches: DataFrame) -> list[tuple[int, int]]:
    """Each calendar year, the latest twelve months, and all months."""
    # One row per year.
    years = [r[0] for r in sketches.select("year").distinct().collect()]
    if not years:
        return []
    last = sketches.agg(F.max(month_index())).first()[0]
    number = lambda index: index // 12 * 100 + index % 12 + 1
    return [*((y * 100 + 1, y * 100 + 12) for y in sorted(years)), (number(last - 11), number(last)), (min(years) * 100 + 1, number(last))]
