"""Training rows that hold only what was known when their month began.

Each report version was known from its load until the next one (see
:func:`tarmac.operators.quality.report_versions`). Those intervals are turned
into month numbers: a version is *seen* in the months whose first instant lies
in its interval, as long as they come after the month it reports.

Counts and means come from running sums over the months in which versions
appear and disappear, so a version adds two rows however long it was seen. For
the latest seen report, a version is spread only over the months in which no
later report was certain to be seen. No step joins all versions with all months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import PANDEMIC_YEARS, month_index, present, ratio
from tarmac.operators.prepare import exclude_years

_PAIR = ("carrier", "airport")
#: Later than any month number.
_NEVER = 2**31 - 1


def first_month_from(instant: str) -> Column:
    """Number of the first calendar month (UTC) that begins at ``instant`` or later."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
    starts = (F.dayofmonth(day) == 1) & (F.pmod(F.unix_micros(instant), F.lit(86_400_000_000)) == 0)
    return month_index(F.year(day), F.month(day)) + F.when(starts, 0).otherwise(1)


def seen_versions(versions: DataFrame, excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Versions with a delay: ``reported`` month, ``since`` and ``until`` (exclusive), and ``certain``.

    ``certain`` is the month from which the report is always seen, or null if its
    last version has no delay. A version without a delay only ends the one before.
    """
    months = exclude_years(versions, excluded_years).select(
        *_PAIR, month_index().alias("reported"), "version", "valid_to", present("arr_delay").alias("counts"), "arr_delay",
        F.greatest(first_month_from("valid_from"), month_index() + 1).alias("since"),
        F.coalesce(first_month_from("valid_to"), F.lit(_NEVER)).alias("until"),
    )
    report = Window.partitionBy(*_PAIR, "reported")
    last_gap = F.coalesce(F.max(F.when(~F.col("counts"), F.col("version"))).over(report), F.lit(0))
    lasting = F.when(F.col("version") > F.col("last_gap"), F.col("since"))
    return months.withColumn("last_gap", last_gap).withColumn("certain", F.min(lasting).over(report)).where("counts").select(
        *_PAIR, "reported", "since", "until", "certain", "arr_delay", F.col("valid_to").isNull().alias("current")
    )


def _running(seen: DataFrame, keys: tuple[str, ...], prefix: str) -> DataFrame:
    """``<prefix>_reports`` and ``<prefix>_minutes`` seen, for each month in which they change."""
    shown = seen.where("since < until")
    changes = shown.select(*keys, F.inline(F.array(
        F.struct(F.col("since").alias("month_no"), F.lit(1).alias("n"), F.col("arr_delay").alias("minutes")),
        F.struct(F.col("until").alias("month_no"), F.lit(-1).alias("n"), (-F.col("arr_delay")).alias("minutes")),
    ))).where(F.col("month_no") < _NEVER).groupBy(*keys, "month_no").agg(F.sum("n").alias("n"), F.sum("minutes").alias("minutes"))
    so_far = Window.partitionBy(*keys).orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        *keys, "month_no", F.sum("n").over(so_far).alias(f"{prefix}_reports"), F.sum("minutes").over(so_far).alias(f"{prefix}_minutes"),
    )


def _as_of(rows: DataFrame, running: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` with the values of ``running`` that held in their month."""
    values = [c for c in running.columns if c not in (*keys, "month_no")]
    both = rows.withColumn("is_row", F.lit(1)).unionByName(
        running.withColumn("is_row", F.lit(0)), allowMissingColumns=True
    )
    # Changes of a month come before its rows, as they already hold at its start.
    earlier = Window.partitionBy(*keys).orderBy("month_no", "is_row").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumns({c: F.last(c, ignorenulls=True).over(earlier) for c in values})
    return filled.where("is_row = 1").drop("is_row")


def _latest_seen(seen: DataFrame) -> DataFrame:
    """The delay of the latest report seen in each month, for each carrier and airport."""
    reports = seen.groupBy(*_PAIR, "reported").agg(F.first("certain").alias("certain"))
    later = Window.partitionBy(*_PAIR).orderBy(F.desc("reported")).rowsBetween(Window.unboundedPreceding, -1)
    horizon = seen.groupBy(*_PAIR).agg(F.max("reported").alias("newest"))
    covered = reports.withColumn("covered", F.min("certain").over(later)).join(horizon, list(_PAIR)).select(
        *_PAIR, "reported", F.least(F.coalesce("covered", F.lit(_NEVER)), F.col("newest") + 1).alias("covered")
    )
    spread = seen.join(covered, [*_PAIR, "reported"]).withColumn("end", F.least("until", "covered")).where("since < end")
    months = spread.select(*_PAIR, "reported", "arr_delay", F.explode(F.sequence("since", F.col("end") - 1)).alias("month_no"))
    return months.groupBy(*_PAIR, "month_no").agg(F.max(F.struct("reported", "arr_delay"))["arr_delay"].alias("last_delay"))


def training_rows_as_of(versions: DataFrame, excluded_years=PANDEMIC_YEARS) -> DataFrame:
    """Each current report with what was known of earlier months when its own month began.

    ``known_reports``, ``mean_delay``, ``last_delay`` (latest known month) and
    ``year_ago_delay`` (same month of the year before) describe the report's
    carrier and airport, ``airport_mean_delay`` all carriers there. Nothing
    loaded later has any influence on them.
    """
    seen = seen_versions(versions, excluded_years)
    rows = seen.where("current").select(*_PAIR, F.col("reported").alias("month_no"), "arr_delay")
    known = _as_of(rows, _running(seen, _PAIR, "pair"), _PAIR)
    airports = rows.select("airport", "month_no").distinct()
    around = _as_of(airports, _running(seen, ("airport",), "airport"), ("airport",))
    year_ago = seen.select(
        *_PAIR, (F.col("reported") + 12).alias("month_no"), "since", "until", F.col("arr_delay").alias("year_ago_delay")
    ).where((F.col("since") <= F.col("month_no")) & (F.col("month_no") < F.col("until"))).drop("since", "until")
    joined = known.join(around, ["airport", "month_no"], "left").join(
        _latest_seen(seen), [*_PAIR, "month_no"], "left"
    ).join(year_ago, [*_PAIR, "month_no"], "left")
    return joined.select(
        F.floor(F.col("month_no") / 12).cast("int").alias("year"), (F.col("month_no") % 12 + 1).cast("int").alias("month"),
        *_PAIR, "arr_delay", F.coalesce("pair_reports", F.lit(0)).cast("long").alias("known_reports"),
        ratio("pair_minutes", "pair_reports").alias("mean_delay"), "last_delay", "year_ago_delay",
        ratio("airport_minutes", "airport_reports").alias("airport_mean_delay"),
    )
