"""Validation, de-duplication and data-quality reports.

Delay reports can be repeated, revised by a later load, arrive in several
batches, or be invalid. The *current* table keeps one row per (year, month,
carrier, airport): the latest load wins, then the larger ``arr_delay`` with
nulls last. The winner is picked with one ``max`` over a struct whose first
fields are the ordering keys. That is an ordinary aggregate, merged partially
on the map side, so a cell (or a hub) with very many revisions never gathers
its rows in one task, and the same function serves a full load, a batch merge
and a streaming micro-batch alike: applying it to ``old ∪ batch`` equals
applying it to everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    CAUSES,
    REPORT_MEASURES,
    month_after_start_micros,
    normalise_code,
)
from tarmac.sources.tables import DELAY_SCHEMA

DELAY_KEY = ("year", "month", "carrier", "airport")

# Days after the end of the report month beyond which a load counts as late.
LATE_LOAD_DAYS = 365

_DAY_MICROS = 86_400_000_000


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def rejection_reason(df: DataFrame) -> Column:
    """The first validation rule a raw delay row breaks, or null if none."""
    negative = F.lit(False)
    for m in REPORT_MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    month = F.col("month")
    return (
        F.when(F.col("year").isNull(), "null_year")
        .when(month.isNull() | (month < 1) | (month > 12), "bad_month")
        .when(_blank("carrier"), "no_carrier")
        .when(_blank("airport"), "no_airport")
        .when(negative, "negative_value")
    )


def quarantine_delay_reports(raw: DataFrame) -> DataFrame:
    """Rejected raw rows, repeats kept, each with its ``reason`` first."""
    tagged = raw.withColumn("reason", rejection_reason(raw))
    return tagged.where(F.col("reason").isNotNull()).select("reason", *raw.columns)


def is_valid_report() -> Column:
    """True when a raw delay row breaks none of the validation rules.

    The same rules as :func:`rejection_reason`, written as a plain conjunction,
    which the optimizer can split and reason about cheaply.
    """
    ok = (
        F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & (F.trim(F.col("carrier")) != "")
        & (F.trim(F.col("airport")) != "")
    )
    for m in REPORT_MEASURES:
        ok = ok & F.coalesce(F.col(m) >= 0, F.lit(True))
    return ok


def accepted_reports(raw: DataFrame) -> DataFrame:
    """Valid raw rows with carrier and airport codes trimmed and upper-cased."""
    ok = raw.where(is_valid_report())
    return ok.withColumn("carrier", normalise_code("carrier")).withColumn(
        "airport", normalise_code("airport")
    )


def current_reports(accepted: DataFrame) -> DataFrame:
    """One row per (year, month, carrier, airport): the latest load wins.

    Ties on ``loaded_at`` go to the larger ``arr_delay`` (nulls lose), then to
    the larger remaining values, so the result never depends on input order.
    Names are compared last: leaving them out of ``accepted`` spares their
    transport and changes no other value.
    """
    names = ("carrier_name", "airport_name")
    others = [c for c in accepted.columns if c not in (*DELAY_KEY, "loaded_at", "arr_delay", *names)]
    others += [c for c in names if c in accepted.columns]
    best = F.max(F.struct("loaded_at", "arr_delay", *others)).alias("_best")
    picked = accepted.groupBy(*DELAY_KEY).agg(best)
    # Unpack the struct with a generator: a projection of many aliases of one
    # struct column makes the optimizer's constraint inference explode.
    unpacked = picked.select(*DELAY_KEY, F.inline(F.array("_best")))
    return unpacked.select(*accepted.columns)


def ingest_delay_rows(raw: DataFrame) -> DataFrame:
    """Current table in :data:`DELAY_SCHEMA` column order from raw reports."""
    return current_reports(accepted_reports(raw)).select(*DELAY_SCHEMA.names)


def merge_reports(current: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Upsert a raw batch into a current table; invalid batch rows are ignored.

    Equal to :func:`ingest_delay_rows` over the union of everything loaded, and
    applying the same batch twice changes nothing.
    """
    accepted = accepted_reports(batch_raw).select(*DELAY_SCHEMA.names)
    return current_reports(current.select(*DELAY_SCHEMA.names).unionByName(accepted))


def report_versions(accepted: DataFrame) -> DataFrame:
    """Every load of each report, numbered, with the time in which it was current.

    Loads tied on ``loaded_at`` are one version, the one :func:`current_reports`
    prefers. The last version of a report has no ``valid_to``. A report's
    versions share a task; they are one per load, after repeats are merged.
    """
    loads = accepted.groupBy(*DELAY_KEY, F.col("loaded_at").alias("valid_from")).agg(F.max("arr_delay").alias("arr_delay"))
    order = Window.partitionBy(*DELAY_KEY).orderBy("valid_from")
    return loads.select(
        *DELAY_KEY, F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "arr_delay",
        (F.col("arr_delay") - F.lag("arr_delay").over(order)).alias("change"),
    )


def cause_sum(df: DataFrame) -> Column:
    """Sum of the five cause minutes; null if any of them is null."""
    total = None
    for _, c in CAUSES:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def delay_cause_consistency(current: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Reports whose total differs from the sum of its causes by more than ``tolerance``."""
    with_sum = current.withColumn("cause_sum", cause_sum(current))
    return with_sum.where(
        F.col("arr_delay").isNotNull()
        & F.col("cause_sum").isNotNull()
        & (F.abs(F.col("arr_delay") - F.col("cause_sum")) > tolerance)
    ).select(
        *DELAY_KEY,
        "arr_delay",
        "cause_sum",
        (F.col("arr_delay") - F.col("cause_sum")).alias("difference"),
    )


def late_micros(df: DataFrame) -> Column:
    """Microseconds between the end of the report month and ``loaded_at``."""
    return F.unix_micros(F.col("loaded_at")) - month_after_start_micros("year", "month")


def late_report_rows(raw: DataFrame, days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Raw rows loaded more than ``days`` days after their report month ended."""
    valid = raw.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    lateness = late_micros(valid)
    return valid.where(lateness > F.lit(days * _DAY_MICROS)).select(
        *DELAY_KEY,
        "loaded_at",
        F.floor(lateness / F.lit(_DAY_MICROS)).cast("int").alias("days_late"),
    )


def delay_quality_report(raw: DataFrame, days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Counts of raw rows per quality finding; all seven findings always listed.

    Findings: rows, exact_repeat, rejected, superseded, all_measures_null,
    cause_mismatch and late_load. Identical rows are merged first, in the one
    scan of ``raw``, and every count is taken from the merged rows.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    accepted = rejection_reason(raw).isNull()
    all_null = F.lit(True)
    for m in REPORT_MEASURES:
        all_null = all_null & F.col(m).isNull()
    mismatch = accepted & (F.abs(F.col("arr_delay") - cause_sum(raw)) > 0.5)
    late = F.col("year").isNotNull() & F.col("month").between(1, 12) & (
        late_micros(raw) > F.lit(days * _DAY_MICROS)
    )
    cell = F.struct("year", "month", normalise_code("carrier").alias("c"), normalise_code("airport").alias("a"))
    flags = distinct.select(
        "copies", accepted.alias("accepted"), all_null.alias("all_null"), mismatch.alias("mismatch"),
        late.alias("late"), F.when(accepted, cell).alias("cell"),
    )
    counted = lambda flag: F.sum(F.when(flag, F.col("copies")))
    findings = flags.agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("exact_repeat"),
        counted(~F.col("accepted")).alias("rejected"),
        (F.count_if("accepted") - F.count_distinct("cell")).alias("superseded"),
        counted(F.col("all_null")).alias("all_measures_null"),
        counted(F.col("mismatch")).alias("cause_mismatch"),
        counted(F.col("late")).alias("late_load"),
    ).na.fill(0)
    return findings.unpivot([], findings.columns, "finding", "n")


def carrier_name_canonical(delays: DataFrame, segments: DataFrame) -> DataFrame:
    """The most common display name per carrier code over both fact tables.

    Ties go to the name that sorts first; ``variants`` counts distinct names.
    Counting happens per (code, name) before one small ``groupBy`` per code.
    """
    pairs = delays.select(F.col("carrier").alias("code"), F.col("carrier_name").alias("name")).unionByName(
        segments.select(F.col("CARRIER").alias("code"), F.col("CARRIER_NAME").alias("name"))
    )
    pairs = pairs.where(F.col("code").isNotNull() & F.col("name").isNotNull()).select(
        normalise_code("code").alias("carrier"), F.trim("name").alias("name")
    )
    counts = pairs.groupBy("carrier", "name").agg(F.count(F.lit(1)).alias("n"))
    # The minimum of (-count, name) is the most common name, ties to the first.
    best = counts.groupBy("carrier").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name").alias("name"))).alias("_b"),
        F.count(F.lit(1)).cast("int").alias("variants"),
    )
    return best.select("carrier", F.col("_b.name").alias("name"), "variants")


def aircraft_types_clean(types: DataFrame) -> DataFrame:
    """One row per ``AC_TYPEID``; ids with several distinct rows get ``conflict``.

    The kept row of a conflicting id has the latest ``BEGIN_DATE``, then the
    smallest ``SSD_NAME`` and ``LONG_NAME`` with nulls last.
    """
    distinct = types.distinct()
    # The minimum of this struct is the latest begin date, then the smallest
    # names with nulls last; the whole row rides along.
    key = F.struct(
        (-F.unix_date(F.col("BEGIN_DATE"))).alias("neg_begin"),
        F.col("SSD_NAME").isNull().alias("ssd_null"),
        F.col("SSD_NAME").alias("ssd"),
        F.col("LONG_NAME").isNull().alias("long_null"),
        F.col("LONG_NAME").alias("long"),
        F.struct(*[F.col(c) for c in types.columns]).alias("row"),
    )
    picked = distinct.groupBy("AC_TYPEID").agg(
        F.min(key).alias("_k"), F.count(F.lit(1)).alias("_rows")
    )
    return picked.select(
        "AC_TYPEID",
        *[F.col(f"_k.row.{c}").alias(c) for c in types.columns if c != "AC_TYPEID"],
        (F.col("_rows") > 1).alias("conflict"),
    )


def ingest_aircraft_types(types: DataFrame) -> DataFrame:
    """Distinct lookup rows, lower-case names, ``conflicting`` per repeated id."""
    distinct = types.distinct()
    per_id = distinct.groupBy("AC_TYPEID").agg(F.count(F.lit(1)).alias("_n"))
    out = distinct.join(per_id, "AC_TYPEID", "left")
    return out.select(
        *[F.col(c).alias(c.lower()) for c in types.columns],
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("conflicting"),
    )
