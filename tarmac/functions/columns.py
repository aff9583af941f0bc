"""Column expressions used across the operators. All stay JVM-side."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years of the pandemic slump that the delay analyses leave out.
PANDEMIC_YEARS = (2020, 2021, 2022)

# Total arrival delay and its five causes, in minutes.
DELAY_MEASURES = (
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# The five causes: (name used in reports, minutes column).
CAUSES = (
    ("carrier", "carrier_delay"),
    ("weather", "weather_delay"),
    ("nas", "nas_delay"),
    ("security", "security_delay"),
    ("late_aircraft", "late_aircraft_delay"),
)

# The fifteen numeric measures of a delay report.
REPORT_MEASURES = (
    "arr_flights",
    "arr_del15",
    "carrier_ct",
    "weather_ct",
    "nas_ct",
    "security_ct",
    "late_aircraft_ct",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Month names shown beside the carrier forecast (Romanian, June to August).
SUMMER_MONTH_NAMES = {6: "Iunie", 7: "Iulie", 8: "August"}

# Short Romanian month names shown beside the airport forecast, January first.
SHORT_MONTH_NAMES = {
    1: "Ian", 2: "Feb", 3: "Mar", 4: "Apr", 5: "Mai", 6: "Iun",
    7: "Iul", 8: "Aug", 9: "Sep", 10: "Oct", 11: "Nov", 12: "Dec",
}


def present(c: str | Column) -> Column:
    """True when a numeric value is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def not_excluded_year(years: Iterable[int] = PANDEMIC_YEARS, year_col: str = "year") -> Column:
    """``year NOT IN years`` with SQL semantics: a null year is removed too."""
    return F.col(year_col).isNotNull() & ~F.col(year_col).isin(*years)


def string_key(c: str | Column) -> Column:
    """Normalise an id to a string join key: trimmed, a trailing ``.0`` stripped.

    Null stays null, so missing ids never match each other.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.trim(col.cast("string")), r"\.0+$", "")


def normalise_code(c: str | Column) -> Column:
    """Trimmed, upper-cased carrier or airport code."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def fill_missing(c: str | Column, value: float = 0.0) -> Column:
    """Replace null and NaN with ``value``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(col, F.lit(value)), F.lit(value))


def month_label(c: str | Column, labels: Mapping[int, str]) -> Column:
    """Month number to name; months without a label become null."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in sorted(labels.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col.cast("int"))


def clamp_min(c: str | Column, minimum: float = 0.0) -> Column:
    """Raise values below ``minimum`` to it; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < minimum, F.lit(float(minimum))).otherwise(col)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when the denominator is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n / d)


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips nulls and is 0 when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0.0))


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def epoch_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(epoch_day(ts))


def month_after_start_micros(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Microseconds since the epoch of 00:00 UTC on the first day of the next month.

    Month 0 and 13 roll into the neighbouring years, so the value is defined
    for any integer month.
    """
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    first = F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m)
    return F.unix_date(first).cast("long") * F.lit(86_400_000_000)
