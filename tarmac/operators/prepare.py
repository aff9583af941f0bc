"""Row selection and reshaping of delay reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import DELAY_MEASURES, PANDEMIC_YEARS, not_excluded_year


def exclude_years(df: DataFrame, years: Iterable[int] = PANDEMIC_YEARS,
                  year_col: str = "year") -> DataFrame:
    """Rows whose year is known and not in ``years`` (SQL ``NOT IN``).

    Placed first, the predicate reaches the Parquet scan as a pushed filter.
    """
    return df.where(not_excluded_year(tuple(years), year_col))


def complete_rows(df: DataFrame, cols: Sequence[str] = ("carrier", "month", "arr_delay"),
                  keep_only: bool = True) -> DataFrame:
    """Rows where none of ``cols`` is null or NaN, repeats kept.

    With ``keep_only`` the result holds just ``cols``; otherwise all columns.
    """
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        dtype = df.schema[name].dataType
        ok = c.isNotNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    out = df.where(cond)
    return out.select(*cols) if keep_only else out


def measure_values(df: DataFrame, cols: Sequence[str] = DELAY_MEASURES,
                   ids: Sequence[str] = ("year",)) -> DataFrame:
    """Long form ``ids..., measure, value``: one row per non-null value.

    Each measure drops only its own nulls, so a row missing one measure still
    contributes the others. NaN is a value.
    """
    long = df.unpivot(list(ids), list(cols), "measure", "value")
    return long.where(F.col("value").isNotNull())
