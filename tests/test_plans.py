"""Plan checks: no Python in the hot path, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tarmac.plans import reports

READ_ONLY = sorted(
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
    and name not in {"airport_delay_ranking", "airport_forecast_annual", "airport_forecast_top",
                     "airport_forecast_top_monthly", "airport_forecast_monthly", "evaluate_model"}
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_year_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(reports.airport_year_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), Not(In(year, [2020,2021,2022]))" in text
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert read_schema == "ReadSchema: struct<year:int,airport:string,arr_delay:double>"


def test_top_k_is_distributed(spark, sf001):
    text = plan_text(reports.top_airports(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_per_year_top_routes_limits_before_shuffle(spark, sf001):
    text = plan_text(reports.top_routes_by_passengers(spark, sf001))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["on_time_rate_by_carrier_year", "missing_report_months", "delay_rollup"])
def test_current_reports_leave_unused_names_in_the_file(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert "ReadSchema" in text and "carrier_name" not in text and "airport_name" not in text


def test_quality_report_reads_the_table_once(spark, sf001):
    assert plan_text(reports.delay_quality_report(spark, sf001)).count("ReadSchema:") == 1
