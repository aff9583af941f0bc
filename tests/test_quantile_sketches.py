"""Quantiles from merged sketches: close in rank to all reports of the span, whatever the span."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tarmac.operators.quantile_sketches import monthly_sketches, span_quantiles
from tarmac.operators.quality import accepted_reports, current_reports
from tarmac.plans import jobs
from tarmac.sources.tables import load_delays


def test_any_span_is_close_to_a_sort_of_its_reports(spark):
    rng = np.random.default_rng(2)
    rows = [
        (airport, 2020 + i // 12 % 3, i % 12 + 1, float(rng.pareto(1.5) * 100) if i % 50 else None)
        for airport, n in (("BIG", 60_000), ("SML", 40)) for i in range(n)
    ]
    reports = spark.createDataFrame(rows, "airport string, year int, month int, arr_delay double")
    spans = [(202001, 202212), (202011, 202102), (202103, 202103), (201901, 201912)]
    found = span_quantiles(monthly_sketches(reports), spans).collect()
    assert {(r["first_month"], r["airport"]) for r in found} == {(a, x) for a, _ in spans[:3] for x in ("BIG", "SML")}
    for r in found:
        values = np.array([
            v for airport, year, month, v in rows
            if airport == r["airport"] and v is not None and r["first_month"] <= year * 100 + month <= r["last_month"]
        ])
        assert r["reports"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = (values < r[name]).mean(), (values <= r[name]).mean()
            assert low - 0.015 <= q <= high + 0.015


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_spans_count_all_current_reports(spark, size):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], size)
    found = jobs.delay_quantiles_any_span(spark, tables)
    current = current_reports(accepted_reports(load_delays(spark, tables)))
    known = current.where("arr_delay IS NOT NULL AND NOT isnan(arr_delay) AND airport IS NOT NULL").count()
    yearly = found.where("last_month - first_month = 11 AND first_month % 100 = 1").dropDuplicates(["first_month", "airport"])
    assert yearly.groupBy().sum("reports").first()[0] == known
    assert found.where("NOT (p50 <= p90 AND p90 <= p99)").count() == 0
    assert jobs.delay_quantiles_any_span(spark, tables, [(202401, 202403)]).select("first_month").distinct().count() == 1
