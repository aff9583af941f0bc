"""Forecast ranges: complete, ordered, calibrated, and the same for any input order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import delay_ranges
from tarmac.plans import jobs
from tarmac.sources.sinks import job_folder


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_ranges_hold_most_totals_of_the_test_year(spark, size):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], size)
    got = jobs.airport_forecast_interval(spark, tables)
    assert got.where("NOT coalesce(0 <= lower AND lower <= prediction AND prediction <= upper, false)").count() == 0
    root = job_folder(spark, "airport_forecast_interval", tables)
    airports = spark.read.parquet(f"{root}/totals").select("airport").distinct().count()
    assert got.where("actual IS NULL").groupBy("airport").agg(F.count_distinct("month").alias("n")).where("n = 12").count() == airports
    test = spark.read.parquet(f"{root}/test_error").first()
    assert test["n"] == got.where("actual IS NOT NULL").count() >= 100
    assert 0.65 <= test["in_range"] <= 0.95 and test["rmse"] < test["mean_rmse"]


def test_one_year_and_input_order(spark):
    rows = [("A", 2019, m, 10.0 * m) for m in range(1, 4)] + [("B", 2019, 1, 0.0)]
    totals = spark.createDataFrame(rows, "airport string, year int, month int, minutes double")
    cells = totals.select("airport", "month")

    def forecast(df):
        return sorted(map(tuple, delay_ranges.forecast_ranges(delay_ranges.fit_ranges(df), cells).collect()))

    got = forecast(totals)
    assert len(got) == 4 and got[-1] == ("B", 1, 0.0, 0.0, 0.0) and all(r[2] <= r[3] <= r[4] for r in got)
    assert forecast(totals.orderBy(F.desc("minutes")).repartition(3)) == got
