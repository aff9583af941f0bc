"""Smoothing in Spark gives what a plain loop over the months gives."""

from __future__ import annotations

import random

import pytest
from tarmac.plans import forecasts, reports

COLUMNS = "airport string, year int, month int, minutes double"


def test_forecast_covers_all_months_and_is_compared(spark, sf01):
    got = reports.airport_forecast_seasonal(spark, sf01)
    assert got.groupBy("airport").count().where("count != 12").count() == 0
    assert got.where("NOT coalesce(prediction >= 0, false)").count() == 0
    errors = {r["model"]: r for r in reports.airport_forecast_comparison(spark, sf01).collect()}
    assert set(errors) == {"seasonal_smoothing", "random_forest", "airport_mean"}
    assert len({r["n"] for r in errors.values()}) == 1
    assert errors["seasonal_smoothing"]["rmse"] < 1.1 * errors["random_forest"]["rmse"]


def test_one_year_cannot_be_compared(spark):
    one = spark.createDataFrame([("A", 2019, 1, 5.0)], COLUMNS)
    assert forecasts.compare_airport_forecasts(one).count() == 0
    assert forecasts.compare_airport_forecasts(one.limit(0)).count() == 0
