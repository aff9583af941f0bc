"""Checks for results without an exact SQL statement: forests, splits, sketches,
merges, streams and the end-to-end jobs."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tarmac.operators import models, prepare, quality
from tarmac.plans import forecasts, jobs, reports
from tarmac.sources.tables import load_delays
from tarmac.streaming import delay_stream


@pytest.fixture(scope="module")
def kept01(spark, sf01):
    return prepare.exclude_years(load_delays(spark, sf01))


def test_forest_forecast_invariants(spark, sf01, kept01):
    model = forecasts.fit_airport_forest(kept01)
    monthly = forecasts.airport_forecast_monthly(kept01, model=model).cache()
    per_airport = monthly.groupBy("airport").count().collect()
    assert per_airport and all(r["count"] == 12 for r in per_airport)
    airports = reports.training_airports(spark, sf01).count()
    assert len(per_airport) == airports
    top_label = forecasts.airport_training_rows(kept01).agg(F.max("arr_delay")).first()[0]
    stats = monthly.agg(F.min("prediction"), F.max("prediction")).first()
    assert stats[0] >= 0 and stats[1] <= top_label + 1e-6
    annual = forecasts.airport_forecast_annual(monthly)
    sums = monthly.groupBy("airport").agg(F.sum("prediction").alias("s"))
    joined = annual.join(sums, "airport").collect()
    assert all(abs(r["prediction"] - r["s"]) < 1e-6 for r in joined)
    ranks = sorted(r["rank"] for r in annual.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    top = forecasts.airport_forecast_top(annual).collect()
    assert len(top) == min(10, len(ranks))
    cut = min(r["prediction"] for r in top)
    left_out = annual.join(spark.createDataFrame([(r["airport"],) for r in top], "airport string"), "airport", "left_anti")
    assert all(r["prediction"] <= cut for r in left_out.collect())
    curves = forecasts.airport_forecast_top_monthly(monthly, forecasts.airport_forecast_top(annual))
    assert curves.count() == 12 * len(top)


def test_forest_ignores_input_partitioning(spark, sf01, kept01):
    grid = forecasts.forecast_grid(forecasts.training_airports(kept01).select("airport"))
    preds = []
    for n in (2, 5):
        model = forecasts.fit_airport_forest(kept01.repartition(n), trees=5)
        preds.append(sorted(tuple(r) for r in models.score(model, grid).select("airport", "month", "prediction").collect()))
    assert preds[0] == preds[1]


def test_forest_beats_constant_on_held_out_rows(kept01):
    rows = forecasts.airport_training_rows(kept01)
    split = models.train_test_split(rows.withColumn("year", F.lit(0)).withColumn("carrier", F.lit("x")))
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    model = models.fit_forest(train, train, trees=20)
    scored = models.score(model, test.join(train.select("airport").distinct(), "airport"))
    forest_rmse = models.evaluate_model(scored).first()["rmse"]
    mean = train.agg(F.avg("arr_delay")).first()[0]
    const_rmse = models.evaluate_model(scored.withColumn("prediction", F.lit(mean))).first()["rmse"]
    assert forest_rmse < const_rmse


def test_airport_forecast_evaluation(spark, sf01):
    rows = {r["model"]: r for r in reports.airport_forecast_evaluation(spark, sf01).collect()}
    assert set(rows) == {"random_forest", "train_mean"}
    assert rows["random_forest"]["n"] == rows["train_mean"]["n"] > 0
    assert rows["random_forest"]["rmse"] < rows["train_mean"]["rmse"]
    assert rows["random_forest"]["mae"] <= rows["random_forest"]["rmse"]


def test_model_tables(spark, sf01, kept01):
    coef = {r["term"]: r["value"] for r in reports.carrier_model_coefficients(spark, sf01).collect()}
    model = models.fit_linear(forecasts.carrier_training_rows(kept01))
    assert (coef["intercept"], coef["carrier_index"], coef["month"]) == pytest.approx(models.linear_coefficients(model))
    imp = {r["feature"]: r["importance"] for r in reports.airport_forest_importances(spark, sf01).collect()}
    assert set(imp) == {"airport_index", "month"}
    assert sum(imp.values()) == pytest.approx(1.0)


def test_split_is_repeatable_and_near_80_percent(spark, sf01):
    a = reports.train_test_split(spark, sf01)
    b = reports.train_test_split(spark, sf01).repartition(7)
    key = ["year", "month", "carrier", "airport"]
    per_key = a.unionByName(b).groupBy(*key).agg(F.countDistinct("split").alias("k"))
    assert per_key.where("k > 1").count() == 0
    keys = spark.range(20000).select(
        F.lit(2019).alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"),
        F.concat(F.lit("C"), (F.col("id") % 97).cast("string")).alias("carrier"),
        F.concat(F.lit("A"), F.col("id").cast("string")).alias("airport"),
    )
    share = models.train_test_split(keys).agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.78 < share < 0.82


def test_evaluate_model_matches_evaluator(spark, sf01):
    rows = reports.split_rows(spark, sf01)
    model = models.fit_linear(rows.where("split = 'train'"), handle_invalid="skip")
    scored = models.score(model, rows.where("split = 'test'")).cache()
    got = models.evaluate_model(scored).first()
    assert got["n"] == scored.count()
    for metric in ("rmse", "mae", "r2"):
        expected = RegressionEvaluator(labelCol="arr_delay", metricName=metric).evaluate(scored)
        assert got[metric] == pytest.approx(expected, rel=1e-9)
    assert reports.evaluate_model(spark, sf01).first()["n"] == got["n"]


def test_save_features_round_trip(spark, sf01):
    first = jobs.save_features(spark, sf01)
    first_schema, first_rows = first.dtypes, first.count()
    again = jobs.save_features(spark, sf01)
    expected = jobs.carrier_features(prepare.exclude_years(load_delays(spark, sf01)))
    assert first_schema == again.dtypes == expected.dtypes
    assert [f.name for f in again.schema] == ["year", "month", "carrier", "airport", "carrier_index", "arr_delay", "split"]
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert first_rows == again.count()


def test_quantiles_within_rank_error(spark, odd):
    approx = reports.delay_quantiles_approx(spark, odd).toPandas()
    values = prepare.measure_values(prepare.exclude_years(load_delays(spark, odd))).toPandas()
    for row in approx.itertuples():
        v = values[(values.year == row.year) & (values.measure == row.measure)]["value"].sort_values().to_numpy()
        assert len(v) == row.n
        lo = (v < row.value).sum()
        hi = (v <= row.value).sum()
        target = row.probability * row.n
        assert row.value in v
        assert lo - 0.001 * row.n - 1 <= target <= hi + 0.001 * row.n + 1


def test_route_count_close_to_exact(spark, sf01):
    from tarmac.sources.tables import load_segments

    seg = load_segments(spark, sf01).where(F.col("CARRIER").isNotNull())
    exact = seg.groupBy("CARRIER", "YEAR").agg(
        F.countDistinct(F.when(F.col("DEPARTURES_PERFORMED") > 0, F.struct("ORIGIN", "DEST"))).alias("exact")
    )
    got = reports.route_count_approx(spark, sf01).join(exact, ["CARRIER", "YEAR"]).collect()
    assert got
    for r in got:
        assert abs(r["routes"] - r["exact"]) <= max(2, 0.05 * r["exact"])


@pytest.mark.parametrize("cutoff", ["2019-06-01", "2024-01-01", "2030-01-01"])
def test_merge_equals_full_ingest(spark, odd, cutoff):
    raw = load_delays(spark, odd)
    cut = pd.Timestamp(cutoff, tz="UTC").value // 1000
    before = raw.where(F.unix_micros("loaded_at") < cut)
    after = raw.where(F.unix_micros("loaded_at") >= cut)
    merged = quality.merge_reports(quality.ingest_delay_rows(before), after)
    twice = quality.merge_reports(merged, after)
    full = quality.ingest_delay_rows(raw)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    assert twice.exceptAll(full).count() == 0 and full.count() == twice.count()


def test_merge_job_in_place(spark, odd):
    table = jobs.merge_delay_revisions(spark, odd)
    full = quality.ingest_delay_rows(load_delays(spark, odd))
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


def test_stream_equals_ingest_and_restarts(spark, odd):
    first = delay_stream.stream_delay_reports(spark, odd).count()
    again = delay_stream.stream_delay_reports(spark, odd)
    full = quality.ingest_delay_rows(load_delays(spark, odd))
    assert first == full.count()
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_windowed_counts_equal_batch(spark, odd):
    got = delay_stream.stream_delay_windowed_counts(spark, odd)
    raw = load_delays(spark, odd)
    expected = delay_stream.windowed_counts(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ingest_jobs(spark, odd):
    first = jobs.ingest_delay_reports(spark, odd).count()
    table = jobs.ingest_delay_reports(spark, odd)
    assert first == table.count() == quality.ingest_delay_rows(load_delays(spark, odd)).count()
    keys = table.groupBy("year", "month", "carrier", "airport").count().where("count > 1")
    assert keys.count() == 0
    rejected = jobs.quarantine_delay_reports(spark, odd).count()
    accepted = quality.accepted_reports(load_delays(spark, odd)).count()
    assert rejected + accepted == load_delays(spark, odd).count()
    seg = jobs.ingest_flight_segments(spark, odd)
    assert seg.count() == seg.distinct().count()
    assert seg.where("origin = dest OR month < 1 OR month > 12 OR seats < 0").count() == 0
    types = jobs.ingest_aircraft_types(spark, odd)
    assert types.count() == types.distinct().count()


def test_end_to_end_jobs(spark, sf01):
    exploration = {r["output"]: r["row_count"] for r in jobs.delay_exploration_job(spark, sf01).collect()}
    assert exploration["total_row_count"] == 1
    assert exploration["delay_histograms"] == 300 and exploration["weather_delay_histogram"] == 50
    dashboard = {r["output"]: r["row_count"] for r in jobs.delay_dashboard_job(spark, sf01).collect()}
    assert len(dashboard) == 9
    assert dashboard["carrier_forecast"] == 9
    assert dashboard["airport_forecast_monthly"] == 12 * dashboard["airport_forecast_annual"]
    assert dashboard["airport_forecast_top_monthly"] == 12 * dashboard["airport_forecast_top"]
    job = jobs.carrier_forecast_job(spark, sf01)
    assert job.count() == 6 and dict(job.dtypes)["month"] == "bigint"
