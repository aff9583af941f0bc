"""Delay forecasts: the linear carrier model and the random-forest airport model.

Scenario rows and the forecast grid are DataFrames; scoring is a
``transform``, and annual roll-ups, rankings and top-k stay on Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    SHORT_MONTH_NAMES,
    SUMMER_MONTH_NAMES,
    clamp_min,
    month_label,
)
from tarmac.operators import models, seasonal_smoothing
from tarmac.operators.prepare import complete_rows
from tarmac.operators.ranking import keep_keys, rank_descending
from tarmac.sources.tables import scenario_table

# Carrier and airport pairs the carrier forecast is asked about.
SCENARIO_PAIRS = (("9E", "ABE"), ("AA", "JFK"), ("AS", "BOS"))
SCENARIO_YEAR = 2025
GRID_YEAR = 2026


def carrier_scenarios(spark: SparkSession, months: Iterable[int], year: int = SCENARIO_YEAR,
                      pairs: Sequence[tuple[str, str]] = SCENARIO_PAIRS) -> DataFrame:
    """What-if rows ``year, month, carrier, airport`` to score with the linear model."""
    rows = [(year, m, c, a) for m in months for c, a in pairs]
    return scenario_table(spark, rows, "year long, month long, carrier string, airport string")


def carrier_training_rows(delays: DataFrame) -> DataFrame:
    """Rows with carrier, month and a non-NaN ``arr_delay``."""
    return complete_rows(delays, ("carrier", "month", "arr_delay"))


def carrier_forecast_from(training: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Fit the linear model on ``training`` and score ``scenarios``.

    A scenario carrier missing from training raises, as the dictionary has no
    index for it.
    """
    model = models.fit_linear(training)
    scored = models.score(model, scenarios)
    return scored.select("carrier", "month", "prediction")


def carrier_forecast_all_years(delays: DataFrame) -> DataFrame:
    """Linear forecast for June and July 2025 trained on every year."""
    spark = delays.sparkSession
    out = carrier_forecast_from(carrier_training_rows(delays), carrier_scenarios(spark, (6, 7)))
    return out.withColumn("month", F.col("month").cast("int"))


def carrier_forecast(kept: DataFrame) -> DataFrame:
    """Linear forecast for June to August 2025 from kept years, with month names."""
    spark = kept.sparkSession
    out = carrier_forecast_from(carrier_training_rows(kept), carrier_scenarios(spark, (6, 7, 8)))
    return out.select(
        "carrier",
        F.col("month").cast("int").alias("month"),
        "prediction",
        month_label("month", SUMMER_MONTH_NAMES).alias("month_name"),
    )


def carrier_index(kept: DataFrame) -> DataFrame:
    """The carrier dictionary of the carrier forecast: ``carrier, rows, carrier_index``."""
    return models.category_index_table(carrier_training_rows(kept), "carrier", "carrier_index")


def airport_training_rows(kept: DataFrame) -> DataFrame:
    """Kept rows with airport, month and a non-NaN ``arr_delay``.

    Year and carrier come along to tell rows apart.
    """
    complete = complete_rows(kept, ("airport", "month", "arr_delay"), keep_only=False)
    return complete.select("year", "month", "carrier", "airport", "arr_delay")


def training_airports(kept: DataFrame) -> DataFrame:
    """Airports with at least one training row, and how many: ``airport, rows``."""
    return airport_training_rows(kept).groupBy("airport").agg(F.count(F.lit(1)).alias("rows"))


def forecast_grid(airports: DataFrame, year: int = GRID_YEAR, months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Every airport for each of ``months``: ``year, month, airport`` (longs).

    Each airport row is exploded into its months; no cross join.
    """
    month_list = F.array(*[F.lit(int(m)).cast("long") for m in months])
    return airports.select(
        F.lit(year).cast("long").alias("year"),
        F.explode(month_list).alias("month"),
        "airport",
    )


def fit_airport_forest(kept: DataFrame, **params):
    """The airport forest: dictionary over kept rows, trees over complete rows."""
    source = kept.where(F.col("airport").isNotNull())
    return models.fit_forest(source, airport_training_rows(kept), **params)


def airport_forecast_monthly(kept: DataFrame, year: int = GRID_YEAR, model=None) -> DataFrame:
    """Clamped forest forecast for every training airport and month of ``year``."""
    model = model or fit_airport_forest(kept)
    grid = forecast_grid(training_airports(kept).select("airport"), year)
    scored = models.score(model, grid)
    return scored.select(
        "airport",
        "month",
        clamp_min("prediction", 0.0).alias("prediction"),
        month_label("month", SHORT_MONTH_NAMES).alias("month_name"),
    )


def airport_forecast_annual(monthly: DataFrame) -> DataFrame:
    """Annual forecast per airport (sum of clamped months), ranked worst first."""
    annual = monthly.groupBy("airport").agg(F.sum("prediction").alias("prediction"))
    return rank_descending(annual, "prediction", "airport").select("airport", "prediction", "rank")


def airport_forecast_top(annual: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with the largest annual forecast, by the rank they already have."""
    return annual.where(F.col("rank") <= k).select("airport", "prediction", "rank")


def airport_forecast_top_monthly(monthly: DataFrame, top: DataFrame) -> DataFrame:
    """Monthly curves of the top airports (a semi-join with the bounded top-k)."""
    return keep_keys(monthly, top, "airport")


def airport_forecast_evaluation(kept: DataFrame, **params) -> DataFrame:
    """Held-out error of the airport forest beside a constant-mean baseline.

    Complete airport rows are split by the repeatable key hash; the forest
    (dictionary and trees) is fitted on the train side only and scored on test
    rows of airports seen in training. Output: one row per ``model``
    ('random_forest', 'train_mean') with ``n, rmse, mae, r2``.
    """
    complete = complete_rows(kept, ("airport", "month", "arr_delay"), keep_only=False)
    rows = models.train_test_split(complete).select("year", "month", "carrier", "airport", "arr_delay", "split")
    train = rows.where(F.col("split") == models.TRAIN)
    test = rows.where(F.col("split") == models.TEST)
    model = models.fit_forest(train, train, handle_invalid="skip", **params)
    scored = models.score(model, test).select("arr_delay", "prediction")
    mean = train.agg(F.avg("arr_delay").alias("prediction"))
    # The mean is a single row; attach it to every scored row by a constant key.
    baseline = scored.select("arr_delay").withColumn("_k", F.lit(0)).join(
        F.broadcast(mean.withColumn("_k", F.lit(0))), "_k"
    ).drop("_k")
    return models.evaluate_model(scored).select(F.lit("random_forest").alias("model"), "*").unionByName(
        models.evaluate_model(baseline).select(F.lit("train_mean").alias("model"), "*")
    )


def carrier_forecast_backtest(kept: DataFrame) -> DataFrame:
    """Error of the linear carrier forecast on each year when fitted on the years before.

    One row per year with complete rows: ``train_rows``, ``n`` scored rows,
    ``unseen`` rows whose carrier has no training row, and ``rmse, mae, r2``
    over the scored ones (null if there are none; ``r2`` also if their delays
    are all equal). There is one fit per year.
    """
    rows = complete_rows(kept, ("carrier", "month", "arr_delay"), keep_only=False).select(
        "year", "carrier", "month", "arr_delay"
    ).persist()
    out, trained = [], 0
    try:
        for year, count in sorted(tuple(r) for r in rows.groupBy("year").count().collect()):
            n, errors = 0, (None, None, None)
            if trained:
                earlier = rows.where(F.col("year") < year)
                known = rows.where(F.col("year") == year).join(earlier.select("carrier").distinct(), "carrier", "left_semi")
                scored = models.score(models.fit_linear(earlier.drop("year")), known)
                n, *errors = models.evaluate_model(scored).first()
            out.append((year, trained, n, count - n, *errors))
            trained += count
    finally:
        rows.unpersist()
    return kept.sparkSession.createDataFrame(
        out, "year int, train_rows long, n long, unseen long, rmse double, mae double, r2 double"
    )


def carrier_airport_rows(kept: DataFrame) -> DataFrame:
    """Kept rows with carrier, airport, month and a non-NaN ``arr_delay``."""
    complete = complete_rows(kept, ("carrier", "airport", "month", "arr_delay"), keep_only=False)
    return complete.select("year", "month", "carrier", "airport", "arr_delay")


def fit_carrier_airport(rows: DataFrame):
    """The carrier and airport model over rows with a real calendar month."""
    return models.fit_carrier_airport(rows.where(F.col("month").between(1, 12)))


def carrier_airport_forecast(model, rows: DataFrame, year: int = GRID_YEAR) -> DataFrame:
    """Clamped forecast for each carrier and airport in ``rows`` and each month of ``year``."""
    months = F.array(*[F.lit(m) for m in range(1, 13)])
    grid = rows.select("carrier", "airport").distinct().select(
        F.lit(year).alias("year"), "carrier", "airport", F.explode(months).alias("month")
    )
    # Sums of floating-point numbers depend on their order in the last digits.
    return models.score(model, grid).select(
        "carrier", "airport", "month", F.round(clamp_min("prediction", 0.0), 6).alias("prediction")
    )


def carrier_airport_test(rows: DataFrame) -> DataFrame:
    """Error on the latest year when trained on the earlier ones, beside a plain mean's.

    One row per ``model`` ('carrier_airport', 'train_mean') with ``n, rmse, mae,
    r2``, and no rows if there is only one year.
    """
    latest = rows.agg(F.max("year")).first()[0]
    train = rows.where(F.col("year") < F.lit(latest))
    mean = train.agg(F.avg("arr_delay")).first()[0]
    tested = rows.where((F.col("year") == F.lit(latest)) & F.col("month").between(1, 12))
    if mean is None:
        scored = {"carrier_airport": tested.limit(0).withColumn("prediction", F.lit(0.0))}
    else:
        fitted = models.score(fit_carrier_airport(train), tested).withColumn("prediction", clamp_min("prediction", 0.0))
        scored = {"carrier_airport": fitted, "train_mean": tested.withColumn("prediction", F.lit(mean))}
    found = [models.evaluate_model(df).select(F.lit(name).alias("model"), "*") for name, df in scored.items()]
    return reduce(DataFrame.unionByName, found).where("n > 0")


def carrier_model_coefficients(kept: DataFrame) -> DataFrame:
    """The fitted linear carrier model as a table: ``term, value``.

    Terms are 'intercept', 'carrier_index' and 'month'; the model is the one
    :func:`carrier_forecast` scores with.
    """
    model = models.fit_linear(carrier_training_rows(kept))
    b0, b1, b2 = models.linear_coefficients(model)
    return kept.sparkSession.createDataFrame(
        [("intercept", b0), ("carrier_index", b1), ("month", b2)], "term string, value double"
    )


def airport_forest_importances(kept: DataFrame, **params) -> DataFrame:
    """Feature importances of the airport forest: ``feature, importance`` (sum to 1)."""
    model = fit_airport_forest(kept, **params)
    importances = model.stages[-1].featureImportances.toArray()
    names = ("airport_index", "month")
    return kept.sparkSession.createDataFrame(
        [(n, float(v)) for n, v in zip(names, importances)], "feature string, importance double"
    )


def compare_airport_forecasts(totals: DataFrame) -> DataFrame:
    """Held-out errors of three forecasts of ``airport, year, month, minutes``, one row per month.

    Output: one row per ``model`` ('seasonal_smoothing', 'random_forest',
    'airport_mean') with ``n, rmse, mae, r2`` over the latest year's months of
    airports that have earlier ones. Without earlier years there is no row.
    """
    stored = totals.persist()
    try:
        latest = stored.agg(F.max("year")).first()[0]
        earlier = stored.where(F.col("year") < F.lit(latest))
        known = earlier.select("airport").distinct()
        months = stored.where(F.col("year") == F.lit(latest)).join(known, "airport", "left_semi")
        rows = []
        if not earlier.isEmpty():
            means = earlier.groupBy("airport").agg(F.avg("minutes").alias("prediction"))
            forest = models.fit_forest(earlier, earlier, label="minutes")
            scored = {
                "seasonal_smoothing": seasonal_smoothing.forecast_smoothed(seasonal_smoothing.fit_smoothing(earlier), months),
                "random_forest": models.score(forest, months),
                "airport_mean": months.join(means, "airport"),
            }
            rows = [(name, *models.evaluate_model(df, "minutes").first()) for name, df in scored.items()]
    finally:
        stored.unpersist()
    return totals.sparkSession.createDataFrame(rows, "model string, n long, rmse double, mae double, r2 double")
