"""Read-only reports over a folder of the three Parquet tables.

Every function takes ``(spark, tables_dir)``, reads what it needs from
``tables_dir`` and returns a lazy DataFrame; nothing is collected. Filters are
applied right after the scan so Parquet receives them as pushed filters, and
only referenced columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import (
    comparisons,
    delay_spread,
    distributions,
    fleet,
    known_then,
    level_shifts,
    metrics,
    models,
    name_links,
    prepare,
    quality,
    ranking,
    seasonal_smoothing,
    segments,
    summaries,
    traffic,
)
from tarmac.operators.segments import clean_segments
from tarmac.plans import forecasts
from tarmac.sources.tables import load_aircraft_types, load_delays, load_segments


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.exclude_years(load_delays(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports without the carriers' and airports' names, which no report here shows."""
    accepted = quality.accepted_reports(load_delays(spark, tables_dir))
    return quality.current_reports(accepted.drop("carrier_name", "airport_name"))


# Exploration -----------------------------------------------------------------


def total_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delay report row before any filtering."""
    return summaries.row_count(load_delays(spark, tables_dir))


def exclude_pandemic_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rows outside 2020 to 2022 (a null year is removed too)."""
    return _kept(spark, tables_dir)


def complete_delay_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier, month and total delay of rows where all three are present."""
    return prepare.complete_rows(load_delays(spark, tables_dir), ("carrier", "month", "arr_delay"))


def measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six delay measures of kept years in long form."""
    return prepare.measure_values(_kept(spark, tables_dir))


def monthly_delay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed arrivals per calendar month over kept years."""
    return summaries.monthly_delay_counts(_kept(spark, tables_dir))


def yearly_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per kept year."""
    return summaries.yearly_row_counts(_kept(spark, tables_dir))


def yearly_average_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average total and per-cause minutes per report row per kept year."""
    return summaries.yearly_average_delays(_kept(spark, tables_dir))


def yearly_delay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly averages as one row per year and measure."""
    return summaries.yearly_delay_series(summaries.yearly_average_delays(_kept(spark, tables_dir)))


def carrier_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per carrier over kept years."""
    return summaries.carrier_delay_totals(_kept(spark, tables_dir))


def airport_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per airport and kept year."""
    return summaries.airport_year_totals(_kept(spark, tables_dir))


def airport_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per airport over all kept years."""
    return summaries.airport_totals(summaries.airport_year_totals(_kept(spark, tables_dir)))


def airport_delay_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All airports ranked by total delay, worst first."""
    return ranking.airport_delay_ranking(_kept(spark, tables_dir))


def top_airports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the largest total delay."""
    return ranking.top_airports(_kept(spark, tables_dir), k)


def top_airports_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Yearly totals of the ``k`` airports worst overall."""
    return ranking.top_airports_by_year(_kept(spark, tables_dir), k)


# Distributions ---------------------------------------------------------------


def weather_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 equal-width bins of weather delay minutes over kept years."""
    return distributions.histogram(_kept(spark, tables_dir), "weather_delay", 50)


def delay_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 equal-width bins per measure, each over its own range."""
    return distributions.delay_histograms(_kept(spark, tables_dir))


def arrival_delay_rounded_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay in about 50 bins of a round width."""
    return distributions.rounded_histogram(_kept(spark, tables_dir), "arr_delay", 50)


def histogram_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year distribution of total delay on one shared set of 50 bins."""
    return distributions.histogram_by_year(_kept(spark, tables_dir), "arr_delay", 50)


def delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per year and measure."""
    return distributions.delay_quantiles_approx(_kept(spark, tables_dir))


def delay_cause_median_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median total delay per report at each airport over kept years."""
    return distributions.median_by(_kept(spark, tables_dir), "airport", "arr_delay")


# Fleet -----------------------------------------------------------------------


def fleet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rows per carrier and aircraft type name."""
    return fleet.fleet_counts(load_segments(spark, tables_dir), load_aircraft_types(spark, tables_dir))


def fleet_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's fleet mix beside its total delay over kept years."""
    return fleet.fleet_delays(
        load_segments(spark, tables_dir), load_aircraft_types(spark, tables_dir), _kept(spark, tables_dir)
    )


def unmatched_aircraft_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments whose aircraft type is missing or unknown, per carrier and type."""
    return fleet.unmatched_aircraft_segments(
        load_segments(spark, tables_dir), load_aircraft_types(spark, tables_dir)
    )


def fleet_departures_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, seats and passengers per carrier, year and aircraft type name."""
    return fleet.fleet_departures_by_type(
        load_segments(spark, tables_dir), load_aircraft_types(spark, tables_dir)
    )


# Forecasts -------------------------------------------------------------------


def carrier_forecast_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear carrier forecast for June and July 2025, trained on all years."""
    return forecasts.carrier_forecast_all_years(load_delays(spark, tables_dir))


def carrier_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear carrier forecast for June to August 2025, trained on kept years."""
    return forecasts.carrier_forecast(_kept(spark, tables_dir))


def carrier_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier dictionary used by the carrier forecast."""
    return forecasts.carrier_index(_kept(spark, tables_dir))


def training_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports with at least one complete training row."""
    return forecasts.training_airports(_kept(spark, tables_dir))


def forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training airport for each month of 2026."""
    airports = forecasts.training_airports(_kept(spark, tables_dir)).select("airport")
    return forecasts.forecast_grid(airports)


def airport_forecast_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamped random-forest forecast per training airport and month of 2026."""
    return forecasts.airport_forecast_monthly(_kept(spark, tables_dir))


def airport_forecast_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast annual 2026 delay per airport, ranked."""
    return forecasts.airport_forecast_annual(airport_forecast_monthly(spark, tables_dir))


def airport_forecast_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten airports with the largest forecast annual delay."""
    return forecasts.airport_forecast_top(airport_forecast_annual(spark, tables_dir))


def airport_forecast_top_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly 2026 curves of the ten airports with the largest forecast."""
    monthly = airport_forecast_monthly(spark, tables_dir)
    top = forecasts.airport_forecast_top(forecasts.airport_forecast_annual(monthly))
    return forecasts.airport_forecast_top_monthly(monthly, top)


def airport_forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the airport forest and of a constant-mean baseline."""
    return forecasts.airport_forecast_evaluation(_kept(spark, tables_dir))


def carrier_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and slopes of the linear carrier model fitted on kept years."""
    return forecasts.carrier_model_coefficients(_kept(spark, tables_dir))


def airport_forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the airport and the month each contribute to the airport forest."""
    return forecasts.airport_forest_importances(_kept(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete kept rows with their repeatable train/test ``split``."""
    rows = prepare.complete_rows(_kept(spark, tables_dir), ("carrier", "month", "arr_delay"), keep_only=False)
    return models.train_test_split(rows).select(
        "year", "month", "carrier", "airport", "arr_delay", "split"
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of complete kept delay rows."""
    return split_rows(spark, tables_dir)


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the linear carrier model on the test split."""
    rows = split_rows(spark, tables_dir)
    train = rows.where(F.col("split") == models.TRAIN)
    test = rows.where(F.col("split") == models.TEST)
    model = models.fit_linear(train, handle_invalid="skip")
    return models.evaluate_model(models.score(model, test))


# Current-table analytics -----------------------------------------------------


def on_time_rate_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of arriving flights on time, per carrier and year."""
    return metrics.on_time_rate_by_carrier_year(_current(spark, tables_dir))


def cause_share_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delay minutes per cause, per carrier and year."""
    return metrics.cause_share_by_carrier(_current(spark, tables_dir))


def delay_cause_trend_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly share of each delay cause per airport and its change from the year before."""
    return metrics.delay_cause_trend_by_airport(_current(spark, tables_dir))


def delay_per_arrival_by_airport_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per arriving flight per airport and month."""
    return metrics.delay_per_arrival_by_airport_month(_current(spark, tables_dir))


def cancellation_rate_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled and diverted shares of arriving flights per carrier and month."""
    return metrics.cancellation_rate_by_carrier_month(_current(spark, tables_dir))


def airport_delay_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's yearly delay beside the previous year's."""
    return metrics.airport_delay_year_over_year(_current(spark, tables_dir))


def carrier_rolling_12_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month delay and flights per carrier."""
    return metrics.carrier_rolling_12_months(_current(spark, tables_dir))


def carrier_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked per year by delay per arriving flight."""
    return metrics.carrier_rank_by_year(_current(spark, tables_dir))


def airport_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month delay level per airport relative to its overall level."""
    return metrics.airport_seasonality(_current(spark, tables_dir))


def pandemic_recovery_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving flights per airport and year relative to 2019."""
    return metrics.pandemic_recovery_by_airport(_current(spark, tables_dir))


def delay_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes and flights at every carrier, airport and year level."""
    return metrics.delay_rollup(_current(spark, tables_dir))


def missing_report_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps inside each carrier-airport pair's reporting span."""
    accepted = quality.accepted_reports(load_delays(spark, tables_dir))
    return metrics.missing_report_months(accepted.select(*quality.DELAY_KEY).distinct())


def delay_cause_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports whose total differs from the sum of its causes."""
    return quality.delay_cause_consistency(_current(spark, tables_dir))


def delay_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw delay rows per quality finding."""
    return quality.delay_quality_report(load_delays(spark, tables_dir))


def late_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rows loaded more than a year after their month ended."""
    return quality.late_report_rows(load_delays(spark, tables_dir))


def carrier_name_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display name per carrier code across both fact tables."""
    return quality.carrier_name_canonical(load_delays(spark, tables_dir), load_segments(spark, tables_dir))


def aircraft_types_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup row per aircraft type id, conflicts flagged."""
    return quality.aircraft_types_clean(load_aircraft_types(spark, tables_dir))


# Segment traffic -------------------------------------------------------------


def segment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of segment rows per data problem and year."""
    return segments.segment_quality_report(load_segments(spark, tables_dir), load_aircraft_types(spark, tables_dir))


def load_factor_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger load factor and traffic per carrier and month."""
    return traffic.load_factor_by_carrier_month(load_segments(spark, tables_dir))


def route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per directional airport pair and year."""
    return traffic.route_traffic(load_segments(spark, tables_dir))


def route_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct flown routes per carrier and year."""
    return traffic.route_count_approx(load_segments(spark, tables_dir))


def top_routes_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest routes of each year by passengers."""
    return traffic.top_routes_by_passengers(load_segments(spark, tables_dir))


def hub_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin's share of the year's departures."""
    return traffic.hub_traffic_share(load_segments(spark, tables_dir))


def carrier_year_delay_and_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes beside departures and passengers per carrier and year."""
    return traffic.carrier_year_delay_and_traffic(load_delays(spark, tables_dir), load_segments(spark, tables_dir))


def airport_traffic_vs_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals flown into each airport beside the arrivals reported."""
    return traffic.airport_traffic_vs_reports(load_segments(spark, tables_dir), _current(spark, tables_dir))


def airport_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports reachable from each hub within three flown segments per year."""
    return traffic.airport_reach(load_segments(spark, tables_dir))


# Comparisons -----------------------------------------------------------------


def carrier_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the linear carrier forecast on each kept year, fitted on the years before."""
    return forecasts.carrier_forecast_backtest(_kept(spark, tables_dir))


def carrier_delay_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's yearly delay beside what was usual where and when it flew."""
    return comparisons.carrier_delay_vs_expected(_current(spark, tables_dir))


def airport_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which an airport's delay per flight is far above its recent past."""
    return comparisons.airport_delay_alerts(_current(spark, tables_dir))


def passenger_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time that passengers lose to late arrivals at each airport and year."""
    flown = clean_segments(load_segments(spark, tables_dir))
    return comparisons.passenger_delay_minutes(_current(spark, tables_dir), flown)


def route_carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers of each route and calendar month by their usual delay at the destination."""
    flown = clean_segments(load_segments(spark, tables_dir))
    return comparisons.route_carrier_ranking(_current(spark, tables_dir), flown)


def aircraft_delay_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes of each carrier's aircraft types, shared out by departures."""
    flown = clean_segments(load_segments(spark, tables_dir))
    types = quality.aircraft_types_clean(load_aircraft_types(spark, tables_dir))
    return comparisons.aircraft_delay_estimate(_current(spark, tables_dir), flown, types)


def delay_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's yearly change in delay, split into traffic, carrier mix and service."""
    return comparisons.delay_change_drivers(_current(spark, tables_dir))


def training_rows_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports with what was known of earlier months when their month began."""
    return known_then.training_rows_as_of(quality.report_versions(quality.accepted_reports(load_delays(spark, tables_dir))))


def airport_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each airport's monthly delay moved to a lasting new level."""
    return level_shifts.airport_level_shifts(_current(spark, tables_dir))


def delay_spread_between_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of all delay minutes arose at each airport."""
    return delay_spread.delay_spread_between_airports(_current(spark, tables_dir), clean_segments(load_segments(spark, tables_dir)))


def airport_name_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport names of the delay reports beside the segments' cities that are spelled alike."""
    return name_links.airport_name_links(load_delays(spark, tables_dir), load_segments(spark, tables_dir))


def _monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's total delay per month of kept years."""
    accepted = quality.accepted_reports(_kept(spark, tables_dir))
    return level_shifts.monthly_series(quality.current_reports(accepted.drop("carrier_name", "airport_name")))


def airport_forecast_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delay of each airport in the forecast year, from its own level, trend and season."""
    totals = _monthly_totals(spark, tables_dir).where(F.col("year") < forecasts.GRID_YEAR)
    model = seasonal_smoothing.fit_smoothing(totals)
    return seasonal_smoothing.forecast_smoothed(model, forecasts.forecast_grid(model.select("airport")))


def airport_forecast_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of smoothing, the forest and the airport's mean on the latest year, all fitted on earlier ones."""
    return forecasts.compare_airport_forecasts(_monthly_totals(spark, tables_dir))
