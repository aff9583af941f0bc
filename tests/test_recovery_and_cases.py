"""Stops in the middle of a merge or stream, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tarmac.operators import comparisons, metrics, prepare, quality, segments, traffic
from tarmac.plans import forecasts, jobs
from tarmac.sources import csv_import, sinks, tables
from tarmac.streaming import delay_stream

LOADED = dt.datetime(2024, 3, 1)


def delays(spark, rows):
    """Delay reports from dictionaries; what they leave out is null."""
    defaults = dict.fromkeys(tables.DELAY_SCHEMA.names) | {"loaded_at": LOADED}
    return spark.createDataFrame([tuple((defaults | r).values()) for r in rows], tables.DELAY_SCHEMA)


def report(year, month, carrier="AA", airport="JFK", **more):
    return {"year": year, "month": month, "carrier": carrier, "airport": airport} | more


def plain(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_merge_repeated_after_a_stop_loses_nothing(spark, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    old = delays(spark, [report(2023, m, arr_delay=float(m)) for m in (1, 2)] + [report(2024, 1, arr_delay=9.0)])
    new = delays(spark, [report(2023, 2, arr_delay=20.0, loaded_at=dt.datetime(2024, 4, 1))])
    jobs.merge_into_delay_table(spark, table, old, rejects, 0)
    jobs.merge_into_delay_table(spark, table, new, rejects, 1)
    expected = [(2023, 1, 1.0), (2023, 2, 20.0), (2024, 1, 9.0)]
    assert plain(jobs.read_delay_table(spark, table), "year", "month", "arr_delay") == expected
    # As after a stop between deleting the old partition and moving the new one in.
    shutil.rmtree(os.path.join(table, "year=2023"))
    os.remove(table + "-staging/_APPLIED")
    jobs.merge_into_delay_table(spark, table, new, rejects, 1)
    assert plain(jobs.read_delay_table(spark, table), "year", "month", "arr_delay") == expected


def test_streams_go_on_after_a_restart(spark, tmp_path):
    source, table, counts = (str(tmp_path / x) for x in ("in", "table", "counts"))

    def arrive(name, rows):
        delays(spark, rows).coalesce(1).write.parquet(f"{source}/{name}")

    def run():
        files = f"{source}/*/*.parquet"
        delay_stream.run_delay_report_stream(spark, files, table, str(tmp_path / "q"), str(tmp_path / "c1"), 1)
        delay_stream.run_windowed_count_stream(spark, files, counts, str(tmp_path / "c2"), 1)

    arrive("a", [report(2024, 1, arr_del15=3.0, arr_delay=5.0)])
    arrive("b", [report(2024, 2, arr_del15=1.0, arr_delay=7.0), report(2024, 13)])
    run()
    later = dt.datetime(2024, 5, 2)
    arrive("c", [report(2024, 1, arr_del15=4.0, arr_delay=6.0, loaded_at=later), report(2024, 3, "DL", arr_del15=2.0)])
    run()
    run()
    current = jobs.read_delay_table(spark, table)
    assert plain(current.na.fill(-1.0), "month", "carrier", "arr_delay") == [(1, "AA", 6.0), (2, "AA", 7.0), (3, "DL", -1.0)]
    assert plain(delay_stream.read_windowed_counts(spark, counts), "load_day", "carrier", "reports", "delayed") == [
        (dt.date(2024, 3, 1), "AA", 3, 4.0), (dt.date(2024, 3, 1), "DL", 1, 2.0), (dt.date(2024, 5, 2), "AA", 1, 4.0),
    ]


def test_output_folder_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    first = sinks.job_folder(spark, "x", "/data/in")
    monkeypatch.chdir(tmp_path)
    assert sinks.job_folder(spark, "x", "/data/in") == first == sinks.job_folder(spark, "x", "file:/data/in")


def test_csv_with_only_the_needed_columns(spark, tmp_path):
    path = tmp_path / "delays.csv"
    path.write_text("year,airport,arr_delay,extra\n2019,JFK,5\n2019,BOS,bad\n")
    needed = ["year", "airport", "arr_delay"]
    assert plain(tables.read_delays(spark, str(path), needed).na.fill(-1.0), *needed) == [(2019, "BOS", -1.0), (2019, "JFK", 5.0)]
    with pytest.raises(ValueError, match="loaded_at"):
        tables.read_delays(spark, str(path))


def test_csv_import_counts_missing_and_unreadable_cells(spark, tmp_path):
    path = tmp_path / "delays.csv"
    # Made-up cells of every kind; the columns are in another order and there is one more.
    path.write_text('arr_delay,x,carrier,month\n5,1,AA,1.0\nNA,1,NA,\n#ERR,1,,2\nNaN,1," a, ""b""",2\n')
    columns = ("month", "carrier", "arr_delay")
    got = csv_import.import_csv(spark, str(path), tables.DELAY_SCHEMA, columns, str(tmp_path / "out"))
    assert got == [("month", 4, 1, 0, 2), ("carrier", 4, 1, 0, 3), ("arr_delay", 4, 2, 1, 1)]
    loaded = spark.read.parquet(str(tmp_path / "out"))
    assert dict(loaded.dtypes) == {"month": "int", "carrier": "string", "arr_delay": "double"}
    assert {r["carrier"] for r in loaded.collect()} == {"AA", "NA", None, ' a, "b"'}
    with pytest.raises(ValueError, match="year"):
        csv_import.import_csv(spark, str(path), tables.DELAY_SCHEMA, ("year",), str(tmp_path / "none"))


def test_latest_load_wins_then_larger_delay_with_nulls_last(spark):
    rows = [
        report(2024, 1, arr_delay=9.0), report(2024, 1, arr_delay=1.0, loaded_at=dt.datetime(2024, 4, 1)),
        report(2024, 2, arr_delay=None), report(2024, 2, " aa", arr_delay=2.0), report(2024, 2, arr_delay=1.0),
        report(2024, 3, arr_flights=1.0), report(2024, 3, arr_flights=2.0, carrier_name="A"),
        report(None, 1), report(2024, 0), report(2024, 1, " "), report(2024, 1, airport=None), report(2024, 1, arr_delay=-1.0),
    ]
    current = quality.ingest_delay_rows(delays(spark, rows))
    assert plain(current.na.fill(-1.0), "month", "carrier", "arr_delay", "arr_flights") == [
        (1, "AA", 1.0, -1.0), (2, "AA", 2.0, -1.0), (3, "AA", -1.0, 2.0),
    ]
    reasons = quality.quarantine_delay_reports(delays(spark, rows))
    assert sorted(r["reason"] for r in reasons.collect()) == ["bad_month", "negative_value", "no_airport", "no_carrier", "null_year"]


def test_rates_ranks_and_trends(spark):
    rows = [
        report(2018, 12, "AA", arr_flights=10.0, arr_delay=10.0), report(2019, 11, "AA", arr_flights=10.0, arr_delay=30.0),
        report(2019, 12, "AA", arr_flights=0.0, arr_delay=0.0), report(2021, 1, "AA", arr_flights=5.0, arr_delay=None),
        report(2019, 1, "DL", arr_flights=1.0, arr_delay=3.0), report(2019, 1, "UA", arr_flights=2.0, arr_delay=2.0),
        report(2019, 2, "ZZ", arr_flights=0.0, arr_delay=0.0),
    ]
    current = delays(spark, rows)
    assert plain(metrics.carrier_rank_by_year(current).where("year = 2019"), "rank", "carrier", "minutes_per_flight") == [
        (1, "AA", 3.0), (1, "DL", 3.0), (3, "UA", 1.0),
    ]
    rolling = metrics.carrier_rolling_12_months(current).where("carrier = 'AA'")
    assert plain(rolling, "year", "month", "flights_12m", "minutes_12m", "months_12m") == [
        (2018, 12, 10.0, 10.0, 1), (2019, 11, 20.0, 40.0, 2), (2019, 12, 10.0, 30.0, 2), (2021, 1, 5.0, 0.0, 1),
    ]
    yearly = metrics.airport_delay_year_over_year(current).collect()
    assert {r["year"]: (r["minutes"], r["prev_minutes"]) for r in yearly} == {2018: (10.0, None), 2019: (35.0, 10.0), 2021: (0.0, None)}
    gaps = metrics.missing_report_months(current.where("carrier = 'AA'")).count()
    assert gaps == 10 + 12


def test_only_null_measures_are_dropped(spark):
    df = spark.createDataFrame([(2019, 1.0, None), (2019, float("nan"), 2.0)], "year int, a double, b double")
    assert prepare.measure_values(df, ("a", "b")).count() == 3


def segment(spark, rows):
    fields = tables.SEGMENT_SCHEMA
    defaults = dict.fromkeys(fields.names) | {"YEAR": 2019, "MONTH": 1, "DEPARTURES_PERFORMED": 1.0}
    return spark.createDataFrame([tuple((defaults | r).values()) for r in rows], fields)


def test_rows_that_differ_in_spelling_are_different_input_rows(spark):
    rows = [{"CARRIER": c, "ORIGIN": "JFK", "DEST": "BOS"} for c in ("AA", "aa", "aa")] + [{"ORIGIN": "JFK", "DEST": "jfk "}]
    assert plain(segments.clean_segments(segment(spark, rows)), "carrier", "dest") == [("AA", "BOS"), ("AA", "BOS")]


def test_reach_counts_the_fewest_hops(spark):
    pairs = [("JFK", "A"), ("A", "B"), ("B", "C"), ("C", "D"), ("JFK", "B"), ("B", "JFK")]
    flown = segment(spark, [{"ORIGIN": o, "DEST": d} for o, d in pairs] + [{"ORIGIN": "JFK", "DEST": "D", "DEPARTURES_PERFORMED": 0.0}])
    assert plain(traffic.airport_reach(flown, ["JFK"]), "airport", "hops") == [("A", 1), ("B", 1), ("C", 2), ("D", 3)]


def test_jobs_write_few_files_and_their_rejects(spark, odd):
    jobs.ingest_flight_segments(spark, odd)
    root = sinks.job_folder(spark, "flight_segments", odd)
    months = spark.read.parquet(f"{root}/current").select("year", "month").distinct().count()
    files = spark.read.parquet(f"{root}/current").select(F.input_file_name()).distinct().count()
    assert files <= 2 * months
    written = jobs.quarantine_delay_reports(spark, odd)
    raw = tables.load_delays(spark, odd)
    assert written.count() + quality.accepted_reports(raw).count() == raw.count()


def test_history_keeps_every_load(spark, tmp_path):
    path = str(tmp_path / "history")
    day = lambda d: dt.datetime(2024, 5, d)
    first = [report(2024, 1, arr_delay=5.0, loaded_at=day(2)), report(2024, 1, arr_delay=9.0, loaded_at=day(2)), report(2023, 1, loaded_at=day(1))]
    later = [report(2024, 1, "aa ", arr_delay=4.0, loaded_at=day(1)), report(2024, 1, arr_delay=9.0, loaded_at=day(3))]
    for batch in (first, later, later):
        jobs.add_to_history(spark, path, delays(spark, batch))
    rows = jobs.read_history(spark, path).orderBy("year", "version").collect()
    assert [tuple(r)[:1] + tuple(r)[4:] for r in rows] == [
        (2023, 1, day(1), None, None, None), (2024, 1, day(1), day(2), 4.0, None),
        (2024, 2, day(2), day(3), 9.0, 5.0), (2024, 3, day(3), None, 9.0, 0.0),
    ]


def test_backtest_of_an_exact_line(spark):
    line = lambda carrier, month: {"AA": 10.0, "DL": 15.0}[carrier] + 2 * month
    rows = [report(y, m, c, arr_delay=line(c, m)) for y in (2018, 2019, 2023) for c in ("AA", "DL") for m in (1, 5, 9)]
    rows += [report(2018, 2, "AA", arr_delay=line("AA", 2)), report(2023, 1, "UA", arr_delay=1.0), report(2023, 1, arr_delay=None)]
    got = {r["year"]: r for r in forecasts.carrier_forecast_backtest(delays(spark, rows)).collect()}
    assert [tuple(got[y])[1:4] for y in (2018, 2019, 2023)] == [(0, 0, 7), (7, 6, 0), (13, 6, 1)]
    assert tuple(got[2018])[4:] == (None, None, None)
    assert all(got[y]["rmse"] < 1e-6 and got[y]["mae"] < 1e-6 and got[y]["r2"] > 1 - 1e-9 for y in (2019, 2023))


def test_carriers_against_what_is_usual_where_they_fly(spark):
    rows = [
        report(2019, 1, "AA", arr_flights=10.0, arr_delay=10.0), report(2019, 1, "DL", arr_flights=10.0, arr_delay=30.0),
        report(2019, 2, "AA", "BOS", arr_flights=5.0, arr_delay=50.0), report(2019, 3, "UA", arr_flights=0.0, arr_delay=1.0),
    ]
    got = comparisons.carrier_delay_vs_expected(delays(spark, rows))
    assert plain(got, "carrier", "flights", "minutes", "expected_minutes", "ratio") == [
        ("AA", 15.0, 60.0, 70.0, 60 / 70), ("DL", 10.0, 30.0, 20.0, 1.5),
    ]


def test_alert_needs_a_year_of_history(spark):
    months = [(2018, m) for m in range(1, 13)] + [(2019, 1), (2019, 2)]
    rows = [report(y, m, arr_flights=1.0, arr_delay=10.0 + m % 2) for y, m in months[:-1]] + [report(2019, 2, arr_flights=1.0, arr_delay=13.0)]
    got = comparisons.airport_delay_alerts(delays(spark, rows)).orderBy("year", "month").collect()
    assert [r["history_months"] for r in got] == list(range(14))
    assert [r["alert"] for r in got] == [False] * 13 + [True]
    assert got[11]["usual"] is None and got[12]["usual"] == 10.5


def test_delay_shared_over_passengers_routes_and_aircraft(spark):
    current = delays(spark, [
        report(2019, 1, "AA", arr_flights=10.0, arr_delay=100.0), report(2019, 1, "DL", arr_flights=30.0, arr_delay=60.0),
    ])
    flown = segments.clean_segments(segment(spark, [
        {"CARRIER": "AA", "ORIGIN": o, "DEST": "JFK", "PASSENGERS": p, "DEPARTURES_PERFORMED": d, "AIRCRAFT_TYPE": t}
        for o, p, d, t in (("BOS", 50.0, 3.0, 1), ("BOS", 10.0, 1.0, 2), ("ABE", 0.0, 0.0, 1))
    ] + [{"CARRIER": "UA", "ORIGIN": "BOS", "DEST": "JFK", "PASSENGERS": 1.0}]))
    lost = comparisons.passenger_delay_minutes(current, flown)
    assert plain(lost, "airport", "passengers", "passenger_minutes", "minutes_per_passenger", "coverage") == [("JFK", 60.0, 600.0, 10.0, 0.25)]
    ranked = comparisons.route_carrier_ranking(current, flown)
    assert plain(ranked, "rank", "origin", "carrier", "delay_per_flight") == [(1, "BOS", "AA", 10.0), (2, "BOS", "UA", None)]
    types = spark.createDataFrame([(1, "Jet"), (3, "Prop")], "AC_TYPEID int, SSD_NAME string")
    shared = comparisons.aircraft_delay_estimate(current, flown, types).na.fill("-", ["ssd_name"])
    assert plain(shared, "carrier", "ssd_name", "minutes", "departures") == [
        ("AA", "-", 25.0, 1.0), ("AA", "Jet", 75.0, 3.0), ("DL", "-", 60.0, 0.0),
    ]


def test_carrier_airport_forecast_is_complete_and_better_than_the_mean(spark, sf01):
    rows = forecasts.carrier_airport_rows(prepare.exclude_years(tables.load_delays(spark, sf01)))
    got = jobs.carrier_airport_forecast_job(spark, sf01)
    pairs = rows.select("carrier", "airport").distinct().count()
    assert got.count() == 12 * pairs == got.select("carrier", "airport", "month").distinct().count()
    assert got.where("prediction IS NULL OR prediction < 0").count() == 0
    known = rows.where("month BETWEEN 1 AND 12").join(got, ["carrier", "airport", "month"])
    error, spread = known.agg(
        F.sqrt(F.avg(F.pow(F.col("arr_delay") - F.col("prediction"), 2))), F.stddev_pop("arr_delay")
    ).first()
    assert error < spread
    other = forecasts.fit_carrier_airport(rows.repartition(7).orderBy(F.rand(1)))
    assert plain(forecasts.carrier_airport_forecast(other, rows), *got.columns) == plain(got, *got.columns)
    tested = spark.read.parquet(sinks.job_folder(spark, "carrier_airport_forecast", sf01) + "/test_error").collect()
    assert {r["model"] for r in tested} == {"carrier_airport", "train_mean"}
