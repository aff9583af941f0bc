"""Removing repeated segment rows: exact, and without holding an input task's rows in memory."""

from __future__ import annotations

import math
import re

import pytest

from tarmac.operators import comparisons, segments
from tarmac.operators.segments import clean_segments
from tarmac.plans import jobs, monthly_cells, reports
from tarmac.sources.tables import SEGMENT_SCHEMA, load_segments

# Made up for the test.
FLIGHT = {
    "DEPARTURES_SCHEDULED": 4.0, "DEPARTURES_PERFORMED": 4.0, "PAYLOAD": 100.0, "SEATS": 40.0, "PASSENGERS": 30.0,
    "FREIGHT": 0.0, "MAIL": 0.0, "DISTANCE": 10.0, "RAMP_TO_RAMP": 9.0, "AIR_TIME": 8.0, "CARRIER": "C1",
    "CARRIER_NAME": "Carrier", "ORIGIN": "AAA", "ORIGIN_CITY_NAME": "A", "DEST": "BBB", "DEST_CITY_NAME": "B",
    "AIRCRAFT_GROUP": 6, "AIRCRAFT_TYPE": 610, "AIRCRAFT_CONFIG": 1, "YEAR": 2019, "QUARTER": 1, "MONTH": 1, "CLASS": "F",
}


@pytest.fixture
def repeated(spark, tmp_path) -> str:
    """Tables with five different segments, each three times, in a file per copy."""
    changes = ({}, {"CARRIER": None, "AIRCRAFT_TYPE": None}, {"AIR_TIME": math.nan}, {"MONTH": 2}, {"MAIL": 1.0})
    rows = [tuple((FLIGHT | c).values()) for c in changes]
    # Zero and minus zero are equal.
    minus = [tuple((FLIGHT | {"FREIGHT": -0.0} | c).values()) for c in changes]
    for copy in (rows, minus, rows):
        spark.createDataFrame(copy, SEGMENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "flight_segments.parquet"))
    return str(tmp_path)


def before_first_shuffle(df) -> str:
    """The plan's steps that run in the tasks that read the segments."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "RAMP_TO_RAMP" in line)
    last = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    return "\n".join(lines[last + 1:scan])


def test_rows_by_month_are_distinct_after_one_shuffle(spark, repeated):
    clean = clean_segments(load_segments(spark, repeated), by_month=True)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in before_first_shuffle(clean)
    assert clean.count() == 5
    published = jobs.ingest_flight_segments(spark, repeated)
    assert sorted(map(repr, published.collect())) == sorted(map(repr, clean_segments(load_segments(spark, repeated)).collect()))


def test_hub_shares_count_copies_once_after_the_shuffle(spark, repeated):
    shares = reports.hub_traffic_share(spark, repeated)
    assert "Aggregate" not in before_first_shuffle(shares)
    assert [tuple(r) for r in shares.collect()] == [(2019, "AAA", 20.0, 1.0, 1)]


def test_clean_segments_look_for_copies_after_the_shuffle(spark, repeated):
    traffic = monthly_cells.traffic_cells(clean_segments(load_segments(spark, repeated)))
    assert "Aggregate" not in before_first_shuffle(traffic)
    assert sorted(tuple(r) for r in traffic.collect()) == [("C1", "BBB", 2019, 1, 12.0, 90.0), ("C1", "BBB", 2019, 2, 4.0, 30.0)]


def test_load_factors_count_copies_once_after_the_shuffle(spark, repeated):
    factors = reports.load_factor_by_carrier_month(spark, repeated)
    assert "Aggregate" not in before_first_shuffle(factors)
    assert sorted(tuple(r) for r in factors.collect()) == [
        ("C1", 2019, 1, 12.0, 120.0, 90.0, 900.0, 1200.0, 0.75), ("C1", 2019, 2, 4.0, 40.0, 30.0, 300.0, 400.0, 0.75),
    ]


def test_passenger_minutes_count_copies_once_after_the_shuffle(spark, repeated):
    # Made up for the test.
    report = spark.createDataFrame(
        [("C1", "BBB", 2019, 1, 10.0, 20.0)], "carrier string, airport string, year int, month int, arr_flights double, arr_delay double"
    )
    lost = comparisons.passenger_delay_minutes(report, clean_segments(load_segments(spark, repeated)))
    assert "Aggregate" not in before_first_shuffle(lost)
    assert [tuple(r) for r in lost.collect()] == [("BBB", 2019, 90.0, 180.0, 2.0, 1.0)]


def test_larger_tables_get_more_partitions_to_look_for_copies(spark, repeated, monkeypatch):
    raw = load_segments(spark, repeated)
    few = sorted(map(repr, clean_segments(raw).collect()))
    monkeypatch.setattr(segments, "ROWS_PER_TASK", 1)
    assert segments.copies_together(raw).rdd.getNumPartitions() == raw.count() == 15
    plan = clean_segments(raw, by_month=True)._jdf.queryExecution().executedPlan().toString()
    assert ", 15), REPARTITION_BY_NUM" in plan
    for by_month in (False, True):
        assert sorted(map(repr, clean_segments(raw, by_month).collect())) == few


def test_rows_are_dealt_out_by_month_without_another_read_of_all_columns(spark, monkeypatch):
    monkeypatch.setattr(segments, "ROWS_PER_TASK", 100)
    # One month has most rows; some rows have no month or an impossible one.
    months = [(2019, 3)] * 600 + [(2018 + i % 2, 1 + i % 12) for i in range(240)] + [(None, 5), (2019, None), (2_147_483_647, -2_147_483_648)]
    rows = [tuple((FLIGHT | {"YEAR": y, "MONTH": m, "MAIL": float(i)}).values()) for i, (y, m) in enumerate(months)]
    dealt = segments.distinct_by_month(spark.createDataFrame(rows + rows[::2], SEGMENT_SCHEMA))
    assert "rangepartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    tasks = [part for part in dealt.rdd.glom().collect() if part]
    assert sorted(map(repr, (tuple(r) for part in tasks for r in part))) == sorted(map(repr, rows))
    assert len(tasks) == 13 and max(map(len, tasks)) < 130
    # Tasks share a month only where one ends and the next begins.
    assert sum(len({(r.YEAR, r.MONTH) for r in part}) for part in tasks) <= 27 + len(tasks) - 1


def test_no_segments_are_no_rows_by_month(spark):
    assert segments.distinct_by_month(spark.createDataFrame([], SEGMENT_SCHEMA)).count() == 0


def test_aircraft_estimate_uses_the_segments_once(spark, tmp_path):
    # Made up for the test: types 1 and 2 share a name, type 3 has none, type 4 is unknown.
    flights = [(1, 1.0), (1, 2.0), (2, 3.0), (3, 1.0), (4, 2.0), (None, 1.0), (5, 0.0)]
    rows = [tuple((FLIGHT | {"AIRCRAFT_TYPE": t, "DEPARTURES_PERFORMED": d}).values()) for t, d in flights]
    rows += [tuple((FLIGHT | {"CARRIER": None}).values()), tuple((FLIGHT | {"CARRIER": "C2", "MONTH": 2}).values())]
    spark.createDataFrame(rows + rows, SEGMENT_SCHEMA).write.parquet(str(tmp_path / "flight_segments.parquet"))
    types = spark.createDataFrame([(1, "Jet"), (2, "Jet"), (3, None), (5, "Prop")], "AC_TYPEID int, SSD_NAME string")
    current = spark.createDataFrame(
        [("C1", "BBB", 2019, 1, 100.0), ("C1", "BBB", 2019, 2, 7.0), ("C2", "BBB", 2019, 1, 5.0), ("C2", "BBB", 2019, 2, None)],
        "carrier string, airport string, year int, month int, arr_delay double",
    )
    estimate = comparisons.aircraft_delay_estimate(current, clean_segments(load_segments(spark, str(tmp_path))), types)
    assert estimate._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {(r.carrier, r.ssd_name): (round(r.minutes, 9), r.departures, round(r.minutes_per_departure or 0, 9)) for r in estimate.collect()} == {
        ("C1", "Jet"): (60.0, 6.0, 10.0), ("C1", None): (47.0, 4.0, 11.75), ("C2", None): (5.0, 0.0, 0.0),
    }


def test_only_columns_in_use_are_shuffled_to_find_copies(spark, repeated):
    # Made up for the test.
    report = spark.createDataFrame(
        [("C1", "BBB", 2019, 1, 10.0, 20.0)], "carrier string, airport string, year int, month int, arr_flights double, arr_delay double"
    )
    lost = comparisons.passenger_delay_minutes(report, clean_segments(load_segments(spark, repeated)))
    plan = spark._jvm.PythonSQLUtils.explainString(lost._jdf.queryExecution(), "formatted")
    shuffled = " ".join(re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan))
    assert "PASSENGERS" in shuffled and not re.search("SEATS|PAYLOAD|CITY_NAME|CARRIER_NAME|AIR_TIME|CLASS", shuffled)


def test_clean_segments_are_those_that_comparing_whole_rows_finds(spark):
    # Made up for the test: values that moved between columns, nulls, and texts split differently are different rows.
    changes = [
        {}, {"FREIGHT": None, "MAIL": 5.0}, {"FREIGHT": 5.0, "MAIL": None}, {"FREIGHT": 5.0, "MAIL": 0.0}, {"FREIGHT": 0.0, "MAIL": 5.0},
        {"FREIGHT": -0.0}, {"PAYLOAD": math.nan}, {"CARRIER": "c1 "}, {"CARRIER": None}, {"CARRIER": ""}, {"YEAR": None}, {"CLASS": None},
        {"CARRIER_NAME": "Carrier A", "ORIGIN_CITY_NAME": ""}, {"CARRIER_NAME": "Carrier ", "ORIGIN_CITY_NAME": "A"},
        {"AIRCRAFT_GROUP": None, "AIRCRAFT_TYPE": 6}, {"AIRCRAFT_GROUP": 6, "AIRCRAFT_TYPE": None}, dict.fromkeys(set(FLIGHT) - {"MONTH"}),
        {"DEST": "aaa"}, {"MONTH": None}, {"MAIL": -1.0},
    ]
    rows = spark.createDataFrame([tuple((FLIGHT | c).values()) for c in changes] * 2, SEGMENT_SCHEMA)
    whole = segments.normalise_segments(rows.distinct())
    expected = whole.where(segments.segment_rejection_reason(whole).isNull())
    found = clean_segments(rows)
    assert [f.dataType for f in found.schema] == [f.dataType for f in SEGMENT_SCHEMA]
    assert sorted(repr(tuple(r)) for r in found.collect()) == sorted(repr(tuple(r)) for r in expected.collect())
    assert found.count() == 16
