"""Small hand-built cases for the operators, including odd rows."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest

from tarmac.functions.columns import clamp_min, month_label, string_key
from tarmac.operators import fleet, models, prepare, ranking, summaries
from tarmac.plans import forecasts
from tarmac.sources.tables import read_aircraft_types, read_delays, read_segments

# Made-up delay reports: repeated cells, a missing weather value, an all-null
# row, a null airport and a null year.
DELAY_CSV = """year,month,carrier,airport,arr_del15,arr_delay,carrier_delay,weather_delay,nas_delay,security_delay,late_aircraft_delay,loaded_at
2019,6,AA,JFK,4,100,40,10,20,0,30,2019-08-20 00:00:00
2019,7,AA,JFK,6,200,80,,40,0,60,2019-09-20 00:00:00
2019,6,9E,ABE,1,50,50,0,0,0,0,2019-08-20 00:00:00
2020,6,AA,JFK,9,900,900,0,0,0,0,2020-08-20 00:00:00
2022,7,9E,ABE,9,900,900,0,0,0,0,2022-09-20 00:00:00
2023,6,AA,BOS,2,50,10,20,10,0,10,2023-08-20 00:00:00
2023,8,AS,SEA,,,,,,,,2023-10-20 00:00:00
2023,7,9E,,3,30,30,0,0,0,0,2023-09-20 00:00:00
,6,AA,JFK,5,500,500,0,0,0,0,2023-08-20 00:00:00
"""

SEGMENTS_CSV = """CARRIER,AIRCRAFT_TYPE
AA,612
AA,612
AA,694
AA,999
9E,629
ZZ,612
,612
"""

TYPES_CSV = """AC_TYPEID,SSD_NAME
612,B737
694,A320
629,CRJ
629,CRJ
"""

DELAY_EXTRA = ["carrier_name", "airport_name", "arr_flights", "carrier_ct", "weather_ct", "nas_ct",
               "security_ct", "late_aircraft_ct", "arr_cancelled", "arr_diverted"]
SEGMENT_EXTRA = ["DEPARTURES_SCHEDULED", "DEPARTURES_PERFORMED", "PAYLOAD", "SEATS", "PASSENGERS", "FREIGHT",
                 "MAIL", "DISTANCE", "RAMP_TO_RAMP", "AIR_TIME", "CARRIER_NAME", "ORIGIN", "ORIGIN_CITY_NAME",
                 "DEST", "DEST_CITY_NAME", "AIRCRAFT_GROUP", "AIRCRAFT_CONFIG", "YEAR", "QUARTER", "MONTH", "CLASS"]
TYPE_EXTRA = ["AC_GROUP", "MANUFACTURER", "LONG_NAME", "SHORT_NAME", "BEGIN_DATE", "END_DATE"]


def _csv(text: str, extra: list[str], reverse: bool = False) -> str:
    """Write ``text`` as a CSV with empty extra columns; optionally reversed column order."""
    lines = text.strip().splitlines()
    rows = [line.split(",") for line in lines]
    header = rows[0] + extra + ["unused_column"]
    body = [r + [""] * len(extra) + ["x"] for r in rows[1:]]
    if reverse:
        header = header[::-1]
        body = [r[::-1] for r in body]
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    path = os.path.join(folder, "table.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(",".join(r) for r in [header, *body]) + "\n")
    return path


@pytest.fixture(scope="module")
def delays(spark):
    return read_delays(spark, _csv(DELAY_CSV, DELAY_EXTRA)).cache()


@pytest.fixture(scope="module")
def kept(delays):
    return prepare.exclude_years(delays)


def test_reader_binds_by_name(spark, delays):
    reordered = read_delays(spark, _csv(DELAY_CSV, DELAY_EXTRA, reverse=True))
    cols = ["year", "month", "carrier", "airport", "arr_delay", "weather_delay"]
    assert sorted(map(tuple, delays.select(cols).collect()), key=str) == sorted(
        map(tuple, reordered.select(cols).collect()), key=str
    )
    assert delays.schema["year"].dataType.simpleString() == "int"


def test_reader_rejects_missing_column(spark):
    with pytest.raises(ValueError):
        read_delays(spark, _csv("year,month\n2019,1\n", []))


def test_string_key_strips_float_suffix(spark):
    df = spark.createDataFrame([("612",), ("612.0",), (None,)], "v string")
    assert [r[0] for r in df.select(string_key("v")).collect()] == ["612", "612", None]


def test_row_counts_and_year_filter(delays, kept):
    assert summaries.row_count(delays).first()["total_rows"] == 9
    assert kept.count() == 6
    counts = {r["year"]: r["count"] for r in summaries.yearly_row_counts(kept).collect()}
    assert counts == {2019: 3, 2023: 3}


def test_yearly_average_skips_each_measure_nulls(kept):
    row = summaries.yearly_average_delays(kept).where("year = 2019").first()
    assert row["avg_arr_delay"] == pytest.approx(350 / 3)
    assert row["avg_weather_delay"] == pytest.approx(5.0)


def test_monthly_counts_keep_all_null_sum(kept):
    got = {r["month"]: r["total_delays"] for r in summaries.monthly_delay_counts(kept).collect()}
    assert got == {6: 7.0, 7: 9.0, 8: None}


def test_carrier_totals_zero_when_all_null(kept):
    got = {r["carrier"]: r["arr_delay"] for r in summaries.carrier_delay_totals(kept).collect()}
    assert got == {"AA": 350.0, "9E": 80.0, "AS": 0.0}


def test_airport_totals_and_ties(kept):
    totals = summaries.airport_totals(summaries.airport_year_totals(kept))
    got = {r["airport"]: r["total_arr_delay"] for r in totals.collect()}
    assert got == {"JFK": 300.0, "ABE": 50.0, "BOS": 50.0, "SEA": 0.0}
    top = ranking.top_airports(kept, k=2).collect()
    assert [(r["rank"], r["airport"]) for r in top] == [(1, "JFK"), (2, "ABE")]
    ranked = ranking.airport_delay_ranking(kept).orderBy("rank").collect()
    assert [r["airport"] for r in ranked] == ["JFK", "ABE", "BOS", "SEA"]


def test_fleet_delays_small(spark, kept):
    segments = read_segments(spark, _csv(SEGMENTS_CSV, SEGMENT_EXTRA))
    types = read_aircraft_types(spark, _csv(TYPES_CSV, TYPE_EXTRA))
    got = sorted(tuple(r) for r in fleet.fleet_delays(segments, types, kept).collect())
    assert got == [("9E", "CRJ", 2, 80.0), ("AA", "A320", 1, 350.0), ("AA", "B737", 2, 350.0), ("ZZ", "B737", 1, 0.0)]


def _numpy_counts(values, bins=50):
    if len(values) == 0:
        return np.histogram([], bins=bins, range=(0, 1))
    return np.histogram(values, bins=bins)


def test_category_index_order_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), ("9E",), (None,)], "carrier string")
    model = models.fit_category_index(df, "carrier")
    assert list(model.labels) == ["z", "9E", "a", "b"]
    table = models.category_index_table(df, "carrier", "carrier_index").orderBy("carrier_index").collect()
    assert [r["carrier"] for r in table] == ["z", "9E", "a", "b"]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("QQ",)], "carrier string")).collect()


def test_linear_model_exact_fit(spark):
    rows = [("AA", 1, 12.0), ("AA", 2, 14.0), ("AA", 3, 16.0), ("9E", 1, 17.0), ("9E", 2, 19.0),
            ("AS", 1, 22.0), ("AS", 3, 26.0)]
    train = spark.createDataFrame(rows, "carrier string, month int, arr_delay double")
    model = models.fit_linear(train)
    b0, b1, b2 = models.linear_coefficients(model)
    assert (b0, b1, b2) == pytest.approx((10.0, 5.0, 2.0))
    scen = forecasts.carrier_scenarios(spark, (6,))
    got = {r["carrier"]: r["prediction"] for r in models.score(model, scen).collect()}
    assert got == pytest.approx({"AA": 22.0, "9E": 27.0, "AS": 32.0})


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (7.0,), (None,)], "p double")
    assert [r[0] for r in df.select(clamp_min("p")).collect()] == [0.0, 0.0, 7.0, None]


def test_month_label_unmapped_is_null(spark):
    df = spark.createDataFrame([(6,), (9,)], "m long")
    assert [r[0] for r in df.select(month_label("m", {6: "Iunie"})).collect()] == ["Iunie", None]


def test_measure_values_drop_nulls_per_measure(kept):
    rows = prepare.measure_values(kept).where("year = 2019").collect()
    assert len(rows) == 17
    assert not any(r["value"] is None or math.isnan(r["value"]) for r in rows)
