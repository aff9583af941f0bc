"""Level shifts, the spread of delay and as-of rows against direct solutions."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tarmac.operators import comparisons, delay_spread, known_then, models, quality
from tests.test_recovery_and_cases import delays, plain, report


def every_cut(values, least):
    """The best of all cuts, one by one."""
    n, v = len(values), np.mean(np.diff(values) ** 2) / 2
    cuts = []
    for runs in range(1, n // least + 1):
        for inner in itertools.combinations(range(least, n - least + 1), runs - 1):
            starts = [0, *inner]
            parts = np.split(values, inner)
            if min(map(len, parts)) >= least:
                cuts.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + (runs - 1) * 2 * np.log(n) * v, starts))
    lowest = min(cost for cost, _ in cuts)
    return min(((len(s), s) for cost, s in cuts if cost <= lowest + 1e-9), default=None)[1]


def test_spread_is_the_solution_of_the_linear_system(spark):
    # F and G only pass minutes to each other; E's flights come from nowhere with delay.
    own = {"A": 50.0, "B": 10.0, "C": 0.0, "D": 5.0, "E": 1.0, "F": 0.0, "G": 0.0}
    inbound = {"A": 20.0, "B": 60.0, "C": 30.0, "D": 0.0, "E": 9.0, "F": 7.0, "G": 7.0}
    flights = {("A", "B"): 3.0, ("B", "A"): 1.0, ("C", "A"): 1.0, ("B", "C"): 2.0, ("A", "D"): 1.0, ("X", "E"): 5.0, ("F", "G"): 1.0, ("G", "F"): 1.0, ("D", "C"): 0.0}
    current = delays(spark, [
        report(2019, 1, "AA", a, weather_delay=own[a], late_aircraft_delay=inbound[a], nas_delay=float("nan")) for a in own
    ] + [report(2020, 1, "AA", "A", weather_delay=1e6), report(2019, 2, "AA", "Z", weather_delay=0.0)])
    flown = spark.createDataFrame([(2019, o, d, n) for (o, d), n in flights.items()], "year int, origin string, dest string, departures_performed double")
    got = {r["airport"]: r for r in delay_spread.delay_spread_between_airports(current, flown).collect()}
    assert set(got) == set(own)
    assert (got["E"]["own"], got["E"]["inbound"]) == (10.0, 0.0)
    names = "ABCD"
    back = np.zeros((4, 4))
    for i, a in enumerate(names):
        into = [(names.index(o), n) for (o, d), n in flights.items() if d == a and o in names]
        for j, n in into:
            if n:
                back[i, j] = inbound[a] / (own[a] + inbound[a]) * n / sum(n for _, n in into)
    total = np.array([own[a] + inbound[a] for a in names])
    passed = np.linalg.solve(np.eye(4) - back.T, total)
    for i, a in enumerate(names):
        assert got[a]["caused"] == pytest.approx(passed[i] * own[a] / total[i], rel=1e-9, abs=1e-12)
    assert sum(got[a]["caused"] for a in names) == pytest.approx(total.sum())
    assert got["F"]["caused"] == got["G"]["caused"] == 0.0


def test_later_loads_do_not_change_earlier_rows(spark):
    def loaded(month, day=1):
        return dt.datetime(2019, month, day, tzinfo=dt.timezone.utc)

    rows = [
        report(2019, 1, arr_delay=10.0, loaded_at=loaded(3)), report(2019, 1, arr_delay=None, loaded_at=loaded(5, 2)),
        report(2019, 2, arr_delay=30.0, loaded_at=loaded(3, 2)), report(2019, 2, arr_delay=40.0, loaded_at=loaded(9)),
        report(2019, 1, "DL", arr_delay=2.0, loaded_at=loaded(3)),
        *(report(2019, m, arr_delay=float(m), loaded_at=loaded(12)) for m in (3, 4, 5, 6, 10)),
    ]
    got = known_then.training_rows_as_of(quality.report_versions(delays(spark, rows))).where("carrier = 'AA'")
    seen = {r["month"]: tuple(r)[5:] for r in got.collect()}
    assert seen == {
        2: (0, None, None, None, None), 3: (1, 10.0, 10.0, None, 6.0), 4: (2, 20.0, 30.0, None, 14.0), 5: (2, 20.0, 30.0, None, 14.0),
        6: (1, 30.0, 30.0, None, 16.0), 10: (1, 40.0, 40.0, None, 21.0),
    }


def test_equal_values_raise_no_alert_and_have_no_r2(spark):
    same = [report(2018 + m // 12, m % 12 + 1, arr_flights=10.0, arr_delay=33.0) for m in range(14)]
    assert comparisons.airport_delay_alerts(delays(spark, same)).where("alert").count() == 0
    scored = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "arr_delay double, prediction double")
    assert plain(models.evaluate_model(scored), "n", "rmse", "r2") == [(2, 1.0, None)]
