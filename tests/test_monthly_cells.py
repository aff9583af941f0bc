"""Bucketed cells: the same rows as a plain join, with no shuffle of the stored tables."""

from __future__ import annotations

from tarmac.operators import quality
from tarmac.operators.segments import clean_segments
from tarmac.plans import monthly_cells
from tarmac.sources.tables import load_delays, load_segments


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_stored_cells_join_without_a_shuffle(spark, odd):
    got = monthly_cells.monthly_cells_bucketed(spark, odd)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and "Exchange" not in plan and "Bucketed: true" in plan
    current = quality.current_reports(quality.accepted_reports(load_delays(spark, odd)))
    traffic = monthly_cells.traffic_cells(clean_segments(load_segments(spark, odd)))
    expected = rows(monthly_cells.delay_cells(current).join(traffic, list(monthly_cells.CELL), "full"))
    assert rows(got) == expected
    assert got.count() == got.select(*monthly_cells.CELL).distinct().count()
    # Another run replaces the tables, also with another number of buckets.
    assert rows(monthly_cells.monthly_cells_bucketed(spark, odd, buckets=5)) == expected
