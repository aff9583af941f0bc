"""Totals from changes, histories and merges after repeats, corrections and stops."""

from __future__ import annotations

import datetime as dt
import os

from tarmac.operators import quality
from tarmac.plans import jobs
from tests.test_recovery_and_cases import delays, plain, report


def loaded(month, day=2):
    return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)


def test_a_published_table_is_free_of_older_merges(spark, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    old = delays(spark, [report(2023, 1, arr_delay=1.0), report(2023, 2, arr_delay=2.0)])
    jobs.publish_delay_reports(spark, old, table, rejects)
    jobs.merge_into_delay_table(spark, table, old, rejects, 1)
    os.remove(table + "-staging/_APPLIED")  # as after a stop
    corrected = delays(spark, [report(2023, 1, arr_delay=9.0)])
    jobs.publish_delay_reports(spark, corrected, table, rejects)
    jobs.merge_into_delay_table(spark, table, delays(spark, [report(2024, 1, arr_delay=5.0)]), rejects, 2)
    assert plain(jobs.read_delay_table(spark, table), "year", "month", "arr_delay") == [(2023, 1, 9.0), (2024, 1, 5.0)]


def test_history_starts_anew_from_a_corrected_input(spark, tmp_path):
    source = str(tmp_path / "in")
    for value in (1.0, 2.0):
        delays(spark, [report(2023, 1, arr_delay=value)]).write.mode("overwrite").parquet(f"{source}/delay_causes.parquet")
        assert plain(jobs.delay_report_history(spark, source), "version", "arr_delay") == [(1, value)]
    assert plain(quality.report_versions(delays(spark, [report(2023, 1, arr_delay=2.0)])), "version") == [(1,)]
