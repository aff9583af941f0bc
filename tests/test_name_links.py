"""Names spelled alike: the same links as a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import name_links
from tarmac.plans import reports


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def misspelled(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "a", "é", " "]) + name[at + rng.randrange(2):]
    return name


@pytest.mark.parametrize("letters", ["ab", "abcdefgh é,"])
def test_links_equal_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(letters)
    left = ["".join(rng.choices(letters, k=rng.randrange(1, 24))) for _ in range(120)] + ["a" * 20, "x", "ab" * 150]
    right = [misspelled(rng, name, rng.randrange(5)) for name in left] + ["a" * 17, "a" * 16, "x"]
    expected = set()
    for a in set(left):
        for b in set(right) - {""}:
            if edits(a, b) <= min(len(a), len(b)) // name_links.LETTERS_PER_EDIT:
                expected.add((a, b, edits(a, b)))

    def table(names):
        return spark.createDataFrame([(n,) for n in [*names, *names[:9], None, ""]], "name string")

    got = [tuple(r) for r in name_links.similar_names(table(left), table(right)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(n > 0 for *_, n in expected)


def test_report_keeps_every_name_and_finds_missing_codes(spark):
    delays = spark.createDataFrame(
        [("ABE", "Old Harbour, NY: Field"), (None, " old harbor, NY: Field"), ("XYZ", "Nowhere, TX"), (None, None), ("QQQ", ": Field")],
        "airport string, airport_name string",
    )
    flown = spark.createDataFrame(
        [("ABE", "Old Harbour, NY", "JFK", "Springfield, IL"), ("JFK", "Springfield, IL", None, None)],
        "ORIGIN string, ORIGIN_CITY_NAME string, DEST string, DEST_CITY_NAME string",
    )
    got = {r["airport_name"]: tuple(r)[2:] for r in name_links.airport_name_links(delays, flown).collect()}
    assert got == {
        "Old Harbour, NY: Field": (1, "Old Harbour, NY", "ABE", 0), " old harbor, NY: Field": (1, "Old Harbour, NY", "ABE", 1),
        "Nowhere, TX": (1, None, None, None), ": Field": (1, None, None, None),
    }
    assert name_links.airport_name_links(delays.limit(0), flown).count() == 0


def test_reports_with_a_name_but_no_code_are_placed(spark, odd):
    links = reports.airport_name_links(spark, odd)
    assert links.where("airport IS NULL AND linked_airport IS NOT NULL").count() > 0
    assert links.where(F.col("airport") != F.col("linked_airport")).count() == 0
