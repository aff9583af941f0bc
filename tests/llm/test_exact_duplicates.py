import hashlib

import pytest

from pyspark.sql import functions as F

from tarmac.llm.exact_duplicates import bucket_directory, exact_duplicates
from tests.llm.texts import ODD_TEXTS, documents


@pytest.mark.parametrize("key_bits", [64, 2, 1])  # few bits make most keys collide
def test_same_as_grouping_by_text(spark, key_bits):
    texts = ODD_TEXTS + ["long " * 30_000, "long " * 30_000, None, "A", "a "]
    got = sorted(tuple(r) for r in exact_duplicates(documents(spark, texts), capacity=2, max_depth=4, key_bits=key_bits).collect())
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    expected = [
        (i, max(g), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in enumerate(texts) for g in [groups[t or ""]]
    ]
    assert got == expected


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    # Eight keys begin with the bits 00 and one with 11.
    keys = spark.createDataFrame([(k << 55,) for k in range(8)] + [(-1,)], "key bigint")
    rows = {r["cell"]: (r["depth"], r["bucket"]) for r in bucket_directory(keys, capacity=4, max_depth=3).collect()}
    assert rows == {0: (3, "3:0"), 7: (1, "1:1")}
    one = bucket_directory(keys.select(F.col("key")), capacity=100, max_depth=3)
    assert {r["bucket"] for r in one.collect()} == {"0:0"}
