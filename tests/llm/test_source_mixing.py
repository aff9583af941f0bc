import numpy as np
import pytest

from pyspark.sql import functions as F

from tarmac.llm.source_mixing import fair_order, in_mixed_order, mix_sources, schedule, share_stretches
from tests.llm.texts import documents


@pytest.mark.parametrize("counts", [[1], [3, 7], [146, 45, 809], [5, 0, 1], list(range(1, 9))])
def test_every_source_stays_less_than_a_slot_from_its_count(counts):
    order = list(fair_order(counts))
    assert [order.count(k) for k in range(len(counts))] == counts
    taken = np.cumsum(np.eye(len(counts))[order], axis=0)
    wanted = np.outer(np.arange(1, len(order) + 1), np.array(counts) / sum(counts))
    assert np.abs(taken - wanted).max() < 1


def test_all_documents_are_placed_once_and_on_target(spark):
    docs = documents(spark, ["t"] * 600).withColumn(
        "source", F.when(F.col("doc_id") < 400, "big").when(F.col("doc_id") < 590, "small")
    )
    rows = mix_sources(docs, {"big": 1, "small": 1, "others": 0.1}, half_block=3).orderBy("position").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(600))
    assert len({r["position"] for r in rows}) == 600
    assert {r["slot"] for r in rows} == set(range(max(r["slot"] for r in rows) + 1))
    on_target = [r for r in rows if r["phase"] == 0]
    for t in range(1, max(r["slot"] for r in on_target) + 2):
        halves = len({r["slot"] for r in on_target if r["component"] == "big" and r["slot"] < t})
        assert abs(halves - t / 2.1) / 2 < 1
    assert {r["component"] for r in rows if r["source"] is None} == {"others"}


def test_documents_are_sorted_into_the_mix(spark):
    docs = documents(spark, ["a", None, "", "b"] * 20)
    mixed = in_mixed_order(docs)
    rows = mixed.collect()
    assert mixed.columns == docs.columns + ["slot", "position"]
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows) and len(rows) == 80
    assert mix_sources(documents(spark, [])).count() == 0


@pytest.mark.parametrize("stretch", [7, 1000, 1 << 18])
def test_mixes_of_many_stretches_stay_within_a_block_of_the_exact_weights(spark, stretch):
    weights = {"big": 3162.3, "rare": 0.7, "short": 592.3} | {f"s{k}": 592.3 for k in range(18)}
    halves = dict.fromkeys(weights, 4000) | {"big": 9000, "rare": 9, "short": 700}
    if stretch == 7:
        halves = {k: -(-n // 20) for k, n in halves.items()}
    rows = schedule(spark, weights, halves, stretch).toPandas().sort_values("slot")
    assert rows["slot"].tolist() == list(range(sum(halves.values())))
    on_target = rows[rows["phase"] == 0]
    ends = min(n / weights[k] for k, n in halves.items()) * sum(weights.values())
    assert ends - 1 <= len(on_target) <= ends + 1e-6
    for name, count in halves.items():
        assert rows.loc[rows["component"] == name, "half"].tolist() == list(range(count))
        off = (on_target["component"] == name).cumsum() - np.arange(1, len(on_target) + 1) * weights[name] / sum(weights.values())
        assert off.abs().max() / 2 < 1


def test_sources_share_stretches_by_what_is_due():
    rng = np.random.default_rng(5)
    for _ in range(200):
        weights, halves = rng.pareto(0.7, 12) + 1e-3, rng.integers(1, 400, 12)
        borders, placed, on_target = share_stretches(weights, halves, 16)
        assert (np.diff(placed, axis=0) >= 0).all() and (placed.sum(axis=1) == borders).all()
        assert (placed[-1] == halves).all()
        whole = borders <= on_target
        assert np.abs(placed[whole] - np.outer(borders[whole], weights / weights.sum())).max() < 1


def test_every_source_has_a_share_of_its_own(spark):
    docs = documents(spark, ["t"] * 600).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 300))
    rows = mix_sources(docs, half_block=1).collect()
    assert len({r["component"] for r in rows}) == 300 and all(r["component"] == r["source"] for r in rows)
    assert len({r["source"] for r in rows if r["slot"] < 300}) == 300


def test_repeated_and_missing_ids_are_placed_once_each(spark):
    docs = documents(spark, [f"t{k}" for k in range(120)]).withColumn(
        "doc_id", F.when(F.col("doc_id") < 40, F.col("doc_id") % 3).when(F.col("doc_id") < 60, None).otherwise(F.col("doc_id"))
    )
    rows = in_mixed_order(docs, half_block=4).collect()
    assert sorted((r["text"], r["source"]) for r in rows) == sorted((r["text"], r["source"]) for r in docs.collect())
    assert len({r["position"] for r in rows}) == 120
    # A slot has documents of one source.
    assert len({(r["slot"], r["source"]) for r in rows}) == len({r["slot"] for r in rows})
