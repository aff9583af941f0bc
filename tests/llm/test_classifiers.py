import random

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from tarmac.llm.language_id import fit, identify_languages
from tarmac.llm.quality_classifier import keep_good, marginals, score_quality
from tests.llm.texts import ODD_TEXTS, documents, sentence


def test_languages_are_told_apart_on_held_out_documents(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(4, 60), "abcde" if k % 2 else "cdefg") for k in range(200)]
    docs = documents(spark, texts + ODD_TEXTS + ["123 !?", "漢字"]).withColumn(
        "lang", F.when(F.col("doc_id") < 200, F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    )
    rows = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    held = [r for i, r in rows.items() if i < 200 and r["held_out"]]
    assert len(held) > 20
    assert sum(r["lang_pred"] == ("aa" if r["doc_id"] % 2 else "bb") for r in held) >= 0.9 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert [rows[i]["lang_pred"] for i in (200, 201, 202, 203, 210)] == ["und"] * 5
    assert rows[211]["lang_pred"] != "und"


def test_scores_equal_the_kernel_of_plain_sets():
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 40), "abcé" if k % 3 else "bcd漢") for k in range(30)] + ["", "A,a  b"]
    langs = [f"l{k % 3}" for k in range(len(texts))]

    def grams(text):
        letters = "".join(chr(b) if b > 127 or chr(b).isalpha() else "_" for b in text.lower().encode())
        return {letters[i:i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)}

    def kernel(one, other):
        return len(one & other) / np.sqrt(max(len(one), 1) * max(len(other), 1))

    # With every text a landmark, this is plain kernel ridge regression.
    sets = [grams(t) for t in texts]
    among = np.array([[kernel(a, b) for b in sets] for a in sets])
    truth = np.where(np.array(langs)[:, None] == np.array(["l0", "l1", "l2"])[None], 1.0, -1.0)
    left = among.T @ among + 1e-3 * len(texts) * among + 1e-6 * np.eye(len(texts))
    expected = among @ np.linalg.solve(left, among.T @ truth)
    got = np.concatenate([scores for _, _, scores, *_ in fit(texts, langs).scores(pa.array(texts, pa.large_string()))])
    assert np.abs(got - expected).max() < 1e-3


def test_many_languages_in_many_scripts_are_told_apart(spark):
    rng = random.Random(4)
    # Made-up languages: twelve letters each, of scripts far apart.
    letters = [c for c in map(chr, range(0x100, 0xA000)) if c.isalpha()]
    scripts = ["".join(rng.sample(letters[first:first + 60], 12)) for first in range(0, 40 * 600, 600)]
    texts = [sentence(rng, 30, scripts[k % 40]) for k in range(1600)]
    docs = documents(spark, texts).withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 40))
    rows = identify_languages(docs).where("held_out").collect()
    assert sum(r["lang_pred"] == f"l{r['doc_id'] % 40}" for r in rows) >= 0.99 * len(rows) > 200


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None], lang=None)
    assert [r["lang_pred"] for r in identify_languages(docs).collect()] == ["und", "und"]
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r["score"] for r in score_quality(docs, labels).collect()] == [0.5, 0.5]
    assert score_quality(documents(spark, []), labels).count() == 0


def test_bad_documents_are_found_among_held_out_ones(spark):
    rng = random.Random(2)
    good = lambda: "\n".join(sentence(rng, 8).capitalize() + "." for _ in range(rng.randint(1, 6)))
    # Made-up junk: shouting, with symbols behind every word.
    bad = lambda: "\n".join(sentence(rng, 8).upper().replace(" ", "!! ") for _ in range(rng.randint(1, 6)))
    docs = documents(spark, [bad() if k % 4 == 0 else good() for k in range(240)] + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(240)] + [(900, None)], "doc_id bigint, quality int")
    rows = score_quality(docs, labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 240]
    assert len(held) > 30
    assert sum(r["predicted"] == int(r["doc_id"] % 4 != 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in rows if r["predicted"])


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(0)
    features, weights, moves = rng.normal(size=(9, 3)), rng.normal(size=3), rng.normal(size=(2, 2))
    at = np.array([0, 1, 4, 9])
    good, pairs = marginals(features, at, weights, moves)
    for first, last in zip(at, at[1:]):
        n = last - first
        total, lines, steps = 0.0, np.zeros(n), np.zeros((n, 2, 2))
        for case in range(2**n):
            y = [(case >> k) & 1 for k in range(n)]
            score = sum(y[k] * features[first + k] @ weights for k in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:]))
            total += np.exp(score)
            lines += np.exp(score) * np.array(y)
            for k in range(1, n):
                steps[k, y[k - 1], y[k]] += np.exp(score)
        assert np.allclose(good[first:last], lines / total)
        assert np.allclose(pairs[first:last], steps / total)
