import math
import random
import re
from collections import Counter

import numpy as np

from tarmac.llm import lexical_search
from tarmac.llm.lexical_search import query_sums, ranked_search, share_sums
from tests.llm.texts import ODD_TEXTS, documents, sentence


def found_terms(text):
    return [
        "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)
        for term in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    ]


def expected(texts, items, k=20):
    """Every document's score for every item, one by one."""
    docs = [Counter(found_terms(t)) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(term for d in docs for term in d)
    rows = []
    for item, text in items:
        scores = []
        for i, d in enumerate(docs):
            m = 75 + 25 * sizes[i] * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * m))
                for t in found_terms(text) if t in d
            )
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_same_as_scoring_every_document(spark, monkeypatch):
    rng = random.Random(5)
    texts = ODD_TEXTS + [sentence(rng, rng.randint(1, 60), "abcÉ漢D") for _ in range(150)]
    texts += ["Ab-ab_AB ab\x7fab É é 漢1"] * 30 + [sentence(rng, 30_000, "abcd")]
    asked = [sentence(rng, 25, "abcÉ漢D") for _ in range(12)]
    items = [(i, t) for i, t in enumerate(asked + [asked[0], asked[1] + " " + asked[2], "ab AB", "?!", ""])]
    table = spark.createDataFrame(items + [(50, None), items[0]], "item_id int, text string")
    monkeypatch.setattr(lexical_search, "SUMS_AT_ONCE", 20_000)
    got = ranked_search(documents(spark, texts).repartition(5), table).collect()
    assert sorted(tuple(r) for r in got) == expected(texts, items)


def test_common_sets_are_added_up_once():
    rng = np.random.default_rng(2)
    common = list(range(40))
    queries = [common + [50 + i, 50 + i] for i in range(10)] + [[3], [60, 60, 60]]
    shared = share_sums(queries)
    values = rng.integers(0, 1000, (70, 7))
    assert (query_sums(values, shared) == np.array([values[q].sum(axis=0) for q in queries])).all()
    # The 40 common terms take 39 additions or a few more, not 39 for each query.
    assert len(shared.pairs) + len(shared.parts) - len(queries) < 80


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(documents(spark, []), items).count() == 0
    assert ranked_search(documents(spark, ["a"]), items.limit(0)).count() == 0
