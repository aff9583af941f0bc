import random
import re

from tarmac.llm.components import components
from tarmac.llm.near_duplicates import near_duplicates, one_per_group
from tests.llm.texts import ODD_TEXTS, documents, sentence


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Smallest reachable document for each, from all pairs."""
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["a b c d", "A B  c\nd", "a b c d e", "a b c d e f", "word " * 5000]
    for base in (sentence(rng, 120), sentence(rng, 60), sentence(rng, 9)):
        # One large group whose members range from nearly equal to unrelated.
        texts += [base] + [edited(rng, base, k % 8) for k in range(70)]
    texts += [sentence(rng, 40) for _ in range(30)]
    rng.shuffle(texts)
    got = sorted(tuple(r) for r in near_duplicates(documents(spark, texts)).collect())
    assert got == brute_force(texts)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e f", "x y", "A b c d e f", None, ""])
    left = one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 3, 4]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)}
