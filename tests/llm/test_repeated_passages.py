import random

import numpy as np
import pytest

from tarmac.llm.collection_index import collection_index
from tarmac.llm.repeated_passages import remove_repeats
from tests.llm.texts import ODD_TEXTS, documents, sentence


def brute_force(texts, length=100):
    """Remove every byte of a string of ``length`` bytes that was seen before."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - length + 1):
            if raw[k:k + length] in seen:
                gone[k:k + length] = True
            seen.add(raw[k:k + length])
        runs = int((gone[1:] < gone[:-1]).sum())
        out.append((i, len(raw), int(gone.sum()), runs, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


@pytest.mark.parametrize("crowded", [20_000, 3])
def test_same_as_looking_at_every_string(spark, crowded):
    rng = random.Random(2)
    passage, other = sentence(rng, 60), sentence(rng, 22, "éàüß漢")
    texts = ODD_TEXTS + [sentence(rng, 80), "na " * 400, "x" * 350, passage[:99], passage[:100], passage]
    for k in range(25):
        cut = passage[rng.randrange(80):len(passage) - rng.randrange(80)]
        texts.append(sentence(rng, k) + cut + other[k:] + sentence(rng, 5) + (cut if k % 5 == 0 else ""))
    texts += [texts[-1], texts[-2] + "!"]
    got = [(*r[:4], bytes(r[4])) for r in remove_repeats(documents(spark, texts), crowded=crowded).orderBy("doc_id").collect()]
    assert got == brute_force(texts)


def test_a_repeated_row_is_one_document(spark):
    text = sentence(random.Random(8), 40)
    docs = documents(spark, [text, text + " more", None])
    rows = remove_repeats(docs.union(docs).union(docs)).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in rows) == [(0, 0)] * 3 + [(1, len(text))] * 3 + [(2, 0)] * 3


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def common_prefix(a, b, cap):
    n = 0
    while n < min(len(a), len(b), cap) and a[n] == b[n]:
        n += 1
    return n


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_collection_index_orders_all_suffixes(letters):
    rng = random.Random(letters)
    base = bytes(rng.choices(range(97, 97 + letters), k=60))
    texts = [bytes(rng.choices(range(97, 97 + letters), k=rng.randrange(30))) + base[rng.randrange(60):] for _ in range(50)]
    texts.append(b"")
    offsets = np.cumsum([0] + [len(t) for t in texts])
    text, start, common = collection_index(np.frombuffer(b"".join(texts), np.uint8), offsets, 40)
    suffixes = [texts[t][s:] for t, s in zip(text, start, strict=True)]
    assert suffixes == sorted(t[k:] for t in texts for k in range(len(t) + 1))
    assert list(common[1:]) == [common_prefix(a, b, 40) for a, b in zip(suffixes, suffixes[1:])]
