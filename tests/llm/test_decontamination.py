import random

import pytest

from tarmac.llm.decontamination import drop_leaked, find_leaks
from tests.llm.texts import ODD_TEXTS, documents, sentence


def test_copies_and_edited_copies_are_found_and_clean_documents_stay(spark):
    rng = random.Random(6)
    items = [sentence(rng, 30) for _ in range(40)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id bigint, text string")
    texts, expected = list(ODD_TEXTS), set()
    for k in range(60):
        text = sentence(rng, rng.randint(0, 80))
        if k % 3:
            item = rng.randrange(40)
            leak = list(items[item])
            for _ in range(k % 4):  # few edits, and other white space and case
                leak[rng.randrange(len(leak))] = rng.choice(["", "zz", "\n"])
            text += "; " + "".join(leak).upper() + " " + sentence(rng, 3)
            expected.add((len(texts), item))
        texts.append(text)
    docs = documents(spark, texts + ["too short"])
    for block_bytes in (2_000_000, 1500):
        rows = find_leaks(docs, benchmark, block_bytes).collect()
        assert {(r["doc_id"], r["item_id"]) for r in rows} == expected
        assert len(rows) == len(expected)
    exact = next(r for r in rows if r["edits"] == 0 and items[r["item_id"]].upper() in texts[r["doc_id"]])
    assert texts[exact["doc_id"]][exact["start"]:exact["end"]].lower() == items[exact["item_id"]]
    for block_bytes in (2_000_000, 1500):
        left = drop_leaked(docs, benchmark, block_bytes)
        assert left.columns == docs.columns
        assert {r["doc_id"] for r in left.collect()} == set(range(len(texts) + 1)) - {d for d, _ in expected}


def _fewest_edits(window: str, text: str) -> int:
    """Edits that turn ``window`` into some run of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(window, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("block_bytes", [2_000_000, 300])
def test_leaks_equal_a_full_alignment_of_every_window(spark, block_bytes):
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    items = [letters(n) for n in (32, 50, 64, 66, 70)]
    texts = []
    for edits in range(8):
        for item in items:
            leak = list(item)
            for at in rng.sample(range(len(leak)), edits):
                leak[at] = rng.choice(["", "x", leak[at] + "y"])
            texts.append(letters(rng.randint(0, 20)) + "".join(leak) + letters(rng.randint(0, 20)))
    budget = lambda item: int(min(len(item), 64) * 0.05)
    expected = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
        if any(_fewest_edits(item[k:k + 64], text) <= budget(item) for k in range(max(len(item) - 63, 1)))
    }
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = find_leaks(documents(spark, texts), benchmark, block_bytes).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert 10 < len(expected) < 30


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(documents(spark, ["x"]), none).count() == 0
    assert drop_leaked(documents(spark, ["x"]), none).count() == 1
    some = spark.createDataFrame([(1, "letters " * 20)], "item_id bigint, text string")
    assert find_leaks(documents(spark, []), some).count() == 0


def test_texts_that_share_less_than_a_window_stay(spark):
    rng = random.Random(3)
    items = [sentence(rng, 30) for _ in range(8)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents(spark, [items[2][:22], items[5][:16], None]).coalesce(1)
    assert find_leaks(docs, benchmark, 500).count() == 0
    assert drop_leaked(docs, benchmark, 500).count() == 3
