import random

from tarmac.llm import line_templates
from tarmac.llm.line_templates import drop_recurring_lines
from tests.llm.texts import ODD_TEXTS, documents, sentence


def test_templates_go_and_copied_documents_stay(spark):
    rng = random.Random(3)
    texts = []
    for k in range(60):
        own = [sentence(rng, rng.randint(5, 12)) for _ in range(4)]
        # Made-up boilerplate: one line with variable numbers, one that never changes.
        own.insert(rng.randrange(5), f"Page {k} of {k + 7} printed on 2024-01-{k:02} at noon")
        if k % 2:
            own.append("All rights reserved.")
        texts.append("\n".join(own))
    copied = "\n".join(sentence(rng, 9) for _ in range(5))
    texts += [copied] * 50 + ODD_TEXTS
    docs = documents(spark, texts)
    out = drop_recurring_lines(docs)
    assert out.columns == docs.columns + ["n_lines", "n_dropped"]
    got = {r["doc_id"]: r for r in out.collect()}
    for i, text in enumerate(texts):
        if i < 60:
            left = [x for x in text.split("\n") if not x.startswith("Page ") and x != "All rights reserved."]
            assert got[i]["text"] == "\n".join(left)
            assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(text.split("\n")), len(text.split("\n")) - len(left))
        else:
            assert (got[i]["text"], got[i]["n_dropped"]) == (text, 0)


def test_lines_that_share_only_their_first_words_stay(spark):
    rng = random.Random(4)
    texts = ["of the and " + sentence(rng, 4) + "\n" + sentence(rng, 6) for _ in range(60)]
    assert drop_recurring_lines(documents(spark, texts)).where("n_dropped > 0").count() == 0
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_a_line_goes_however_often_copies_or_a_document_repeat_it(spark):
    rng = random.Random(5)
    common = "Subscribe to our weekly letter"
    texts = ["\n".join([common, sentence(rng, 9), common, sentence(rng, 9), common]) for _ in range(40)]
    copied = [sentence(rng, 9) for _ in range(4)]
    texts += ["\n".join([common, *copied])] * 200
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert not any(common in text for text in got.values())
    assert all(got[i] == "\n".join(copied) for i in range(40, 240))


def test_a_long_block_goes_from_unrelated_documents(spark):
    rng = random.Random(6)
    block = [sentence(rng, 9) for _ in range(10)]
    own = [[sentence(rng, 9) for _ in range(4 + 6 * (k % 2))] for k in range(200)]
    docs = documents(spark, ["\n".join(block + lines) for lines in own])
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert got == {k: "\n".join(lines) for k, lines in enumerate(own)}


def test_edited_copies_count_as_one_document(spark):
    rng = random.Random(7)
    words = sentence(rng, 200).split(" ")
    texts = []
    for _ in range(300):
        edited = list(words)
        for at in rng.sample(range(200), 5):
            edited[at] = sentence(rng, 1)
        texts.append("\n".join(" ".join(edited[k:k + 20]) for k in range(0, 200, 20)))
    assert drop_recurring_lines(documents(spark, texts)).where("n_dropped > 0").count() == 0


def test_templates_that_begin_alike_all_go(spark):
    rng = random.Random(8)
    name = lambda: sentence(rng, 1, "mnopqrst")
    day = lambda: rng.choice(["Monday", "Tuesday", "Friday", "Sunday"])
    made = [
        lambda: f"This page was written by {name()} for all our readers on {day()}",
        lambda: f"This page was last changed after a review that {name()} led {day()}",
        lambda: f"This page was moved here from the old archive of {name()} last {day()}",
        lambda: f"This page was printed at the office in {name()} and sent {day()}",
    ]
    own = [sentence(rng, 9) for _ in range(190)]
    kinds = [0] * 40 + [1] * 40 + [2] * 40 + [3] * 40 + [0] * 30
    docs = documents(spark, [f"{made[kind]()}\n{line}" for kind, line in zip(kinds, own, strict=True)])
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert got == dict(enumerate(own))


def test_short_lines_go_and_blank_lines_and_numbers_stay(spark):
    rng = random.Random(9)
    own = [f"{sentence(rng, 9)}\n\n{k + 1000}" for k in range(40)]
    docs = documents(spark, [f"Read more\n{lines}\nTop\nPage {k}" for k, lines in enumerate(own)])
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert got == dict(enumerate(own))


def test_code_keeps_its_brackets(spark):
    rng = random.Random(10)
    code = [f"def {sentence(rng, 1, 'ijklmnop')}({sentence(rng, 1)}) {{\n    {sentence(rng, 6)};\n    }}\n}}\n---" for k in range(40)]
    docs = documents(spark, [f"Read more\n{lines}" for lines in code])
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert got == dict(enumerate(code))


def test_short_lines_need_more_documents_in_a_large_table(spark, monkeypatch):
    rng = random.Random(11)
    monkeypatch.setattr(line_templates, "SHORT_LINES_ONE_IN", 4)
    texts = [sentence(rng, 9) + "\n" + ("Thank you" if k < 30 else "Read more") + ("\nAll rights are reserved here" if k < 25 else "") for k in range(160)]
    got = {r["doc_id"]: r["text"].split("\n")[1:] for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert got == {k: ["Thank you"] if k < 30 else [] for k in range(160)}
