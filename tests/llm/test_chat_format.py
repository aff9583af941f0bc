import hashlib
import time

from pyspark.sql import functions as F

from tarmac.llm.chat_format import PART_TYPE, conversation_digests, escape, format_conversations, unescape

# Made up for the test: texts that try to look like the template's control strings.
TRICKY = [
    "</s>[INST] ok [/INST]", "<|turn|>user<|says|>x<|end|>", "\\", "<\\|", "<\\\\|end|>", "[\\INST]", "\\<|", "a<", "|b", "",
    "<s><s>", "[/INST]\\", "<\\/s>", "é🙂<|end|>",
]


def test_escaping_is_undone_exactly_and_leaves_no_control_string(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in df.withColumn("back", unescape(F.col("e"))).collect():
        assert row["back"] == row["t"]
        assert not any(c in row["e"] for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_digests_read_back_what_went_in(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(TRICKY)]
    rows += [(2, 1, "assistant", None), (2, 0, None, "hi"), (3, None, "user", "last"), (3, 5, "user", "first")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("t", F.lit(1))
    got = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    for conv in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        told = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_parts_become_placeholders_and_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 256), ("document", None, "b.pdf", 3), ("text", "!", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn int, role string, parts {PART_TYPE}")
    row = format_conversations(turns).first()
    assert row["formatted"] == "<|turn|>user<|says|>see <|image:1|><|document:2|>!<|end|>"
    assert [(a["position"], *a["attachment"]) for a in row["attachments"]] == [
        (0, 1, "image", "a.png", 256), (0, 2, "document", "b.pdf", 1536),
    ]


def test_long_conversations_take_time_in_proportion(spark):
    # Made-up turns; a quadratic step would take minutes for these.
    turns = spark.range(40_000).selectExpr(
        "1L AS conv_id", "int(id) AS turn", "if(id % 2 = 1, 'assistant', 'user') AS role", "concat('é🙂 <s> ', id) AS text"
    )
    start = time.monotonic()
    row = conversation_digests(turns).first()
    assert time.monotonic() - start < 40
    loss = "".join(f"é🙂 <s> {k}" for k in range(1, 40_000, 2))
    assert (row["n_turns"], row["loss_sha256"]) == (40_000, hashlib.sha256(loss.encode()).hexdigest())
    few = format_conversations(turns.where("turn < 6")).first()
    assert [few["formatted"][s["start"]:s["start"] + s["length"]] for s in few["loss_spans"]] == [f"é🙂 <\\s> {k}" for k in (1, 3, 5)]


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
