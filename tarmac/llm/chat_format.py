"""Chat conversations as training strings with a loss mask.

A message is a list of typed parts. A visitor flattens them in order: text is
kept, and each image, audio clip or document becomes a numbered placeholder,
while its reference and the number of tokens it expands to are recorded.

The template is ``<|turn|>role<|says|>content<|end|>`` for every turn. Control
strings inside a role or a text get a backslash after their first character and
backslashes are doubled, which ``unescape`` undoes exactly, so no text can open
or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: What follows "<" or "[" in control strings: this template's own markers and
#: the sentence and instruction marks that common chat tokenizers reserve.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\])"

#: One content part. ``size`` counts pixels' patches, audio frames or pages.
PART_TYPE = "array<struct<kind:string,text:string,ref:string,size:bigint>>"

#: Tokens that one patch, frame or page expands to.
TOKENS_PER_UNIT = {"image": 1, "audio": 1, "document": 512}


def escape(text: Column) -> Column:
    """``text`` with control strings broken up, reversibly."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])" + CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    joined = F.regexp_replace(text, r"([<\[])\\" + CONTROL_TAIL, "$1")
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A message's parts when it holds nothing but text; null counts as empty."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("size"),
        )
    ).cast(PART_TYPE)


def flatten_parts(parts: Column) -> Column:
    """The message's content: escaped texts and placeholders, in their order.

    The k-th part of a message, when it isn't text, becomes ``<|kind:k|>``. A
    part of unknown kind is treated as an attachment of that kind.
    """

    def visit(part: Column, k: Column) -> Column:
        kind = F.coalesce(part["kind"], F.lit("text"))
        place = F.concat(F.lit("<|"), escape(kind), F.lit(":"), k.cast("string"), F.lit("|>"))
        return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(place)

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(PART_TYPE)), visit), "")


def attachments(parts: Column, tokens_per_unit: dict[str, int] = TOKENS_PER_UNIT) -> Column:
    """``part, kind, ref, tokens`` of every part that isn't text."""
    rates = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])

    def record(part: Column, k: Column) -> Column:
        units = F.coalesce(part["size"], F.lit(1))
        rate = F.coalesce(F.try_element_at(rates, part["kind"]), F.lit(1))
        return F.struct(
            k.alias("part"), part["kind"].alias("kind"), part["ref"].alias("ref"),
            (units * rate).cast("bigint").alias("tokens"),
        )

    found = F.transform(F.coalesce(parts, F.array().cast(PART_TYPE)), record)
    return F.filter(found, lambda a: F.coalesce(a["kind"], F.lit("text")) != "text")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training string per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``parts``
    (``PART_TYPE``) or ``text``; other columns are ignored. Turns are ordered
    by ``turn`` (nulls last), then role and content; null roles and texts count
    as empty; repeated rows are repeated turns. Returns ``conv_id``,
    ``formatted``, ``loss_spans`` (``start`` and ``length`` in code points of
    the content of every turn whose role is ``learn_from``, and that turn's
    number from 0) and ``attachments``. An empty table gives an empty result.
    """
    parts = F.col("parts") if "parts" in turns.columns else text_parts(F.col("text"))
    flat = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        flatten_parts(parts).alias("content"), attachments(parts).alias("attached"),
    ).select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("last"), "turn", "role", "content", "attached",
            F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("opening"),
        ).alias("t"),
    )
    # Where each turn's content ends, from a running sum that never looks back.
    in_order = Window.partitionBy("conv_id").orderBy("t")
    length = F.char_length("t.content").cast("long")
    end = F.sum(F.char_length("t.opening") + length + len(END)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
    numbered = flat.select("conv_id", F.struct(
        (F.row_number().over(in_order) - 1).alias("number"), (end - length).alias("start"), length.alias("length"), "t",
    ).alias("n"))
    ordered = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("n")).alias("n"))
    learned = F.filter("n", lambda n: n["t"]["role"] == learn_from)
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("n", lambda n: F.concat(n["t"]["opening"], n["t"]["content"], F.lit(END))), "").alias("formatted"),
        F.transform(learned, lambda n: F.struct(
            n["start"].cast("int").alias("start"), n["length"].cast("int").alias("length"), n["number"].alias("turn")
        )).alias("loss_spans"),
        F.flatten(F.transform("n", lambda n: F.transform(
            n["t"]["attached"], lambda a: F.struct(n["number"].alias("position"), a.alias("attachment"))
        ))).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a training string: an array of ``role, text``, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
            unescape(F.substring_index(p, SAYS, -1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between.

    A span ends where its turn does, so each is read from the end of that turn
    instead of counting characters from the start of the conversation.
    """
    both = F.array(F.struct(F.split(formatted, r"<\|end\|>").alias("turns"), spans.alias("spans")))
    # Inside the outer function the turns are at hand, and not split again for each span.
    return F.transform(both, lambda b: F.array_join(F.transform(
        b["spans"], lambda s: unescape(F.right(F.get(b["turns"], s["turn"]), s["length"]))
    ), ""))[0]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from its training string.

    ``turns_sha256`` covers role, newline, text and newline of every turn, and
    ``loss_sha256`` the text under the loss mask; lengths are in code points.
    """
    out = format_conversations(turns)
    read = out.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    told = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
