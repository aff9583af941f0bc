"""Recurring lines, found as templates and dropped across documents.

Lines go down a tree of fixed depth, as log parsers do: first by their number
of words, then by their leading words, where a word with a digit counts as a
variable field. A leaf's template has the word that most of its lines share at
each further position, and a variable field where there is none. A line belongs
to the template if it agrees on enough of those words. The leaf's other lines
vote again, or are parted by a word first if they have too few in common, until
no group is left that is large enough to recur.

What counts is how many unrelated documents a template occurs in. A group of
copies, edited ones included, counts as one document. Lines that only occur in
copies stay, and so does one whole copy once near-duplicates are removed.

Copies are found by their word pairs. A document's sketch has the smallest
hashes of its pairs, and several min-hashes of the sketch lead to candidates,
whose sketches are then compared. A block of lines that unrelated documents
share is not enough to make them copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.shared import saved, table

#: Hashes in a document's sketch, pairs of min-hashes that lead to candidates, and
#: the share of word pairs that copies have in common.
SKETCH = 64
BANDS = 8
ALIKE = 0.7

#: Words behind the word count that lead to a leaf.
DEPTH = 3

#: Unrelated documents from which a template is recurring.
LEAST_DOCUMENTS = 20

#: The same for lines of up to ``DEPTH`` words, if it is more: one in so many documents.
#: Unrelated authors write the same short lines, the more of them the larger the corpus.
SHORT_LINES_ONE_IN = 2000

#: Share of the words behind the leading ones on which a line has to agree.
AGREEMENT = 0.6

#: Leaves up to which their list is sent to every task, at 16 bytes each. A
#: longer list is joined by a shuffle of the lines.
FEW_LEAVES = 200_000

LINE_BREAK = "\n"


def _masked(text: Column) -> Column:
    """``text`` with ``<*>`` for each word that has a digit."""
    return F.regexp_replace(text, r"(?<![^ ])[^ \d]*+\d[^ ]*", "<*>")


def _document(text: str = "text") -> Column:
    """The same number for exact copies of a text."""
    return F.xxhash64(text)


def _min_hash(values: str, k: int) -> Column:
    """The smallest of the values' hashes, by the ``k``-th hash function."""
    return F.array_min(F.transform(values, lambda value: F.xxhash64(value, F.lit(k))))


def copy_groups(docs: DataFrame) -> DataFrame:
    """``node, component`` of every text that has edited copies: its number and its group's."""
    words = docs.where("text is not null").select(_document().alias("node"), F.split("text", "[ \n]+").alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda one, after: F.xxhash64(one, after))
    sketches = saved(
        words.select("node", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH).alias("sketch"))
        .dropDuplicates(["node"])
    )
    least = [_min_hash("sketch", k) for k in range(2 * BANDS)]
    bands = F.array(*[F.xxhash64(F.lit(k), least[2 * k], least[2 * k + 1]) for k in range(BANDS)])
    banded = saved(sketches.select("node", F.explode(bands).alias("band")))
    # Saved, so that Spark can split a band with very many documents in the join.
    pivots = saved(
        banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    )
    linked = saved(
        banded.join(pivots.select("band", "b"), "band").where("node > b").select(F.col("node").alias("a"), "b").distinct()
    )
    for side in ("a", "b"):
        linked = linked.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    # The smallest hashes of both texts together are a fair sample of all their word pairs.
    sample = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.array_intersect("sample", F.array_intersect("sketch_a", "sketch_b"))
    return components(
        linked.withColumn("sample", sample).where(F.size(shared) >= ALIKE * F.size("sample")).select("a", "b")
    )


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """``doc_id, node, line_no, line, leaf`` of every line that has a letter or digit.

    Others, such as closing brackets, are part of what stands around them.
    """
    lines = docs.select(
        "doc_id", _document().alias("node"), F.posexplode(F.split("text", LINE_BREAK)).alias("line_no", "line")
    )
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    leading = _masked(F.substring_index("line", " ", depth))
    # Short lines of nothing but numbers have no fixed word, so only equal ones belong together.
    only_numbers = (spaces < depth - 1) & ~F.col("line").rlike(r"(?<![^ ])[^ \d]++(?![^ ])")
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select(
        "doc_id", "node", "line_no", "line",
        F.xxhash64(spaces, F.when(only_numbers, F.col("line")).otherwise(leading)).alias("leaf"),
    )


def _placed(shapes: DataFrame, least: int, depth: int) -> DataFrame:
    """``leaf, shape, template`` of the shapes whose template may be recurring.

    ``shapes`` has ``leaf``, ``words`` and ``nodes``, the number of texts with it.
    """
    left = shapes.select("leaf", F.xxhash64("words").alias("shape"), "words", "nodes", F.col("leaf").alias("cell"))
    tail = F.slice("words", F.lit(depth + 1), F.greatest(F.size("words") - depth, F.lit(0)))
    agreeing = F.size(F.filter(
        F.transform(tail, lambda w, i: F.coalesce(F.try_element_at("template", i + depth) == w, F.lit(False))),
        lambda same: same,
    ))
    found, again = [], True
    while True:
        votes = (
            left.select("cell", "nodes", F.posexplode("words").alias("position", "word"))
            .where(F.col("position") >= depth)
            .groupBy("cell", "position", "word").agg(F.sum("nodes").alias("votes"))
        )
        fields = votes.groupBy("cell", "position").agg(
            F.max(F.struct("votes", "word")).alias("top"), F.sum("votes").alias("all"),
            F.sum(F.col("votes").cast("double") * F.col("votes")).alias("evenness"),
        )
        half = F.col("top.votes") * 2 >= F.col("all")
        cells = saved(fields.groupBy("cell").agg(
            # The most common word at each position, if half of the lines have it there.
            F.map_from_entries(F.collect_list(F.when(half, F.struct("position", "top.word")))).alias("template"),
            # The position that parts the lines into the fewest groups.
            F.max(F.when(F.col("top.votes") < F.col("all"), F.struct(~half, "evenness", "position")))
            .getField("position").alias("parting"),
        ))
        # Lines that a template left over vote once more together before they are parted.
        stays = F.lit(again) & (F.size("template") >= AGREEMENT * F.size(tail))
        judged = saved(left.join(cells, "cell", "left").select(
            "leaf", "shape", "nodes", "cell", (agreeing >= AGREEMENT * F.size(tail)).alias("fits"),
            F.when(stays, F.col("cell")).otherwise(
                F.xxhash64("cell", "parting", F.get("words", F.col("parting")))
            ).alias("next"),
        ))
        found.append(judged.where("fits").select(
            "leaf", "shape", F.xxhash64("cell", F.lit(len(found))).alias("template")
        ))
        others = judged.where("not fits")
        large = saved(others.groupBy("next").agg(F.sum("nodes").alias("size")).where(F.col("size") >= least))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        others = others.join(large, "next", "left_semi").select("leaf", "shape", "next")
        left = saved(
            left.drop("cell").join(others, ["leaf", "shape"]).withColumnRenamed("next", "cell")
        )
        again = not again


def recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, depth: int = DEPTH) -> DataFrame:
    """``doc_id, line_no`` of all lines whose template recurs across documents."""
    per_node = _lines(docs, depth).select("leaf", "node").distinct()
    busy = saved(per_node.groupBy("leaf").agg(F.count(F.lit(1)).alias("nodes")).where(F.col("nodes") >= least))
    leaves = busy.select("leaf")
    if leaves.count() <= FEW_LEAVES:
        leaves = F.broadcast(leaves)
    found = saved(
        _lines(docs, depth).join(leaves, "leaf", "left_semi")
        .select(
            "doc_id", "node", "line_no", "leaf",
            F.transform(F.split(_masked(F.col("line")), " "), lambda w: F.xxhash64(w)).alias("words"),
        )
    )
    shapes = saved(
        found.select("leaf", "words", "node").distinct()
        .groupBy("leaf", "words").agg(F.count(F.lit(1)).alias("nodes"))
    )
    placed = _placed(shapes, least, depth)
    lines = found.select(
        "doc_id", "line_no", "node", "leaf", F.xxhash64("words").alias("shape"), (F.size("words") <= depth).alias("short")
    )
    told = saved(lines.join(placed, ["leaf", "shape"]).select("doc_id", "line_no", "node", "leaf", "template", "short"))
    enough = F.when(F.col("short"), max(least, docs.count() // SHORT_LINES_ONE_IN)).otherwise(least)
    # Saved, so that Spark can split a very common line in the join below.
    recurring = saved(
        told.select("leaf", "template", "short", "node").distinct().join(copy_groups(docs), "node", "left")
        .select("leaf", "template", "short", F.coalesce("component", "node").alias("origin")).distinct()
        .groupBy("leaf", "template", "short").agg(F.count(F.lit(1)).alias("origins")).where(F.col("origins") >= enough)
    )
    return told.join(recurring.select("leaf", "template"), ["leaf", "template"], "left_semi").select("doc_id", "line_no")


def drop_recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, depth: int = DEPTH) -> DataFrame:
    """``docs`` without the lines whose template recurs across unrelated documents.

    All columns stay; ``n_lines`` and ``n_dropped`` are added, in place of
    columns of these names. ``least`` is the number of unrelated documents from
    which a template is recurring; short lines take more in a large table. Lines
    without a letter or digit are never dropped. A null text stays null and has no
    lines; an empty one is one empty line. Rows that repeat a ``doc_id`` lose the line numbers found in any of
    them, and a row without one loses nothing.
    """
    dropped = recurring_lines(docs, least, depth).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*columns).join(dropped, "doc_id", "left").withColumn("_lines", F.split("text", LINE_BREAK))
    numbers = F.sequence(F.lit(0), F.size("_lines") - 1)
    left = F.array_except(numbers, F.col("_gone"))
    text = F.when(F.col("_gone").isNull() | F.col("text").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), LINE_BREAK)
    )
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines"))
    n_dropped = F.when(F.col("_gone").isNull() | F.col("text").isNull(), 0).otherwise(F.size("_lines") - F.size(left))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in columns],
        n_lines.cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` without lines that recur across documents."""
    return drop_recurring_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_dropped")
