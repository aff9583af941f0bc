"""Ranked search for many queries at once, with sums that queries share made once.

A document's score for a query adds up one value per query term, so terms that
several queries have in common can be added up once for all of them. The shared
sets are mined first: each query is its terms, the most widespread ones first,
and neighbours that stand side by side in two or more queries become one node,
round after round. What results is a graph in which every node is the sum of two
earlier ones and every query the sum of a few nodes.

Documents are read once. What is kept of each is its length and how often it
holds each query term. After the counts over all documents are known, tasks work
through these records in batches: they fill in the terms' values, add along the
graph and keep each query's best documents. Only those are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.shared import saved, table
from tarmac.llm.text_arrays import text_slices, words

#: Bytes of query text that are searched for in one scan of the documents.
QUERY_BYTES = 32 << 20
#: Partial sums that a task holds at once, of 8 bytes each.
SUMS_AT_ONCE = 1 << 22
#: A query's candidates are first ranked in so many parts.
PARTS = 32

#: Terms are runs of ASCII letters, digits and all bytes of other characters; the rest counts as space.
_SPACED = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)
_LAST = 2**63 - 1


class SharedSums(NamedTuple):
    """Nodes are numbered leaves first. ``leaves`` has each leaf's term.

    ``pairs`` has the two nodes that each further node adds up, and ``rounds`` how
    many nodes there were after each round. ``parts`` lists the nodes of one query
    after the other, each query's beginning at ``starts``.
    """

    leaves: np.ndarray
    pairs: np.ndarray
    rounds: list[int]
    parts: np.ndarray
    starts: np.ndarray


def terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, last row + 1, the hashes of all terms of these rows, and the rows' offsets in them."""
    for first, last, data, offsets in text_slices(column):
        yield first, last, *words(_SPACED[data], offsets)


def share_sums(queries: list[list[int]]) -> SharedSums:
    """Find the sets of terms that queries have in common. No query may be empty.

    A term that a query repeats has one leaf for each time, so that two queries
    with the same repeats share those too.
    """
    numbered = []
    for query in queries:
        seen: Counter = Counter()
        for term in query:
            seen[term] += 1
            numbered.append((term, seen[term]))
    spread = Counter(numbered)
    ranked = sorted(spread, key=lambda leaf: (-spread[leaf], leaf))
    number = {leaf: i for i, leaf in enumerate(ranked)}
    rest, at = [], 0
    for query in queries:
        rest.append(sorted(number[leaf] for leaf in numbered[at:at + len(query)]))
        at += len(query)

    pairs: list[tuple[int, int]] = []
    rounds = [len(ranked)]
    while True:
        common = Counter(pair for nodes in rest for pair in zip(nodes, nodes[1:]))
        made: dict[tuple[int, int], int] = {}
        for q, nodes in enumerate(rest):
            left, i = [], 0
            while i < len(nodes):
                here = common[tuple(nodes[i:i + 2])] if i + 1 < len(nodes) else 0
                # A more widespread pair that begins with the second node goes first.
                if here > 1 and here >= common.get(tuple(nodes[i + 1:i + 3]), 0):
                    pair = (nodes[i], nodes[i + 1])
                    left.append(made.setdefault(pair, rounds[-1] + len(made)))
                    i += 2
                else:
                    left.append(nodes[i])
                    i += 1
            rest[q] = left
        if not made:
            break
        pairs.extend(made)
        rounds.append(rounds[-1] + len(made))
    lengths = [len(nodes) for nodes in rest]
    return SharedSums(
        np.array([term for term, _ in ranked]), np.array(pairs, np.int64).reshape(-1, 2), rounds,
        np.array([node for nodes in rest for node in nodes]), np.cumsum([0, *lengths[:-1]]),
    )


def query_sums(values: np.ndarray, shared: SharedSums) -> np.ndarray:
    """One row per query: the sum of its terms' rows of ``values``, repeats included."""
    leaves = shared.rounds[0]
    sums = np.empty((shared.rounds[-1], values.shape[1]), values.dtype)
    sums[:leaves] = values[shared.leaves]
    for first, last in zip(shared.rounds, shared.rounds[1:]):
        a, b = shared.pairs[first - leaves:last - leaves].T
        sums[first:last] = sums[a] + sums[b]
    return np.add.reduceat(sums[shared.parts], shared.starts, axis=0)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: each document's length in terms and the ``vocabulary`` it holds.

    ``vocabulary`` has sorted term hashes, and ``terms`` gives places in it. Two
    terms have the same hash with a chance of one in 2**64.
    """
    size = len(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, offsets in terms(batch.column(1)):
                place = np.searchsorted(vocabulary, hashes)
                known = np.flatnonzero(vocabulary[np.minimum(place, size - 1)] == hashes)
                row = np.searchsorted(offsets, known, "right") - 1
                cell, counts = np.unique(row * size + place[known], return_counts=True)
                starts = pa.array(np.searchsorted(cell, np.arange(last - first + 1) * size).astype(np.int32))
                yield pa.record_batch([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(starts, pa.array((cell % size).astype(np.int32))),
                    pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32))),
                ], ["doc_id", "n", "terms", "counts"])

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id")
    return docs.select(key, "text").mapInArrow(work, "doc_id long, n long, terms array<int>, counts array<int>")


def collection_counts(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and how many documents hold each vocabulary term."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            n = batch.column(0).to_numpy()
            total[:size] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
            total[size:] += [np.count_nonzero(n), n.sum()]
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["i", "value"])

    # As many rows as the queries have terms.
    rows = counted.select("n", "terms").mapInArrow(work, "i long, value long").groupBy("i").agg(F.sum("value")).collect()
    total = np.zeros(size + 2, np.int64)
    for i, value in rows:
        total[i] = value
    return int(total[size]), int(total[size + 1]), total[:size]


class _Best:
    """The ``k`` best documents of each query among those offered so far; equal scores go by id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score, self.doc = np.zeros(queries, np.int64), np.full(queries, -_LAST - 1)  # to be beaten
        self.rows = np.zeros((3, 0), np.int64)  # query, score, document
        self.waiting: list[np.ndarray] = []

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        least = self.score[:, None]
        query, at = np.nonzero((scores > least) | ((scores == least) & (docs < self.doc[:, None])))
        self.waiting.append(np.stack([query, scores[query, at], docs[at]]))
        if sum(rows.shape[1] for rows in self.waiting) > len(self.score) * self.k:
            self.settle()

    def settle(self) -> None:
        rows = np.concatenate([self.rows, *self.waiting], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.k - 1]
        self.score[last[0]], self.doc[last[0]] = last[1], last[2]
        self.rows, self.waiting = rows[:, rank < self.k], []


def best_documents(counted: DataFrame, queries: pa.Array, shared: SharedSums, size: int, k: int) -> DataFrame:
    """``item_id, doc_id, score``: every task's ``k`` best documents of each query."""
    documents, length, holding = collection_counts(counted, size)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding])
    step = max(1, SUMS_AT_ONCE // (shared.rounds[-1] + size))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(shared.starts), k)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                docs, n = part.column(0).to_numpy(), part.column(1).to_numpy()
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                row = np.repeat(np.arange(len(docs)), pc.list_value_length(part.column(2)).to_numpy())
                m = 75 + 25 * n * documents // max(length, 1)
                values = np.zeros((size, len(docs)), np.int64)
                values[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
                best.offer(query_sums(values, shared), docs)
        best.settle()
        query, score, doc = best.rows
        yield pa.record_batch([queries.take(pa.array(query)), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    kind = {"int64": "long", "int32": "int", "null": "long"}.get(str(queries.type), "string")
    return counted.mapInArrow(work, f"item_id {kind}, doc_id long, score long")


def _query_groups(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the queries, in groups of about ``QUERY_BYTES``; texts of one id are joined."""
    ids, texts, held = [], [], 0
    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").distinct().orderBy("item_id", "text").toLocalIterator():
        if ids and ids[-1] == item_id:
            texts[-1] += " " + text
        else:
            if held >= QUERY_BYTES:
                yield ids, texts
                ids, texts, held = [], [], 0
            ids.append(item_id)
            texts.append(text)
        held += len(text)
    if ids:
        yield ids, texts


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased. Rarer terms weigh more, and repeats in a document count less and
    less, the longer the document the less. Scores are whole numbers, so they are
    the same on every run. Equal scores go by ascending ``doc_id``, a null one last.

    Documents without terms are not found, nor counted in the averages. An item
    without terms or matches has no rows. Repeated items count once, and different
    texts of one ``item_id`` are one query. Documents are scanned once for each
    32 MB of items; other columns are ignored.
    """
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    for ids, texts in _query_groups(items):
        queries = []
        for _, _, hashes, offsets in terms(pa.array(texts, pa.large_string())):
            queries += np.split(hashes, offsets[1:-1])
        some = [i for i, query in enumerate(queries) if len(query)]
        if not some:
            continue
        vocabulary = np.unique(np.concatenate([queries[i] for i in some]))
        shared = share_sums([np.searchsorted(vocabulary, queries[i]).tolist() for i in some])
        counted = saved(count_terms(docs, vocabulary))
        found = found.union(best_documents(counted, pa.array([ids[i] for i in some]), shared, len(vocabulary), k))

    def top(rows: DataFrame, *parts) -> DataFrame:
        by_score = Window.partitionBy("item_id", *parts).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    # Every task sends k rows per item, so their number grows with the corpus.
    best = top(top(found, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).drop("rank"))
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best ``documents`` for each ``benchmark`` item."""
    return ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
