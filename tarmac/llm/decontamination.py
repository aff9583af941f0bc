"""Benchmark passages inside training documents.

A passage counts as leaked when a window of ``WINDOW`` letters of a benchmark
item occurs in a document with few edits. By the q-gram lemma, two strings of w
letters within e edits share at least w + 1 - q * (e + 1) of their q-grams, and
these lie on diagonals at most e apart. So shared q-grams are counted per item
in overlapping bands of diagonals, regions with enough of them are retained,
and a banded alignment decides.

Only letters and digits are compared, in lower case for A-Z, so changes of
spacing and punctuation cost no edits. The benchmark goes to every task. One of
more than ``BLOCK_BYTES`` is cut into blocks. Then all documents are scanned once
for runs of letters that share enough q-grams with the whole benchmark, of which
only a bit map is sent, and the blocks meet the few documents that have one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import saved, table
from tarmac.llm.text_arrays import BYTE_CODES, RunHashes, text_slices

WINDOW = 64
GRAM = 12
EDIT_SHARE = 0.05

#: Items with fewer letters are too common to be told from other text.
LEAST_LETTERS = 32

#: Bytes of benchmark text that are sent to the tasks at once, about.
BLOCK_BYTES = 2_000_000

#: The largest bit map of q-grams, 128 MB. Beyond 100 MB of benchmark more documents
#: pass it by chance; results stay the same.
MOST_BITS = 1 << 30

_LETTER = np.zeros(256, bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

MATCHES = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts, where they lie in ``data``, and the texts' offsets."""
    at = np.flatnonzero(_LETTER[data])
    return _LOWER[data[at]], at, np.searchsorted(at, offsets)


def _grams(letters: np.ndarray) -> np.ndarray:
    start = np.arange(max(len(letters) - GRAM + 1, 0))
    return RunHashes(letters, BYTE_CODES)(start, start + GRAM)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Where each q-gram of a block of benchmark items occurs."""

    item_ids: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray  # sorted, each once
    places: np.ndarray  # their positions in ``letters``, gram by gram
    bounds: np.ndarray
    seen: np.ndarray  # which low bits occur at all

    @property
    def windows(self) -> np.ndarray:
        return np.minimum(np.diff(self.offsets), WINDOW)

    @property
    def budgets(self) -> np.ndarray:
        return (self.windows * EDIT_SHARE).astype(int)

    @property
    def needs(self) -> np.ndarray:
        """Fewest q-grams that each item's window shares with a text within its budget."""
        return np.maximum(self.windows + 1 - GRAM * (self.budgets + 1), 1)


def index_items(item_ids: list[int], texts: list[str]) -> BenchmarkIndex:
    column = pa.array(texts, pa.large_string())
    _, _, data, offsets = next(text_slices(column, 1 << 60, len(texts)))
    letters, _, at = _letters(data, offsets)
    hashes = _grams(letters)
    item = np.searchsorted(at, np.arange(len(hashes)), "right") - 1
    inside = np.flatnonzero((np.arange(len(hashes)) + GRAM <= at[item + 1]) & (np.diff(at)[item] >= LEAST_LETTERS))
    order = inside[np.argsort(hashes[inside], kind="stable")]
    grams, first = np.unique(hashes[order], return_index=True)
    seen = np.zeros(1 << max(16, int(np.ceil(np.log2(len(grams) * 16 + 1)))), bool)
    seen[grams & np.uint64(len(seen) - 1)] = True
    return BenchmarkIndex(np.array(item_ids), letters, at, grams, order, np.append(first, len(order)), seen)


def _edits(item: np.ndarray, window: np.ndarray, text: np.ndarray, band: int) -> np.ndarray:
    """Fewest edits that turn each item window into a run of its text.

    ``item`` has a row of letters per case, ``window`` how many of them count,
    and ``text`` the letters from ``band`` before the expected start on.
    """
    width = 2 * band + 1
    slope = np.arange(width)
    cost = np.zeros((len(item), width), np.int32)
    out = np.zeros(len(item), np.int32)
    for i in range(item.shape[1]):
        step = cost + (text[:, i:i + width] != item[:, i:i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - slope, axis=1) + slope
        ended = window == i + 1
        out[ended] = cost[ended].min(axis=1)
    return out


def find_passages(data: np.ndarray, offsets: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, ...]:
    """Text, item, first and last byte + 1, and edits of each leaked item in each text."""
    nothing = (np.zeros(0, np.int64),) * 5
    letters, at, bounds = _letters(data, offsets)
    hashes = _grams(letters)
    maybe = np.flatnonzero(index.seen[hashes & np.uint64(len(index.seen) - 1)])
    if not len(maybe) or not len(index.grams):
        return nothing
    gram = np.minimum(np.searchsorted(index.grams, hashes[maybe]), len(index.grams) - 1)
    found = index.grams[gram] == hashes[maybe]
    where, gram = maybe[found], gram[found]
    text = np.searchsorted(bounds, where, "right") - 1
    whole = where + GRAM <= bounds[text + 1]
    where, gram, text = where[whole], gram[whole], text[whole]
    copies = index.bounds[gram + 1] - index.bounds[gram]
    place = index.places[
        np.arange(copies.sum()) + np.repeat(index.bounds[gram] - np.cumsum(copies) + copies, copies)
    ]
    where, text = np.repeat(where, copies), np.repeat(text, copies)
    item = np.searchsorted(index.offsets, place, "right") - 1

    # Bands of 2 * reach diagonals, each half over the next one.
    reach = max(int(index.budgets.max()), 1)
    half = (where - place) // reach
    where, text, place, item = (np.tile(x, 2) for x in (where, text, place, item))
    band = np.concatenate([half, half - 1])
    order = np.lexsort((where, band, item, text))
    where, text, place, item, band = (x[order] for x in (where, text, place, item, band))
    window, budget = index.windows[item], index.budgets[item]
    other = np.arange(len(where)) + index.needs[item] - 1
    inside = np.flatnonzero(other < len(where))
    other = other[inside]
    near = (
        (text[other] == text[inside]) & (item[other] == item[inside]) & (band[other] == band[inside])
        & (where[other] - where[inside] <= window[inside] - GRAM + reach)
    )
    first, last = inside[near], other[near]
    if not len(first):
        return nothing

    # The item's window from the first shared q-gram on, and the text where it should be.
    begin = np.clip(place[first], index.offsets[item[first]], index.offsets[item[first] + 1] - window[first])
    start = where[first] - place[first] + begin
    padded = np.concatenate([np.zeros(WINDOW + reach, np.uint8), letters, np.zeros(2 * (WINDOW + reach), np.uint8)])
    items = np.concatenate([index.letters, np.zeros(WINDOW, np.uint8)])
    edits = np.full(len(first), WINDOW)
    pair = text[first] * len(index.item_ids) + item[first]
    _, lead = np.unique(pair, return_index=True)
    rest = np.ones(len(first), bool)
    rest[lead] = False
    for turn in range(2):
        # Most leaks show in their first region; only pairs without one need all regions.
        own = lead if not turn else np.flatnonzero(rest & ~np.isin(pair, pair[edits <= budget[first]]))
        for part in np.array_split(own, len(own) // 5000 + 1):
            if len(part):
                edits[part] = _edits(
                    items[begin[part][:, None] + np.arange(WINDOW)], window[first[part]],
                    padded[start[part][:, None] + np.arange(WINDOW + 2 * reach) + WINDOW], reach,
                )
    leaked = np.isin(pair, pair[edits <= budget[first]])
    pair, first, last, edits = pair[leaked], first[leaked], last[leaked], edits[leaked]
    if not len(pair):
        return nothing
    order = np.argsort(pair, kind="stable")
    pair, head = np.unique(pair[order], return_index=True)
    low = np.minimum.reduceat(where[first][order], head)
    high = np.maximum.reduceat(where[last][order], head) + GRAM - 1
    return (
        pair // len(index.item_ids), pair % len(index.item_ids), at[low], at[high] + 1,
        np.minimum.reduceat(edits[order], head),
    )


def _matcher(index: BenchmarkIndex) -> Callable:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                text, item, low, high, edits = find_passages(data, offsets, index)
                if len(text):
                    # Positions are told in characters: bytes that don't continue one.
                    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    begin = heads[offsets[text]]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(first + text)), pa.array(index.item_ids[item]),
                         pa.array(heads[low] - begin), pa.array(heads[high] - begin), pa.array(edits.astype(np.int64))],
                        names=["doc_id", "item_id", "start", "end", "edits"],
                    )

    return match


def _cleaner(index: BenchmarkIndex) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for first, _, data, offsets in text_slices(batch["text"]):
                keep[first + find_passages(data, offsets, index)[0]] = False
            yield batch.filter(pa.array(keep))

    return clean


def _sieve(indexes: Iterator[BenchmarkIndex], size: int) -> Callable:
    """Lets texts through in which some run of letters may be a window of any of the items.

    ``size`` is the number of bytes of all items.
    """
    bits = min(MOST_BITS, 1 << max(16, (16 * size).bit_length()))
    seen, need = np.zeros(bits // 8, np.uint8), WINDOW
    for index in indexes:
        low = index.grams & np.uint64(bits - 1)
        np.bitwise_or.at(seen, low >> np.uint64(3), (1 << (low & np.uint64(7))).astype(np.uint8))
        long_enough = np.diff(index.offsets) >= LEAST_LETTERS
        need = min(need, int(index.needs[long_enough].min(initial=WINDOW)))
    # The last shared q-gram of a window starts at most so far behind the first.
    reach = WINDOW - GRAM + int(WINDOW * EDIT_SHARE)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for first, _, data, offsets in text_slices(batch["text"]):
                letters, _, at = _letters(data, offsets)
                low = _grams(letters) & np.uint64(bits - 1)
                where = np.flatnonzero(seen[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                text = np.searchsorted(at, where, "right") - 1
                start, end = where[:max(len(where) - need + 1, 0)], where[need - 1:]
                near = (end - start <= reach) & (text[:len(start)] == text[need - 1:])
                keep[first + text[:len(start)][near]] = True
            yield batch.filter(pa.array(keep))

    return sift


def _items(benchmark: DataFrame, block_bytes: int) -> tuple[DataFrame, int, int]:
    """Items with a text, their bytes, and the number of blocks they make."""
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("bigint"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return items, size, -(-size // block_bytes)


def benchmark_blocks(items: DataFrame, blocks: int) -> Iterator[BenchmarkIndex]:
    """Indexes over all items, one block at a time."""
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()
        if rows:
            rows.sort()
            yield index_items([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every benchmark item that leaked into a document.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the
    text that hold the shared regions) and ``edits`` of the best window, one
    row for each document and item. Items with fewer than ``LEAST_LETTERS``
    letters, null texts and empty tables give no rows; other columns are
    ignored. A repeated item or document repeats its rows only if its id or
    text differs.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    items, size, blocks = _items(benchmark, block_bytes)
    indexes = benchmark_blocks(items, blocks)
    if blocks > 1:
        texts = saved(texts.mapInArrow(_sieve(indexes, size), texts.schema))
        # Each block's leaks are stored before the next index is made.
        found = [saved(texts.mapInArrow(_matcher(index), MATCHES)) for index in benchmark_blocks(items, blocks)]
    else:
        found = [texts.mapInArrow(_matcher(index), MATCHES) for index in indexes]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay.

    With a benchmark of several blocks, leaked texts are told by a 64-bit hash.
    """
    items, _, blocks = _items(benchmark, block_bytes)
    if blocks > 1:
        key = F.xxhash64("text")
        leaked = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, block_bytes).select("doc_id").distinct()
        return docs.join(leaked.withColumnRenamed("doc_id", "_leaked"), key == F.col("_leaked"), "left_anti")
    for index in benchmark_blocks(items, blocks):
        docs = docs.mapInArrow(_cleaner(index), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` that leaked into the ``documents`` table."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
