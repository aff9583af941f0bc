"""Removal of passages that repeat anywhere in a corpus, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
in the corpus. Three steps find those strings without sorting every suffix:

1. Each string is filed under the 32 bytes in it with the smallest hash, its
   anchor. Neighbouring strings mostly share their anchor and form a stretch;
   equal strings always have equal anchors. Where whole stretches are equal,
   all but the first are repeats.
2. Stretches that share an anchor but differ are read once more, and only their
   first copies. Parts that no other stretch has are cut off.
3. What is left is indexed column by column (``collection_index``): strings
   whose common prefix reaches the full length stand together in the index,
   and all but the earliest are repeats.

Anchors with very many different stretches would make one large index. Their
strings are grouped by hash instead, one row each, which Spark can combine
early and spread out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.collection_index import collection_index
from tarmac.llm.shared import saved, table
from tarmac.llm.text_arrays import BYTE_CODES, RunHashes, mixed, text_slices

ANCHOR = 32

#: Stretches in one index, about, and the most that one anchor may add to it.
INDEX_SIZE = 2000
CROWDED = 20_000

#: A stretch is packed as start * 2**16 + (strings in it) * 2**8 + offset of the
#: anchor, so ``length`` may be up to 255 + ANCHOR.
_POSITION_BITS = np.uint64((1 << 24) - 1)


def _unpack(span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return span >> 16, (span >> 8) & 255, span & 255


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text number and packed span of every stretch."""
    window = length - ANCHOR + 1
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = RunHashes(data, BYTE_CODES)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = hashes(at, at + ANCHOR)
    # The leftmost smallest hash of each string: minima over blocks, from both sides.
    key = (grams & ~_POSITION_BITS) | (at.astype(np.uint64) & _POSITION_BITS)
    blocks = np.concatenate([key, np.full(-len(key) % window, ~np.uint64(0))]).reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[window - 1: window - 1 + n]) & _POSITION_BITS
    start = np.arange(n)
    anchor = start + ((least.astype(np.int64) - start) & int(_POSITION_BITS))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = start + length <= offsets[1:][text]
    change = np.ones(n + 1, bool)
    change[1:n] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    span = ((first - offsets[text[first]]) << 16) + ((last - first + 1) << 8) + anchor[first] - first
    return grams[anchor[first]], hashes(first, last + length), text[first], span


#: Stands for the content of a stretch that is already known to be a repeat.
_KNOWN = np.iinfo(np.int64).min


def _settle_copies(anchor: np.ndarray, content: np.ndarray, doc_id: np.ndarray, span: np.ndarray) -> None:
    """Mark all but the first of equal stretches in a batch as known repeats, in place.

    They need no comparison any more, so they are filed under any anchor. What a
    large group of copies has in common is then shuffled once per batch instead
    of once per copy.
    """
    order = np.lexsort((span, doc_id, content, anchor))
    one, next_one = order[:-1], order[1:]
    equal = (anchor[one] == anchor[next_one]) & (content[one] == content[next_one])
    # A row that occurs twice is one stretch.
    equal &= (doc_id[one] != doc_id[next_one]) | (span[one] != span[next_one])
    copies = next_one[equal]
    anchor[copies] = mixed((doc_id[copies] + span[copies]).view(np.uint64)).view(np.int64)
    content[copies] = _KNOWN


def _finder(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_slices(batch["text"]):
                anchor, content, text, span = stretches(data, offsets, length)
                found = (anchor.view(np.int64), content.view(np.int64), ids[first + text], span)
                _settle_copies(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in found], names=["anchor", "content", "doc_id", "span"]
                )

    return find


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read stretches sorted by anchor, content and position.

    Gives the repeats (without anchors), and the first of each content whose
    anchor has several (with them), a batch's worth in one row: stored as
    arrays they take a third of the space. At most one stretch waits for the
    next batch.
    """

    def rows(anchor: np.ndarray | None, doc_id: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([v], pa.list_(pa.int64())) for v in (anchor, doc_id, span)], names=["anchor", "doc_id", "span"]
        )

    last = np.zeros((4, 0), np.int64)
    waiting, shared = np.zeros((4, 0), np.int64), False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([batch[c].to_numpy() for c in ("anchor", "content", "doc_id", "span")])
        known = table[1] == _KNOWN
        yield rows(None, table[2, known], table[3, known])
        table = table[:, ~known]
        if not table.shape[1]:
            continue
        joined = np.concatenate([last, table], axis=1)
        same = np.zeros((4, table.shape[1]), bool)
        same[:, table.shape[1] - joined.shape[1] + 1:] = joined[:, 1:] == joined[:, :-1]
        last = table[:, -1:]
        repeat = same[0] & same[1]
        # A row that occurs twice is one stretch.
        again = repeat & ~(same[2] & same[3])
        yield rows(None, table[2, again], table[3, again])
        firsts = np.concatenate([waiting, table[:, ~repeat]], axis=1)
        if firsts.shape[1]:
            pair = firsts[0, 1:] == firsts[0, :-1]
            several = np.append(pair, False) | np.insert(pair, 0, False)
            several[0] |= shared and waiting.shape[1] > 0
            waiting, shared = firsts[:, -1:], bool(several[-1])
            done = firsts[:, :-1][:, several[:-1]]
            yield rows(done[0], done[2], done[3])
    if shared:
        yield rows(waiting[0], waiting[2], waiting[3])


def _reader(length: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the stretches that each text is asked for."""
        for batch in batches:
            wanted = batch["wanted"]
            at = wanted.offsets.to_numpy()
            anchors, spans = (wanted.values.field(k) for k in (0, 1))
            start, count, _ = _unpack(spans.to_numpy())
            end = start + count + length - 1
            ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(at))
            texts = batch["text"].cast(pa.large_binary())
            for low in range(0, batch.num_rows, 500):
                high = min(low + 500, batch.num_rows)
                found = []
                for i in range(low, high):
                    text = texts[i].as_py()
                    found += [text[start[k]:end[k]] for k in range(at[i], at[i + 1])]
                part = slice(at[low], at[high])
                yield pa.RecordBatch.from_arrays(
                    [anchors[part], pa.array(ids[part]), spans[part], pa.array(found, pa.binary())],
                    names=["anchor", "doc_id", "span", "stretch"],
                )

    return read


def _runs(doc_id: np.ndarray, start: np.ndarray) -> pa.Table:
    """Neighbouring repeated strings as packed spans."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    new = np.ones(len(start) + 1, bool)
    # A span has room for 255 strings.
    new[1:-1] = (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + 1) | (start[1:] % 255 == 0)
    edges = np.flatnonzero(new)
    first = edges[:-1]
    return pa.table({"doc_id": doc_id[first], "span": (start[first] << 16) + (np.diff(edges) << 8)})


def _indexer(length: int, parts: int = 4) -> Callable:
    step = -(-(length - ANCHOR + 1) // parts)

    def compare(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        anchor, doc_id, span = (bucket[c].to_numpy() for c in ("anchor", "doc_id", "span"))
        start, count, ahead = _unpack(span)
        texts = bucket["stretch"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        # A string starts up to length - ANCHOR bytes before its anchor. All that start in one
        # part of that range share a run of bytes; a stretch alone with its run has no match there.
        hashes = RunHashes(data, BYTE_CODES)
        low, high = np.full(len(texts), 1 << 20), np.full(len(texts), -1)
        for part in range(parts):
            near = np.maximum(part * step, ahead - count + 1)
            far = np.minimum(part * step + step - 1, ahead)
            own = np.flatnonzero(near <= far)
            begin = at[own] + ahead[own] - part * step
            run = hashes(np.maximum(begin, 0), np.minimum(begin + length - step + 1, len(data)))
            _, key, copies = np.unique(
                run ^ (anchor[own].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True
            )
            own = own[copies[key] > 1]
            low[own], high[own] = np.minimum(low[own], near[own]), np.maximum(high[own], far[own])
        left = np.flatnonzero(high >= 0)
        if not len(left):
            return _runs(doc_id[:0], start[:0])
        begin = at[left] + ahead[left] - high[left]
        size = high[left] - low[left] + length
        offsets = np.concatenate([[0], np.cumsum(size)])
        kept = data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
        text, where, common = collection_index(kept, offsets, length)

        # Strings with the same first `length` bytes stand together.
        whole = common >= length
        groups = np.cumsum(~whole)
        grouped = whole.copy()
        grouped[:-1] |= whole[1:]
        text, where, groups = text[grouped], where[grouped], groups[grouped]
        doc, position = doc_id[left][text], (start + ahead)[left][text] - high[left][text] + where
        order = np.lexsort((position, doc, groups))
        doc, position, groups = doc[order], position[order], groups[order]
        head = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else groups
        first = np.repeat(head, np.diff(np.append(head, len(groups))))
        repeat = (doc != doc[first]) | (position != position[first])
        return _runs(doc[repeat], position[repeat])

    return compare


def _string_hasher(length: int) -> Callable:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["stretch"].to_pylist()
            start, count, _ = _unpack(batch["span"].to_numpy())
            for low in range(0, len(texts), 2000):
                part = texts[low:low + 2000]
                n = count[low:low + 2000]
                data = np.frombuffer(b"".join(part), np.uint8)
                at = np.cumsum([0] + [len(t) for t in part])[:-1]
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                begin = np.repeat(at, n) + inner
                content = RunHashes(data, BYTE_CODES)(begin, begin + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(batch["anchor"].to_numpy()[low:low + 2000], n)), pa.array(content),
                        pa.array(np.repeat(batch["doc_id"].to_numpy()[low:low + 2000], n)),
                        pa.array(((np.repeat(start[low:low + 2000], n) + inner) << 16) + 256),
                    ],
                    names=["anchor", "content", "doc_id", "span"],
                )

    return split


def repeated_spans(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, span`` for all strings of ``length`` bytes that also start earlier.

    A span packs where in the text the first string starts and how many follow
    each other (see ``_unpack``). ``crowded`` is the number of different
    stretches per anchor from which strings are grouped by hash.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    compared = saved(
        texts.mapInArrow(_finder(length), "anchor bigint, content bigint, doc_id bigint, span bigint")
        .repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "span")
        .mapInArrow(_compare_stretches, "anchor array<bigint>, doc_id array<bigint>, span array<bigint>")
    )
    repeats = compared.where("anchor is null").select(F.inline(F.arrays_zip("doc_id", "span")))
    open_ones = compared.where("anchor is not null").select(F.inline(F.arrays_zip("anchor", "doc_id", "span")))
    wanted = open_ones.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "span")).alias("wanted"))
    read = texts.join(wanted, "doc_id").mapInArrow(
        _reader(length), "anchor bigint, doc_id bigint, span bigint, stretch binary"
    )
    busy = open_ones.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor")
    grouped_by_hash = not busy.isEmpty()
    buckets = max(1, round(open_ones.count() / INDEX_SIZE))
    indexed = (
        (read.join(busy, "anchor", "left_anti") if grouped_by_hash else read)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
        .applyInArrow(_indexer(length), "doc_id bigint, span bigint")
    )
    spans = repeats.unionByName(indexed)
    if grouped_by_hash:
        strings = read.join(busy, "anchor", "left_semi").mapInArrow(
            _string_hasher(length), "anchor bigint, content bigint, doc_id bigint, span bigint"
        )
        place = F.struct("doc_id", "span")
        firsts = strings.groupBy("anchor", "content").agg(F.min(place).alias("first"))
        later = strings.join(firsts, ["anchor", "content"]).where(place != F.col("first"))
        spans = spans.unionByName(later.select("doc_id", "span"))
    return spans


def _remover(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"]
            at = spans.offsets.to_numpy()
            start, count, _ = _unpack(spans.values.to_numpy())
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for i, text in enumerate(batch["text"].cast(pa.large_binary())):
                raw = text.as_py() or b""
                removed = runs = 0
                if at[i] < at[i + 1]:
                    own = slice(at[i], at[i + 1])
                    edges = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(edges, start[own], 1)
                    np.add.at(edges, start[own] + count[own] + length - 1, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed = int(gone.sum())
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                for name, value in zip(out, (len(raw), removed, runs, kept if removed else raw), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")),
                 pa.array(out["kept"], pa.binary())],
                names=["doc_id", *out],
            )

    return remove


def remove_repeats(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """Every text without the bytes of strings that also start earlier in the corpus.

    "Earlier" is in a document with a smaller ``doc_id``, or at an earlier byte
    of the same one; strings never reach across documents and are judged on the
    texts as given. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the
    remaining bytes, which need not be valid UTF-8 where a repeat ends inside a
    character. A null text is empty. ``doc_id`` names a document: rows that
    repeat it have to repeat its text and lose the same bytes, and a row
    without one is compared with nothing.
    """
    spans = repeated_spans(docs, length, crowded).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    none = F.array().cast("array<bigint>")
    return (
        docs.select(F.col("doc_id").cast("bigint"), "text").join(spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", none))
        .mapInArrow(_remover(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text of ``documents`` without repeated strings of 100 bytes."""
    return remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
