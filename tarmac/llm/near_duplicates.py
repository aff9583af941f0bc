"""Near-duplicate documents by min-max hashing of word shingles.

Each random permutation of a document's shingles gives two signature values,
the smallest and the largest, so a signature of 128 values takes 64 hashes per
shingle. Four values make a band, and documents that agree on a band are
candidates.

Within a band's group every document is first compared with the group's
smallest one, its pivot, which already connects most copies. What is then still
apart from the pivot is compared with the pivot's other candidates, in blocks
of bounded size, so a group of any size is spread over many tasks and no list
of pairs is ever written. Every link is confirmed by counting the shingles that
the two whole texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.shared import saved, table
from tarmac.llm.text_arrays import mixed, shingles, text_slices, words

PERMUTATIONS = 64
ROWS = 4

_RNG = np.random.default_rng(7)
_TURNS = _RNG.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Documents on either side of one block comparison, about.
BLOCK = 256

SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of rows: distinct shingles in order, and the rows' offsets."""
    for first, last, data, offsets in text_slices(column):
        made, at = shingles(*words(data, offsets), size)
        sets = [np.unique(made[at[i]:at[i + 1]]) for i in range(last - first)]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _signatures(made: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Smallest and largest value of every permutation, a row per non-empty set."""
    out = np.empty((len(at), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS):
        turned = (made ^ _TURNS[k]) * _FACTORS[k]
        np.minimum.reduceat(turned, at, out=out[:, k])
        np.maximum.reduceat(turned, at, out=out[:, PERMUTATIONS + k])
    return mixed(out)


def _sketcher(size: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = 2 * PERMUTATIONS // ROWS
        for batch in batches:
            row = 0
            for made, offsets in _shingle_sets(batch["text"], size):
                counts = np.diff(offsets)
                full = counts > 0
                n = len(counts)
                sums = np.zeros((2, n), np.int64)
                keys = np.zeros((n, bands), np.uint64)
                if full.any():
                    at = offsets[:-1][full]
                    for k in range(2):
                        sums[k, full] = np.add.reduceat(mixed(made + _TURNS[k]), at).view(np.int64)
                    values = _signatures(made, at)
                    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(at), bands))
                    for k in range(ROWS):
                        key = mixed(key * _FACTORS[0] + values[:, k::ROWS])
                    keys[full] = key
                ends = np.where(full, bands, 0).cumsum()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, n), pa.array(counts), pa.array(sums[0]), pa.array(sums[1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                            pa.array(keys[full].view(np.int64).ravel()),
                        ),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )
                row += n

    return sketch


def _set_reader(size: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for made, offsets in _shingle_sets(batch["text"], size):
                n = len(offsets) - 1
                sets = [made[offsets[i]:offsets[i + 1]].tobytes() for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, n), pa.array(sets, pa.binary())], names=["doc_id", "shingles"]
                )
                row += n

    return read


def _confirmer(percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(a) + len(b)
                shared = both - len(np.unique(np.concatenate([a, b])))
                linked.append(100 * shared >= percent * (both - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _block_links(percent: int) -> Callable:
    def compare(unit: pa.Table) -> pa.Table:
        """Links that connect the unit's components: at most one less than it has documents."""
        unit = unit.combine_chunks()
        docs, label = (unit[c].to_numpy().copy() for c in ("doc_id", "component"))
        late = unit["late"].to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(x, np.uint64) for x in unit["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(shingle), np.int32)
        a, b = [], []
        for x in np.flatnonzero(late):
            own = shingle[at[x]:at[x] + sizes[x]]
            marked[own] = 1
            shared = np.add.reduceat(marked[shingle], at)
            marked[own] = 0
            near = 100 * shared >= percent * (sizes + sizes[x] - shared)
            for y in np.flatnonzero(near & (label != label[x])):
                if label[y] != label[x]:
                    a.append(docs[x])
                    b.append(docs[y])
                    label[label == label[y]] = label[x]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _pivot_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that reach the similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side
        )
    return pairs.mapInArrow(_confirmer(percent), "a bigint, b bigint")


def _remaining_links(pairs: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between candidates of one pivot that the links found so far leave apart.

    Documents outside the pivot's component ("late" ones) meet all candidates.
    Both sides are cut into blocks, and each pair of blocks is a unit of work.
    """
    known = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
    placed = saved(pairs.join(known("a"), "a", "left").join(known("b"), "b", "left").select(
        F.col("b").alias("pivot"), F.col("a").alias("doc_id"), F.coalesce("component_a", "a").alias("component"),
        (F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).alias("late"),
    ))
    # Saved, as Spark splits the rows of a large pivot only if neither side of the join is still
    # being aggregated by it.
    blocks = saved(placed.groupBy("pivot").agg(
        F.ceil(F.count_if("late") / BLOCK).alias("late_blocks"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("all_blocks")
    ).where("late_blocks > 0"))
    placed = placed.join(blocks, "pivot")
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    fields = ["pivot", "doc_id", "component"]
    units = placed.where("late").select(
        *fields, "late", own("late_blocks").alias("i"), each("all_blocks").alias("j")
    ).unionByName(
        placed.select(
            *fields, F.lit(False).alias("late"), each("late_blocks").alias("i"),
            own("all_blocks").alias("j"),
        )
    )
    return (
        units.join(sets, "doc_id").groupBy("pivot", "i", "j")
        .applyInArrow(_block_links(percent), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that share at least ``percent`` of their word shingles.

    Words are lower-cased (A-Z only) and split at white space. A text with
    fewer than ``shingle_size`` words is one shingle; a null text or one
    without words has none and is a group of its own. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (distinct ones), ``component_id`` (smallest
    ``doc_id`` that can be reached over links) and ``kept`` (it is that one).
    ``doc_id`` names a document: rows that repeat it have to repeat its text.
    Other columns are ignored; an empty table gives an empty result.
    """
    sketches = saved(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_sketcher(shingle_size), SKETCH)
    )
    # Documents with the same set need no comparison: the smallest id stands for all of them.
    same = ["set_a", "set_b", "n_shingles"]
    firsts = saved(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    distinct = saved(
        sketches.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    banded = distinct.select(F.explode("bands").alias("band"), F.col("doc_id").alias("a"))
    pivots = saved(
        banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most")
    )
    pairs = saved(banded.join(pivots.select("band", "b"), "band").where("a > b").select("a", "b").distinct())

    named = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    sets = saved(
        docs.select("doc_id", "text").join(named, "doc_id", "left_semi")
        .mapInArrow(_set_reader(shingle_size), "doc_id bigint, shingles binary").dropDuplicates(["doc_id"])
    )
    links = saved(_pivot_links(pairs, sets, percent))
    more = _remaining_links(pairs, components(links), sets, percent)
    final = components(links.unionByName(more))

    named = firsts.join(final.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component")
    )
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def one_per_group(docs: DataFrame, shingle_size: int = 5, percent: int = 75) -> DataFrame:
    """``docs``, with all columns, with only the smallest ``doc_id`` of each near-duplicate group."""
    dropped = near_duplicates(docs, shingle_size, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, tables_dir, "documents"))
