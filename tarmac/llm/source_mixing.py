"""Interleaving document sources so that every stretch has the target mix.

Documents are cut into blocks of one source each, and every output slot takes
half a block. Proportionate-fair scheduling gives the j-th half block of a
source with share w a release time, floor((j - 1) / w), and a deadline,
ceil(j / w); the released one with the earliest deadline comes next.

The slots are cut into long stretches, which tasks schedule on their own. Before
that, the driver shares each stretch out among the sources by the same rule: what
has to be placed by the stretch's end goes first. So it holds one number per
source and stretch. The counts at a stretch's ends are less than half a block off
the exact weights, and so is every slot between them off the stretch's own mix.
At any point each source is therefore less than one block away from its share.

When a source runs out, the others go on in their proportions until all
documents are placed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.ranking import global_row_number
from tarmac.llm.shared import saved, table

#: Documents in half a block.
HALF_BLOCK = 16

#: Slots that one task schedules, for four million documents.
STRETCH = 1 << 18

#: Sources up to which their list is sent to every task.
FEW_SOURCES = 100_000
OTHERS = "others"

PLACES = "component string, half bigint, slot bigint, phase int"


def fair_order(counts: Sequence[int]) -> Iterator[int]:
    """The source of each slot, for sources that take ``counts`` slots in all."""
    period = sum(counts)
    taken = [0] * len(counts)
    later = [(0, k) for k, n in enumerate(counts) if n]
    ready: list[tuple[int, int]] = []
    for now in range(period):
        while later and later[0][0] <= now:
            _, k = heapq.heappop(later)
            heapq.heappush(ready, (-(-(taken[k] + 1) * period // counts[k]), k))
        _, k = heapq.heappop(ready)
        yield k
        taken[k] += 1
        if taken[k] < counts[k]:
            heapq.heappush(later, (taken[k] * period // counts[k], k))


def share_stretches(weights: np.ndarray, halves: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, int]:
    """The slots between stretches, what each source has placed by then, and the slot up to which all sources last.

    ``halves`` has each source's number of half blocks. A stretch also ends where
    the first source runs out.
    """
    # In a mix without blocks, source k is used up at time halves / weights; time runs faster the fewer are left.
    ends = halves / weights
    order = np.argsort(ends)
    time = np.append(0, ends[order])
    left = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0)
    slots = np.append(0, np.cumsum(halves[order]) + ends[order] * left)
    total, on_target = int(halves.sum()), int(slots[1] + 1e-6)
    borders = np.union1d(np.arange(0, total, stretch), [on_target, total])
    placed = np.zeros((len(borders), len(halves)), np.int64)
    for i, slot in enumerate(borders[1:], 1):
        share = np.minimum(halves, weights * np.interp(slot, slots, time))
        placed[i] = np.maximum(placed[i - 1], np.floor(share) - 1)
        following = placed[i][:, None] + [1, 2]
        due = np.where(following <= np.ceil(share)[:, None], following / weights[:, None], np.inf)
        first = np.argsort(due, axis=None, kind="stable")[:slot - placed[i].sum()]
        placed[i] += np.bincount(first // 2, minlength=len(halves))
    return borders, placed, on_target


def schedule(spark: SparkSession, weights: Mapping[str, float], halves: Mapping[str, int], stretch: int = STRETCH) -> DataFrame:
    """``component, half, slot, phase`` of every half block; phase 0 lasts as long as all sources do."""
    names = pa.array(list(halves), pa.string())
    borders, placed, on_target = share_stretches(
        np.array([weights[k] for k in halves], float), np.array(list(halves.values()), np.int64), stretch
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot, before, after in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts = np.subtract(after, before)
                source = np.fromiter(fair_order(counts.tolist()), np.int64, counts.sum())
                # A source's slots in order take its half blocks in order.
                order = np.argsort(source, kind="stable")
                half = np.arange(len(order)) + np.repeat(before - np.cumsum(counts) + counts, counts)
                yield pa.record_batch([
                    names.take(pa.array(source[order])), pa.array(half), pa.array(slot + order),
                    pa.array(np.full(len(order), slot >= on_target, np.int32)),
                ], ["component", "half", "slot", "phase"])

    stretches = pa.table({"slot": borders[:-1], "before": list(placed[:-1]), "after": list(placed[1:])})
    return spark.createDataFrame(stretches).mapInArrow(place, PLACES)


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, flattening: float = 0.5, half_block: int = HALF_BLOCK
) -> DataFrame:
    """Give every document its place in a mix of all sources.

    ``weights`` has the target of each source; sources without one are mixed in
    as one, ``others``, with weight ``others`` or the smallest given. By default
    every source's weight is its number of documents to the power
    ``flattening``. Documents with a null source are ``others`` too.

    Returns one row per input row: ``doc_id``, ``source``, ``component`` (whose
    share it uses), ``block`` of two times ``half_block`` documents, ``slot``
    (the place of half a block), ``phase`` (0 as long as all sources last and
    the mix is on target, then 1) and ``position``, the order to read the
    documents in. Inside a source documents are ordered by a hash. Nothing is
    dropped or repeated, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    component = F.coalesce("source", F.lit(OTHERS))
    if weights is not None:
        # Bounded by the number of weights, so it may be broadcast.
        named = spark.createDataFrame([(k, k) for k in weights if k != OTHERS], "source string, component string")
        docs = docs.select("doc_id", "source").join(F.broadcast(named), "source", "left")
        component = F.coalesce("component", F.lit(OTHERS))
    keyed = docs.select("doc_id", "source", component.alias("component"), F.xxhash64("doc_id").alias("_order"))
    order = [F.col(c) for c in ("component", "_order", "doc_id")]
    ranked = saved(global_row_number(keyed, order, "_place", kind="bigint"))
    sizes = saved(ranked.groupBy("component").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("count")))
    counts = {r["component"]: r["count"] for r in sizes.select("component", "count").collect()}
    if not counts:
        plan = spark.createDataFrame([], PLACES)
    else:
        if weights is None:
            named = {k: n**flattening for k, n in counts.items() if k != OTHERS}
            weights = named | ({} if OTHERS not in counts else {OTHERS: min(named.values(), default=1)})
        targets = {k: weights.get(k, min(weights.values(), default=1)) for k in counts}
        plan = schedule(spark, targets, {k: -(-n // half_block) for k, n in counts.items()})
    firsts = sizes.select("component", "_first")
    index = F.col("_place") - F.col("_first")
    placed = ranked.join(F.broadcast(firsts) if len(counts) <= FEW_SOURCES else firsts, "component").select(
        "doc_id", "source", "component", F.floor(index / half_block).alias("half"), (index % half_block).alias("_inside"),
    )
    return placed.join(plan, ["component", "half"]).select(
        "doc_id", "source", "component", F.floor(F.col("half") / 2).alias("block"), "slot", "phase",
        (F.col("slot") * half_block + F.col("_inside")).alias("position"),
    )


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` sorted into the mix, with ``slot`` and ``position`` added in place of such columns.

    The options are those of ``mix_sources``. Every row is placed once: rows that
    repeat a ``doc_id`` share out its places, each in its own source, and so do
    rows without one.
    """
    key = F.xxhash64("doc_id").alias("_key")
    places = mix_sources(docs, **options).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("source", "position", "slot"))).alias("_places")
    )
    numbered = docs.drop("slot", "position").withColumn("_key", key).withColumn(
        "_nth", F.row_number().over(Window.partitionBy("_key").orderBy("source"))
    )
    # Both sides list a key's rows by source, so the n-th row belongs to the n-th place.
    placed = numbered.join(places, "_key").withColumn("_place", F.get("_places", F.col("_nth") - 1))
    return placed.select(
        *numbered.drop("_key", "_nth").columns, F.col("_place.slot").alias("slot"), F.col("_place.position").alias("position")
    ).orderBy("position")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document of ``documents`` in a mix of its sources."""
    return mix_sources(table(spark, tables_dir, "documents"))
