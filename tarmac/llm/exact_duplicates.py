"""Exact duplicates through an extendible-hash index kept on shared files.

Texts are addressed by a 64-bit hash. A directory over the leading hash bits
says which bucket owns a key: it starts with one bucket, and every bucket that
holds more than ``capacity`` keys is split by one more bit, doubling the
directory up to ``max_depth`` bits. Each bucket covers a range of keys. Texts are
filed under their bucket and key and compared as a whole there, and different
texts with the same key are chained. The finished index lies in the shared
checkpoint folder, bucket by bucket. A document finds its bucket through the
directory, its key in the bucket and its text in the key's chain.

Copies are merged before they are shuffled, so a text that makes up a third of
the table sends one row per task. The lookup is a plain equi-join whose large
partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import saved, table


def bucket_directory(keys: DataFrame, capacity: int = 4096, max_depth: int = 12) -> DataFrame:
    """``cell, depth, bucket``: the bucket that owns each leading bit pattern.

    ``keys`` has a ``key`` column of 64-bit hashes. ``cell`` is a pattern of
    ``max_depth`` bits, so the directory has at most ``2 ** max_depth`` rows.
    A bucket at ``max_depth`` keeps whatever it holds.
    """
    cells = (
        keys.select("key").distinct()
        .groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("cell"))
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_depth - 1)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {max_depth} - level)")
    )
    sizes = levels.groupBy("level", "prefix").agg(F.sum("keys").alias("held"))
    # Both tables are bounded by max_depth, whatever the size of the corpus.
    sized = levels.join(F.broadcast(sizes), ["level", "prefix"])
    split = F.max(F.when(F.col("held") > capacity, F.col("level") + 1).otherwise(0))
    return sized.groupBy("cell").agg(split.alias("depth")).withColumn(
        "bucket",
        F.concat_ws(":", "depth", F.expr(f"shiftright(cell, {max_depth} - depth)")),
    )


def _addressed(docs: DataFrame, key_bits: int) -> DataFrame:
    """``doc_id, text, key``, a null text as an empty one."""
    key = F.xxhash64("text")
    if key_bits < 64:
        key = F.shiftleft(F.shiftrightunsigned(key, 64 - key_bits), 64 - key_bits)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key)


def _in_buckets(texts: DataFrame, directory: DataFrame, max_depth: int) -> DataFrame:
    """``texts`` with the ``bucket`` that owns their key."""
    cell = F.shiftrightunsigned("key", 64 - max_depth)
    # The directory is bounded by max_depth.
    return texts.withColumn("cell", cell).join(F.broadcast(directory.select("cell", "bucket")), "cell").drop("cell")


def build_index(docs: DataFrame, directory: DataFrame, max_depth: int = 12, key_bits: int = 64) -> DataFrame:
    """One row per key: ``bucket, key, chain``.

    The chain has ``text_sha256, keep_id, group_size`` of each different text with
    this key; ``keep_id`` is the largest ``doc_id`` that has the text.
    """
    filed = _in_buckets(_addressed(docs, key_bits), directory, max_depth)
    # Grouping by the text itself compares all bytes, so colliding keys stay apart.
    texts = filed.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = texts.select("bucket", "key", F.struct(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").alias("entry"))
    chained = entries.groupBy("bucket", "key").agg(F.collect_list("entry").alias("chain"))
    return saved(chained.repartition("bucket").sortWithinPartitions("bucket", "key"))


def exact_duplicates(docs: DataFrame, capacity: int = 4096, max_depth: int = 12, key_bits: int = 64) -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when all their bytes are; null counts as empty. Returns one
    row per input row: ``doc_id``, ``keep_id`` (largest ``doc_id`` with this
    text), ``group_size``, ``kept`` and ``text_sha256``. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result. A row
    repeated with the same ``doc_id`` counts each time in ``group_size``, and
    each of its repeats is marked kept. With fewer ``key_bits`` more texts share
    a key; the result is the same.
    """
    directory = saved(bucket_directory(_addressed(docs, key_bits), capacity, max_depth))
    index = build_index(docs, directory, max_depth, key_bits)
    probes = _in_buckets(
        _addressed(docs, key_bits).select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), directory, max_depth
    )
    found = F.filter("chain", lambda entry: entry["text_sha256"] == F.col("text_sha256"))[0]
    return probes.join(index, ["bucket", "key"]).withColumn("found", found).select(
        "doc_id", "found.keep_id", "found.group_size", (F.col("doc_id") == F.col("found.keep_id")).alias("kept"), "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table; the copy with the largest id stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
