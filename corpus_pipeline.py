"""From raw documents to a mixed training corpus, in five stages.

Each stage works on all that the one before it kept: documents of low quality
go, then lines that recur across documents, near-duplicates and documents that
hold benchmark passages. What is left is put into an order in which every
stretch has the target mix of sources.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, line_templates, near_duplicates, quality_classifier, source_mixing
from tarmac.llm.shared import table
from tarmac.sources.sinks import output_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines look bad. Null and empty texts are judged like any others."""
    return quality_classifier.keep_good(docs, table(spark, tables_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that recur across unrelated documents; no document goes.

    ``n_chars`` follows the text. All other columns stay as they are, whatever
    their names, and a null text stays null.
    """
    # The operator adds columns of these names.
    aside = {c: f"given {c}" for c in ("n_lines", "n_dropped") if c in docs.columns}
    shorter = line_templates.drop_recurring_lines(docs.withColumnsRenamed(aside)).select(
        *(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns)
    )
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return shorter


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word shingles; texts without words all stay."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, edited ones included."""
    return decontamination.drop_leaked(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sort documents into the mix of sources; every row stays, with its ``slot`` and ``position``.

    Columns of these two names are replaced.
    """
    return source_mixing.in_mixed_order(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_templates", drop_recurring_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixed corpus.

    Every stage's result is written as Parquet to a new folder under the output
    root and read again, so a lost executor costs one stage at most.
    """
    docs = table(spark, tables_dir, "documents")
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    for k, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{k}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
