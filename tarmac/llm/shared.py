"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.sinks import checkpoint_root


#: Makes Spark delete the shuffle files of a query as soon as it ends. By default
#: they stay until the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so they agree with each other and
    survive the loss of any executor. What the step shuffled is deleted at once.
    """
    conf = df.sparkSession.conf
    checkpoint_root(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for data frames that are made after it.
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def holdout(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
