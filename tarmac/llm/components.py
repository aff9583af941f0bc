"""Connected components of a link table, found with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import saved


def _rehang(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it."""
    if only_smaller:
        around = links
    else:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Saved, or Spark could not split the rows of a node with very many links in the join.
    least = saved(around.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least")
    ))
    joined = around.join(least, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to another one.

    ``links`` has columns ``a`` and ``b``; ``component`` is the smallest node
    that can be reached. Each pass hangs the larger neighbours of a node, then
    the smaller ones, on the smallest node around it, until all links point
    straight at their component. The number of passes grows with the logarithm
    of the longest path, and a node with very many links only makes one large
    join partition, which Spark splits.
    """
    now = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct()
    )

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    before = state(now)
    while before[0]:
        now = saved(_rehang(_rehang(now, only_smaller=False), only_smaller=True))
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
