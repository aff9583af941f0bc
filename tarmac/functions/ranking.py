"""Ranking helpers that keep the sort distributed.

A window with no partition would move every row into one task. These helpers
range-partition the rows instead, number them inside each partition, and add
the row counts of the partitions before each one. Only one small row per
partition reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.sinks import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add a dense 1..n position by ``order`` with no shuffle into one task.

    ``kind`` is the position's type; more than two billion rows need ``bigint``.

    ``order`` must be a total order (break ties with a key) for the positions
    to be repeatable. The range-partitioned copy is checkpointed so that both
    of its uses see the same partition boundaries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    checkpoint_root(spark)
    parts = parts.checkpoint(eager=True)
    local = parts.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind))
        .drop("_part", "_local", "_offset")
    )
