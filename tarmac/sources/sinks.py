"""Where jobs write, and how.

Jobs write under one output root. The root comes from the session: the
``spark.tarmac.outputDir`` setting if present, otherwise a folder inside the
shared ``spark.checkpoint.dir``. Only a local-mode session with neither setting
falls back to a fresh temporary folder, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tarmac.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    In local mode with no setting, a new temporary folder is created and
    registered as the checkpoint folder; on a cluster a missing setting is an
    error.
    """
    root = _conf(spark, CHECKPOINT_CONF)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tarmac-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables that jobs publish."""
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "tarmac-output")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` run on the input at ``source``.

    Runs over different inputs get different folders (keyed by a digest of
    the full source path, store included), so they never overwrite or resume each other's tables
    and stream checkpoints.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    digest = hashlib.sha1(full.toString().encode("utf-8")).hexdigest()[:12]
    return os.path.join(output_root(spark), job, digest)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    Writing a full result with overwrite mode makes a rerun or a restart after
    a failure give the same table. Partitions that the result no longer has go
    too, whatever the session's own overwrite mode.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

