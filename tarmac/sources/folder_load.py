"""Loading CSV files from a folder that gathers them over time, each file once.

Files can lie in subfolders, be compressed, and have their columns in any order.
Only their first lines pass through the driver; files with the same header are
read together. A record of the files taken lies beside the loaded table. A run
writes its rows as one partition and then the record, so a run that was stopped
in between is done again in full and leaves nothing twice.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.csv_import import typed_cell
from tarmac.sources.sinks import write_table
from tarmac.sources.tables import CSV_FORMAT

RECORD = "file string, lacking array<string>, load_run int"
_FILE = re.compile(r"^[^._].*\.csv(\.\w+)?$", re.IGNORECASE)
#: Stands for an empty field while reading, as Spark would else take empty text for it too.
_NO_TEXT = "\x00none"


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of all CSV files in ``folder`` and below, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listing = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while listing.hasNext():
        file = listing.next().getPath()
        if _FILE.match(file.getName()):
            found.append(file.toString())
    return sorted(found)


def header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, decompressed if its name says so."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        line = jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").lstrip("\ufeff")]), ()))


def _rows(spark: SparkSession, files: list[str], header: tuple[str, ...], schema: T.StructType) -> DataFrame:
    """The declared columns of files that share ``header``."""
    # Other columns are read by place, as their names may repeat.
    names = [name if name in schema.names and name not in header[:i] else f"other {i}" for i, name in enumerate(header)]
    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    raw = spark.read.options(**CSV_FORMAT, nullValue=_NO_TEXT, emptyValue="").schema(text).csv(files)
    return raw.select(*(typed_cell(f.name, f.dataType)["value"].alias(f.name) for f in schema))


def load_folder(spark: SparkSession, folder: str, table_path: str, record_path: str, schema: T.StructType) -> DataFrame:
    """Add the rows of all files not yet taken to the table, and return the whole table.

    The table has the columns of ``schema`` and ``load_run``, which counts the runs
    that found new files. Text stays exactly as it is, and an empty field becomes
    null but a pair of quotes empty text. ``NaN`` and ``NA`` in a number column are
    null. A file that lacks one of the columns is refused: the record lists what it
    lacks, and later runs look at it again.
    """
    # Run 0 has no rows, so that there is always something to read.
    write_table(spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)), f"{table_path}/load_run=0")
    write_table(spark.range(0).selectExpr("CAST(null AS string) AS file", "CAST(null AS array<string>) AS lacking"), f"{record_path}/load_run=0")
    record = spark.read.schema(RECORD).parquet(record_path)
    taken = {row["file"] for row in record.where(F.size("lacking") == 0).select("file").toLocalIterator()}
    layouts = defaultdict(list)
    for file in csv_files(spark, folder):
        if file not in taken:
            layouts[header_of(spark, file)].append(file)
    lacking = {header: [name for name in schema.names if name not in header] for header in layouts}
    refused = {row["file"] for row in record.select("file").toLocalIterator()} - taken
    whole = [header for header in layouts if not lacking[header]]
    if whole or any(file not in refused for files in layouts.values() for file in files):
        run = (record.agg(F.max("load_run")).first()[0] or 0) + 1
        if whole:
            rows = reduce(DataFrame.unionByName, [_rows(spark, layouts[header], header, schema) for header in whole])
            write_table(rows, f"{table_path}/load_run={run}")
        seen = [(file, lacking[header]) for header, files in layouts.items() for file in files]
        write_table(spark.createDataFrame(seen, "file string, lacking array<string>"), f"{record_path}/load_run={run}")
    return spark.read.schema(T.StructType([*schema, T.StructField("load_run", T.IntegerType())])).parquet(table_path)
