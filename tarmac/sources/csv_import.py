"""Loading CSV files into typed tables, with an account of every cell.

A file needs a header with the wanted columns, in any order and among any
others. An empty field is missing. So are ``NA`` and ``NaN`` in a number column;
in a text column they are text. Whatever else a number column holds that is no
number is unreadable. Both kinds of cell become null, but are counted apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.sinks import write_table
from tarmac.sources.tables import CSV_FORMAT, from_string

MISSING_NUMBERS = ("", "NA", "NaN")

REPORT_SCHEMA = "source string, column_name string, rows long, missing long, unreadable long, distinct_values long"


def typed_cell(name: str, kind: T.DataType) -> Column:
    """The typed ``value`` of a cell and whether it is ``missing``."""
    text = F.col(f"`{name}`")
    missing = text.isNull()
    if not isinstance(kind, T.StringType):
        missing = missing | F.trim(text).isin(*MISSING_NUMBERS)
    return F.struct(F.when(~missing, from_string(text, kind)).alias("value"), missing.alias("missing"))


def import_csv(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str],
               table_path: str) -> list[tuple]:
    """Write the named columns of the CSV file at ``path`` as a typed Parquet table.

    Returns a row for each column: name, rows of the file, missing cells,
    unreadable cells and distinct values loaded. A file that lacks one of
    ``columns`` raises ``ValueError`` and writes nothing.
    """
    raw = spark.read.options(**CSV_FORMAT).csv(path)
    if lacking := [c for c in columns if c not in raw.columns]:
        raise ValueError(f"{path} lacks columns: {', '.join(lacking)}")
    cells = raw.select(*[typed_cell(c, schema[c].dataType).alias(c) for c in columns])
    write_table(cells.select(*[F.col(c)["value"].alias(c) for c in columns]), table_path)
    counts = cells.agg(F.count(F.lit(1)).alias("rows"), *[
        f for c in columns for f in (
            F.count_if(F.col(c)["missing"]).alias(f"{c} missing"),
            F.count_if(~F.col(c)["missing"] & F.col(c)["value"].isNull()).alias(f"{c} unreadable"),
        )
    ]).first()
    distinct = spark.read.parquet(table_path).agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    return [(c, counts["rows"], counts[f"{c} missing"], counts[f"{c} unreadable"], distinct[c]) for c in columns]


def import_csv_files(spark: SparkSession, files: Mapping[str, tuple[str, T.StructType, Sequence[str]]],
                     output: str) -> DataFrame:
    """Import several files, each into the table ``output/<name>``, and report on all their columns.

    ``files`` gives the path, schema and wanted columns of each name.
    """
    rows = [
        (name, *counts)
        for name, (path, schema, columns) in files.items()
        for counts in import_csv(spark, path, schema, columns, f"{output}/{name}")
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
