"""Declared schemas and readers for the three input tables.

Readers bind columns by *name*, never by position: extra columns in a file are
dropped, a missing declared column is an error, and every kept column is cast
to its declared type. Parquet and CSV inputs are both accepted. CSV is read as
strings and converted with ``try_cast`` so one bad cell becomes null instead of
failing the scan; integer codes written as ``612.0`` are accepted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Monthly arrival-delay report per (year, month, carrier, airport).
DELAY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("arr_flights", T.DoubleType()),
        T.StructField("arr_del15", T.DoubleType()),
        T.StructField("carrier_ct", T.DoubleType()),
        T.StructField("weather_ct", T.DoubleType()),
        T.StructField("nas_ct", T.DoubleType()),
        T.StructField("security_ct", T.DoubleType()),
        T.StructField("late_aircraft_ct", T.DoubleType()),
        T.StructField("arr_cancelled", T.DoubleType()),
        T.StructField("arr_diverted", T.DoubleType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("carrier_delay", T.DoubleType()),
        T.StructField("weather_delay", T.DoubleType()),
        T.StructField("nas_delay", T.DoubleType()),
        T.StructField("security_delay", T.DoubleType()),
        T.StructField("late_aircraft_delay", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Monthly nonstop segment totals; upper-case names as in the source files.
SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("DEPARTURES_SCHEDULED", T.DoubleType()),
        T.StructField("DEPARTURES_PERFORMED", T.DoubleType()),
        T.StructField("PAYLOAD", T.DoubleType()),
        T.StructField("SEATS", T.DoubleType()),
        T.StructField("PASSENGERS", T.DoubleType()),
        T.StructField("FREIGHT", T.DoubleType()),
        T.StructField("MAIL", T.DoubleType()),
        T.StructField("DISTANCE", T.DoubleType()),
        T.StructField("RAMP_TO_RAMP", T.DoubleType()),
        T.StructField("AIR_TIME", T.DoubleType()),
        T.StructField("CARRIER", T.StringType()),
        T.StructField("CARRIER_NAME", T.StringType()),
        T.StructField("ORIGIN", T.StringType()),
        T.StructField("ORIGIN_CITY_NAME", T.StringType()),
        T.StructField("DEST", T.StringType()),
        T.StructField("DEST_CITY_NAME", T.StringType()),
        T.StructField("AIRCRAFT_GROUP", T.IntegerType()),
        T.StructField("AIRCRAFT_TYPE", T.IntegerType()),
        T.StructField("AIRCRAFT_CONFIG", T.IntegerType()),
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("QUARTER", T.IntegerType()),
        T.StructField("MONTH", T.IntegerType()),
        T.StructField("CLASS", T.StringType()),
    ]
)

# Aircraft type lookup; small and of fixed size.
AIRCRAFT_SCHEMA = T.StructType(
    [
        T.StructField("AC_TYPEID", T.IntegerType()),
        T.StructField("AC_GROUP", T.IntegerType()),
        T.StructField("SSD_NAME", T.StringType()),
        T.StructField("MANUFACTURER", T.StringType()),
        T.StructField("LONG_NAME", T.StringType()),
        T.StructField("SHORT_NAME", T.StringType()),
        T.StructField("BEGIN_DATE", T.DateType()),
        T.StructField("END_DATE", T.DateType()),
    ]
)

DELAY_TABLE = "delay_causes"
SEGMENT_TABLE = "flight_segments"
AIRCRAFT_TABLE = "aircraft_types"


def from_string(c: Column, dtype: T.DataType) -> Column:
    """Convert a CSV string cell to ``dtype``; bad cells become null."""
    text = F.trim(c)
    text = F.when(text == "", None).otherwise(text)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Integer ids that went through a float column come back as "612.0".
        text = F.regexp_replace(text, r"\.0+$", "")
    return text.try_cast(dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Column names match case-sensitively first and case-insensitively as a
    fallback. Extra columns are dropped; a missing one raises ``ValueError``.
    """
    exact = {f.name: f for f in df.schema.fields}
    folded = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    missing = []
    for field in schema.fields:
        src = exact.get(field.name) or folded.get(field.name.lower())
        if src is None:
            missing.append(field.name)
            continue
        c = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(src.dataType, T.StringType):
            cols.append(from_string(c, field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    if missing:
        raise ValueError(f"input is missing declared columns: {', '.join(missing)}")
    return df.select(*cols)


#: How all CSV input is read: fields may hold line breaks, and quotes inside quoted fields are doubled.
CSV_FORMAT = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"'}
_CSV_NAME = re.compile(r"\.csv(\.\w+)?$", re.IGNORECASE)


def is_csv(spark: SparkSession, path: str) -> bool:
    """True for a CSV file, compressed or not, and for a folder that has any directly inside."""
    if _CSV_NAME.search(path):
        return True
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    inside = fs.listStatus(hpath) if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory() else []
    return any(_CSV_NAME.search(status.getPath().getName()) for status in inside)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet or CSV (with header) table at ``path`` and conform it.

    ``path`` is a file or a folder, and CSV files may be compressed. They have to
    have the named ``columns``, or all of ``schema`` if none are named, as for
    ingestion. The CSV files of a folder share one order of columns; see
    :mod:`tarmac.sources.folder_load` for mixed ones.
    """
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    if is_csv(spark, path):
        raw = spark.read.options(**CSV_FORMAT).csv(path)
    else:
        raw = spark.read.parquet(path)
    return conform(raw, schema)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file for table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_delays(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Delay reports at ``path`` with :data:`DELAY_SCHEMA`, or only the named ``columns`` of it."""
    return read_table(spark, path, DELAY_SCHEMA, columns)


def read_segments(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Segment totals at ``path`` with :data:`SEGMENT_SCHEMA`, or only the named ``columns`` of it."""
    return read_table(spark, path, SEGMENT_SCHEMA, columns)


def read_aircraft_types(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Aircraft type lookup at ``path`` with :data:`AIRCRAFT_SCHEMA`, or only the named ``columns`` of it."""
    return read_table(spark, path, AIRCRAFT_SCHEMA, columns)


def load_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``delay_causes`` from a folder of Parquet tables."""
    return read_delays(spark, table_path(tables_dir, DELAY_TABLE))


def load_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``flight_segments`` from a folder of Parquet tables."""
    return read_segments(spark, table_path(tables_dir, SEGMENT_TABLE))


def load_aircraft_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``aircraft_types`` from a folder of Parquet tables."""
    return read_aircraft_types(spark, table_path(tables_dir, AIRCRAFT_TABLE))


def scenario_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Literal what-if rows to score, e.g. carrier scenarios for a forecast."""
    return spark.createDataFrame(list(rows), schema)
