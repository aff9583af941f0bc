"""Folder loads: each file once, refused files, stops, and the cells' exact values."""

from __future__ import annotations

import gzip
import os
import shutil

from pyspark.sql import types as T

from tarmac.sources import folder_load, tables
from tests.test_recovery_and_cases import plain

SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType())])


def test_each_file_is_taken_once(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "sub").mkdir(parents=True)

    def load():
        got = folder_load.load_folder(spark, str(folder), str(tmp_path / "table"), str(tmp_path / "files"), SCHEMA)
        return sorted((tuple(r) for r in got.collect()), key=repr)

    assert load() == []
    # Made-up cells: outer spaces, quotes, a line break, empty text beside an empty field, and a repeated extra column.
    (folder / "a.csv").write_text('year,name,x\n2019," a ""b"",\n c ",1.5\n2020,"",NaN\n2021,,\n')
    (folder / "sub" / "b.csv.gz").write_bytes(gzip.compress("x,extra,extra,name,year\n2e3,1,2,Zoë,2022.0\n".encode()))
    (folder / "c.csv").write_text("year,x\n2019,5\n")
    first = [(2019, ' a "b",\n c ', 1.5, 1), (2020, "", None, 1), (2021, None, None, 1), (2022, "Zoë", 2000.0, 1)]
    assert load() == first == load()
    record = spark.read.parquet(str(tmp_path / "files"))
    assert {r["file"].split("/")[-1]: r["lacking"] for r in record.collect()} == {"a.csv": [], "b.csv.gz": [], "c.csv": ["name"]}

    (folder / "d.csv").write_text("year,name,x\n2023,d,1\n")
    assert load() == [*first, (2023, "d", 1.0, 2)]
    # As after a stop between the rows and the record.
    shutil.rmtree(tmp_path / "files" / "load_run=2")
    assert load() == [*first, (2023, "d", 1.0, 2)] == load()


def test_csv_tables_in_folders_and_compressed(spark, tmp_path):
    os.mkdir(tmp_path / "delays")
    for name, airport in (("a.csv", '"J""F""K, x"'), ("b.csv", "BOS")):
        (tmp_path / "delays" / name).write_text(f"airport,year\n{airport},2019\n")
    (tmp_path / "one.CSV.gz").write_bytes(gzip.compress(b"year,airport\n2020,ABE\n"))
    needed = ["year", "airport"]
    assert plain(tables.read_delays(spark, str(tmp_path / "delays"), needed), *needed) == [(2019, "BOS"), (2019, 'J"F"K, x')]
    assert plain(tables.read_delays(spark, str(tmp_path / "one.CSV.gz"), needed), *needed) == [(2020, "ABE")]
