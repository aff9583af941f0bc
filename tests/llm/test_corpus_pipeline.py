"""Rows and columns after every stage of the corpus pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS, documents, sentence


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(12)
    good = lambda: "\n".join(sentence(rng, 12).capitalize() + "." for _ in range(4))
    leaked = sentence(rng, 40, "jklmnopq")
    texts = {k: good() + "\nSubscribe to our weekly letter today" for k in range(200)}
    # Made-up junk: shouting, with symbols behind every word.
    texts |= {k: sentence(rng, 40).upper().replace(" ", "!! ") for k in range(200, 260)}
    texts |= {k: texts[0] for k in (300, 301)} | {302: f"{good()}\n{leaked}\n{good()}"}
    texts |= {400 + k: text for k, text in enumerate(ODD_TEXTS)}
    docs = documents(spark, list(texts.values())).drop("doc_id")
    docs = spark.createDataFrame([(k, *row) for k, row in zip(texts, docs.collect(), strict=True)], "doc_id bigint, " + docs._jdf.schema().toDDL())
    docs = docs.withColumns({"n_lines": F.lit("mine"), "slot": F.col("doc_id"), "position": F.lit(-1)})
    docs = docs.unionByName(docs.where("doc_id IN (1, 2)"))  # repeated rows
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 200)) for k in range(260)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns if name != "source_mixing" else set(after.columns) == set(docs.columns)
        after.write.parquet(f"{tables}/after_{name}")
        docs = spark.read.parquet(f"{tables}/after_{name}")
        seen[name] = [r.asDict() for r in docs.collect()]
    ids = {name: sorted(r["doc_id"] for r in rows) for name, rows in seen.items()}
    assert not set(ids["quality"]) & set(range(200, 260)) and set(ids["quality"]) >= {*range(200), 300, 301, 302}
    assert ids["quality"].count(1) == 2
    assert ids["line_templates"] == ids["quality"]
    for row in seen["line_templates"]:
        assert "Subscribe" not in (row["text"] or "") and row["n_lines"] == "mine"
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert {0, 3, 302} <= set(ids["near_duplicates"]) and not {300, 301} & set(ids["near_duplicates"])
    assert ids["decontamination"] == [i for i in ids["near_duplicates"] if i != 302]
    assert ids["source_mixing"] == ids["decontamination"]
    assert len({r["position"] for r in seen["source_mixing"]}) == len(ids["source_mixing"])


def test_empty_table(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
