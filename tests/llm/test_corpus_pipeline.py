"""The whole pipeline on the smallest tables, and its stages on odd rows."""

from __future__ import annotations

import corpus_pipeline
from eolake.llm.simhash import keep_one_per_group


def test_all_stages_take_effect(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf_tiny)
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()


def test_stages_take_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, odd_dir)
        assert left.columns[: len(docs.columns)] == docs.columns, name
        assert left.count() > 0, name


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = [(2, text, "a"), (2, text, "a"), (1, text + " end", "b"), (3, "other words", "c"), (None, "other words", "d"), (4, None, "e")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, simhash string")
    kept = keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
