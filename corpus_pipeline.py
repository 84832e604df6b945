"""Turn a raw document table into a training mix, stage by stage.

Toxic documents go first, then lines that repeat across the corpus, near-duplicate documents, and
documents that hold benchmark passages; what is left is mixed to the target share of each source.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eolake.llm import decontaminate, lines, mixing, simhash, toxicity
from eolake.llm.queries import held_out
from eolake.session import checkpoint_root


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the threshold, by a model trained on the labels that are not held out."""
    labels = _table(spark, root, "labels").where(~held_out("doc_id", 3, 1))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(f"toxicity < {toxicity.THRESHOLD}").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line up to two edits."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints differ in a few bits."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    return decontaminate.drop_contaminated(decontaminate.find_benchmark_hits(docs, _table(spark, root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it, with the number of the copy."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is written to a new folder under `spark.checkpoint.dir` and read from there by
    the next one, so a lost executor costs one stage at most.
    """
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid4().hex}"
    docs = _table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
