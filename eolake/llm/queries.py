"""Each operator with production parameters over a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eolake.llm import (
    decontaminate,
    katz,
    licences,
    lines,
    mixing,
    neighbours,
    secrets,
    simhash,
    substrings,
    toxicity,
)
from eolake.llm.licence_rules import KINDS


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in a ten-word window of a benchmark item, and of which items."""
    hits = decontaminate.find_benchmark_hits(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark")
    )
    hit = decontaminate.hit_words()
    return hits.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes of each document, beside the size and target of its source."""
    plan = mixing.plan_copies(_table(spark, root, "documents"))
    row = F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row")
    rows = plan.select("*", row)
    taken = F.col("size") * (F.col("copies") + (F.col("row") <= F.col("extra")).cast("int"))
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of those that stand alone, and all spans."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"),
        secrets.span_list(F.concat("base", "linked")).alias("spans"),
    )


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document is kept out of training: one in `parts`, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a model trained on the labelled two thirds that are not held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out("doc_id", 3, 1)))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    score = F.col("toxicity").alias("score")
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), score, predicted.alias("predicted"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines of each document, and the numbers (from 0) of those that repeat an earlier line."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    gone = lines.find_repeated_lines(docs).select("row", "removed")
    counted = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), (F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines")
    )
    removed = F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")
    return counted.join(gone, "row", "left").select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), removed)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document, and what is left without 200-byte strings that occur more than once."""
    cut = substrings.remove_repeated_strings(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document, by word models learned from the six sevenths that are not held out."""
    scored = katz.score_texts(_table(spark, root, "documents"), ~held_out("doc_id", 7, 2))
    held = (~F.col("training")).alias("held_out")
    return scored.select("doc_id", held, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences of each document, those named by a plain phrase apart, and how sure the best signature is."""
    found = licences.find_licences(_table(spark, root, "documents"))
    phrases = F.filter("detections", lambda d: d["kind"] == "phrase")
    kept = F.filter("detections", lambda d: d["kept"])
    trust = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
    names = lambda detections: F.array_join(F.array_sort(F.array_distinct(detections)), ",")
    found = found.select("doc_id", "n_words", phrases.alias("base"), kept.alias("kept"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        names(F.col("base.label")).alias("base_labels"),
        names(F.concat("base.label", "kept.label")).alias("labels"),
        F.coalesce(F.array_max(F.transform("kept.kind", lambda kind: trust[kind])), F.lit(0.0)).alias("score"),
    )
