"""Find licences in documents by ordered signatures.

Hundreds of patterns would be slow to try on every text.  A text is first searched for a few pieces of words, one
of which every pattern needs, then for the keyword of each pattern, and only those patterns of its keywords are tried
whose plain stretches it has too.  Where matches overlap, a match that lies within one of the same or a higher priority
is set aside: the name inside a notice says less than the notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eolake.llm.licence_rules import BETWEEN, GATES, KINDS, WORD, Rule, rules

DETECTION = "array<struct<start:long,end:long,label:string,kind:string,kept:boolean>>"


def find_licences(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", signatures: list[Rule] | None = None
) -> DataFrame:
    """One row per document: its id, `n_words`, and `detections` in order of their place.

    Detections are structs (start, end, label, kind, kept): places count words from 0, end exclusive; `kept` is
    false where another match of the same or a higher priority covers the whole match.  Words are letters, digits and
    everything outside ASCII.  Null and empty texts have no words; repeated rows give the same row each.
    """
    signatures = rules() if signatures is None else signatures
    table = docs.sparkSession.createDataFrame(signatures, "number int, priority int, kind string, label string, keyword string, pattern string, runs array<string>")
    keywords = sorted({rule.keyword for rule in signatures})
    gate = F.lit(False)
    for piece in GATES:
        gate |= F.contains("_lower", F.lit(piece))
    has = F.array_compact(F.array(*(F.when(F.contains("_lower", F.lit(k)), F.lit(k)) for k in keywords)))
    texts = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = texts.withColumn("_lower", F.lower("_text")).select(
        "_id",
        # The checkpoint below keeps these numbers, so that texts need no shuffle.
        F.monotonically_increasing_id().alias("_row"),
        F.size(F.array_remove(F.split("_text", f"{BETWEEN}+"), "")).cast("long").alias("n_words"),
        "_text",
        F.when(gate, has).alias("keywords"),
    )
    found = rows.withColumn("_text", F.when(F.size("keywords") > 0, F.col("_text"))).checkpoint()

    blanks = F.regexp_replace(F.lower("_text"), f"{BETWEEN}+", " ").alias("_words")
    tried = found.where(F.size("keywords") > 0).select("_row", "_text", blanks, "keywords")
    tried = tried.select("_row", "_text", "_words", F.explode("keywords").alias("keyword"))
    has_all = F.forall("runs", lambda run: F.contains("_words", run))
    tried = tried.join(F.broadcast(table), "keyword").where(has_all).where(F.rlike("_text", F.col("pattern")))
    words = lambda part: F.coalesce(F.regexp_count(part, F.lit(f"{WORD}+")), F.lit(0)).cast("long")
    parts = F.arrays_zip(
        F.split("_text", F.col("pattern"), -1).alias("gap"),
        F.regexp_extract_all("_text", F.col("pattern"), F.lit(0)).alias("match"),
    )
    tried = tried.select("_row", "number", "priority", "kind", "label", F.posexplode(parts).alias("place", "part"))
    sizes = tried.where("part.match is not null").select(
        "*", words(F.col("part.gap")).alias("gap"), words(F.col("part.match")).alias("size")
    )
    # What lies before a match are the gaps and matches up to it.
    up_to = Window.partitionBy("_row", "number").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(up_to)
    matches = sizes.select("_row", "number", "priority", "kind", "label", (end - F.col("size")).alias("start"), end.alias("end"))

    # Whatever covers a match starts no later, and comes first of those with the same start.
    earlier = Window.partitionBy("_row").orderBy("start", F.desc("end"), "number").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("priority") <= level, F.col("end"))).over(earlier) for level in range(1, len(KINDS) + 1)]
    covered = F.coalesce(F.element_at(F.array(*reach), F.col("priority")) >= F.col("end"), F.lit(False))
    matches = matches.withColumn("kept", ~covered)
    detections = F.sort_array(F.collect_list(F.struct("start", "end", "label", "kind", "kept"))).alias("detections")
    matches = matches.groupBy("_row").agg(detections)
    return found.join(matches, "_row", "left").select(
        F.col("_id").alias(doc_id), "n_words", F.coalesce("detections", F.array().cast(DETECTION)).alias("detections")
    )
