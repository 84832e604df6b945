"""Mix the sources of a corpus to target numbers of words by entropy balancing.

Among all ways to repeat or thin out documents that meet the target of each source, entropy balancing
takes the one closest to the corpus as it is: a document of x words gets the rate exp(tilt * x), with
one tilt per source, up to the highest rate allowed.  The tilts are the optimum of a convex dual,
found by Newton steps that each sum over a histogram of document sizes.  Rates are then rounded to
whole copies, large documents first, each making up for the rounding of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RATE = 3.0
WEIGHTS = (1, 2, 3)
STRATUM_DOCS = 256
TOLERANCE = 1e-7
MAX_STEPS = 60


def word_count(text: str) -> Column:
    """Number of words between blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(histogram: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Target words of each source, from rows (source, size, docs).

    Sources in the order of their code points, null last, weigh `weights` in turn and share all words
    by weight.  No target exceeds `max_rate` times the words of its source; what is above is shared
    among the others by weight again.  Columns: source, source_size, source_docs, smallest, largest
    (sizes of its documents with words), target.
    """
    filled = F.when(F.col("size") > 0, F.col("size"))
    sources = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("docs")).alias("source_size"),
        F.sum("docs").alias("source_docs"),
        F.min(filled).alias("smallest"),
        F.max(filled).alias("largest"),
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_rate)
    # Sources reach their limit in the order of limit by weight; those from the first that does not
    # reach it share what is left.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onward))
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level")))
    level = free.over(everything)["level"]
    target = F.least(F.col("most"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return sources.select("source", "source_size", "source_docs", "smallest", "largest", target.alias("target"))


def solve_tilts(histogram: DataFrame, targets: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """The tilt of each source, by Newton steps on the logarithm of its words, kept within a shrinking bracket."""
    log_rate = F.log(F.lit(max_rate))
    ratio = F.try_divide("target", "source_size")
    # In words of the largest document: all rates are at their limit at `high`, and too low at `low`.
    spread = F.try_divide("largest", "smallest")
    state = targets.withColumns(
        {
            "low": F.when(ratio > 0, F.least(F.log(ratio), F.lit(0.0)) * spread - 1).otherwise(F.lit(0.0)),
            "high": log_rate * spread,
            "tilt": F.lit(0.0),
            "open": F.coalesce((ratio > 0) & (ratio < max_rate * (1 - TOLERANCE)), F.lit(False)),
        }
    ).withColumn("tilt", F.when(F.col("open"), F.lit(0.0)).otherwise(F.coalesce("high", F.lit(0.0)))).checkpoint()
    columns = state.columns
    for _ in range(MAX_STEPS):
        if state.where("open").isEmpty():
            break
        share = F.col("size") / F.col("largest")
        rate = F.exp(F.col("tilt") * share)
        words = F.col("size") * F.col("docs")
        sums = (
            histogram.withColumnRenamed("source", "of")
            .join(state.where("open"), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of")
            .agg(
                F.sum(words * F.least(rate, F.lit(max_rate))).alias("taken"),
                F.sum(F.when(rate < max_rate, words * rate * share).otherwise(0.0)).alias("slope"),
            )
        )
        state = state.join(sums, F.col("of").eqNullSafe(F.col("source")), "left")
        gap = F.log(F.col("target") / F.col("taken"))
        state = state.withColumns(
            {
                "low": F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(gap < 0, F.col("tilt")).otherwise(F.col("high")),
            }
        )
        newton = F.col("tilt") + F.try_divide(gap * F.col("taken"), F.col("slope"))
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        settled = F.abs(gap) < TOLERANCE
        state = state.withColumns(
            {
                "tilt": F.when(~F.col("open") | settled, F.col("tilt"))
                .when(inside, newton)
                .otherwise((F.col("low") + F.col("high")) / 2),
                "open": F.col("open") & ~settled,
            }
        )
        state = state.select(columns).checkpoint()
    return state.select(*targets.columns, "tilt")


def plan_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Columns: doc_id, source, size, source_size, target, copies (0 to `max_rate`), `rows`, the number of input
    rows with this id, source and size, and `extra`, how many of them get one copy more.  Documents without words
    keep one copy, as they add nothing to any target.  An empty table gives no rows; the result does not
    depend on the order or partitioning of the rows.
    """
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    sizes = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    histogram = sizes.groupBy("source", "size").agg(F.sum("rows").alias("docs")).checkpoint()
    tilts = solve_tilts(histogram, source_targets(histogram, weights, max_rate), max_rate)
    tilts = tilts.withColumnRenamed("source", "of")
    rate = F.least(F.exp(F.col("tilt") * F.try_divide("size", "largest")), F.lit(max_rate))
    stratum = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_docs") / STRATUM_DOCS))
    rated = sizes.join(tilts, F.col("of").eqNullSafe(F.col("source"))).select(
        "source", "source_size", "target", stratum.alias("stratum"),
        F.struct((-F.col("size")).alias("minus"), "doc_id", "rows", F.coalesce(rate, F.lit(1.0)).alias("rate")).alias("doc"),
    )
    strata = rated.groupBy("source", "source_size", "target", "stratum").agg(F.sort_array(F.collect_list("doc")).alias("docs"))

    def take(done: Column, doc: Column) -> Column:
        words = -doc["minus"]
        due = done["due"] + doc["rate"] * words * doc["rows"]
        # All rows of the document together.
        copies = F.when(words > 0, F.round(F.try_divide(due - done["taken"], words))).otherwise(doc["rows"])
        copies = F.greatest(F.lit(0), F.least(int(max_rate) * doc["rows"], copies.cast("long")))
        return F.struct(
            due.alias("due"),
            (done["taken"] + copies * words).cast("double").alias("taken"),
            F.concat(done["copies"], F.array(copies)).alias("copies"),
        )

    start = F.struct(F.lit(0.0).alias("due"), F.lit(0.0).alias("taken"), F.array().cast("array<long>").alias("copies"))
    chosen = F.aggregate("docs", start, take, lambda done: done["copies"])
    each = F.explode(F.arrays_zip("docs", F.col("copies"))).alias("each")
    return strata.withColumn("copies", chosen).select("source", "source_size", "target", each).select(
        F.col("each.docs.doc_id").alias("doc_id"),
        "source",
        (-F.col("each.docs.minus")).alias("size"),
        "source_size",
        "target",
        F.floor(F.col("each.copies") / F.col("each.docs.rows")).cast("int").alias("copies"),
        F.col("each.docs.rows").alias("rows"),
        (F.col("each.copies") % F.col("each.docs.rows")).alias("extra"),
    )


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as often as `plan_copies` says, numbered from 1 in column `copy`.

    All input columns stay; an input column `copy` is replaced.
    """
    plan = plan_copies(docs, doc_id, text, source, **options).where("copies + extra > 0").checkpoint()
    names = ("doc_id", "source", "size", "copies", "extra")
    plan = plan.select(*(F.col(c).alias(f"_plan_{c}") for c in names))
    same = (
        F.col(doc_id).eqNullSafe(F.col("_plan_doc_id"))
        & F.col(source).eqNullSafe(F.col("_plan_source"))
        & (word_count(text) == F.col("_plan_size"))
    )
    kept = docs.drop("copy")
    copy = lambda copies: F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    mixed = kept.join(plan.where("_plan_extra = 0"), same).select(*kept.columns, copy(F.col("_plan_copies")))
    uneven = plan.where("_plan_extra > 0")
    if uneven.isEmpty():
        return mixed
    # Rows that repeat a document are numbered, and the first ones get a copy more.
    repeats = Window.partitionBy("_plan_doc_id", "_plan_source", "_plan_size").orderBy(F.xxhash64(text))
    rows = kept.join(uneven, same).withColumn("_row", F.row_number().over(repeats))
    copies = F.col("_plan_copies") + (F.col("_row") <= F.col("_plan_extra")).cast("int")
    return mixed.unionAll(rows.withColumn("_copies", copies).where("_copies > 0").select(*kept.columns, copy(F.col("_copies"))))
