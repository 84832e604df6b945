"""The tree of shared beginnings of conversations, for storing or computing each beginning only once.

Every turn gets a digest of the conversation up to and including it.  Conversations are first grouped by the
digests at the ends of blocks of several turns.  Where all conversations that enter a block also leave it
together, its turns need no grouping of their own; only inside blocks where conversations part are they
grouped turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 4
WORD = "[^\\x20\\x09-\\x0D]+"
PREFIX = ("depth", "digest_a", "digest_b")


def _digests(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One short row per turn: its depth from 1, two digests of the conversation up to it, and whether it is the last."""
    role_, text_ = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.xxhash64(role_, text_).alias("a"),
        F.xxhash64(text_, F.length(text_), role_).alias("b"),
        F.regexp_count(text_, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    rows = rows.withColumn("depth", F.row_number().over(order))
    # Each turn is hashed with its place, so their sum in bits stands for the sequence.
    up_to = Window.partitionBy("conv_id").orderBy("depth")
    sequence = lambda name: F.bit_xor(F.xxhash64("depth", name)).over(up_to)
    return rows.select(
        "conv_id",
        "depth",
        sequence("a").alias("digest_a"),
        sequence("b").alias("digest_b"),
        "words",
        F.lead("depth").over(up_to).isNull().alias("last"),
    )


def _groups(rows: DataFrame) -> DataFrame:
    """Conversations that share a beginning: how many, the first of them, and how many end there."""
    groups = rows.groupBy(*PREFIX).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first_conv"), F.count_if("last").alias("n_ends")
    )
    # Kept apart, so that joining a very common beginning back can be split over tasks.
    return groups.checkpoint()


def locate(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block: int = BLOCK_TURNS,
) -> DataFrame:
    """Which node of the tree each turn is: (conv_id, depth, first_conv, n_convs, n_ends, words, last, unit).

    A node is known by its depth and `first_conv`, the smallest of the `n_convs` conversations that share it.
    `unit` is the depth up to which the same conversations stay together.  Turns are taken by number, nulls
    first; those with one number in the order of their hashes.  Null roles and texts count as empty.  Rows
    without a conv_id belong to no conversation and are left out.
    """
    rows = _digests(turns, conv_id, turn, role, text).checkpoint()
    at_end = (F.col("depth") % block == 0) | F.col("last")
    ends = rows.where(at_end)
    known = ends.join(_groups(ends), [*PREFIX], "left")
    rest = rows.where(~at_end).select("*", *(F.lit(None).alias(name) for name in ("n_convs", "first_conv", "n_ends")))
    rows = known.unionByName(rest)
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / block))
    of_block = lambda name: F.max(name).over(within)
    # The first block is entered by all conversations, so it is always looked into.
    entering = F.last("n_convs", ignorenulls=True).over(earlier)
    together = of_block("n_convs") == entering
    alone = F.coalesce(entering == 1, F.lit(False))
    rows = rows.select(
        *("conv_id", "depth", "digest_a", "digest_b", "words", "last"),
        (alone | F.coalesce(together, F.lit(False))).alias("together"),
        F.when(alone, 1).otherwise(of_block("n_convs")).alias("n_convs"),
        F.when(alone, F.col("conv_id")).otherwise(of_block("first_conv")).alias("first_conv"),
        of_block("n_ends").alias("n_ends"),
        F.max("depth").over(within).alias("unit"),
    ).checkpoint()
    # A block that is left together can only be the end of conversations at its last turn.
    whole = rows.where("together").withColumn("n_ends", F.when(F.col("depth") == F.col("unit"), F.col("n_ends")).otherwise(0))
    parting = rows.where("not together").drop("n_convs", "first_conv", "n_ends")
    parting = parting.join(_groups(parting), [*PREFIX]).withColumn("unit", F.col("depth"))
    return whole.unionByName(parting).drop("digest_a", "digest_b", "together")


def build_trie(located: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from `locate` and all conversation ids (`conv_id`).

    Columns: first_conv and depth (which name the node), parent_conv (the parent's first_conv), n_convs,
    n_children, n_leaves (nodes without children at or below it), and saved_words: words that need not be
    stored again because conversations share the turns at or below the node.  The root has depth 0 and all
    conversations, those without turns included; without conversations there is no root.
    """
    path = Window.partitionBy("conv_id").orderBy("depth")
    own = F.col("conv_id") == F.col("first_conv")
    shared = F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    leaf = own & F.col("last") & (F.col("n_ends") == F.col("n_convs"))
    rows = located.select(
        "*",
        F.lag("first_conv").over(path).alias("parent_conv"),
        F.coalesce(F.sum(shared).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum(shared).over(Window.partitionBy("conv_id")).alias("total"),
        F.max(leaf.cast("long")).over(Window.partitionBy("conv_id")).alias("leaf"),
    ).checkpoint()
    nodes = rows.where(own)
    # What lies below a node is the sum over its conversations, less what its first one shares above it.
    below = rows.where("n_convs > 1 and depth = unit").groupBy("first_conv", "unit")
    below = below.agg(F.sum("total").alias("below"), F.sum("leaf").alias("leaves"))
    nodes = nodes.join(below, ["first_conv", "unit"], "left")
    first, n_convs = conversations.agg(F.min("conv_id"), F.count("conv_id")).first()
    saved, leaves = nodes.agg(F.sum(shared), F.count_if(leaf)).first()
    parent: Column = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("parent_conv"))
    nodes = nodes.select(
        "first_conv",
        "depth",
        parent.alias("parent_conv"),
        "n_convs",
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("below", "total") - F.col("before")).alias("saved_words"),
    )
    # Without any turn the root itself has no children.
    top = [(first, 0, None, n_convs, max(leaves, 1), saved or 0)] if n_convs else []
    root = nodes.sparkSession.createDataFrame(top, nodes.schema)
    children = nodes.groupBy(F.col("parent_conv").alias("first_conv"), (F.col("depth") - 1).alias("depth"))
    children = children.agg(F.count("*").alias("n_children"))
    return nodes.unionByName(root).join(children, ["first_conv", "depth"], "left").fillna(0, ["n_children"])
