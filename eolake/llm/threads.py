"""Rebuild conversations from messages that quote each other.

Lines behind one or more `>` are quotations, one level per sign.  Each normalised line of a quotation, each
two lines in a row and each whole passage is hashed and joined to the latest earlier message that has them
as its own text; the message with most of the quoted text at the outermost level is the one replied to.  Following replies upwards gives the
conversation, whose messages are kept without what they quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTE = "^(?:[ \\t]*>)+[ \\t]?"
ID_RANGES = 64


def quote_level(line: Column) -> Column:
    """Number of `>` signs before the text of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def normalised(line: Column) -> Column:
    """A line without quotation signs and case, with single blanks."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), "\\s+", " ")))


def without_quotes(text: Column) -> Column:
    """The text without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0), "\n"))


def passages(messages: DataFrame, message_id: str, text: str) -> DataFrame:
    """Hashes of the lines, neighbouring lines and whole passages of one level: (id, range, level, chars, hash).

    `range` numbers 64 ranges of ids with about equally many messages.
    """
    shares = [i / ID_RANGES for i in range(1, ID_RANGES)]
    edges = messages.agg(F.percentile_approx(message_id, shares)).first()[0] or []
    place = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<long>"), lambda edge: edge < F.col(message_id)))
    line = lambda x: F.struct(quote_level(x).alias("level"), normalised(x).alias("body"))
    lines = F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["body"] != "")
    rows = messages.select(F.col(message_id).alias("id"), place.alias("range"), lines.alias("lines")).where("size(lines) > 0")
    rows = rows.select("id", "range", F.col("lines.level").alias("levels"), F.col("lines.body").alias("bodies"))
    starts = "filter(sequence(1, size(levels)), i -> i = 1 or levels[i - 1] != levels[i - 2])"
    rows = rows.select("*", F.expr(starts).alias("starts"))
    parts = """concat(
        transform(levels, (level, i) -> struct(i + 1 as start, 1 as size)),
        transform(filter(sequence(1, size(levels)), i -> i > 1 and levels[i - 1] = levels[i - 2]), i -> struct(i - 1 as start, 2 as size)),
        transform(starts, (start, i) -> struct(start, coalesce(get(starts, i + 1), size(levels) + 1) - start as size)))"""
    rows = rows.select("id", "range", "levels", "bodies", F.explode(F.array_distinct(F.expr(parts))).alias("part"))
    part = F.slice("bodies", F.col("part.start"), F.col("part.size"))
    level = F.element_at("levels", F.col("part.start")).alias("level")
    return rows.select("id", "range", level, F.length(F.array_join(part, "\n")).alias("chars"), F.xxhash64(part).alias("hash"))


def link_replies(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Which message each message replies to: columns (message_id, parent_id), for those with a match.

    Ids are longs that grow with time.  A text in very many messages is looked up in ranges of ids, each of
    which also knows the latest message of the ranges before it.
    """
    parts = passages(messages, message_id, text).withColumn("quotes", F.col("level") > 0)
    parts = parts.groupBy("hash", "range", "id", "quotes").agg(F.min("level").alias("level"), F.max("chars").alias("chars"))
    parts = parts.withColumn("holder", F.when(~F.col("quotes"), F.col("id")))
    within = Window.partitionBy("hash", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    latest = parts.groupBy("hash", "range").agg(F.max("holder").alias("holder"))
    latest = latest.select("hash", "range", F.max("holder").over(before).alias("before")).where("before is not null")
    found = parts.withColumn("parent", F.max("holder").over(within)).where("quotes").join(latest, ["hash", "range"], "left")
    found = found.withColumn("parent", F.coalesce("parent", "before")).where("parent is not null")
    votes = found.groupBy("id", "parent").agg(F.min("level").alias("level"), F.sum("chars").alias("chars"))
    best = F.min_by("parent", F.struct("level", -F.col("chars"), -F.col("parent")))
    return votes.groupBy("id").agg(best.alias("parent_id")).withColumnRenamed("id", "message_id")


def build_threads(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Messages in conversations: (message_id, parent_id, thread_id, depth, text without quotations).

    `thread_id` is the first message of the conversation and `depth` the number of replies from there;
    ordered by thread, depth and id every message follows the one it answers.  A message that quotes
    nothing known starts a conversation.  Null texts stay null; repeated rows give a row each.
    """
    replies = link_replies(messages, message_id, text).checkpoint()
    # Every step doubles the distance that `top` lies above a message.
    open_ = replies.select(F.col("message_id").alias("id"), F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    done = open_.limit(0)
    while not open_.isEmpty():
        # What lies above is either still open, or finished and known in full.
        above = open_.unionAll(done).select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        joined = open_.join(above, "top", "left").checkpoint()
        done = done.unionAll(joined.where("next is null").select("id", "top", "depth"))
        open_ = joined.where("next is not null").select("id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    tops = done
    placed = replies.join(tops.withColumnRenamed("id", "message_id"), "message_id").withColumnRenamed("message_id", "_id")
    own = messages.select(F.col(message_id).alias("message_id"), without_quotes(F.col(text)).alias("text"))
    return own.join(placed, own["message_id"] == placed["_id"], "left").select(
        "message_id",
        "parent_id",
        F.coalesce("top", "message_id").alias("thread_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "text",
    )
