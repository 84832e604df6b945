"""Find credentials in documents, alone or in parts that lie near each other.

Assignments, access key identifiers and long hexadecimal strings are reported wherever they stand.
Weaker candidates (a login name, a random-looking token, a service address) are common in clean text
and are reported only when a complementary part lies within the same scope: parts are spread over bins
of text positions and meet by an equality join on document and bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_CHARS = 200
BIN_CHARS = 256
BLOCK_MATCHES = 256

ASSIGNMENT = (
    "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = "AKIA[A-Z0-9]+"
LONG_HEXADECIMAL = "[0-9a-f]{24,}"
LOGIN = "(?i)\\b(?:user|username|login|account|client_?id|key_?id)[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9@._-]{3,}"
RANDOM_TOKEN = (
    "(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])"
    "(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}+"
)
ENDPOINT = "\\b[a-z][a-z0-9+.-]{1,15}://[^\\x20\\x09-\\x0D\"'<>]+"

# Part kinds by what they contribute to a credential.
ROLES = {"assign": "secret", "hex": "secret", "token": "secret", "access": "name", "login": "name", "endpoint": "place"}
# A weak part of the first role is reported beside a part of one of the others.
COMPLEMENTS = {"name": ("secret",), "secret": ("name", "place"), "place": ("secret",)}
BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("login", "token", "endpoint")
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, kind: str, pattern: str, valid=None) -> Column:
    """Spans of the leftmost matches that do not overlap, in code points; `valid` tells which to keep."""
    rank = [*BASE_KINDS, *WEAK_KINDS].index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their positions.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    length = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def place(done: Column, part: Column) -> Column:
        end = done["at"] + length(part)
        start = end - F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = part["match"].isNotNull() & (valid(part["match"]) if valid else F.lit(True))
        spans = F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def shifted(block: Column, by: Column) -> Column:
        move = lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["end"] + by).alias("end"))
        return F.transform(block, move)

    # Adding to a list copies it, so matches are placed in blocks of bounded length, and the blocks then moved.
    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    firsts = lambda parts: F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES))
    blocks = lambda parts: F.transform(firsts(parts), lambda first: F.aggregate(F.slice(parts, first, F.lit(BLOCK_MATCHES)), start, place))
    # In a list of one, the matches are looked for once and not again for each block.
    blocks = F.flatten(F.transform(F.array(parts), blocks))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    join = lambda done, block: F.struct(
        (done["at"] + block["at"]).alias("at"), F.concat(done["spans"], F.array(shifted(block["spans"], done["at"]))).alias("spans")
    )
    return F.when(F.size(matches) > 0, F.flatten(F.aggregate(blocks, begin, join, lambda done: done["spans"]))).otherwise(none)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: its id, `base` spans that stand alone, and `linked` spans found by their neighbours.

    Spans are structs (start, rank, kind, end) of code points, end exclusive, sorted by start and then by
    kind.  Base kinds: `assign` (a secret of 6 or more characters given to a telling name), `access` (20 or
    more characters) and `hex` (24 or more).  Linked kinds: `login`, `token` and `endpoint`, reported when a
    complementary part, base or weak, lies within `scope` characters.  Null and empty texts have no spans;
    repeated rows give the same row each.
    """
    body = F.coalesce(F.col("_text"), F.lit(""))
    value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 6
    base = F.concat(
        _spans(body, "assign", ASSIGNMENT, value),
        _spans(body, "access", ACCESS, lambda match: F.length(match) >= 20),
        _spans(body, "hex", LONG_HEXADECIMAL),
    )
    weak = F.concat(
        _spans(body, "login", LOGIN), _spans(body, "token", RANDOM_TOKEN), _spans(body, "endpoint", ENDPOINT)
    )
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    # Two hashes stand for the row, so that texts need no further shuffle.
    keys = {"_a": F.xxhash64("_id", "_text"), "_b": F.xxhash64("_text", F.length("_text"), "_id")}
    found = rows.select("_id", *(v.alias(k) for k, v in keys.items()), base.alias("base"), weak.alias("weak")).checkpoint()

    several = found.where((F.size("weak") > 0) & (F.size("base") + F.size("weak") > 1)).dropDuplicates(["_a", "_b"])
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    parts = several.select("_a", "_b", F.explode(F.concat("base", "weak")).alias("part"))
    parts = parts.withColumn("role", role[F.col("part.kind")])
    bins = lambda margin: F.explode(
        F.sequence(
            F.floor((F.col("part.start") - margin) / BIN_CHARS), F.floor((F.col("part.end") + margin) / BIN_CHARS)
        )
    )
    candidates = parts.where(F.col("part.kind").isin(*WEAK_KINDS)).withColumn("bin", bins(scope)).alias("c")
    others = parts.withColumn("bin", bins(0)).alias("o")
    near = (F.col("o.part.start") <= F.col("c.part.end") + scope) & (F.col("c.part.start") <= F.col("o.part.end") + scope)
    fits = F.lit(False)
    for own, wanted in COMPLEMENTS.items():
        fits |= (F.col("c.role") == own) & F.col("o.role").isin(*wanted)
    same = (F.col("c._a") == F.col("o._a")) & (F.col("c._b") == F.col("o._b")) & (F.col("c.bin") == F.col("o.bin"))
    linked = candidates.join(others, same & near & fits, "left_semi")
    linked = linked.groupBy("_a", "_b").agg(F.sort_array(F.collect_set("part")).alias("linked"))
    return found.join(linked, ["_a", "_b"], "left").select(
        F.col("_id").alias(doc_id),
        F.sort_array("base").alias("base"),
        F.coalesce("linked", F.array().cast(SPAN)).alias("linked"),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in order of start and kind."""
    named = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.concat_ws(",", named)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by `mask`; overlapping spans share one mask."""

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        gap = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.sort_array(spans), start, cut, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
