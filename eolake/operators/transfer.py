"""Compare the files of an upload tree with what a target store holds, before anything is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_files(listing: DataFrame) -> DataFrame:
    """The files of an object listing, once each: (key, size, etag); folder markers are none."""
    return listing.where(~F.endswith("key", F.lit("/"))).select("key", "size", "etag").dropDuplicates(["key"])


def compare_trees(tree: DataFrame, store: DataFrame) -> DataFrame:
    """Files of `tree` with their `state`: new, changed or unchanged in `store`.

    Both sides are listings as from `listed_files`.  Keys and checksums compare exactly; where only one side has a
    checksum, the file counts as changed.  Files that only the store has are left out.
    """
    held = store.select("key", F.col("etag").alias("_etag"), F.lit(True).alias("_held"))
    state = F.when(F.col("_held").isNull(), "new").when(F.equal_null("etag", "_etag"), "unchanged").otherwise("changed")
    return tree.join(held, "key", "left").select("key", "size", "etag", state.alias("state"))


def write_send_list(compared: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write the files to send as a table at `path`: new ones only, or all files when overwriting."""
    wanted = compared if overwrite else compared.where("state = 'new'")
    wanted.write.mode("overwrite").parquet(path)
    return compared.sparkSession.read.schema(compared.schema).parquet(path)
