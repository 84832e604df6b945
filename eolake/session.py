"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock (all tables hold zone-less UTC timestamps),
# adaptive execution for runtime re-planning, skew splitting and partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "eolake", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings; `extra` overrides any of them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that persist tables or cut lineage need a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A table folder under the shared checkpoint folder, keyed by its name and the inputs it is built from.

    Keying by input keeps a re-run over the same input on the same table (so re-runs are idempotent
    merges) while different inputs never share a table.
    """
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{checkpoint_root(spark)}/eolake/{name}/{tag}"
