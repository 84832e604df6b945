"""Preparation of language-model training data: deduplication, filtering, mixing, search and scoring.

Every operator takes and returns DataFrames and works on whole tables: hot keys are pre-aggregated or
split, nothing that grows with the corpus passes through the driver, and steps that are read more than
once are kept in the shared folder named by `spark.checkpoint.dir`.
"""
