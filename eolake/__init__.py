"""eolake: Earth-observation and climate analytics on Spark DataFrames.

Gridded forecast fields, satellite pixels, point series, a STAC-style item catalogue, upload
listings, availability and order feeds, and model training tables are all handled as Spark
DataFrames.  Every operator takes and returns a DataFrame and is built from Spark SQL
expressions, joins, aggregates and windows so that Catalyst can prune, push down and plan it.
"""

from eolake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
