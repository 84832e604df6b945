"""Tables written by streams: every batch counts once, and reading stays cheap however many there were."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

HEAD = "number bigint, batch bigint, parts array<struct<name:string,level:int>>"


class MergedTable:
    """Rows that a stream adds or replaces, batch by batch.

    With `keys`, a row replaces the earlier row of its key.  Each batch is one part; as soon as `fan` parts of a
    level are there, they are merged into one of the next level, so a few parts hold any number of batches and
    each row is rewritten only a few times.  The list of current parts is kept in two places that are written
    in turn, so one of them is whole at any time.  A batch that is written again after a failure takes its own
    earlier place.  Merged parts stay on disk for readers that still use them.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str] = (), fan: int = 8):
        self.path, self.schema, self.keys, self.fan = path, schema, list(keys), fan

    def _head(self, spark: SparkSession, before: int | None = None):
        """The newest list of parts, or the newest from before a batch."""
        try:
            heads = spark.read.schema(HEAD).parquet(f"{self.path}/head/*").collect()
        except AnalysisException:
            return None
        heads = [head for head in heads if before is None or head["batch"] < before]
        return max(heads, key=lambda head: head["number"], default=None)

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch has been added in full."""
        head = self._head(spark)
        return head is not None and head["batch"] >= batch_id

    def _read(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        rows = spark.read.schema(f"{self.schema}, _batch bigint").parquet(*(f"{self.path}/parts/{name}" for name in names))
        if not self.keys:
            return rows
        others = [name for name in rows.columns if name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "_batch").alias("_newest"))
        return newest.select(*self.keys, "_newest.*").select(rows.columns)

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Store the rows of a batch; of keyed rows there must be one per key."""
        spark = rows.sparkSession
        head = self._head(spark, before=batch_id)
        number, parts = (head["number"] + 1, [tuple(part) for part in head["parts"]]) if head else (0, [])
        level, name = 0, f"{batch_id}-0"
        rows.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{self.path}/parts/{name}")
        parts.append((name, level))
        while len(parts) >= self.fan and all(part[1] == level for part in parts[-self.fan :]):
            merged, level = [part[0] for part in parts[-self.fan :]], level + 1
            name = f"{batch_id}-{level}"
            self._read(spark, merged).write.mode("overwrite").parquet(f"{self.path}/parts/{name}")
            parts = [*parts[: -self.fan], (name, level)]
        head = spark.createDataFrame([(number, batch_id, parts)], HEAD).coalesce(1)
        head.write.mode("overwrite").parquet(f"{self.path}/head/{number % 2}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows, or those from before a batch; none before the first batch."""
        head = self._head(spark, before)
        if head is None:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, [part["name"] for part in head["parts"]]).drop("_batch")


def call_each(rows: DataFrame, callback: Callable[[dict], dict], schema: str) -> DataFrame:
    """What `callback` returns for each row, which it gets as a dictionary; `schema` names the columns returned."""
    columns = rows.sparkSession.createDataFrame([], schema).schema
    fields = to_arrow_schema(columns)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([callback(row) for row in batch.to_pylist()], schema=fields)

    return rows.mapInArrow(run, columns)


def run_available(stream: DataFrame, name: str, checkpoint: str, writer, output_mode: str = "append"):
    """Process everything currently available, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
