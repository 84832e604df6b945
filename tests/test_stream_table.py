"""A table read as a stream is complete, as one file and as a folder of part files."""

from __future__ import annotations

import pytest

from eolake.sources.tables import read_table, stream_table


@pytest.mark.parametrize("folder", [False, True])
def test_stream_reads_files_and_folders(spark, sf_tiny, tmp_path, folder):
    want = read_table(spark, sf_tiny, "notifications")
    root = sf_tiny
    if folder:
        root = str(tmp_path / "data")
        want.repartition(3).write.parquet(f"{root}/notifications.parquet")
    query = (
        stream_table(spark, root, "notifications").writeStream.format("memory").queryName(f"streamed_{folder}")
        .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table(f"streamed_{folder}").count() == want.count() > 0
