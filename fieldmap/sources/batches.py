"""Tables that grow by batches, for jobs that may stop and start again.

Each batch is written once, reduced to its own rows, into a folder of its own::

    path/batch=<id>/attempt=<random>/...      Parquet files and _SUCCESS

An attempt counts once Spark has marked it as complete.  A write that fails
leaves an attempt that no reader sees; running the batch again writes another.
A batch that is complete is never written again, so a replay changes nothing.
Readers reduce all batches to current rows.  When the batches have become many,
write the reduced rows as the first batch of a new table and go on there.

A table whose every run holds all rows (``publish``) is read from its latest run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def parts(self) -> dict[str, str]:
        """The folder of every complete batch, by batch id."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/attempt=*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        folders = sorted(status.getPath().getParent().toString() for status in found)
        return {folder.rsplit("/", 2)[1].removeprefix("batch="): folder for folder in reversed(folders)}

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows of complete batches, or of those numbered below ``before``; None if there are none."""
        parts = [folder for batch, folder in self.parts().items() if before is None or int(batch) < before]
        return self.spark.read.parquet(*parts) if parts else None

    def write(self, rows: DataFrame, batch: int | str | None = None) -> None:
        """Add a batch, unless it is complete already; without an id it is a new one."""
        batch = uuid.uuid4().hex if batch is None else str(batch)
        if batch not in self.parts():
            rows.write.parquet(f"{self.path}/batch={batch}/attempt={uuid.uuid4().hex}")

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the whole table, in a run after all others, and return them as read back."""
        self.write(rows, max(map(int, self.parts()), default=-1) + 1)
        return self.latest()

    def latest(self) -> DataFrame:
        """The rows of the latest complete run."""
        parts = self.parts()
        return self.spark.read.parquet(parts[str(max(map(int, parts)))])
