"""Structured Streaming plumbing: table streams that write exactly once.

A stream job reads a Parquet table with ``readStream`` and adds each
micro-batch, reduced to the rows that matter, to a
:class:`~fieldmap.sources.batches.BatchTable`.  Exactly-once comes from two
halves:

* the streaming checkpoint records which source files each batch holds, so
  a restarted query replays the batch it did not finish, with the same id;
* the table holds each batch id once, whatever failed or is replayed.

Reductions give the same result whatever the arrival order and batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder or one file).

    The schema comes from the files present when the stream starts; a file
    source needs a folder or a pattern, so a single file is named by a
    pattern matching only itself.
    """
    schema = spark.read.parquet(path).schema
    source = path.rstrip("/")
    if _is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_batch_stream(
    source: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Hand each micro-batch and its id to ``write``; with ``once`` process what is there and stop."""
    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
