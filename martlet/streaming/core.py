"""Micro-batch maintenance of result tables on Structured Streaming.

Most reports here are not a function of each new row alone: a late event
can merge two sessions and renumber every later session of its device, an
order that arrives after its purchase event changes that week's funnel, an
earlier install replaces a customer's first-install rows. The streams
therefore follow one pattern, run inside ``foreachBatch``:

1. the micro-batch's rows (reduced to the columns the report needs) are added
   to the stream's own copy of its input, the *store*, under a
   ``batch_id=<n>`` partition, with dynamic partition overwrite, so a batch
   that is replayed after a stop replaces its own rows instead of adding a
   second copy;
2. the partitions of the result that the new rows can change (days, weeks or
   hash buckets of the key) are determined from the batch;
3. exactly those partitions are recomputed from the store with the batch
   operators, reading only the matching store partitions, and replace their
   old versions in the result table.

Where only a small part of the input can matter (a customer's earliest
installs), the result table itself is the state: a batch merges its own
reduced rows with the touched result partitions, staged in the stream's
folder first so a partition is never rewritten from rows that read it.

The stream's checkpoint records which input files each batch read, so a
restart resumes with the first unprocessed batch; together with the
idempotent steps above, nothing is lost or counted twice. When all input has
been processed, every result partition equals the batch job's partition over
the same input.

Hash buckets are used where the result is keyed by an id: each bucket is
one partition of both the store and the result, so a batch reads and
rewrites only the buckets its keys fall in. The list of touched buckets or
days that goes to the driver is bounded by the bucket count or the number of
days, not by the data.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.sources.sinks import is_folder, open_partitions, path_exists, write_partitions

BATCH = "batch_id"
BUCKET = "bucket"


def key_bucket(columns: Sequence[str], buckets: int) -> Column:
    """Hash bucket in ``[0, buckets)`` of the key ``columns`` (NULL keys hash too)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def file_stream(
    spark: SparkSession, path: str, schema: str | StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder, a file or a glob) as a stream.

    The file source watches folders; a single file is given to it as a glob
    that matches only that file.
    """
    if not is_folder(spark, path) and not any(ch in path for ch in "*?[]{}"):
        parent, name = posixpath.split(path.rstrip("/"))
        path = posixpath.join(parent, "{" + name + "}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def add_to_store(rows: DataFrame, store: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes ``rows`` as batch ``batch_id`` of the store; a replay replaces the batch."""
    tagged = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    writer = tagged.write.partitionBy(BATCH, *partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with open_partitions(rows.sparkSession):
        writer.parquet(store)


def read_store(spark: SparkSession, store: str, schema: str | StructType) -> DataFrame:
    """The store's rows (all batches) with the declared schema, partition columns included."""
    return spark.read.schema(schema).parquet(store)


def touched(rows: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``rows`` (days, weeks or buckets: few)."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrites the partitions of ``path`` present in ``rows``; others stay."""
    write_partitions(rows, path, partition_by, mode="replace")


def staged(rows: DataFrame, folder: str) -> DataFrame:
    """Writes ``rows`` to ``folder`` and returns them read back.

    Cuts the lineage before a result partition is replaced by rows computed
    from its old version, so the replacement never reads what it overwrites.
    """
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a staging folder this process wrote."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_result(spark: SparkSession, path: str, schema: str | StructType, columns: Sequence[str]) -> DataFrame:
    """The result table in its column order; empty when no batch has written it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


def run_until_caught_up(
    source: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> None:
    """Processes all input available now in micro-batches, then stops.

    ``availableNow`` is the scheduled form of a stream: each run picks up the
    files that arrived since the last one and respects ``maxFilesPerTrigger``.
    For a continuously running stream, start the same query with a
    processing-time trigger instead.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_folders(root: str) -> dict[str, str]:
    """Standard layout below a stream's output folder."""
    return {
        "checkpoint": posixpath.join(root, "_checkpoint"),
        "store": posixpath.join(root, "_store"),
        "result": posixpath.join(root, "result"),
    }
