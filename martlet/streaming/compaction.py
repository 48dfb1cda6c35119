"""An event store that streaming writes fill with small files, and its compaction.

The store is a table partitioned by day. Two rules keep every row in it exactly once, whenever a run is stopped:

* A batch is first written completely to ``_incoming/<batch>``; its files then move into their days under names that carry the batch. A
  batch that is replayed finds its complete copy and only moves what has not moved yet.
* Compaction first copies the rows of the crowded days to ``_compacted/<id>`` and then replaces those days by one job that reads the copy.
  Until ``_compacted/<id>/_REPLACED`` exists, the next append, compaction or read does the replacement again, from the same copy.

Folders whose names start with an underscore are invisible to readers of the table. Appends and compactions must not run at the same
time; call ``compact_store`` between runs of the stream.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.sources.sinks import file_names, open_partitions, path_exists, touch, write_partitions
from martlet.streaming.core import file_stream, remove_folder

FILE_BYTES = 128 * 1024 * 1024
COPY, DONE = "_compacted", "_REPLACED"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def day_files(spark: SparkSession, store: str) -> dict[str, list[tuple[str, int]]]:
    """``{partition folder: [(file, bytes)]}`` of a store's data files."""
    fs, path = _file_system(spark, store), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = {}
    for day in file_names(spark, store):
        if "=" in day:
            files = fs.listStatus(path(posixpath.join(store, day)))
            found[day] = [(f.getPath().getName(), f.getLen()) for f in files if f.getPath().getName().endswith(".parquet")]
    return found


def append_batch(rows: DataFrame, store: str, batch_id: int, day: str = "event_date") -> None:
    """Adds the rows of a micro-batch to the store once, also if the batch is replayed after a stop."""
    spark = rows.sparkSession
    finish_replacement(spark, store, day)
    staged = posixpath.join(store, "_incoming", f"{batch_id:09d}")
    if not path_exists(spark, posixpath.join(staged, "_SUCCESS")):
        with open_partitions(spark):
            rows.write.partitionBy(day).mode("overwrite").option("partitionOverwriteMode", "static").parquet(staged)
        touch(spark, posixpath.join(staged, "_SUCCESS"))
    fs, path = _file_system(spark, store), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder, files in day_files(spark, staged).items():
        fs.mkdirs(path(posixpath.join(store, folder)))
        for name, _ in files:
            source, target = posixpath.join(staged, folder, name), posixpath.join(store, folder, f"batch-{batch_id:09d}-{name}")
            if not fs.rename(path(source), path(target)):
                raise OSError(f"could not move {source} to {target}")


def stream_into_store(
    spark: SparkSession, source_path: str, schema: str | StructType, store: str, day: str = "event_date", max_files_per_trigger: int | None = None
) -> None:
    """Appends all files that arrived at ``source_path`` since the last call to the store, batch by batch."""
    stream = file_stream(spark, source_path, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda rows, batch_id: append_batch(rows, store, batch_id, day))
    writer.option("checkpointLocation", posixpath.join(store, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()


def finish_replacement(spark: SparkSession, store: str, day: str = "event_date", file_bytes: int = FILE_BYTES) -> None:
    """Replaces days from complete copies that a stopped compaction has left."""
    for name in file_names(spark, posixpath.join(store, COPY)):
        copy = posixpath.join(store, COPY, name)
        if path_exists(spark, posixpath.join(copy, "_SUCCESS")) and not path_exists(spark, posixpath.join(copy, DONE)):
            _replace_days(spark, store, copy, day, file_bytes)
            touch(spark, posixpath.join(copy, DONE))


def _replace_days(spark: SparkSession, store: str, copy: str, day: str, file_bytes: int) -> None:
    """Writes the days of ``copy`` into the store, each with as few files as ``file_bytes`` allow."""
    sizes = {folder.split("=", 1)[1]: sum(n for _, n in files) for folder, files in day_files(spark, copy).items()}
    large = {value: -(-size // file_bytes) for value, size in sizes.items() if size > file_bytes}
    rows = spark.read.parquet(copy)
    parts = F.lit(1)
    if large:  # one entry for each day of more than one file
        counts = F.create_map(*[F.lit(x) for item in large.items() for x in item])
        parts = F.coalesce(F.try_element_at(counts, F.col(day).cast("string")), F.lit(1))
    place = F.pmod(F.xxhash64(*[c for c in ("user_pseudo_id", "event_timestamp") if c in rows.columns] or [F.rand(7)]), parts)
    tasks = len(sizes) - len(large) + sum(large.values())  # one for each file; a range never cuts a part
    dealt = rows.withColumn("_part", place).repartitionByRange(max(1, tasks), F.col(day), F.col("_part")).drop("_part")
    write_partitions(dealt, store, day, mode="replace")


def compact_store(spark: SparkSession, store: str, day: str = "event_date", file_bytes: int = FILE_BYTES) -> list[str]:
    """Merges the files of each day that has more than its size needs; returns those days' folders.

    Rows stay as they are, nested values and repeats included. Days that are compact already are not touched.
    """
    finish_replacement(spark, store, day, file_bytes)
    crowded = [
        folder for folder, files in day_files(spark, store).items() if len(files) > max(1, -(-sum(n for _, n in files) // file_bytes))
    ]
    if not crowded:
        return []
    copy = posixpath.join(store, COPY, uuid.uuid4().hex)
    rows = spark.read.option("basePath", store).parquet(*[posixpath.join(store, folder) for folder in crowded])
    with open_partitions(spark):
        rows.write.partitionBy(day).parquet(copy)
    touch(spark, posixpath.join(copy, "_SUCCESS"))
    _replace_days(spark, store, copy, day, file_bytes)
    touch(spark, posixpath.join(copy, DONE))
    remove_folder(spark, copy)
    return crowded


def store_summary(spark: SparkSession, store: str, schema: str | StructType, day: str = "event_date") -> DataFrame:
    """Rows, devices and data files of each day of an event store."""
    finish_replacement(spark, store, day)
    files = [(folder.split("=", 1)[1], len(names)) for folder, names in day_files(spark, store).items()]
    counts = spark.createDataFrame(files, "value STRING, files BIGINT").select(F.try_to_date("value").alias(day), "files")
    rows = spark.read.schema(schema).parquet(store).groupBy(day).agg(F.count("*").alias("n_rows"), F.count_distinct("user_pseudo_id").alias("devices"))
    return rows.join(counts, rows[day].eqNullSafe(counts[day])).select(rows[day], "n_rows", "devices", "files")
