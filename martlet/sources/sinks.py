"""Output locations and partitioned writes.

Jobs write their tables below a shared folder. By default that is the
session's ``spark.checkpoint.dir``, which a cluster points at shared storage;
callers may pass any other folder.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPEN_FILES = 200  # partitions that a task writes at the same time


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write below when the caller names none.

    This is the session's ``spark.checkpoint.dir``. A local session without
    one gets a new temporary folder, which is set as its checkpoint folder. On
    a cluster the setting is required: executors do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="martlet-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Saves ``df`` as parquet in the shared work folder and returns a DataFrame reading it.

    Used where several branches of a job consume the same expensive
    intermediate: they read the saved rows, and only the columns they need,
    instead of recomputing them. A lost executor costs a reread. The folder is
    removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = posixpath.join(work_root(spark), "martlet", "saved", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """``folder`` if given, else a new, unique folder for ``name`` below the work root."""
    if folder:
        return folder
    return posixpath.join(work_root(spark), "martlet", name, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file at ``path`` (parents included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with its declared schema; no rows if nothing was ever written there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_parts(df: DataFrame, path: str, column: str, covered: Callable[[str], bool]) -> None:
    """Makes ``df`` the content of some partitions of a table partitioned by ``column``; the others stay.

    ``covered`` tells from the text of a partition's value whether it is one of them. A stored partition that is covered and has no
    rows in ``df`` is left without rows.
    """
    spark = df.sparkSession
    stored = [name for name in file_names(spark, path) if name.startswith(f"{column}=")]
    write_partitions(df, path, column, mode="replace")
    if not stored:
        return
    present = {str(r[0]) for r in df.select(column).distinct().collect()}  # at most one row a partition
    empty = spark.createDataFrame([], StructType([f for f in df.schema if f.name != column]))
    for name in stored:
        value = name.partition("=")[2]
        if value not in present and covered(value):
            empty.write.mode("overwrite").parquet(posixpath.join(path, name))


def replace_days(df: DataFrame, path: str, column: str, first: dt.date, last: dt.date) -> None:
    """Makes ``df`` the content of the days ``first`` to ``last`` of a table partitioned by ``column``.

    A stored day of that range that ``df`` has no rows for is left without rows; days outside the range stay.
    """

    def covered(value: str) -> bool:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", value)) and first <= dt.date.fromisoformat(value) <= last

    replace_parts(materialize(df.where(F.col(column).between(F.lit(first), F.lit(last)))), path, column, covered)


def write_partitions(df: DataFrame, path: str, partition_by: str, mode: str = "append") -> None:
    """Writes ``df`` as parquet partitioned by ``partition_by``.

    ``append`` adds the rows, so a rerun adds a second copy. ``replace``
    overwrites only the partitions present in ``df`` (dynamic partition
    overwrite); the new files become visible at job commit, so a run that is
    stopped part-way leaves the old partitions in place and a rerun converges
    to one copy of each partition.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"unknown write mode {mode!r}; use 'append' or 'replace'")
    writer = df.write.partitionBy(partition_by).mode("append" if mode == "append" else "overwrite")
    if mode == "replace":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with open_partitions(df.sparkSession):
        writer.parquet(path)


@contextmanager
def open_partitions(spark: SparkSession, files: int = OPEN_FILES) -> Iterator[None]:
    """Lets each task of a partitioned write keep up to ``files`` partitions open instead of sorting its rows first.

    A sort holds all rows of a task, many times their size in the files. Tasks with more partitions sort the rest of their rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
