"""The streamed event store holds every row once, whenever a batch or a compaction is stopped."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from martlet.sources import APP_EVENTS_SCHEMA
from martlet.sources.sinks import open_partitions
from martlet.streaming import compaction
from tests.builders import event, events_df, micros, params

ROWS = [event(micros(2024, 5, 1 + n % 3, n, 0, 0), "view_ad", user=f"d{n % 4}", plist=params(link=None, a="b")) for n in range(12)]
ROWS += [ROWS[0], event(micros(2024, 5, 2, 1, 0, 0), "purchase", app=None)]


def content(spark, store):
    return sorted(map(str, spark.read.schema(APP_EVENTS_SCHEMA).parquet(store).select(*events_df(spark, []).columns).collect()))


def arrive(spark, folder, rows, files):
    events_df(spark, rows).repartition(files).write.mode("append").parquet(folder)


def test_compaction_keeps_every_row_and_later_batches_can_follow(spark, scratch_dir):
    source, store = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "store")
    arrive(spark, source, ROWS, 4)
    compaction.stream_into_store(spark, source, APP_EVENTS_SCHEMA, store, max_files_per_trigger=1)
    expected = sorted(map(str, events_df(spark, ROWS).collect()))
    assert content(spark, store) == expected
    assert max(len(f) for f in compaction.day_files(spark, store).values()) > 1
    assert len(compaction.compact_store(spark, store)) == 3
    before = compaction.day_files(spark, store)
    assert [len(f) for f in before.values()] == [1, 1, 1] and content(spark, store) == expected
    assert compaction.compact_store(spark, store) == [] and compaction.day_files(spark, store) == before
    arrive(spark, source, ROWS[:2], 1)
    compaction.stream_into_store(spark, source, APP_EVENTS_SCHEMA, store)
    assert content(spark, store) == sorted(expected + list(map(str, events_df(spark, ROWS[:2]).collect())))
    summary = {r.event_date.day: (r.n_rows, r.devices, r.files) for r in compaction.store_summary(spark, store, APP_EVENTS_SCHEMA).collect()}
    assert summary == {1: (6, 4, 2), 2: (6, 4, 2), 3: (4, 4, 1)}


def test_a_replayed_batch_and_a_stopped_compaction_change_nothing(spark, scratch_dir, monkeypatch):
    store, rows = os.path.join(scratch_dir, "store"), events_df(spark, ROWS)
    for batch in (0, 1, 0, 1):
        compaction.append_batch(rows, store, batch)
    expected = sorted(map(str, rows.unionByName(rows).collect()))
    assert content(spark, store) == expected
    write = compaction.write_partitions

    def stopped(df, path, column, mode):
        write(df.where("event_date = '2024-05-01'").limit(1), path, column, mode)  # a day is half replaced
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "write_partitions", stopped)
        with pytest.raises(RuntimeError):
            compaction.compact_store(spark, store)
    assert content(spark, store) != expected
    compaction.append_batch(rows.limit(0), store, 2)  # the next writer finishes the replacement first
    assert content(spark, store) == expected
    compaction.append_batch(rows, store, 1)  # a replay after the compaction
    assert content(spark, store) == expected


def test_large_days_keep_several_files(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    start = micros(2024, 5, 1, 0, 0, 0)
    for batch in range(9):
        many = [event(start + n * 9 + batch, "view_ad", user=f"{batch}-{n * 7919}", day=dt.date(2024, 5, 1)) for n in range(3000)]
        compaction.append_batch(events_df(spark, many), store, batch)
    compaction.compact_store(spark, store, file_bytes=100_000)
    assert 2 <= len(compaction.day_files(spark, store)["event_date=2024-05-01"]) <= 4
    assert spark.read.parquet(store).count() == 27_000


def test_days_are_written_without_sorting_the_rows_of_a_task(spark, scratch_dir, monkeypatch):
    key, store, seen = "spark.sql.maxConcurrentOutputFileWriters", os.path.join(scratch_dir, "store"), []
    write = DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        seen.append(int(self._spark.conf.get(key, "0")))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(key, None)
    for batch in range(2):
        compaction.append_batch(events_df(spark, ROWS), store, batch)
    compaction.compact_store(spark, store)
    assert len(seen) == 4 and min(seen) > 3  # two batches, the copy and the compact days; three days each
    assert spark.conf.get(key, None) == before

    spark.sql("CREATE TABLE opened_days (n BIGINT, day INT) USING parquet PARTITIONED BY (day)")
    plan = "EXPLAIN INSERT INTO opened_days SELECT id, CAST(id % 3 AS INT) FROM range(9)"
    assert "Sort" in spark.sql(plan).first()[0]
    with open_partitions(spark):
        assert "Sort" not in spark.sql(plan).first()[0]
