"""Removal of long word sequences that an earlier document already has.

Texts are parsed by recompression. In each round, runs of one symbol and then
pairs of neighbouring symbols get a new name. A name is a fingerprint of what it
stands for, so all tasks name equal things alike without an exchange, and equal
passages get equal symbols except near their ends. For each symbol the parse
tracks the stretch of words that fully determines it; inside a window of words,
the highest symbol determined by that window alone is its anchor. Equal windows
therefore have equal anchors wherever they stand.

Spark finds the anchors that occur in more than one document. Neighbouring windows
with the same anchor form a stretch. Stretches that are equal as a whole are settled by one row each; only where an
anchor stands in different stretches are the single windows of the first document of each stretch compared,
by the anchor and a 64-bit fingerprint of all their words. Only texts with such windows are shuffled to be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bitmaps import build_filter, possibly_in
from martlet.llm.text import as_texts, blocks, hash_strings, map_texts, mix, split_words
from martlet.sources import materialize, read_table

WINDOW = 50
RUN_EVERY = 3  # rounds between two that also name runs
FAR = 1 << 40
NO_ID = (1 << 63) - 1


def _name_runs(names, begin, end, border):
    """One symbol for each run of equal ones; both neighbours must be seen to know where a run stops."""
    first = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    size = np.diff(np.append(first, len(names)))
    named = np.where(size > 1, mix(names[first] + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), names[first])
    before = np.where(first > 0, begin[first - 1], -FAR)
    after = np.append(end[first[1:]], 2 * FAR)
    return named, before, after, border[first]


def _name_pairs(names, begin, end, border, level):
    """One symbol for each left-sided symbol with a right-sided one after it; sides are bits of the names."""
    side = (mix(names + np.uint64(level + 1)) >> np.uint64(63)).astype(np.int8)
    side[border] = 2
    pair = np.append((side[:-1] == 0) & (side[1:] == 1), False)
    following = np.append(names[1:], np.uint64(0))
    named = np.where(pair, mix(names * np.uint64(0xD6E8FEB86659FD93) + following), names)
    # A left-sided symbol needs a look at the next one, a right-sided one at the one before.
    begin = np.where(side == 1, np.append(-FAR, begin[:-1]), begin)
    end = np.where(side == 0, np.append(end[1:], 2 * FAR), end)
    stays = np.append(True, ~pair[:-1])
    return named[stays], begin[stays], end[stays], border[stays]


def parse_levels(names: np.ndarray, border: np.ndarray, window: int) -> list[tuple]:
    """For each round, the symbols that ``window`` words can determine: names, begins and ends of their contexts."""
    place = np.arange(len(names), dtype=np.int64)
    begin, end = np.where(border, -FAR, place), np.where(border, 2 * FAR, place + 1)
    levels = []
    while True:
        known = end - begin <= window
        if not known.any():
            return levels
        level = len(levels)
        levels.append((mix(names[known] ^ np.uint64(level)), begin[known], end[known]))
        if level % RUN_EVERY == 0:
            names, begin, end, border = _name_runs(names, begin, end, border)
        names, begin, end, border = _name_pairs(names, begin, end, border, level)


def _windows(texts: pa.Array, window: int):
    """Word names of a block with a border before and after each text; window starts, their rows and first places."""
    codes, offsets, words = split_words(texts)
    sizes = np.diff(offsets)
    first = offsets[:-1] + np.arange(1, len(texts) + 1)
    border = np.zeros(len(codes) + len(texts) + 1, bool)
    border[0] = True
    border[first + sizes] = True
    names = np.zeros(len(border), np.uint64)
    names[~border] = hash_strings(words)[codes]
    counts = np.maximum(sizes - window + 1, 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + first[rows]
    return names, border, starts, rows, first


def window_anchors(names: np.ndarray, border: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Anchor of each window: its first symbol of the highest round that has one."""
    anchors = np.zeros(len(starts), np.uint64)
    open_ = np.arange(len(starts))
    for symbols, begin, end in reversed(parse_levels(names, border, window) if len(starts) else []):
        at = np.searchsorted(begin, starts[open_])
        found = at < len(begin)
        found[found] = end[at[found]] <= starts[open_[found]] + window
        anchors[open_[found]] = symbols[at[found]]
        open_ = open_[~found]
        if not len(open_):
            break
    return anchors


def window_prints(names: np.ndarray, starts: np.ndarray, window: int, seed: int) -> np.ndarray:
    """64-bit fingerprints of the ``window`` names from each start, joined from stretches of 1, 2, 4, ... names."""
    out, done, size = np.full(len(starts), seed, np.uint64), 0, 1
    stretch = mix(names + np.uint64(seed))
    while True:
        if window & size:
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + stretch[starts + done])
            done += size
        size *= 2
        if size > window:
            return out
        longer = np.zeros_like(stretch)
        half = size // 2
        longer[:-half] = mix(stretch[:-half] * np.uint64(0xD6E8FEB86659FD93) + stretch[half:])
        stretch = longer


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def repeated_words(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Windows of each document that also start in one with a smaller id.

    Returns ``id, text_key, spans``: for each (id, hash of the text), the first word ``start`` of the first of ``n``
    such windows in a row.
    A document without an id counts as the last one.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.col(text_col).alias("text"),
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = as_texts(batch.column(1)), batch.column(0).to_numpy()
            for a, b in blocks(texts):
                names, border, starts, row, _ = _windows(texts[a:b], window)
                found = window_anchors(names, border, starts, window)
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([_signed(found[new]), ids[a:b][row[new]]], names=["anchor", "id"])

    shared = materialize(
        rows.select("id", "text")
        .mapInArrow(anchors, "anchor BIGINT, id BIGINT")
        .groupBy("anchor")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("anchor")
    )
    table = docs.sparkSession.sparkContext.broadcast(build_filter(shared, "anchor", shared.count()))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, keys = as_texts(batch.column(2)), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b in blocks(texts):
                names, border, starts, row, first = _windows(texts[a:b], window)
                found = window_anchors(names, border, starts, window)
                hit = possibly_in(table.value, found)
                if not hit.any():
                    continue
                starts, row, found = starts[hit], row[hit], found[hit]
                prints = window_prints(names, starts, window, 1)
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (starts[1:] != starts[:-1] + 1)
                at = np.flatnonzero(new)
                n = np.diff(np.append(at, len(found)))
                nth = (np.arange(len(found)) - np.repeat(at, n)).astype(np.uint64)
                whole = np.add.reduceat(mix(prints + nth * np.uint64(0x9E3779B97F4A7C15)), at)
                lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(found)), pa.int32()), pa.array(_signed(prints)))
                row, place = row[at], (starts[at] - first[row[at]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [_signed(found[at]), _signed(whole), ids[a:b][row], keys[a:b][row], place, n.astype(np.int32), lists],
                    names=["anchor", "whole", "id", "text_key", "start", "n", "prints"],
                )

    fields = "anchor BIGINT, whole BIGINT, id BIGINT, text_key BIGINT, start INT, n INT, prints ARRAY<BIGINT>"
    found = materialize(rows.mapInArrow(stretches, fields))
    firsts = materialize(found.groupBy("anchor", "whole").agg(F.min("id").alias("first"), F.max("id").alias("last")))
    spans = ["id", "text_key", "start", "n"]
    later = found.drop("prints").join(firsts.where("first < last").drop("last"), ["anchor", "whole"]).where("id > first")
    single = _later_windows(found, firsts)
    both = later.select(*spans).unionByName(single.select(*spans))
    return both.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def _later_windows(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """Windows that also start in a smaller document, among the first documents of stretches that share an anchor."""
    several = firsts.groupBy("anchor").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b")
    several = several.select("anchor")
    chosen = materialize(
        firsts.join(several, "anchor", "left_semi").select(F.xxhash64("anchor", "whole", "first").alias("key"))
    )
    table = found.sparkSession.sparkContext.broadcast(build_filter(chosen, "key", chosen.count()))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(possibly_in(table.value, batch.column(0).to_numpy().view(np.uint64))))
            n = batch.column(4).value_lengths().to_numpy().astype(np.int64)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            anchor, ids, keys = (np.repeat(batch.column(i).to_numpy(), n) for i in (1, 2, 3))
            start = np.repeat(batch.column(5).to_numpy(), n) + nth
            yield pa.RecordBatch.from_arrays(
                [anchor, batch.column(4).flatten(), ids, keys, start.astype(np.int32)],
                names=["anchor", "words", "id", "text_key", "start"],
            )

    each = found.select(F.xxhash64("anchor", "whole", "id").alias("key"), "anchor", "id", "text_key", "prints", "start")
    each = each.mapInArrow(windows, "anchor BIGINT, words BIGINT, id BIGINT, text_key BIGINT, start INT")
    least = each.groupBy("anchor", "words").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    least = least.where("first < last").drop("last")
    return each.join(least, ["anchor", "words"]).where("id > first").withColumn("n", F.lit(1))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cleans each text of passages that a document with a smaller id has.

    A word goes if any window of ``window`` consecutive words that covers it also starts in a document
    with a smaller id; windows are judged on the texts as given. Returns the columns of ``docs`` and
    ``kept_text`` (the words left, joined by one space), ``n_words`` and ``n_removed``. NULL and empty texts have
    no words. Rows that repeat an id are never compared with each other. An input column with the name of a
    new one is replaced.
    """
    found = materialize(repeated_words(docs, id_col, text_col, window))
    keyed = docs.withColumns({
        "__id": F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)), "__key": F.xxhash64(text_col)
    })
    found = found.select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("spans").alias("__found"))
    repeating, clean = _split_by_keys(keyed, found, ["__id", "__key"])
    joined = repeating.join(found, ["__id", "__key"], "left")
    joined = joined.unionByName(clean, allowMissingColumns=True).drop("__id", "__key")
    spans = F.struct(F.col(text_col).alias("text"), F.col("__found").alias("found"))
    return _drop_windows(joined.withColumn("__spans", spans).drop("__found"), window)


def _split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a match in ``keys``, and those that have none and need no shuffle to learn it."""
    hashed = keys.select(F.xxhash64(*on).alias("key"))
    table = rows.sparkSession.sparkContext.broadcast(build_filter(hashed, "key", keys.count()))

    @F.pandas_udf("boolean")
    def may_match(key: pd.Series) -> pd.Series:
        return pd.Series(possibly_in(table.value, key.to_numpy().view(np.uint64)))

    hit = may_match(F.xxhash64(*on))
    return rows.where(hit), rows.where(~hit)


def _drop_windows(rows: DataFrame, window: int) -> DataFrame:
    added = "kept_text STRING, n_words BIGINT, n_removed BIGINT"
    kept = [c for c in rows.columns if c not in ("__spans", "kept_text", "n_words", "n_removed")]
    plain = rows.select(*kept)
    schema = map_texts(plain.withColumn("__t", F.lit("")), "__t", added, lambda t: [], keep=kept).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(len(kept))
            texts, lists = as_texts(spans.field("text")), spans.field("found")
            for a, b in blocks(texts):
                left, n_words, n_removed = [], [], []
                for text, found in zip(texts[a:b], lists[a:b]):
                    words = text.as_py().encode().split()
                    gone = 0
                    if found.is_valid and len(words):
                        edge = np.zeros(len(words) + 1, np.int64)
                        at, n = (found.values.field(i).to_numpy() for i in range(2))
                        np.add.at(edge, at, 1)
                        np.add.at(edge, at + n + window - 1, -1)
                        stays = np.cumsum(edge)[:-1] == 0
                        gone = len(words) - int(stays.sum())
                        words = [w for w, s in zip(words, stays) if s]
                    left.append(b" ".join(words).decode())
                    n_words.append(len(words) + gone)
                    n_removed.append(gone)
                old = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                new = [pa.array(left, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
                yield pa.RecordBatch.from_arrays([*old, *new], names=schema.names)

    return rows.select(*kept, "__spans").mapInArrow(run, schema)


def removed_repeats(spark, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the text left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
