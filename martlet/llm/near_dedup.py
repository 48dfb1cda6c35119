"""Near-duplicate groups by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles. Its signature keeps one byte of 112 minimum hashes, in 16 chunks
of 7. Two signatures that differ in at most 31 bytes have a chunk that differs in at most one (pigeonhole), so
each chunk is indexed seven times, each time without one of its bytes: every such pair shares an index key. Two sets
with a similarity of 0.8 differ in 22 bytes on average and share no key in about one case in a million. Keys of fewer
bytes would also join unlike sets by chance, so many in a large table that most of it becomes one cluster.

Equal sets are reduced to one first. Sets that share keys, directly or over others, form a cluster, found
from links to the smallest member of each key. Inside a cluster the full sets are compared, each only with
sets of about its size, in blocks of a bounded size, and only as long as they are not yet connected. Confirmed links give the final groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bitmaps import build_filter, possibly_in
from martlet.llm.text import as_texts, blocks, hash_strings, mix, split_words, take_lists
from martlet.operators.components import connected_components
from martlet.sources import materialize, read_table

CHUNKS, CHUNK = 16, 7
SIMILARITY = 80  # per cent
BLOCK_ITEMS = 400_000  # shingles of one block of a cluster
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: distinct 64-bit shingles of text i are ``shingles[bounds[i]:bounds[i + 1]]``, sorted.

    A-Z are lower-cased. A text with fewer than ``words`` words has all of them as one shingle.
    """
    codes, offsets, distinct = split_words(pc.ascii_lower(texts))
    names, sizes = hash_strings(distinct)[codes], np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][rows]
    out = np.repeat(np.minimum(sizes, words).astype(np.uint64), counts)
    padded = np.append(names, np.zeros(words, np.uint64))
    for k in range(words):
        more = k < np.repeat(sizes, counts)
        out = np.where(more, mix(out * np.uint64(0x9E3779B97F4A7C15) + padded[starts + k]), out)
    order = np.lexsort((out, rows))
    out, rows = out[order], rows[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (rows[1:] != rows[:-1])
    return out[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(texts)))]).astype(np.int64)


def index_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index keys of non-empty sets that begin at ``starts``: one row of CHUNKS * CHUNK keys for each set."""
    least = np.stack([np.minimum.reduceat(shingles * f, starts) for f in _FACTORS], axis=1)
    signature = (mix(least) & np.uint64(255)).reshape(len(starts), CHUNKS, CHUNK)
    keys = np.zeros((len(starts), CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out) + np.uint64(1)
        for k in range(CHUNK):
            if k != left_out:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
        keys[:, :, left_out] = key
    return keys.reshape(len(starts), CHUNKS * CHUNK)


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """64-bit digest of each set; 0 for empty ones."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(77)), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix((total[bounds[1:]] - total[bounds[:-1]]) ^ mix(sizes)), np.uint64(0)).view(np.int64)


def link_sets(
    values: np.ndarray, bounds: np.ndarray, side: np.ndarray | None, guest: np.ndarray, similarity: int
) -> list[tuple[int, int]]:
    """Links that connect all sets whose intersection is at least ``similarity`` per cent of their union.

    With ``side``, only sets of different sides are compared. Two ``guest`` sets are not compared. Sets that earlier links already connect are not
    compared again, so a group of n sets gives n - 1 links.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    codes = np.unique(values, return_inverse=True)[1]
    group, marked, links = np.arange(n), np.zeros(codes.max(initial=0) + 1, bool), []
    for i in range(n - 1):
        other = np.arange(i + 1, n)
        fits = (group[other] != group[i]) & (100 * np.minimum(sizes[other], sizes[i]) >= similarity * np.maximum(sizes[other], sizes[i]))
        fits &= ~(guest[other] & guest[i])
        if side is not None:
            fits &= side[other] != side[i]
        other = other[fits]
        if not len(other):
            continue
        own = codes[bounds[i] : bounds[i + 1]]
        marked[own] = True
        shared = np.concatenate([[0], np.cumsum(marked[take_lists(other, bounds, codes)])])
        marked[own] = False
        ends = np.cumsum(sizes[other])
        common = shared[ends] - shared[ends - sizes[other]]
        for j in other[100 * common >= similarity * (sizes[other] + sizes[i] - common)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 2, similarity: int = SIMILARITY
) -> DataFrame:
    """For each row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if 100 * intersection >= ``similarity`` * union of their sets of ``words``-word shingles.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the document that has it. Texts
    without words, NULL included, have an empty set and are linked with nothing. Rows without an id never
    name a component that has one. Other columns of ``docs`` are not read.
    """
    return _keyed_groups(docs, id_col, text_col, words, similarity).drop("__key")


def _keyed_groups(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: int) -> DataFrame:
    """``near_groups`` with ``__key``, the xxhash64 of each row's text."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(1))
            for a, b in blocks(texts):
                shingles, bounds = shingle_sets(texts[a:b], words)
                full = np.diff(bounds) > 0
                keys = index_keys(shingles, bounds[:-1][full]) if full.any() else np.zeros((0, CHUNKS * CHUNK), np.uint64)
                ends = np.concatenate([[0], np.cumsum(full * CHUNKS * CHUNK)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), set_digests(shingles, bounds), np.diff(bounds), lists],
                    names=["id", "text_key", "node", "n_shingles", "keys"],
                )

    fields = "id BIGINT, text_key BIGINT, node BIGINT, n_shingles BIGINT, keys ARRAY<BIGINT>"
    described = materialize(rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(describe, fields))
    nodes = described.where("n_shingles > 0").groupBy("node", "n_shingles")
    nodes = materialize(nodes.agg(F.min("id").alias("first"), F.any_value("keys").alias("keys")))
    keys = nodes.select("node", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    centres = centres.where("centre < last").drop("last")
    near = keys.join(centres, "key").where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    links = _confirm(rows, nodes, connected_components(near.distinct()), words, similarity)
    groups = materialize(connected_components(links))
    roots = nodes.select("node", "first").join(groups.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    roots = roots.select("node", F.coalesce("root", "node").alias("root"), "first")
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(least, "root").select("node", "component_id")
    out = described.select("id", "text_key", "node", "n_shingles").join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
        F.col("text_key").alias("__key"),
    )


def _confirm(rows: DataFrame, nodes: DataFrame, clusters: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links between sets of one cluster that are similar enough, by their full sets."""
    spark = rows.sparkSession
    found = clusters.select(F.col("a").alias("node"), F.col("b").alias("cluster"))
    found = found.unionByName(clusters.select(F.col("b").alias("node"), F.col("b").alias("cluster")).distinct())
    members = materialize(found.join(nodes.drop("keys"), "node"))
    key = F.coalesce("first", F.lit(-1)).cast("bigint")
    wanted = spark.sparkContext.broadcast(build_filter(members.select(key.alias("first")), "first", members.count()))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column(0), -1).to_numpy().view(np.uint64)
            texts = as_texts(batch.column(1)).filter(pa.array(possibly_in(wanted.value, ids)))
            for a, b in blocks(texts):
                shingles, bounds = shingle_sets(texts[a:b], words)
                each = [shingles[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([set_digests(shingles, bounds), pa.array(each, pa.binary())], names=["node", "items"])

    full = rows.mapInArrow(sets, "node BIGINT, items BINARY").dropDuplicates(["node"])
    # Sizes of similar sets lie in the same band or in neighbouring ones: each set is at home in its own band and a
    # guest in the one below.
    band = F.floor(F.log("n_shingles") / math.log(100 / similarity))
    homes = members.select("node", "cluster", "n_shingles", band.alias("home"))
    homes = homes.withColumn("band", F.explode(F.array(F.col("home"), F.col("home") - 1)))
    size = homes.groupBy("cluster", "band").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_ITEMS).alias("blocks"), F.max(F.col("home") == F.col("band")).alias("used"), F.count("*").alias("n")
    )
    placed = homes.join(size.where("used and n > 1").drop("used", "n"), ["cluster", "band"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    place = ["cluster", "band", "i", "j"]
    placed = placed.select(
        "node", "block", (F.col("home") > F.col("band")).alias("guest"), "cluster", "band",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )
    dealt = placed.join(full, "node").repartition(*place).sortWithinPartitions(*place)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def links():
            items = [np.frombuffer(x[2], np.uint64) for x in held]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in items])]).astype(np.int64)
            side = np.array([x[1] for x in held]) if group[2] != group[3] else None
            guest = np.array([x[3] for x in held])
            found = link_sets(np.concatenate(items), bounds, side, guest, similarity)
            return [(held[i][0], held[j][0]) for i, j in found]

        for batch in batches:
            out = []
            for node, block, guest, items, *at in zip(*[c.to_pylist() for c in batch.columns]):
                if group != at:
                    out += links() if held else []
                    group, held = at, []
                held.append((node, block, items, guest))
            yield _edges(out)
        yield _edges(links() if held else [])

    return dealt.select("node", "block", "guest", "items", *place).mapInArrow(compare, "a BIGINT, b BIGINT")


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in pairs], pa.int64()), pa.array([x[1] for x in pairs], pa.int64())], names=["a", "b"]
    )


def near_copy_groups(spark, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, by shingles of two words."""
    return near_groups(read_table(spark, tables_dir, "documents"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one that names it.

    Rows without an id are kept unless their group has one with an id. Rows that repeat an id, or have none, are told apart
    by their texts.
    """
    groups = _keyed_groups(docs, id_col, text_col, words, SIMILARITY)
    gone = materialize(groups.where("not kept").select(F.col(id_col).alias("__id"), "__key").distinct())
    same = F.col(id_col).cast("bigint").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__key"))
    return docs.join(gone, same, "left_anti")
