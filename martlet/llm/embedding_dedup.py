"""Near-duplicate groups of embeddings by a forest of random-projection trees.

A tree cuts a set of vectors at the middle of their projections on a random direction, again and again, until few are left.
Vectors near a cut go to both sides, so close ones are seldom parted, and other trees cut elsewhere. Vectors of one leaf
are compared, links are verified in double precision, and linked vectors are united.

Equal vectors are reduced to one first. Where a label has more vectors than one task should hold, Spark makes the top cuts of several
trees and deals the cells to tasks; the trees go on inside. A cell that stays too large, since its vectors are all alike, is dealt as
pairs of blocks. Groups come from the united links; the links of each vector are then counted inside its group, again by
blocks, so no pair is ever written down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.components import connected_components
from martlet.sources import materialize, read_table

COSINE = 0.93
TREES, LEAF = 8, 256
TOP_TREES = 3  # trees whose top cuts Spark makes
TASK_VALUES = 1 << 22  # numbers of the vectors that one task holds
SPILL = 0.5  # how far a cut reaches to both sides, in typical distances of linked vectors
ROWS = 512  # vectors compared with all others at once


class Vectors:
    """Vectors of one task: as they are, scaled by powers of two, and with unit length in single precision."""

    def __init__(self, column: pa.ChunkedArray | pa.Array):
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
        self.exact = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, initial=0))[1][:, None])
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))
        self.unit = (self.exact / self.norms[:, None]).astype(np.float32)

    def similar(self, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
        """Which of the vectors ``a`` and ``b`` have at least that cosine; values near it are computed in double precision."""
        dots = self.unit[a] @ self.unit[b].T
        out = dots >= cosine
        i, j = np.nonzero(np.abs(dots - np.float32(cosine)) < 1e-4)
        if len(i):
            exact = np.einsum("ij,ij->i", self.exact[a[i]], self.exact[b[j]])
            out[i, j] = exact / (self.norms[a[i]] * self.norms[b[j]]) >= cosine
        return out


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Root of each node; paths are shortened on the way."""
    found = parent[nodes]
    while True:
        above = parent[found]
        if (above == found).all():
            parent[nodes] = found
            return found
        found = above


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> None:
    """Joins the trees of ``parent`` along the links between ``a`` and ``b``."""
    while True:
        apart = linked & (roots(parent, a)[:, None] != roots(parent, b)[None, :])
        rows, columns = np.flatnonzero(apart.any(axis=1)), np.flatnonzero(apart.any(axis=0))
        if not len(rows):
            return
        # One link for each vector at a time; those that are still apart follow in the next turn.
        first = np.concatenate([a[rows], a[apart[:, columns].argmax(axis=0)]])
        second = np.concatenate([b[apart[rows].argmax(axis=1)], b[columns]])
        for x, y in zip(first.tolist(), second.tolist()):
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)


def reach(cosine: float) -> float:
    """How far a cut spills: a part of the distance of two unit vectors with that cosine."""
    return SPILL * math.sqrt(max(0.0, 2 - 2 * cosine))


def forest_groups(vectors: Vectors, cosine: float, trees: int = TREES, leaf: int = LEAF) -> np.ndarray:
    """For each vector the first one of its group, as far as the leaves of ``trees`` trees show."""
    count, size = vectors.unit.shape
    parent, rng, spill = np.arange(count), np.random.default_rng(size), reach(cosine)
    for _ in range(trees):
        open_nodes = [np.arange(count)]
        while open_nodes:
            node = open_nodes.pop()
            group = roots(parent, node)
            if (group == group[:1]).all():
                continue
            if len(node) > leaf:
                at = vectors.unit[node] @ rng.standard_normal(size).astype(np.float32)
                middle = np.median(at)
                sides = [node[at <= middle + spill], node[at >= middle - spill]]
                if max(map(len, sides)) < 0.8 * len(node):
                    open_nodes += sides
                    continue
            for start in range(0, len(node), ROWS):  # a leaf, or vectors too close to be cut
                part = node[start : start + ROWS]
                unite(parent, part, node, vectors.similar(part, node, cosine))
    return roots(parent, np.arange(count))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: entries, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cut_cells(rows: DataFrame, big: DataFrame, cosine: float) -> DataFrame:
    """Adds ``cell``: labels in ``big`` (with their ``levels`` of cuts) are cut by the top of several trees.

    Cuts go through the mean of a label. A vector has a row for each cell it falls into.
    """
    keys = ["label", "size"]
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    entries = rows.join(big, keys).select(*keys, "levels", length.alias("length"), F.posexplode("vector").alias("k", "x"))
    means = entries.groupBy(*keys, "levels", "k").agg(F.avg(F.col("x") / F.col("length")).alias("x"))
    means = means.groupBy(*keys, "levels").agg(F.sort_array(F.collect_list(F.struct("k", "x"))).alias("mean"))
    marked = rows.join(means.withColumn("mean", F.col("mean.x")), keys, "left")
    spill, names = reach(cosine), rows.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = batch.column("levels").fill_null(0).to_numpy()
            sizes = batch.column("size").to_numpy()
            plain = np.flatnonzero(levels == 0)
            found = [(plain, np.zeros(len(plain), np.int64))]
            for size in np.unique(sizes[levels > 0]):
                some = np.flatnonzero((levels > 0) & (sizes == size))
                centred = Vectors(batch.column("vector").take(pa.array(some))).unit
                centred = centred - batch.column("mean").take(pa.array(some)).flatten().to_numpy().reshape(centred.shape)
                for tree in range(TOP_TREES):
                    place, cell = np.arange(len(some)), np.full(len(some), tree + 1)
                    for level in range(levels.max()):
                        at = centred[place] @ np.random.default_rng([size, tree, level]).standard_normal(size)
                        deeper = levels[some[place]] > level
                        left, right = ~deeper | (at <= spill), deeper & (at >= -spill)
                        place, cell = np.concatenate([place[left], place[right]]), np.concatenate([2 * cell[left], 2 * cell[right] + 1])
                    found.append((some[place], cell * TOP_TREES + tree))
            place, cell = (np.concatenate(x) for x in zip(*found))
            kept = batch.select(names).take(pa.array(place))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cell)], names=[*names, "cell"])

    return marked.mapInArrow(deal, rows.select("*", F.lit(0).cast("bigint").alias("cell")).schema)


def in_blocks(rows: DataFrame, sizes: DataFrame, keys: list[str], most: Column) -> DataFrame:
    """Deals each group of ``rows`` as pairs ``i <= j`` of blocks of at most about ``most`` rows.

    ``sizes`` has the number ``n`` of rows of each group. A group that fits is one block; ``block`` tells the sides of a pair apart.
    """
    placed = rows.join(sizes.withColumn("blocks", F.ceil(F.col("n") / most)).drop("n"), keys)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return placed.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other", "blocks")


def near_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    task_values: int = TASK_VALUES,
) -> DataFrame:
    """For each row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows with equal labels are linked if their vectors have a cosine of at least ``cosine``, in double precision. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id reachable over links, and ``kept`` marks the row that has it.

    Nothing links rows whose id, label or vector is NULL, vectors that are empty, all zero or hold NULL, infinite or NaN entries, or
    vectors of different length: they have no links and name themselves. Equal vectors are told by 128 bits of hash. Rows that share an id count as one
    place: they share a component and add up their links. Other columns of ``vectors`` are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    good = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    hashes = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    keyed = rows.where(good).select(F.col("id").cast("bigint").alias("id"), "label", F.size("vector").alias("size"), *hashes, "vector")
    same = ["label", "size", "h1", "h2"]
    firsts = materialize(keyed.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    repeated = firsts.where("copies > 1").select(*same, "first")
    marked, columns = keyed.join(repeated, same, "left"), ["id", "label", "size", "vector"]
    copied = marked.where("first IS NOT NULL").groupBy(*same, F.col("first").alias("id")).agg(F.any_value("vector").alias("vector"))
    single = marked.where("first IS NULL").select(*columns).unionByName(copied.select(*columns))

    most = F.greatest(F.lit(2), F.lit(task_values) / F.col("size"))
    cells = ["label", "size", "cell"]
    sizes = firsts.groupBy("label", "size").agg(F.count("*").alias("n"))
    levels = F.ceil(F.log2(F.col("n") / most)).cast("int")
    big = sizes.where(F.col("n") > most).select("label", "size", levels.alias("levels"))
    if big.isEmpty():
        dealt, sizes = single.withColumn("cell", F.lit(0).cast("bigint")), sizes.withColumn("cell", F.lit(0).cast("bigint"))
    else:
        dealt = cut_cells(single, big, cosine)
        sizes = dealt.groupBy(*cells).agg(F.count("*").alias("n"))

    def connect(table: pa.Table) -> pa.Table:
        group = forest_groups(Vectors(table["vector"]), cosine)
        ids = table["id"].to_numpy()
        moved = group != np.arange(len(group))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    tasks = in_blocks(dealt, sizes, cells, most).select("id", "vector", *cells, "i", "j")
    links = tasks.groupBy(*cells, "i", "j").applyInArrow(connect, "a BIGINT, b BIGINT")
    groups = connected_components(links)
    members = materialize(groups.unionByName(groups.select(F.col("b").alias("a"), "b").distinct()))
    linked = count_links(single, firsts, members, cosine, most)

    out = rows.withColumn("good", good).select("id", "label", "good", F.size("vector").alias("size"), *hashes)
    out = out.join(firsts.withColumn("good", F.lit(True)), ["good", *same], "left")
    out = out.join(members.select(F.col("a").alias("first"), F.col("b").alias("root")), "first", "left").join(linked, "first", "left")
    component = F.coalesce("root", "first", F.col("id").cast("bigint"))
    return out.select(
        F.col("id").alias(id_col), (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def count_links(single: DataFrame, firsts: DataFrame, members: DataFrame, cosine: float, most: Column) -> DataFrame:
    """``(first, n)``: rows linked to each vector of a group, its equal copies left out."""
    own = firsts.select(F.col("first").alias("id"), "label", "size", "copies")
    own = own.join(members.select(F.col("a").alias("id"), F.col("b").alias("root")), "id")
    keys = ["root", "label", "size"]
    sizes = own.groupBy(*keys).agg(F.count("*").alias("n"))
    rows = single.join(own, ["id", "label", "size"])

    def count(table: pa.Table) -> pa.Table:
        vectors, copies, block = Vectors(table["vector"]), table["copies"].to_numpy(), table["block"].to_numpy()
        sides = [np.flatnonzero(block == x) for x in np.unique(block)]
        found = np.zeros(len(block), np.int64)
        across = table["i"][0].as_py() != table["j"][0].as_py()
        for a, b in zip(sides, sides[::-1]) if len(sides) == 2 else [] if across else [(sides[0], sides[0])]:
            for start in range(0, len(a), ROWS):
                part = a[start : start + ROWS]
                found[part] = vectors.similar(part, b, cosine) @ copies[b]
        return pa.table({"first": table["id"], "n": found if across else found - copies})

    tasks = in_blocks(rows, sizes, keys, most).select("id", "vector", "copies", "block", *keys, "i", "j")
    counted = tasks.groupBy(*keys, "i", "j").applyInArrow(count, "first BIGINT, n BIGINT")
    return counted.groupBy("first").agg(F.sum("n").alias("n"))


def near_vector_groups(spark, tables_dir: str) -> DataFrame:
    """Every embedding with its near-duplicate group among those of its label."""
    return near_groups(read_table(spark, tables_dir, "embeddings"))
