"""Whitening of embeddings by covariances from sums of squares.

Vectors are first put on a grid of whole numbers, so all sums are exact whatever their order. Only squares are added up:
those of each centred dimension and those of each sum of two centred dimensions. A covariance is half of what the variance
of the sum has over the two single ones. The driver gets one number for each pair of dimensions, never a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources import read_table

STEPS = 64  # grid steps of one unit
SHIFT = 1_000_000
LARGEST = 1 << 60  # sums of two grid values fit into 64 bits
WHOLE = pa.decimal128(38, 0)


def grid_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, grid)``: places and whole-number values, without the shift, of the usable vectors of length ``size``."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values * STEPS)
        usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)


def exact_sum(values: np.ndarray, other: np.ndarray | None = None, axis: int = 0) -> np.ndarray:
    """Sums of ``values``, or of their products with ``other``, that never overflow."""
    top = lambda x: int(np.abs(x).max(initial=0)) if x is not None else 1
    if top(values) * top(other) * max(values.shape, default=0) >= 1 << 63:
        values, other = values.astype(object), None if other is None else other.astype(object)
        return (values if other is None else values * other).sum(axis=axis)
    if other is None:
        return values.sum(axis=axis)
    return np.einsum("ij,ij->j" if axis == 0 else "ij,ij->i", values, np.broadcast_to(other, values.shape))


def whole(values) -> pa.Array:
    return pa.array([Decimal(int(x)) for x in values], WHOLE)


def fit_sums(vectors: DataFrame) -> tuple[int, int, list[int]]:
    """Length of the vectors, their number and the grid sum of each dimension.

    Of several lengths the most frequent one counts, the larger one on ties.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for size in pc.unique(pc.drop_null(pc.list_value_length(batch.column(0)))).to_pylist():
                rows, grid = grid_vectors(batch.column(0), size)
                if size and len(rows):
                    n, total = sums.get(size, (0, np.zeros(size, object)))
                    sums[size] = n + len(rows), total + exact_sum(grid)
        for size, (n, total) in sums.items():
            columns = [np.full(size, size, np.int32), np.arange(size, dtype=np.int32), np.full(size, n), whole(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["size", "k", "n", "total"])

    sums = vectors.mapInArrow(add, "size INT, k INT, n BIGINT, total DECIMAL(38,0)").groupBy("size", "k")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total")).groupBy("size")
    found = sums.agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("k", "total"))).alias("totals"))
    best = found.orderBy(F.desc("n"), F.desc("size")).first()
    return (best.size, best.n, [int(x.total) for x in best.totals]) if best else (0, 0, [])


def covariance(vectors: DataFrame, size: int, n: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix of the grid vectors, divisor ``n``, each entry rounded once from its exact value."""
    centre = np.array([round(s / n) if abs(s) < 1 << 52 else s // n for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # exact sums of the centred values

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, double = np.zeros(size, object), [np.zeros(size - i - 1, object) for i in range(size)]
        for batch in batches:
            grid = grid_vectors(batch.column(0), size)[1] - centre
            single += exact_sum(grid, grid)
            for i in range(size - 1):
                both = grid[:, i + 1 :] + grid[:, i : i + 1]
                double[i] += exact_sum(both, both)
        i, j = np.triu_indices(size)
        squares = [single[a] if a == b else double[a][b - a - 1] for a, b in zip(i, j)]
        yield pa.RecordBatch.from_arrays([i.astype(np.int32), j.astype(np.int32), whole(squares)], names=["i", "j", "squares"])

    squares = vectors.mapInArrow(add, "i INT, j INT, squares DECIMAL(38,0)").groupBy("i", "j")
    exact = {(r.i, r.j): int(r.squares) for r in squares.agg(F.sum("squares").cast("decimal(38,0)").alias("squares")).collect()}
    # n * n times each variance, of single dimensions and of sums of two
    spread = {(i, j): n * q - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), q in exact.items()}
    out = np.zeros((size, size))
    for (i, j), v in spread.items():
        out[i, j] = out[j, i] = v / n**2 if i == j else (v - spread[i, i] - spread[j, j]) / (2 * n**2)
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Decorrelates vectors and scales them to unit variance along their strongest components.

    Each entry c becomes the whole number floor(64 * c) + 1,000,000. Columns of the result: the id, ``n`` (vectors in the
    fit), ``deviation`` (squared distance of n times the vector from the sum of all, exact), ``whitened`` (one number for each
    component), ``explained`` (share of each component in the total variance) and ``identity_error`` (largest entry of
    the covariance of the whitened values minus the identity).

    Left out are vectors that are NULL, empty, hold NULL, infinite or NaN entries or entries beyond 2**54, or have
    another length than most vectors. Components without variance are left out too, so equal vectors give empty lists. Repeated rows
    count each time; ids are passed on unread. Other columns of ``vectors`` are not read.
    """
    rows = vectors.select(F.col(id_col), F.col(vector_col).alias("__vector"))
    size, n, sums = fit_sums(rows.select("__vector"))
    matrix = covariance(rows.select("__vector"), size, n, sums) if n else np.zeros((0, 0))
    values, axes = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > 1e-12 * max(np.trace(matrix), 1e-300)]
    axes = axes[:, order] / np.sqrt(values[order])
    covered = axes.T @ matrix @ axes - np.eye(len(order))
    squares = sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, total = np.array([s / n for s in sums]), np.array(sums, object if max(map(abs, sums), default=0) >= 1 << 63 else np.int64)
        for batch in batches:
            places, grid = grid_vectors(batch.column(1), size)
            out = (grid - mean) @ axes
            far = n * n * exact_sum(grid, grid, 1).astype(object) - 2 * n * exact_sum(grid, total[None, :], 1).astype(object) + squares
            lists = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * len(order), out.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), whole(far), lists], names=[id_col, "deviation", "whitened"])

    kind = rows.schema[0].dataType.simpleString()
    found = (rows if n else rows.limit(0)).mapInArrow(project, f"`{id_col}` {kind}, deviation DECIMAL(38,0), whitened ARRAY<DOUBLE>")
    shares = F.array(*[F.lit(float(v / np.trace(matrix))) for v in values[order]]).cast("array<double>")
    return found.select(
        id_col, F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", shares.alias("explained"),
        F.lit(float(np.abs(covered).max(initial=0))).alias("identity_error"),
    )


def whitened_components(spark, tables_dir: str) -> DataFrame:
    """One row for each embedding and component; distances beyond 64 bits are NULL here."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
