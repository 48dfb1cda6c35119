"""Ordered window computations that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task. One automated device (or one campaign) can hold a large share of
all rows, so the helpers here split each key's timeline into fixed-size
buckets of ``t``. The window runs per ``(key, bucket)`` and the contribution
of earlier buckets comes from a per-bucket aggregate, which is tiny (one row
per key and bucket) and is joined back. Results equal the unsplit window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def with_bucket(df: DataFrame, order: str, bucket_size: int, name: str = BUCKET) -> DataFrame:
    """Adds ``name`` = ``floor(order / bucket_size)`` (integer bucket of a long ordering column)."""
    if bucket_size <= 0:
        raise ValueError("bucket_size must be positive")
    return df.withColumn(name, F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))


def earlier_buckets(bucket: str = BUCKET, keys: Sequence[str] = ()) -> Window:
    """Frame over a key's strictly earlier buckets, for per-bucket aggregates."""
    return Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)


def sum_up_to(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool,
    bucket: str = BUCKET,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over rows of the same keys ordered before this one.

    With ``inclusive`` rows at the same ``order`` value (this one included)
    count; without it only strictly earlier rows do. Sums start at 0.
    """
    keys = list(keys)
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bsum"))
    prior = per_bucket.select(
        *keys,
        bucket,
        F.coalesce(F.sum("_bsum").over(earlier_buckets(bucket, keys)), F.lit(0)).alias("_prior_sum"),
    )
    end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*keys, bucket).orderBy(order).rangeBetween(Window.unboundedPreceding, end)
    return (
        df.join(prior, [*keys, bucket])
        .withColumn(out, F.col("_prior_sum") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .drop("_prior_sum")
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on ``keys`` with NULL equal to NULL; the right side's copies of the keys are dropped."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def position_in_order(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], out: str
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row among rows with the same ``keys``
    (NULL is a value) ordered by ``order``, ties in arbitrary order.

    ``bucket`` must never decrease along ``order`` (a day of the ordering
    time, say). Rows are numbered per ``(keys, bucket)`` and shifted by the
    row count of the key's earlier buckets, so one key never lands in one task.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        *keys,
        bucket,
        F.coalesce(F.sum("_n").over(earlier_buckets(bucket, keys)), F.lit(0)).alias("_before"),
    )
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        null_safe_join(df, before, [*keys, bucket])
        .withColumn(out, F.col("_before") + F.row_number().over(in_bucket))
        .drop("_before")
    )
