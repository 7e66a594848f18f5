"""Newest-N and newest-one per key.

Both use ``row_number`` with a ``rn <= n`` filter, which Spark plans as a
``WindowGroupLimit``: a partial top-n runs in every map task before the
shuffle, so a key holding a third of all rows still ships at most n rows per
task.  Ties never depend on scan order: callers pass a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


NUMBERING_BUCKETS = 256  # tasks that share the numbering of a large table
SALTS = 32  # parts into which a key's rows are split for a first top-n


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                name: str = "rn") -> DataFrame:
    """Add the 1-based position of each row inside its key, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int,
                  name: str = "rn") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, with their position ``name``."""
    return rank_within(df, keys, order, name).where(F.col(name) <= F.lit(n))


def top_n_spread(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int, row_id: str,
                 name: str = "rn") -> DataFrame:
    """:func:`top_n_per_key` for keys that may hold a large share of all rows.

    The first ``n`` of each of a key's :data:`SALTS` parts are found first, so no task
    ranks more than ``SALTS * n`` rows of a key afterwards.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(SALTS)))
    return top_n_per_key(top_n_per_key(salted, [*keys, "_salt"], order, n, "_rn").drop("_salt", "_rn"), keys, order, n, name)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each key in ``order`` (for example newest ``created``, then greatest id)."""
    return top_n_per_key(df, keys, order, 1, "_rn").drop("_rn")


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                partition: Sequence[str] = ()) -> DataFrame:
    """Number rows from 1 in ``order`` (within ``partition`` when given).

    Without ``partition`` this is one global window, so use it on summaries
    whose size is bounded by a dimension (currencies, airports, regions).
    Large inputs go through :func:`number_rows_distributed`.
    """
    w = Window.partitionBy(*partition).orderBy(*_cols(order)) if partition else \
        Window.orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def order_buckets(df: DataFrame, key: str, buckets: int, per_bucket: int = 64) -> list:
    """``buckets - 1`` boundary values of ``key`` from a bounded sample of about
    ``per_bucket`` keys per bucket, so buckets hold similar numbers of rows.

    The sample is the keys with the smallest hashes: deterministic, taken in
    one job where each task keeps its own smallest and only those are merged.
    """
    size = buckets * per_bucket
    sample = sorted(r[0] for r in df.select(key).where(F.col(key).isNotNull())
                    .orderBy(F.xxhash64(key), key).limit(size).collect())
    if not sample:
        return []
    step = len(sample) / buckets
    return sorted({sample[int(step * i)] for i in range(1, buckets) if int(step * i) < len(sample)})


def number_rows_distributed(df: DataFrame, key: str, name: str = "position",
                            buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Gap-free 1..n positions in ascending ``key`` without moving all rows into one task.

    Boundary values sampled once on the driver (a bounded sample) become
    literals, so a row's bucket is a pure function of its key and every use
    of the plan agrees on it.  Each bucket numbers its own rows; a per-bucket
    count (one small row per bucket) gives the offsets.  ``key`` must be
    unique and not NULL.
    """
    bounds = order_buckets(df, key, buckets)
    # One flat expression over a constant array, however many buckets there are.
    bucket = F.size(F.filter(F.lit(bounds), lambda b: F.col(key) > b)) if bounds else F.lit(0)
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_bucket", "_offset")
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))

