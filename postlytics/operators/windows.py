"""Tumbling batches and sliding windows over event time.

Batches are ``[start, start + interval)`` of ``ts``, epoch-aligned.  Sliding
windows are ``length`` long and start every ``slide``; each timestamp lies in
``length / slide`` windows.

On tables, sliding windows are computed from *panes*: rows are first
aggregated into epoch-aligned panes of ``gcd(length, slide)`` seconds (a
partial + final hash aggregate), and only the pane totals are copied into the
windows that contain them.  The per-row fan-out of Spark's ``window`` (an
``Expand`` that copies every row into all its windows) is avoided, so the
shuffle carries pane totals instead of ten copies of each row.  Every
aggregate here is a sum or count, so pane totals add up exactly.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import bucket_start
from postlytics.functions.time import MICROS

WINDOW_LENGTH_S = 300
WINDOW_SLIDE_S = 30
BATCH_S = 1


def _shift(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS))


def batches(df: DataFrame, sums: dict[str, Column], keys: tuple[str, ...] = (), interval_s: int = BATCH_S) -> DataFrame:
    """Aggregate rows per tumbling batch (and ``keys``) into ``n`` and ``sums``."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(name) for name, c in sums.items()]
    out = (
        df.where(F.col("ts").isNotNull())
        .groupBy(bucket_start(F.col("ts"), interval_s).alias("batch_start"), *keys)
        .agg(*aggs)
    )
    return out.withColumn("batch_end", _shift(F.col("batch_start"), interval_s))


def sliding(
    df: DataFrame,
    sums: dict[str, Column],
    keys: tuple[str, ...] = (),
    length_s: int = WINDOW_LENGTH_S,
    slide_s: int = WINDOW_SLIDE_S,
) -> DataFrame:
    """Aggregate rows per sliding window (and ``keys``) into ``n`` and ``sums``.

    Output: ``window_start, window_end, keys..., n, sums...``.
    """
    pane_s = gcd(length_s, slide_s)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(name) for name, c in sums.items()]
    panes = (
        df.where(F.col("ts").isNotNull())
        .groupBy(bucket_start(F.col("ts"), pane_s).alias("pane"), *keys)
        .agg(*aggs)
    )
    return expand_panes(panes, ["n", *sums], keys, length_s, slide_s, pane_s)


def expand_panes(
    panes: DataFrame,
    additive: list[str],
    keys: tuple[str, ...],
    length_s: int,
    slide_s: int,
    pane_s: int,
) -> DataFrame:
    """Copy pane totals into every window holding the pane and add them up."""
    per_window = length_s // pane_s
    shift = F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("_j")
    starts = panes.select("*", shift).withColumn(
        "window_start",
        F.timestamp_micros(F.unix_micros("pane") - F.col("_j") * F.lit(pane_s * MICROS)),
    )
    if slide_s != pane_s:
        starts = starts.where(F.pmod(F.unix_micros("window_start"), F.lit(slide_s * MICROS)) == 0)
    out = starts.groupBy("window_start", *keys).agg(*[F.sum(c).alias(c) for c in additive])
    return out.withColumn("window_end", _shift(F.col("window_start"), length_s))


def truncated_mean(total: str, count: str) -> Column:
    """``total / count`` truncated toward zero, as a bigint."""
    return F.expr(f"CAST({total} DIV {count} AS BIGINT)")


def top_k(df: DataFrame, group: list[str], k: int = 10, by: str = "n", tie: str = "tag") -> DataFrame:
    """The ``k`` rows with the highest ``by`` per group; ties by ``tie`` ascending.

    ``row_number`` with a limit filter is planned as a ``WindowGroupLimit``
    before and after the shuffle, so only ``k`` rows per group and partition
    travel.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(by), F.asc(tie))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)
