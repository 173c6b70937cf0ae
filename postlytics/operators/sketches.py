"""Fixed-size summaries for counting and ranking at scale.

All summaries are mergeable, so they are built once per 30 s pane (partial
aggregation on the executors) and merged across the ten panes of each sliding
window, never re-reading rows:

* distinct tags per window: HyperLogLog (``hll_sketch_agg`` /
  ``hll_union_agg``);
* length quantiles per window: KLL (``kll_sketch_agg_bigint`` /
  ``kll_merge_agg_bigint``);
* heavy-hitter tags per window: frequent-items sketches of a fixed number of
  counters (``approx_top_k_accumulate`` / ``approx_top_k_combine``);
* totals over the whole feed: a count-min sketch of ``depth`` x ``width``
  cells built as a grouped sum; an estimate never undercounts and exceeds the
  true count by at most ``e / width`` of all occurrences with probability
  ``1 - exp(-depth)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_estimates(occ: DataFrame, eps: float = 0.001, delta: float = 0.01, key: str = "tag") -> DataFrame:
    """``key, n_est`` for every key of ``occ`` (``key, n`` rows) from a count-min sketch.

    The sketch has ``depth * width`` cells whatever the input size, so it is
    joined to the keys as a broadcast table of proven bounded size.
    """
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1 / delta))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    cell = F.pmod(F.xxhash64(F.col("row"), F.col(key)), F.lit(width)).alias("cell")
    hashed = occ.select(key, "n", rows).select(key, "n", "row", cell)
    sketch = hashed.groupBy("row", "cell").agg(F.sum("n").alias("count"))
    keys = occ.select(key).distinct().select(key, rows).select(key, "row", cell)
    return (
        keys.join(F.broadcast(sketch), ["row", "cell"])
        .groupBy(key)
        .agg(F.min("count").cast("bigint").alias("n_est"))
    )


def window_start_of_panes(panes: DataFrame, length_s: int, slide_s: int, pane_s: int) -> DataFrame:
    """Each pane row copied once per sliding window that contains it (adds ``window_start``)."""
    j = F.explode(F.sequence(F.lit(0), F.lit(length_s // pane_s - 1))).alias("_j")
    out = panes.select("*", j).withColumn(
        "window_start",
        F.timestamp_micros(F.unix_micros("pane") - F.col("_j") * F.lit(pane_s * 1_000_000)),
    )
    if slide_s != pane_s:
        out = out.where(F.pmod(F.unix_micros("window_start"), F.lit(slide_s * 1_000_000)) == 0)
    return out.drop("_j", "pane")


def heavy_hitters(
    tags: DataFrame, length_s: int, slide_s: int, pane_s: int, counters: int = 8192, report_share: float = 0.0075
) -> DataFrame:
    """Per sliding window, tags whose estimated count is at least ``report_share`` of the window's occurrences.

    ``tags`` holds one row per occurrence (``pane, tag``).  Each pane gets a
    frequent-items sketch of at most ``counters`` tags, whose estimates are off
    by at most ``3.5 / counters`` of the total.  Output: ``window_start, tag, n_est``.
    """
    panes = tags.groupBy("pane").agg(
        F.expr(f"approx_top_k_accumulate(tag, {counters})").alias("sketch"), F.count(F.lit(1)).alias("total")
    )
    merged = (
        window_start_of_panes(panes, length_s, slide_s, pane_s)
        .groupBy("window_start")
        .agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"), F.sum("total").alias("total"))
    )
    most = math.ceil(2 / report_share)  # tags that can reach the share, and as many again
    found = merged.select("window_start", "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
    return found.where(F.col("count") >= F.col("total") * report_share).select(
        "window_start", F.col("item").alias("tag"), F.col("count").cast("bigint").alias("n_est")
    )
