"""Approximate feed statistics from bounded-size summaries: distinct tags,
heavy-hitter tags and length quantiles per sliding window, and never-under
tag totals over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions import bucket_start
from postlytics.operators import sketches
from postlytics.operators.text import post_measures, tag_occurrences
from postlytics.operators.windows import WINDOW_LENGTH_S, WINDOW_SLIDE_S
from postlytics.plans.trends import posts_table

PANE_S = WINDOW_SLIDE_S
HLL_LG_K = 14
KLL_K = 2000


def _timed_measures(spark: SparkSession, base: str, measure: str) -> DataFrame:
    m = post_measures(posts_table(spark, base), (measure,)).where(F.col("ts").isNotNull())
    return m.withColumn("pane", bucket_start(F.col("ts"), PANE_S))


def _with_end(df: DataFrame) -> DataFrame:
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(WINDOW_LENGTH_S * 1_000_000))
    return df.withColumn("window_end", end)


def approx_hashtag_totals(spark: SparkSession, base: str) -> DataFrame:
    occ = tag_occurrences(post_measures(posts_table(spark, base), ("tags",)))
    return sketches.count_min_estimates(occ.select("tag", "n"))


def approx_window_distinct_tags(spark: SparkSession, base: str) -> DataFrame:
    tags = _timed_measures(spark, base, "tags").select("pane", F.explode("tags").alias("tag"))
    # The sketch ignores empty strings, and '' is a valid tag: hash a prefixed form.
    keyed = F.concat(F.lit("#"), F.col("tag"))
    panes = tags.groupBy("pane").agg(F.hll_sketch_agg(keyed, HLL_LG_K).alias("sk"))
    windows = sketches.window_start_of_panes(panes, WINDOW_LENGTH_S, WINDOW_SLIDE_S, PANE_S)
    merged = windows.groupBy("window_start").agg(F.hll_union_agg("sk").alias("sk"))
    return _with_end(merged).select(
        "window_start", "window_end", F.hll_sketch_estimate("sk").cast("double").alias("n_tags")
    )


def approx_window_char_quantiles(spark: SparkSession, base: str) -> DataFrame:
    m = _timed_measures(spark, base, "n_chars")
    panes = m.groupBy("pane").agg(
        F.kll_sketch_agg_bigint(F.col("n_chars").cast("bigint"), KLL_K).alias("sk"),
        F.count(F.lit(1)).alias("n"),
    )
    windows = sketches.window_start_of_panes(panes, WINDOW_LENGTH_S, WINDOW_SLIDE_S, PANE_S)
    merged = windows.groupBy("window_start").agg(
        F.kll_merge_agg_bigint("sk").alias("sk"), F.sum("n").alias("n_posts")
    )
    return _with_end(merged).select(
        "window_start",
        "window_end",
        F.col("n_posts").cast("bigint"),
        F.kll_sketch_get_quantile_bigint("sk", F.lit(0.5)).cast("int").alias("p50_chars"),
        F.kll_sketch_get_quantile_bigint("sk", F.lit(0.9)).cast("int").alias("p90_chars"),
    )


def approx_window_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    tags = _timed_measures(spark, base, "tags").select("pane", F.explode("tags").alias("tag"))
    return _with_end(sketches.heavy_hitters(tags, WINDOW_LENGTH_S, WINDOW_SLIDE_S, PANE_S))
