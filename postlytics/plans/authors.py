"""Posting sessions: how long and how repetitively authors post without a break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.functions import bucket_start
from postlytics.plans.trends import posts_table
from postlytics.sources.posts import unique_posts

BREAK_S = 300


def posting_sessions(posts: DataFrame, break_s: int = BREAK_S) -> DataFrame:
    """``user_id, session_start, session_end, n_posts, n_texts``; more than ``break_s`` without a post ends a session.

    Posts of one author within the same ``break_s`` seconds always share a session, so they are
    merged first, on the side that reads them: the busiest account brings no more rows
    than time has such intervals, beside its different texts.  Texts are compared by 128-bit hashes.
    """
    text = F.when(F.col("text").isNotNull(), F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))).alias("text")
    timed = unique_posts(posts, "user_id", "ts", text, more=("user_id",)).where("ts is not null")
    merged = timed.groupBy("user_id", bucket_start(F.col("ts"), break_s).alias("slot"), "text").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n")
    )
    slots = merged.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = slots.withColumn("begun", F.when(pause.isNull() | (pause > break_s * 1_000_000), F.col("first")))
    placed = begun.withColumn("session_start", F.last("begun", ignorenulls=True).over(in_order))
    sessions = placed.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), F.sum("n").alias("n_posts"))
    texts = merged.where("text is not null").join(placed.select("user_id", "slot", "session_start"), ["user_id", "slot"])
    different = texts.select("user_id", "session_start", "text").distinct().groupBy("user_id", "session_start").agg(F.count("*").alias("n_texts"))
    whole = sessions.join(different, ["user_id", "session_start"], "left")
    return whole.select("user_id", "session_start", "session_end", "n_posts", F.coalesce("n_texts", F.lit(0).cast("bigint")).alias("n_texts"))


def author_sessions(spark: SparkSession, base: str) -> DataFrame:
    return posting_sessions(posts_table(spark, base))
