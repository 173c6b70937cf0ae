"""The life of hashtags: when each first appeared and burst, and which belong together."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions import bucket_start
from postlytics.functions.time import MICROS
from postlytics.operators.text import post_measures
from postlytics.plans.trends import posts_table, tag_pairs
from postlytics.session import run_folder

SLOT_S = 30
ROUNDS = 20
Run = tuple[int, int, float]  # first and last of a tag's slots, and gain


def first_seen(posts: DataFrame) -> DataFrame:
    """``tag, first_second, user_ids``: the second in which each tag first appeared, and who used it then.

    Only the authors of one second are ever held together.
    """
    used = post_measures(posts, ("tags",), {"user_id": F.col("user_id")}, more=("user_id",))
    tags = used.select(F.explode("tags").alias("tag"), bucket_start(F.col("ts"), 1).alias("second"), "user_id")
    seconds = tags.groupBy("tag", "second").agg(F.sort_array(F.collect_set(F.when(F.col("second").isNotNull(), F.col("user_id")))).alias("user_ids"))
    first = seconds.groupBy("tag").agg(F.min("second").alias("first_second"), F.min_by("user_ids", "second").alias("user_ids"))
    return first.withColumn("user_ids", F.coalesce("user_ids", F.array().cast("array<bigint>")))


def burst_runs(slots: list[tuple[int, int, int, int]], share: float, start_cost: float) -> list[Run]:
    """The cheapest bursts of one tag: stretches whose gains, less ``start_cost`` each, sum up highest.

    ``slots`` lists the slots that hold the tag: number, posts with the tag, posts, and
    posts in all slots before.  A burst neither starts nor ends in any other slot, because
    that would only cost.  Of equal sums, the one with fewer burst slots wins.
    """
    with_tag, without = log(2), log((1 - 2 * share) / (1 - share))
    closed, open_ = (0.0, 0), (float("-inf"), 0)  # sum of gains, and burst slots as a negative number
    last_closed, begun, ends = None, [], []  # the last run's end, for each slot
    closed_before: list[int | None] = []
    for i, (number, tagged, posts, before) in enumerate(slots):
        gain = tagged * with_tag + (posts - tagged) * without
        new = (closed[0] - start_cost + gain, closed[1] - 1)
        if i:
            previous, _, own, earlier = slots[i - 1]
            stay = (open_[0] + (before - earlier - own) * without + gain, open_[1] - (number - previous))
        else:
            stay = (float("-inf"), 0)
        longer = (round(stay[0], 9), stay[1]) > (round(new[0], 9), new[1])
        begun.append(begun[-1] if longer else i)
        closed_before.append(closed_before[-1] if longer else last_closed)
        open_ = stay if longer else new
        if (round(open_[0], 9), open_[1]) > (round(closed[0], 9), closed[1]):
            closed, last_closed = open_, i
        ends.append(last_closed)
    runs, end = [], last_closed
    while end is not None:
        first = begun[end]
        tagged = sum(s[1] for s in slots[first : end + 1])
        posts = slots[end][3] + slots[end][2] - slots[first][3]
        runs.append((first, end, tagged * with_tag + (posts - tagged) * without))
        end = closed_before[end]
    return runs[::-1]


def tag_bursts(posts: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """``tag, burst_start, burst_end, n_posts, gain``: when each tag was in twice its usual share of posts.

    A tag is in one of two states in every slot of time, and going into a burst costs the
    logarithm of the number of slots; the cheapest sequence of states holds.  A tag has one row for
    each slot at most, however many posts use it.
    """
    timed = post_measures(posts, ("tags",)).where("ts is not null").select(bucket_start(F.col("ts"), slot_s).alias("slot"), F.array_distinct("tags").alias("tags"))
    sizes = timed.groupBy("slot").agg(F.count("*").alias("posts"))
    before = "sum(posts) over (order by slot rows between unbounded preceding and 1 preceding)"
    slots = sizes.select("slot", "posts", F.expr("row_number() over (order by slot)").alias("number"), F.coalesce(F.expr(before), F.lit(0)).alias("before"))  # a row for each slot
    total, count = sizes.agg(F.sum("posts"), F.count("*")).first()
    held = timed.select("slot", F.explode("tags").alias("tag")).groupBy("tag", "slot").agg(F.count("*").alias("tagged"))
    by_tag = held.join(F.broadcast(slots), "slot").groupBy("tag").agg(F.array_sort(F.collect_list(F.struct("number", "tagged", "posts", "before", F.unix_micros("slot").alias("start")))).alias("slots"))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for tag, held_in in zip(frame["tag"], frame["slots"], strict=True):
                own = [(s["number"], s["tagged"], s["posts"], s["before"]) for s in held_in]
                share = sum(s[1] for s in own) / total
                for first, last, gain in burst_runs(own, share, log(count)) if share < 0.5 else []:
                    rows.append((tag, held_in[first]["start"], held_in[last]["start"] + slot_s * MICROS, sum(s[1] for s in own[first : last + 1]), gain))
            yield pd.DataFrame(rows, columns=["tag", "burst_start", "burst_end", "n_posts", "gain"])

    found = by_tag.mapInPandas(find, "tag string, burst_start long, burst_end long, n_posts long, gain double")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("burst_start", "burst_end")})


def tag_communities(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``tag, community, n_tags``: groups of tags that occur together more than with others.

    ``pairs`` has ``tag_a, tag_b, share``.  Every tag starts with a label of its own.  In each round all
    take the label that their linked tags favour by closeness, where the present label counts as much as the
    closest tag.  Ties go to the first label, so the result doesn't depend on the order of rows.
    """
    spark, folder = pairs.sparkSession, run_folder(pairs.sparkSession, "tag_communities")
    links = pairs.select("tag_a", "tag_b", F.floor(F.round(F.col("share") * 1000, 9)).alias("close")).where("close > 0")
    both = links.toDF("tag", "other", "close").unionByName(links.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("other"), "close"))
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy("tag").agg(F.max("close").alias("close")).select("tag", F.col("tag").alias("label"), "close", F.lit(True).alias("changed")).write.parquet(f"{folder}/0")
    labels = spark.read.parquet(f"{folder}/0")
    for number in range(1, rounds + 1):
        votes = both.join(labels.select(F.col("tag").alias("other"), "label"), "other").select("tag", "label", "close")
        sums = votes.unionByName(labels.select("tag", "label", "close")).groupBy("tag", "label").agg(F.sum("close").alias("votes"))
        best = sums.groupBy("tag").agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("best"))
        new = labels.join(best, "tag").select("tag", F.col("best").alias("label"), "close", (F.col("best") != F.col("label")).alias("changed"))
        new.write.parquet(f"{folder}/{number}")
        labels = spark.read.parquet(f"{folder}/{number}")
        if labels.where("changed").isEmpty():
            break
    groups = labels.groupBy("label").agg(F.min("tag").alias("community"), F.count("*").alias("n_tags"))
    return labels.join(groups, "label").select("tag", "community", "n_tags")


def hashtag_first_seen(spark: SparkSession, base: str) -> DataFrame:
    return first_seen(posts_table(spark, base))


def hashtag_bursts(spark: SparkSession, base: str) -> DataFrame:
    return tag_bursts(posts_table(spark, base))


def hashtag_communities(spark: SparkSession, base: str) -> DataFrame:
    return tag_communities(tag_pairs(posts_table(spark, base)))
