"""Feed statistics over the stored post table: per-post measures, per-second
batches, sliding 5-minute windows every 30 s, hashtag counts and rankings.

Every job counts a post once per ``post_id`` and leaves out posts with null
text (and, for time-based results, null ``ts``).
"""

from __future__ import annotations

from datetime import datetime, timedelta
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.functions import bucket_start, hashtag_tags, n_words, tokens, utf16_len
from postlytics.operators import text as text_ops
from postlytics.operators.windows import WINDOW_LENGTH_S, WINDOW_SLIDE_S, batches, sliding, top_k, truncated_mean
from postlytics.session import checkpoint_root, configure, table_path
from postlytics.sources.posts import earliest_copies, read_posts, unique_posts


def posts_table(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_posts(spark, table_path(base, "posts"))


def _measures(spark: SparkSession, base: str, *names: str) -> DataFrame:
    return text_ops.post_measures(posts_table(spark, base), names)


def _tag_rows(spark: SparkSession, base: str) -> DataFrame:
    """``post_id, ts, tag, n`` per post and distinct tag, posts with a ts only."""
    m = _measures(spark, base, "tags").where(F.col("ts").isNotNull())
    return text_ops.tag_occurrences(m, "ts")


# ---- per-post projections -------------------------------------------------


def dedup_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post: the earliest-arriving copy, unchanged."""
    return earliest_copies(posts_table(spark, base))


def post_texts(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.post_texts(posts_table(spark, base))


def post_char_counts(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.post_char_counts(posts_table(spark, base))


def post_word_counts(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.post_word_counts(posts_table(spark, base))


def post_tokens(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.post_tokens(posts_table(spark, base))


def post_hashtag_tokens(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.post_hashtag_tokens(posts_table(spark, base))


def post_hashtags(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.post_hashtags(posts_table(spark, base))


def token_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.token_frequencies(posts_table(spark, base))


def hashtag_totals(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.hashtag_totals(posts_table(spark, base))


def top_hashtags_overall(spark: SparkSession, base: str) -> DataFrame:
    return text_ops.top_tags_overall(hashtag_totals(spark, base))


# ---- one-second batches ----------------------------------------------------


def _batch_stats(spark: SparkSession, base: str, *measures: str) -> DataFrame:
    """Posts per batch, and the sum of each measure as ``sum_<measure>``."""
    return batches(_measures(spark, base, *measures), {f"sum_{m}": F.col(m) for m in measures})


def batch_post_counts(spark: SparkSession, base: str) -> DataFrame:
    return _batch_stats(spark, base).select(
        "batch_start", "batch_end", F.col("n").alias("n_posts")
    )


def batch_avg_chars(spark: SparkSession, base: str) -> DataFrame:
    return _batch_stats(spark, base, "n_chars").select(
        "batch_start", truncated_mean("sum_n_chars", "n").alias("avg_chars")
    )


def batch_avg_words(spark: SparkSession, base: str) -> DataFrame:
    return _batch_stats(spark, base, "n_words").select(
        "batch_start", truncated_mean("sum_n_words", "n").alias("avg_words")
    )


def batch_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = batches(_tag_rows(spark, base), {"occ": F.col("n")}, keys=("tag",))
    return counts.select("batch_start", "tag", F.col("occ").cast("bigint").alias("n"))


def batch_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    ranked = top_k(batch_hashtag_counts(spark, base), ["batch_start"])
    return ranked.select("batch_start", F.col("rank").cast("int"), "tag", "n")


def batch_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first ten posts of each one-second batch, by ``ts`` then ``post_id``.

    ``row_number`` with a limit is planned as a ``WindowGroupLimit`` on both
    sides of the shuffle by batch, so only ten rows per batch and partition
    travel.
    """
    posts = unique_posts(posts_table(spark, base), "ts", "text")
    keyed = posts.where(F.col("ts").isNotNull() & F.col("text").isNotNull()).select(
        bucket_start(F.col("ts"), 1).alias("batch_start"), "ts", "post_id", "text"
    )
    w = Window.partitionBy("batch_start").orderBy("ts", "post_id")
    first = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    toks = tokens(F.col("text"))
    return first.select(
        "batch_start",
        F.col("rank").cast("int"),
        "post_id",
        "text",
        utf16_len(F.col("text")).alias("n_chars"),
        n_words(F.col("text")).alias("n_words"),
        hashtag_tags(toks).alias("hashtags"),
    )


# ---- sliding windows -------------------------------------------------------


def _window_stats(spark: SparkSession, base: str, *measures: str) -> DataFrame:
    """Posts per window, and the sum of each measure as ``sum_<measure>``."""
    return sliding(_measures(spark, base, *measures), {f"sum_{m}": F.col(m) for m in measures})


def window_post_counts(spark: SparkSession, base: str) -> DataFrame:
    return _window_stats(spark, base).select(
        "window_start", "window_end", F.col("n").alias("n_posts")
    )


def window_avg_chars(spark: SparkSession, base: str) -> DataFrame:
    return _window_stats(spark, base, "n_chars").select(
        "window_start", "window_end", truncated_mean("sum_n_chars", "n").alias("avg_chars")
    )


def window_avg_words(spark: SparkSession, base: str) -> DataFrame:
    return _window_stats(spark, base, "n_words").select(
        "window_start", "window_end", truncated_mean("sum_n_words", "n").alias("avg_words")
    )


def window_report(measures: DataFrame) -> DataFrame:
    """Posts and truncated mean characters and words per sliding window."""
    stats = sliding(measures, {"sum_chars": F.col("n_chars"), "sum_words": F.col("n_words")})
    return stats.select(
        "window_start",
        "window_end",
        F.col("n").alias("n_posts"),
        truncated_mean("sum_chars", "n").alias("avg_chars"),
        truncated_mean("sum_words", "n").alias("avg_words"),
    )


REPORT_SCHEMA = "window_start timestamp, window_end timestamp, n_posts bigint, avg_chars bigint, avg_words bigint"


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report table at ``path`` as it stands: the latest revision of every window."""
    rows = spark.read.schema(f"{REPORT_SCHEMA}, revision bigint").parquet(path)
    figures = F.struct("window_end", "n_posts", "avg_chars", "avg_words")
    latest = rows.groupBy("window_start").agg(F.max_by(figures, F.col("revision")).alias("latest"))
    return latest.select("window_start", "latest.*").where("n_posts is not null")


def revise_report(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the report table as its next revision; a null ``n_posts`` withdraws a window.

    Nothing written before is touched, so readers always find a whole table and a run that
    breaks off loses nothing.  One writer at a time.
    """
    spark, schema = rows.sparkSession, f"{REPORT_SCHEMA}, revision bigint"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)  # so that there is a table
    last = spark.read.schema(schema).parquet(path).agg(F.max("revision")).first()[0] or 0
    rows.withColumn("revision", F.lit(last + 1).cast("bigint")).coalesce(1).write.mode("append").parquet(path)


def replace_range(report: DataFrame, path: str, start: datetime, end: datetime) -> None:
    """Make ``report`` all that the table at ``path`` holds of ``[start, end)`` by ``window_start``."""
    spark = report.sparkSession
    spark.createDataFrame([], f"{REPORT_SCHEMA}, revision bigint").write.mode("append").parquet(path)
    inside = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    checkpoint_root(spark)
    new = report.checkpoint()  # computed once, used twice
    gone = read_report(spark, path).where(inside).join(new, "window_start", "left_anti")
    nothing = [F.lit(None).cast("bigint").alias(c) for c in ("n_posts", "avg_chars", "avg_words")]
    revise_report(new.unionByName(gone.select("window_start", "window_end", *nothing)), path)


def backfill_window_stats(posts: DataFrame, path: str, start: datetime, end: datetime) -> DataFrame:
    """Compute the windowed report for windows starting in ``[start, end)``, replace that range of the table and return it."""
    last = F.lit(end) + F.make_dt_interval(secs=F.lit(WINDOW_LENGTH_S))
    measures = text_ops.post_measures(posts, ("n_chars", "n_words"))  # of all posts, as the first copy may lie outside the range
    near = measures.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < last))
    inside = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    replace_range(window_report(near).where(inside), path, start, end)
    return read_report(posts.sparkSession, path).where(inside)


def window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Backfill of the windowed report over the feed's whole time range, into one table for each feed."""
    posts = posts_table(spark, base)
    first, last = posts.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    path = f"{checkpoint_root(spark)}/window_stats/{md5(base.encode()).hexdigest()}"
    return backfill_window_stats(posts, path, first - timedelta(seconds=WINDOW_LENGTH_S), last + timedelta(seconds=1))


def correct_report(report: DataFrame, path: str) -> DataFrame:
    """Replace the windows of the report table at ``path`` that count too few posts.

    ``report`` has the full figures.  Only windows with another post count are replaced or
    added, so a repeated run changes nothing.  Returns these windows, with the count published
    before as ``n_streamed``.
    """
    spark = report.sparkSession
    before = read_report(spark, path).select("window_start", F.col("n_posts").alias("n_streamed"))
    both = report.join(before, "window_start", "left").withColumn("n_streamed", F.coalesce("n_streamed", F.lit(0).cast("bigint")))
    checkpoint_root(spark)
    changed = both.where("n_streamed <> n_posts").checkpoint()  # compared before the table changes
    revise_report(changed.drop("n_streamed"), path)
    return changed.select("window_start", "window_end", "n_streamed", "n_posts", "avg_chars", "avg_words")


def window_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = sliding(_tag_rows(spark, base), {"occ": F.col("n")}, keys=("tag",))
    return counts.select(
        "window_start", "window_end", "tag", F.col("occ").cast("bigint").alias("n")
    )


def trending_hashtags(posts: DataFrame, k: int = 10, length_s: int = WINDOW_LENGTH_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """The ``k`` most frequent tags of every sliding window of any post table."""
    timed = text_ops.post_measures(posts, ("tags",)).where(F.col("ts").isNotNull())
    counts = sliding(text_ops.tag_occurrences(timed, "ts"), {"occ": F.col("n")}, ("tag",), length_s, slide_s)
    totals = counts.select("window_start", "window_end", "tag", F.col("occ").cast("bigint").alias("n"))
    return top_k(totals, ["window_start"], k).select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n")


def window_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    return trending_hashtags(posts_table(spark, base))


def hashtag_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of different tags used in one post, with the share of posts that hold both among those that hold either.

    A post gives one row for each of its pairs, made tag by tag, so that a post with thousands of tags
    needs no list of all its pairs.  A tag's number of posts comes from a count of its own.
    """
    return tag_pairs(posts_table(spark, base))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """``tag_a, tag_b, n_posts, share``, see ``hashtag_pairs``."""
    held = text_ops.post_measures(posts, ("tags",)).select(F.array_sort(F.array_distinct("tags")).alias("tags"))
    single = held.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    first = held.select(F.posexplode("tags").alias("place", "tag_a"), "tags")
    later = first.select("tag_a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("tag_b"))
    pairs = later.groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_posts"))
    either = pairs.join(single.toDF("tag_a", "n_a"), "tag_a").join(single.toDF("tag_b", "n_b"), "tag_b")
    return either.select("tag_a", "tag_b", "n_posts", (F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts"))).alias("share"))


def hashtag_peak_window(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: the window with its highest count (earliest on ties) and its total.

    The peak is a ``max`` over ``(n, -start)`` per tag, a hash aggregate with
    no sort.  The total also counts posts without a ``ts``, which lie in no window; a
    tag that only they have has no peak.
    """
    counts = window_hashtag_counts(spark, base)
    best = counts.groupBy("tag").agg(
        F.max(F.struct(F.col("n"), (-F.unix_micros("window_start")).alias("neg_start"))).alias("b")
    )
    totals = hashtag_totals(spark, base).select("tag", F.col("n").alias("n_total"))
    return totals.join(best, "tag", "left").select(
        "tag",
        F.timestamp_micros(-F.col("b.neg_start")).alias("window_start"),
        F.coalesce("b.n", F.lit(0).cast("bigint")).alias("n"),
        "n_total",
    )
