"""Per-post text operators: projections, tokens, hashtags and their totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import hashtag_tags, n_words, tokens, utf16_len
from postlytics.sources.posts import unique_posts


def post_measures(
    posts: DataFrame,
    measures: tuple[str, ...] = ("n_chars", "n_words", "tags"),
    extra: dict[str, Column] | None = None,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """``post_id, ts``, the named ``measures`` and ``extra``, once per post with non-null text.

    Measures are computed before the copy-removing shuffle, which moves just
    what the caller names: two integers and a short tag array per post at most,
    never the text.  ``more`` names what ``extra`` uses beside ``ts`` and ``text``.
    """
    text = F.col("text")
    toks = tokens(text)
    known = {"n_chars": utf16_len(text), "n_words": F.size(toks), "tags": hashtag_tags(toks)}
    columns = {name: known[name] for name in measures} | (extra or {})
    measured = unique_posts(
        posts, F.col("ts"), text.isNotNull().alias("has_text"), *[c.alias(name) for name, c in columns.items()], more=more
    )
    return measured.where("has_text").drop("has_text")


def post_texts(posts: DataFrame) -> DataFrame:
    """``post_id, text`` once per post, text unchanged (null kept)."""
    return unique_posts(posts, "text")


def post_char_counts(posts: DataFrame) -> DataFrame:
    """``post_id, text, n_chars`` in UTF-16 code units."""
    return post_texts(posts).withColumn("n_chars", utf16_len(F.col("text")))


def post_word_counts(posts: DataFrame) -> DataFrame:
    """``post_id, text, n_words`` (U+0020 tokens)."""
    return post_texts(posts).withColumn("n_words", n_words(F.col("text")))


def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per token: ``post_id, pos, token`` (0-based position)."""
    texts = post_texts(posts).where(F.col("text").isNotNull())
    return texts.select("post_id", F.posexplode(tokens(F.col("text"))).alias("pos", "token"))


def post_hashtag_tokens(posts: DataFrame) -> DataFrame:
    """Tokens whose first character is ``#``, sign included."""
    return post_tokens(posts).where(F.col("token").startswith("#"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """``post_id, pos, tag``: hash-sign tokens minus exactly one leading sign."""
    return post_hashtag_tokens(posts).select(
        "post_id", "pos", F.expr("substring(token, 2)").alias("tag")
    )


def token_frequencies(posts: DataFrame) -> DataFrame:
    """Occurrences of every distinct token over all posts (exact match)."""
    texts = unique_posts(posts, tokens(F.col("text")).alias("toks")).where(F.col("toks").isNotNull())
    return texts.select(F.explode("toks").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )


def tag_occurrences(measures: DataFrame, *keys: str) -> DataFrame:
    """Per post and distinct tag: ``keys..., post_id, tag, n`` (repeats in the post counted).

    Equal tags lie together once sorted, so a post costs little more than the number of its tags.
    """
    in_order = measures.select(*keys, "post_id", F.array_sort("tags").alias("tags"))
    places = F.transform("tags", lambda t, i: F.when((i > 0) & (F.get("tags", i - 1) == t), -1).otherwise(i))
    starts = in_order.withColumn("starts", F.filter(places, lambda i: i >= 0))
    run = F.transform("starts", lambda a, k: F.struct(F.get("tags", a).alias("tag"), (F.coalesce(F.get("starts", k + 1), F.size("tags")) - a).alias("n")))
    return starts.select(*keys, "post_id", F.inline(run))


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """``tag, n, n_posts`` over the whole feed (null ts still counts)."""
    occ = tag_occurrences(post_measures(posts, ("tags",)))
    return occ.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_posts")
    )


def top_tags_overall(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags; ties by tag in code-point order."""
    top = totals.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("tag")))
    return top.select(rank.alias("rank"), "tag", "n")
