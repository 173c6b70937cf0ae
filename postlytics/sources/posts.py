"""The post feed: declared schema, reader and copy removal.

The feed redelivers some posts under the same ``post_id``; copies share
``ts``, ``user_id``, ``lang`` and ``text`` and differ only in ``arrival_ts``.
Statistics count each post once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]


def delivery_order(*more: str) -> Column:
    """Sort key choosing the first-delivered copy of a post.

    Earliest ``arrival_ts`` first; rows delivered at the same instant are
    ordered by a 64-bit hash of text and ``ts``, so the choice is the same
    on every run and partitioning while the shuffle carries no text.  Rows that
    are alike in these, too, are ordered by a hash of the columns ``more``, which
    callers name if they use them.
    """
    return F.struct(F.col("arrival_ts"), F.xxhash64("text", "ts"), *([F.xxhash64(*more)] if more else []))


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored feed with its declared schema (no inference)."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path)


def unique_posts(posts: DataFrame, *columns: str | Column, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``post_id`` carrying ``columns`` of its first-delivered copy.

    Redelivered copies normally share every column but ``arrival_ts``; when
    two rows under one id differ anyway, the earliest arrival decides, the
    same copy a stream would have seen first.  Name in ``more`` what the requested
    columns use beside ``ts`` and ``text``.  Project narrow per-post
    measures *before* calling this, and only those in use: the shuffle on
    ``post_id`` then moves numbers instead of whole texts, and the ``min_by`` aggregate is partial,
    so most copies are dropped map-side.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    key = delivery_order(*more).alias("_k")
    narrowed = posts.select(F.col("post_id"), key, F.struct(*cols).alias("_v"))
    names = narrowed.schema["_v"].dataType.fieldNames()
    first = narrowed.groupBy("post_id").agg(F.min_by("_v", "_k").alias("_v"))
    return first.select("post_id", *[F.col("_v")[n].alias(n) for n in names])


def earliest_copies(posts: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per ``post_id``: the copy delivered first, byte for byte.

    ``order`` is the sort key of deliveries, if the feed has one of its own.
    """
    rest = [c for c in POST_COLUMNS if c != "post_id"]
    key = delivery_order("lang", "user_id") if order is None else order
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), key)
    return (
        posts.groupBy("post_id")
        .agg(first.alias("row"))
        .select("post_id", *[F.col("row")[c].alias(c) for c in rest])
    )
