"""The first-arriving copy of every post, whatever micro-batches hold the copies.

The stamping stage numbers its batches in order of arrival, and each has a post at
most once.  This stage keeps one small state for each post id: the number of
the first batch that had it.  A post is written on with the row of that batch,
once.  So a job that has fallen behind, and takes many batches in one
go, gets the same rows as one that takes them singly.

Copies may arrive at any time, so the ids are kept for good.  All jobs on
a feed share this one state.  Rows without an id, such as markers, all pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.streaming.stamp import STAMPED_SCHEMA


def batches_of_posts(stamped: DataFrame) -> DataFrame:
    """Per post id the ``first`` and the ``newest`` batch that had it; kept as state on a stream."""
    return stamped.groupBy("post_id").agg(F.min("stamp_id").alias("first"), F.max("stamp_id").alias("newest"))


def write_first_copies(seen: DataFrame, batch_id: int, out: str) -> None:
    """``foreachBatch`` body: write the posts that were new in the stamped batches taken since ``batch_id - 1``.

    ``seen`` has the state of every id in these batches.  A repeated batch id replaces its own output.
    """
    spark = seen.sparkSession
    before = spark.read.parquet(f"{out}/taken/batch_id={batch_id - 1}").first().newest if batch_id else -1
    seen = seen.persist()
    try:
        newest = seen.agg(F.max("newest")).first()[0]
        newest = before if newest is None else newest
        folders = [f"{out}/stamped/batch_id={i}" for i in range(before + 1, newest + 1)]
        rows = spark.read.schema(STAMPED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], STAMPED_SCHEMA)
        new = seen.where(F.col("first") > before).select("post_id", F.col("first").alias("stamp_id"))
        first = rows.join(new, ["post_id", "stamp_id"], "left_semi").unionByName(rows.where("post_id is null"))
        first.write.mode("overwrite").parquet(f"{out}/first/batch_id={batch_id}")
    finally:
        seen.unpersist()
    spark.createDataFrame([(newest,)], "newest long").coalesce(1).write.mode("overwrite").parquet(f"{out}/taken/batch_id={batch_id}")


def first_copies_stream(spark: SparkSession, out: str) -> DataFrame:
    """Every post once, as a stream."""
    return spark.readStream.schema(STAMPED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/first")


def first_copies_table(spark: SparkSession, out: str) -> DataFrame:
    """Every post once, as a table, for audits and backfills."""
    return spark.read.schema(STAMPED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/first")
