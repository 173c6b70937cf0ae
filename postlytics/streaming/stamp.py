"""Delivery watermarks.

Lateness is judged per trigger: after each trigger the watermark is the
greatest ``ts`` delivered so far minus the allowed delay, and a post is left
out of every window that ends at or before the watermark of the trigger
*before* its arrival.  A trigger is one second of ``arrival_ts``.

Spark's own streaming watermark lags one more micro-batch behind that rule
(late rows are filtered with the previous batch's eviction watermark) and
depends on how rows happen to be grouped into micro-batches.  This stage
therefore records, for every delivered post, the watermark in force when its
arrival second was delivered (``wm_prev``).  It carries only one value from
micro-batch to micro-batch, the greatest ``ts`` seen so far, in a one-row
progress table per batch id, so the stamps do not depend on how many
arrival seconds a micro-batch holds.

Of the copies of a post within a micro-batch only the first to arrive is
written on; the others still count for the watermark.  Copies in later
micro-batches are dropped by the next stage (``copies``), which remembers post ids.

Downstream, windowed aggregates drop the (post, window) pairs with
``window_end <= wm_prev``.  Spark's own watermark is never stricter than
these stamps, so its state eviction and append-mode output stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.sources.posts import POSTS_SCHEMA, earliest_copies

WATERMARK_DELAY_S = 30

STAMPED_SCHEMA = T.StructType(
    [*POSTS_SCHEMA.fields, T.StructField("wm_prev", T.TimestampType()), T.StructField("stamp_id", T.LongType())]
)


def _progress_path(out: str, batch_id: int) -> str:
    return f"{out}/progress/batch_id={batch_id}"


def read_carry(spark, out: str, batch_id: int):
    """Greatest ``ts`` delivered before micro-batch ``batch_id`` (None before the first)."""
    if batch_id == 0:
        return None
    row = spark.read.parquet(_progress_path(out, batch_id - 1)).first()
    return row["max_ts"] if row else None


def stamp(batch: DataFrame, carry, delay_s: int = WATERMARK_DELAY_S, order: Column | None = None) -> DataFrame:
    """The first copy of every post of one micro-batch, with ``wm_prev``.

    All rows, later copies included, are grouped by arrival second; the small per-second table gets the
    running maximum of ``ts`` over earlier seconds (and ``carry``), and is
    joined back.  Its size is bounded by the seconds a micro-batch spans.
    """
    second = F.date_trunc("second", F.col("arrival_ts"))
    per_second = batch.groupBy(second.alias("arrival_s")).agg(F.max("ts").alias("m"))
    earlier = Window.orderBy("arrival_s").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("m").over(earlier)
    if carry is not None:
        prior = F.greatest(prior, F.lit(carry).cast("timestamp"))
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_s))
    marks = per_second.select("arrival_s", (prior - delay).alias("wm_prev"))
    return earliest_copies(batch, order).withColumn("arrival_s", second).join(F.broadcast(marks), "arrival_s").drop("arrival_s")


def stamp_batch(batch: DataFrame, batch_id: int, out: str, delay_s: int = WATERMARK_DELAY_S, order: Column | None = None) -> None:
    """``foreachBatch`` body: write stamped rows, then the new carry, for ``batch_id``.

    Both writes overwrite the batch's own folders, so a replayed batch id
    leaves the same files behind.
    """
    spark = batch.sparkSession
    carry = read_carry(spark, out, batch_id)
    batch = batch.persist()
    try:
        stamped = stamp(batch, carry, delay_s, order).withColumn("stamp_id", F.lit(batch_id).cast("long"))
        stamped.select(STAMPED_SCHEMA.names).write.mode("overwrite").parquet(f"{out}/stamped/batch_id={batch_id}")
        seen = batch.agg(F.max("ts").alias("m")).first()["m"]
    finally:
        batch.unpersist()
    newest = max((t for t in (carry, seen) if t is not None), default=None)
    spark.createDataFrame([(newest,)], "max_ts timestamp").coalesce(1).write.mode("overwrite").parquet(
        _progress_path(out, batch_id)
    )


def stamped_stream(spark, out: str) -> DataFrame:
    """The stamped rows as a stream (every batch folder under ``out/stamped``)."""
    return (
        spark.readStream.schema(STAMPED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(f"{out}/stamped")
    )


def stamped_table(spark, out: str) -> DataFrame:
    """The stamped rows as a table, for audits and backfills."""
    return spark.read.schema(STAMPED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/stamped")
