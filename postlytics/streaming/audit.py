"""Late-post audit over the first copies of a stream's posts.

A post misses a sliding window when the window ends at or before the
watermark in force at the post's arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.time import MICROS


def late_posts(first_copies: DataFrame, length_s: int = 300, slide_s: int = 30) -> DataFrame:
    """``post_id, ts, arrival_ts, n_missed, lateness_s`` for posts missing at least one window."""
    posts = first_copies.where("post_id is not null and ts is not null and text is not null")
    ts_us = F.unix_micros("ts")
    slide = F.lit(slide_s * MICROS)
    first_end = ts_us - F.pmod(ts_us, slide) + slide  # end of the earliest window holding ts
    per_post = length_s // slide_s
    missed = F.floor((F.unix_micros("wm_prev") - first_end) / slide) + 1
    n_missed = F.least(F.greatest(missed, F.lit(0)), F.lit(per_post)).cast("int")
    return (
        posts.withColumn("n_missed", F.coalesce(n_missed, F.lit(0)))
        .where(F.col("n_missed") > 0)
        .select(
            "post_id",
            "ts",
            "arrival_ts",
            "n_missed",
            ((F.unix_micros("arrival_ts") - ts_us) / F.lit(float(MICROS))).alias("lateness_s"),
        )
    )
