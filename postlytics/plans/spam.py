"""Filling in missing spam flags: geo posts that carry a flag teach a linear
model which messages are spam, and the model flags the posts without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import sentiment as svm
from postlytics.plans.geo import load_geo_posts
from postlytics.plans.sentiment import save_weights
from postlytics.session import run_folder


def learn_spam_weights(posts: DataFrame) -> list[float]:
    """SVM weights from the hashed words of all posts whose ``spam`` flag is set to 0 or 1."""
    flagged = posts.where(F.col("spam").isNotNull())
    return svm.fit_weights(flagged.select(svm.hashed_counts(F.col("text")).alias("counts"), F.col("spam").cast("double").alias("label")))


def fill_spam_flags(posts: DataFrame, weights: list[float]) -> DataFrame:
    """``line_id, text, score, spam`` of every post without a flag."""
    scored = posts.where(F.col("spam").isNull()).select("line_id", "text", svm.text_margin(F.col("text"), weights).alias("score"))
    return scored.withColumn("spam", svm.predict(F.col("score")).cast("int"))


def spam_flag_fill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Predicted flags of all geo posts without one; the weights are written to ``out`` (default: a new run folder)."""
    posts = load_geo_posts(spark, base)
    weights = learn_spam_weights(posts)
    save_weights(spark, weights, f"{out or run_folder(spark, 'spam_flag_fill')}/weights")
    return fill_spam_flags(posts, weights)
