"""The sentiment job: parse labelled sentences, hash term counts, train a
linear SVM on a seeded ~60% sample, score the holdout and report AUROC; plus
scoring of the post feed and geo messages with the trained weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions import n_words
from postlytics.operators import sentiment as svm
from postlytics.operators.text import post_measures, tag_occurrences
from postlytics.operators.windows import sliding
from postlytics.plans import geo as geo_plan
from postlytics.plans.trends import posts_table
from postlytics.session import configure, run_folder, table_path
from postlytics.sources import reviews
from postlytics.sources.lines import scan_text_lines
from postlytics.sources.posts import unique_posts


def review_lines(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base, "review_lines")).select("line_id", "value")


def load_labelled_text(spark: SparkSession, base: str) -> DataFrame:
    return reviews.load_labelled_text(review_lines(spark, base))


def review_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return reviews.review_quarantine(review_lines(spark, base))


def featurized(spark: SparkSession, base: str) -> DataFrame:
    """Valid lines with ``counts`` (100 hashed buckets) and the ``in_train`` flag."""
    rows = load_labelled_text(spark, base)
    return rows.select(
        "line_id",
        "text",
        "label",
        svm.hashed_counts(F.col("text")).alias("counts"),
        svm.in_sample(F.col("line_id")).alias("in_train"),
    )


def review_hashed_tf(spark: SparkSession, base: str) -> DataFrame:
    rows = featurized(spark, base)
    return rows.select("line_id", F.explode(svm.sparse_counts(F.col("counts"))).alias("b")).select(
        "line_id", F.col("b.bucket").cast("int").alias("bucket"), F.col("b.n").alias("n")
    )


def train_sample(spark: SparkSession, base: str) -> DataFrame:
    return featurized(spark, base).where("in_train").select("line_id", "text", "label")


def _split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = featurized(spark, base)
    train = rows.where("in_train")
    return train, svm.holdout(rows.where(~F.col("in_train")), train)


def holdout_difference(spark: SparkSession, base: str) -> DataFrame:
    return _split(spark, base)[1].select("line_id", "text", "label")


def trained_weights(spark: SparkSession, base: str) -> list[float]:
    """SVM weights trained on the current labelled lines of ``base``."""
    train = load_labelled_text(spark, base).where(svm.in_sample(F.col("line_id")))
    return svm.fit_weights(svm.hashed_vectors(train))


def weights_frame(spark: SparkSession, weights: list[float]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(weights)), "bucket int, weight double")


def save_weights(spark: SparkSession, weights: list[float], path: str) -> None:
    weights_frame(spark, weights).coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> list[float]:
    """Read a saved weight table (one row per bucket) back in bucket order."""
    rows = spark.read.parquet(path).orderBy("bucket").collect()
    return [float(r["weight"]) for r in rows]


def svm_weights(spark: SparkSession, base: str) -> DataFrame:
    return weights_frame(spark, trained_weights(spark, base))


def _holdout_scores(spark: SparkSession, base: str) -> DataFrame:
    w = trained_weights(spark, base)
    _, test = _split(spark, base)
    score = svm.margin(F.col("counts"), w)
    return test.select("line_id", score.alias("score"), "label")


def svm_scores(spark: SparkSession, base: str) -> DataFrame:
    return _holdout_scores(spark, base)


def svm_predictions(spark: SparkSession, base: str) -> DataFrame:
    return _holdout_scores(spark, base).select("line_id", svm.predict(F.col("score")).alias("prediction"))


def svm_holdout_accuracy(spark: SparkSession, base: str) -> DataFrame:
    scores = _holdout_scores(spark, base).persist()
    try:
        stats = scores.agg(
            F.count(F.lit(1)).alias("n_holdout"),
            F.sum(F.when(svm.predict(F.col("score")) == F.col("label"), 1).otherwise(0))
            .cast("bigint")
            .alias("n_correct"),
        ).first()
        auc = svm.auroc(scores)
    finally:
        scores.unpersist()
    n, ok = int(stats["n_holdout"]), int(stats["n_correct"] or 0)
    schema = "n_holdout bigint, n_correct bigint, accuracy double, auroc double"
    return spark.createDataFrame([(n, ok, ok / n if n else None, auc)], schema)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUROC of a stand-in score (the token count) against the parsed labels."""
    rows = load_labelled_text(spark, base).select(
        n_words(F.col("text")).cast("double").alias("score"), "label"
    )
    schema = T.StructType([T.StructField("auroc", T.DoubleType())])
    return spark.createDataFrame([(svm.auroc(rows),)], schema)


def sentiment_svm_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole sentiment job; writes quarantine, weights, holdout scores and predictions."""
    out = out or run_folder(spark, "sentiment_svm_run")
    lines = review_lines(spark, base)
    reviews.review_quarantine(lines).write.parquet(f"{out}/quarantine")
    rows = featurized(spark, base).persist()
    try:
        train = rows.where("in_train")
        test = svm.holdout(rows.where(~F.col("in_train")), train)
        w = svm.fit_weights(train.select("counts", "label"))
        save_weights(spark, w, f"{out}/weights")
        scored = test.select("line_id", svm.margin(F.col("counts"), w).alias("score"), "label")
        scored.write.parquet(f"{out}/holdout_scores")
        scores = spark.read.parquet(f"{out}/holdout_scores")
        scores.select("line_id", svm.predict(F.col("score")).alias("prediction")).write.parquet(
            f"{out}/holdout_predictions"
        )
        counts = rows.agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.sum(F.col("in_train").cast("int")).cast("bigint").alias("n_train"),
        ).first()
        n_holdout = scores.count()
        auc = svm.auroc(scores)
    finally:
        rows.unpersist()
    schema = "n_valid bigint, n_train bigint, n_holdout bigint, auroc double"
    return spark.createDataFrame(
        [(int(counts["n_valid"]), int(counts["n_train"] or 0), int(n_holdout), auc)], schema
    )


def classify_text_files(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """The sentiment job on plain text files: ``text, label, score, prediction`` of every test line.

    Lines of text files have no number that a draw could go by, and equal lines are drawn
    apart.  So the draw is random and written down before anything uses it.  Quarantine,
    weights, AUROC and results are written to the folder ``out`` (default: a new run folder).
    """
    configure(spark)
    out = out or run_folder(spark, "sentiment_text_files")
    parsed = reviews.parse_labelled_lines(scan_text_lines(spark, paths))
    drawn = F.rand(svm.SAMPLE_SEED) < svm.TRAIN_FRACTION
    parsed.select("value", "text", "label", "reason", drawn.alias("in_train")).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    lines.where("reason is not null").select("value", "reason").write.parquet(f"{out}/quarantine")
    rows = lines.where("reason is null").select("text", "label", "in_train", svm.hashed_counts(F.col("text")).alias("counts"))
    train = rows.where("in_train")
    weights = svm.fit_weights(train.select("counts", "label"))
    save_weights(spark, weights, f"{out}/weights")
    scored = svm.holdout(rows.where("not in_train"), train).select("text", "label", svm.margin(F.col("counts"), weights).alias("score"))
    scored.withColumn("prediction", svm.predict(F.col("score"))).write.parquet(f"{out}/predictions")
    found = spark.read.parquet(f"{out}/predictions")
    spark.createDataFrame([(svm.auroc(found),)], "auroc double").write.parquet(f"{out}/auroc")
    return found


def cross_validate(rows: DataFrame, folds: int = 5) -> DataFrame:
    """``fold, n_train, n_test, auroc``: each fold scored by a model trained on all others.

    ``rows`` has ``counts`` and ``label``.  The fold is drawn by a hash of both, so equal
    examples share one and none is tested on a copy of itself.
    """
    drawn = F.pmod(F.xxhash64(F.lit(svm.SAMPLE_SEED), "label", "counts"), F.lit(folds)).cast("int")
    known = rows.where(F.col("label").isin(0.0, 1.0)).select("counts", "label", drawn.alias("fold")).persist()
    try:
        sizes = {r.fold: r["count"] for r in known.groupBy("fold").count().collect()}
        report = []
        for fold in range(folds):
            n_test = sizes.get(fold, 0)
            n_train = sum(sizes.values()) - n_test
            auc = None
            if n_train and n_test:
                weights = svm.fit_weights(known.where(F.col("fold") != fold))
                auc = svm.auroc(known.where(F.col("fold") == fold).select(svm.margin(F.col("counts"), weights).alias("score"), "label"))
            report.append((fold, n_train, n_test, auc))
    finally:
        known.unpersist()
    return rows.sparkSession.createDataFrame(report, "fold int, n_train bigint, n_test bigint, auroc double")


def sentiment_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment model judged on every labelled sentence instead of one split."""
    return cross_validate(featurized(spark, base))


# ---- scoring other texts with the trained weights ---------------------------


def scored_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per unique post with text: ``post_id, ts, tags, score, prediction``."""
    w = trained_weights(spark, base)
    m = post_measures(
        posts_table(spark, base), ("tags",), extra={"score": svm.text_margin(F.col("text"), w)}
    )
    return m.withColumn("prediction", svm.predict(F.col("score")))


def post_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return scored_measures(spark, base).select("post_id", "score", "prediction")


def post_hashed_tf(spark: SparkSession, base: str) -> DataFrame:
    uniq = unique_posts(posts_table(spark, base), svm.hashed_counts(F.col("text")).alias("counts"))
    return uniq.where(F.col("counts").isNotNull()).select("post_id", F.explode(svm.sparse_counts(F.col("counts"))).alias("b")).select(
        "post_id", F.col("b.bucket").cast("int").alias("bucket"), F.col("b.n").alias("n")
    )


def window_sentiment_share(spark: SparkSession, base: str) -> DataFrame:
    m = scored_measures(spark, base)
    w = sliding(m, {"n_positive": F.col("prediction").cast("bigint")})
    return w.select(
        "window_start",
        "window_end",
        F.col("n").alias("n_posts"),
        F.col("n_positive").cast("bigint"),
        (F.col("n_positive") / F.col("n")).alias("share_positive"),
    )


def hashtag_sentiment(spark: SparkSession, base: str) -> DataFrame:
    m = scored_measures(spark, base)
    occ = tag_occurrences(m, "prediction")
    agg = occ.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.when(F.col("prediction") == 1.0, F.col("n")).otherwise(0)).cast("bigint").alias("n_positive"),
    )
    return agg.withColumn("share_positive", F.col("n_positive") / F.col("n"))


def cluster_sentiment(spark: SparkSession, base: str) -> DataFrame:
    w = trained_weights(spark, base)
    c = geo_plan.clustered(spark, base)
    pred = svm.predict(svm.text_margin(F.col("text"), w))
    agg = c.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(pred).cast("bigint").alias("n_positive"),
    )
    return agg.withColumn("share_positive", F.col("n_positive") / F.col("n_posts"))
