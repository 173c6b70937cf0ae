"""Hashed counts, split, holdout, SVM invariants and AUROC."""

import math

from pyspark.sql import functions as F

from postlytics.operators import sentiment as svm
from postlytics.plans import sentiment


def test_auroc_ties_get_half_credit(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (-0.2, 0.0)], "score double, label double")
    assert svm.auroc(df) == 0.875


def test_auroc_single_class_is_none(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0)], "score double, label double")
    assert svm.auroc(df) is None


def test_auroc_equals_pairwise_formula(spark, sf001):
    rows = sentiment.svm_scores(spark, sf001).collect()
    pos = [r.score for r in rows if r.label == 1.0]
    neg = [r.score for r in rows if r.label == 0.0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = sentiment.svm_holdout_accuracy(spark, sf001).first().auroc
    assert math.isclose(auc, pairs / (len(pos) * len(neg)), rel_tol=1e-12)


def test_holdout_removes_every_copy_of_training_rows(spark):
    rows = spark.createDataFrame(
        [(1, 0.0, [1]), (2, 0.0, [1]), (3, 0.0, [2]), (4, 0.0, [2]), (5, 1.0, [1])],
        "line_id bigint, label double, counts array<int>",
    )
    train = rows.where(F.col("line_id") == 1)
    held = svm.holdout(rows, train).orderBy("line_id").collect()
    assert [r.line_id for r in held] == [3, 4, 5]


def test_counts_sum_to_token_count(spark, sf001):
    rows = sentiment.featurized(spark, sf001).select(
        F.aggregate("counts", F.lit(0), lambda a, x: a + x).alias("s"),
        F.size(F.split(F.rtrim("text"), " ")).alias("n"),
        "text",
    )
    bad = rows.where((F.col("s") != F.col("n")) & (F.rtrim("text") != "") ).count()
    assert bad == 0


def test_model_laws(spark, sf001):
    run = sentiment.sentiment_svm_run(spark, sf001).first()
    assert run.auroc >= 0.70
    n = run.n_valid
    assert abs(run.n_train - 0.6 * n) <= 3 * math.sqrt(0.24 * n)
    acc = sentiment.svm_holdout_accuracy(spark, sf001).first()
    assert acc.accuracy == acc.n_correct / acc.n_holdout and acc.accuracy >= 0.65
    w = sentiment.trained_weights(spark, sf001)
    assert len(w) == 100 and not any(math.isnan(x) for x in w)
    train = sentiment.featurized(spark, sf001).where("in_train")
    best = svm.fit_weights(train.select("counts", "label"), max_iter=1000)
    assert svm.hinge_objective(train, w) <= 1.1 * svm.hinge_objective(train, best)


def test_scores_are_dot_products(spark, sf001):
    w = sentiment.trained_weights(spark, sf001)
    feats = {r.line_id: r.counts for r in sentiment.featurized(spark, sf001).collect()}
    for r in sentiment.svm_scores(spark, sf001).collect():
        expect = sum(c * x for c, x in zip(feats[r.line_id], w))
        assert math.isclose(r.score, expect, rel_tol=1e-9, abs_tol=1e-12)
    preds = {r.line_id: r.prediction for r in sentiment.svm_predictions(spark, sf001).collect()}
    assert all(preds[r.line_id] == (1.0 if r.score > 0 else 0.0) for r in sentiment.svm_scores(spark, sf001).collect())


def test_text_margin_equals_dense_margin(spark, sf001):
    w = sentiment.trained_weights(spark, sf001)
    df = sentiment.featurized(spark, sf001).select(
        svm.margin(F.col("counts"), w).alias("a"), svm.text_margin(F.col("text"), w).alias("b")
    )
    for r in df.collect():
        assert math.isclose(r.a, r.b, rel_tol=1e-9, abs_tol=1e-12)


def test_sparse_vectors_equal_dense_counts(spark):
    rows = spark.createDataFrame([("a b  a ",), ("",), ("   ",), ("é #x\ty",)], "text string")
    found = svm.hashed_vectors(rows.withColumn("counts", svm.hashed_counts(F.col("text")))).collect()
    assert [list(r.features.toArray()) for r in found] == [r.counts for r in found]
    assert [len(r.features.indices) for r in found] == [sum(c > 0 for c in r.counts) for r in found]
