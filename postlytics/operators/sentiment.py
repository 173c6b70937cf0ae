"""Hashed term counts, seeded split, linear SVM and ROC evaluation.

* Features are raw counts of U+0020 tokens over ``num_features`` hash buckets
  (Spark's ``hash``, i.e. MurmurHash3 x86 32-bit, seed 42), built row-locally
  without a shuffle.
* The training sample is a seeded Bernoulli draw decided per row from an MD5
  of ``"<seed>:<id>"``, so it does not depend on partitioning or task order.
* The holdout is every non-training row whose ``(label, counts)`` equals that
  of no training row: a left anti join, so all copies of a training example
  leave the holdout while repeats among the rest stay.
* The SVM is ``pyspark.ml.classification.LinearSVC`` (hinge loss, L2 penalty
  ``reg/2 |w|^2``, no intercept, no scaling), at most ``MAX_ITER`` passes and
  stopping early once the objective changes by less than ``TOLERANCE``.  Scoring uses the learned weights
  as a literal array: ``w.x`` is a projection, with no model broadcast or UDF.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import bucket_counts, term_buckets, tokens

NUM_FEATURES = 100
TRAIN_FRACTION = 0.6
SAMPLE_SEED = 13
MAX_ITER = 100
REG_PARAM = 0.01
# Relative change of the objective at which the solver stops before MAX_ITER.
TOLERANCE = 1e-4


def hashed_counts(text: Column, num_features: int = NUM_FEATURES) -> Column:
    """Dense ``array<int>`` of token counts per hash bucket."""
    return bucket_counts(term_buckets(tokens(text), num_features), num_features)


def hashed_vectors(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``rows`` with the token counts of ``text`` as a sparse vector ``features``: work and memory are per token, not per bucket."""
    buckets = F.transform(term_buckets(tokens(F.col("text")), num_features), lambda b: b.cast("string"))
    counter = CountVectorizerModel.from_vocabulary([str(b) for b in range(num_features)], inputCol="_buckets", outputCol="features")
    return counter.transform(rows.withColumn("_buckets", buckets)).drop("_buckets")


def sparse_counts(counts: Column) -> Column:
    """``array<struct<bucket, n>>`` of the non-zero buckets of a dense count array."""
    indexed = F.transform(counts, lambda n, i: F.struct(i.alias("bucket"), n.cast("bigint").alias("n")))
    return F.filter(indexed, lambda s: s["n"] > 0)


def in_sample(key: Column, fraction: float = TRAIN_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    """Seeded per-row Bernoulli decision from the first 32 bits of MD5("seed:key")."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(draw, F.lit(100)) < F.lit(int(round(fraction * 100)))


def holdout(rows: DataFrame, train: DataFrame, on: tuple[str, ...] = ("label", "counts")) -> DataFrame:
    """Those of ``rows``, which aren't training rows, whose ``on`` values match no training row."""
    return rows.join(train.select(*on).distinct(), list(on), "left_anti")


def fit_weights(
    train: DataFrame, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM
) -> list[float]:
    """Fit a linear SVM on ``features`` (or dense ``counts``) and ``label``, and return its weight vector."""
    if "features" not in train.columns:
        train = train.withColumn("features", array_to_vector(F.transform("counts", lambda c: c.cast("double"))))
    data = train.where(F.col("label").isin(0.0, 1.0)).select("features", "label")
    svm = LinearSVC(
        maxIter=max_iter,
        regParam=reg_param,
        tol=TOLERANCE,
        fitIntercept=False,
        standardization=False,
        featuresCol="features",
        labelCol="label",
    )
    data = data.persist()
    try:
        model = svm.fit(data)
    finally:
        data.unpersist()
    return [float(w) for w in model.coefficients.toArray()]


def margin(counts: Column, weights: list[float]) -> Column:
    """``w.x`` for a dense count array, summed in bucket order."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    products = F.zip_with(counts, w, lambda c, wi: c.cast("double") * wi)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def text_margin(text: Column, weights: list[float], num_features: int = NUM_FEATURES) -> Column:
    """``w.x`` of a text's hashed counts, without building the dense vector.

    Adds the weight of every token's bucket, with buckets in sorted order: the
    cost is per token rather than per bucket, and texts with equal counts get
    bit-identical scores.
    """
    w = F.array(*[F.lit(float(x)) for x in weights])
    buckets = F.sort_array(term_buckets(tokens(text), num_features))
    return F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.element_at(w, b + 1))


def predict(score: Column) -> Column:
    """1.0 when the margin is positive, else 0.0 (threshold 0)."""
    return F.when(score > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def hinge_objective(rows: DataFrame, weights: list[float], reg_param: float = REG_PARAM) -> float:
    """Mean hinge loss plus ``reg/2 |w|^2`` of ``weights`` on ``counts, label`` rows."""
    y = F.col("label") * 2 - 1
    loss = F.greatest(F.lit(0.0), 1 - y * margin(F.col("counts"), weights))
    mean = rows.agg(F.avg(loss)).first()[0]
    return float(mean) + reg_param / 2 * sum(w * w for w in weights)


def auroc(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Area under the ROC curve without binning; tied scores get half credit.

    Uses the distributed evaluator with ``numBins=0`` (sort by score, one pass
    per partition).  Rows with labels other than 0 or 1 are left out; the
    result is ``None`` when either class is missing.
    """
    rows = scored.where(F.col(label).isin(0.0, 1.0)).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    counts = rows.agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).alias("neg"),
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(rows))
