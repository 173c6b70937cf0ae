"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts once in a document.  Its feature value is the naive Bayes
log-count ratio: how much more of the toxic documents hold it than of the
others.  A logistic regression over these values gives the score.

The model is fitted on about ``sample_rows`` labelled documents, taken by a
hash of their id, in a single task; null and contradictory labels stay out.
Null and empty texts are scored as texts without n-grams.  Without labelled
rows of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import fold, map_texts, read_table
from postlytics.llm.ngrams import bucket_ngrams

SIZES = (4, 5)
BUCKETS = 1 << 20
SAMPLE_ROWS = 8000


class Model(NamedTuple):
    weights: np.ndarray  # of each n-gram bucket, log-count ratio included
    bias: float


def fit(
    texts: list[str],
    labels: np.ndarray,
    least_documents: int = 4,
    smoothing: float = 3.0,
    toxic_weight: float = 4.0,
    epochs: int = 12,
    rate: float = 0.02,
    decay: float = 1e-4,
) -> Model:
    """Fit on texts labelled 0 or 1.  An error on a toxic text, the rarer kind, counts ``toxic_weight`` times."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), -np.inf)
    seen = np.empty(BUCKETS, np.int64)
    grams = [bucket_ngrams(text, SIZES, BUCKETS, seen) for text in texts]
    count, rows = np.zeros((2, BUCKETS)), np.bincount(labels, minlength=2)[:, None]
    for label, own in zip(labels, grams, strict=True):
        count[label][own] += 1
    # Smoothed so that an n-gram no document holds has a ratio of one.
    share = (count + smoothing * rows / rows.sum()) / rows
    ratio = np.where(count.sum(axis=0) >= least_documents, np.log(share[1] / share[0]), 0)
    grams = [own[np.abs(ratio[own]) > 0.1] for own in grams]  # the others carry next to nothing
    weights, bias = np.zeros(BUCKETS), 0.0
    order = np.random.default_rng(13)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in order.permutation(len(grams)):
            values = ratio[grams[i]]
            size = 1 + values @ values
            margin = weights[grams[i]] @ values + bias
            miss = labels[i] - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            miss *= toxic_weight if labels[i] else 1
            weights[grams[i]] += 50 * step * miss * values / size - step * decay * weights[grams[i]]
            bias += 5 * step * miss
    return Model((weights * ratio).astype(np.float32), float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on documents (``doc_id``, ``text``) whose ``toxic`` label is in ``labels``."""
    clear = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    share = sample_rows / max(clear.count(), 1)
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) / float(1 << 53) < share
    sample = clear.where(drawn).select("doc_id", "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        model = fit([x or "" for x in rows["text"].to_pylist()], rows["toxic"].to_numpy().astype(np.int64))
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))
    found = rows.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(learn, "weights binary, bias double").first()
    return Model(np.frombuffer(found.weights, np.float32), found.bias) if found else Model(np.zeros(BUCKETS, np.float32), -np.inf)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) in place of ``text``; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each bucket: 4 MB

    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        weights, bias = shared.value
        seen = np.empty(BUCKETS, np.int64)

        def margin(text: bytes) -> float:
            return float(weights[bucket_ngrams(text.decode(), SIZES, BUCKETS, seen)].sum()) + bias

        return lambda texts: [(float(1 / (1 + np.exp(min(-margin(x), 700.0)))) if bias > -np.inf else 0.0,) for x in texts]

    return map_texts(docs, prepare, "toxicity double", keep_text=False)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
