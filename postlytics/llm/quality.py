"""Quality scores from a kernel ridge model over document statistics.

Every whole text is reduced to a few statistics.  Random Fourier features
approximate a Gaussian kernel over them; each partition sums its part of the
normal equations, and the solved ridge scores are calibrated by isotonic
regression, so that a score is the share of good documents among those alike.

Null and empty texts have the statistics of an empty text.  Rows with a null
label, or several different ones for an id, are not learned from.  Without
labelled rows every score is 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import cut, fold, map_texts, read_table

FEATURES = 256
BINS = 1000

#: Characters whose shares are counted.
CHARACTER_SETS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*@^~<>{}[]\\=+_", b".,;:?", b"\n"]


def statistics(text: bytes) -> list[float]:
    """Statistics of a UTF-8 text, each bounded or on a log scale."""
    words = text.split()
    size, n = max(len(text), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(counts[list(chars)].sum()) / size for chars in CHARACTER_SETS]
    often = Counter(words).most_common(1)[0][1] if words else 0
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = [x for x in text.split(b"\n") if x]
    return [
        *map(np.sqrt, shares),
        float(np.log1p(len(words))),
        min(len(text) / n, 50.0),
        len(set(words)) / n,
        often / n,
        float(np.sqrt(repeats / n)),
        len(set(lines)) / max(len(lines), 1),
    ]


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray  # raw scores where the calibrated score is known
    levels: np.ndarray


def _features(model: Model, stats: np.ndarray) -> np.ndarray:
    waves = np.cos((stats - model.mean) / model.scale @ model.directions + model.phases)
    return np.hstack([waves * np.sqrt(2 / len(model.phases)), np.ones((len(stats), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted isotonic regression: the nearest sequence that never falls."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2], blocks.pop()
            blocks[-1] = [(a * m + b * n) / (m + n), m + n, i + j]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _sum_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch["sums"]:
            values = np.frombuffer(part.as_py())
            total = values if total is None else total + values
    if total is not None:
        yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])


def learn_quality(labelled: DataFrame, features: int = FEATURES, width: float = 3.0, ridge: float = 1e-3) -> Model | None:
    """Fit on rows with ``stats`` and ``quality`` (0 or 1)."""
    size = len(statistics(b""))
    moments = labelled.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    if moments[0] is None:
        return None
    mean, scale = np.array(moments[:size]), np.maximum(np.array(moments[size:]), 1e-3)
    random = np.random.default_rng(13)
    model = Model(mean, scale, random.normal(size=(size, features)) / width, random.uniform(0, 2 * np.pi, features), *[np.zeros(0)] * 3)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z, y = _features(model, _matrix(batch["stats"])), batch["quality"].to_numpy()
            total += z.T @ np.column_stack([z, y])
        yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    parts = labelled.select("stats", "quality").mapInArrow(normal_equations, "sums binary").repartition(4).mapInArrow(_sum_arrays, "sums binary")
    total = sum(np.frombuffer(r.sums) for r in parts.collect()).reshape(features + 1, features + 2)
    rows = total[-1, -2]
    weights = np.linalg.solve(total[:, :-1] + ridge * rows * np.eye(features + 1), total[:, -1])
    model = model._replace(weights=weights)

    bins = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), F.col("raw"))) * BINS)
    counts = _raw_scores(labelled.select("stats", "quality"), model).groupBy(bins.alias("bin")).agg(F.avg("quality").alias("share"), F.count("*").alias("n"))
    found = np.array(sorted(map(tuple, counts.collect())), float)  # at most 2 * BINS + 1 rows
    return model._replace(edges=(found[:, 0] + 0.5) / BINS, levels=rising(found[:, 1], found[:, 2]))


def _raw_scores(rows: DataFrame, model: Model) -> DataFrame:
    """``rows`` with the ridge score ``raw`` in place of ``stats``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _features(model, _matrix(batch["stats"])) @ model.weights
            if len(model.edges):
                raw = np.interp(raw, model.edges, model.levels)
            rest = batch.drop_columns(["stats"])
            yield pa.record_batch([*rest.columns, pa.array(raw)], [*rest.schema.names, "raw"])

    rest = rows.drop("stats")
    return rows.select(*rest.columns, "stats").mapInArrow(score, ", ".join(f"`{c}` {t}" for c, t in [*rest.dtypes, ("raw", "double")]))


def add_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``stats`` in place of ``text``."""

    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        return lambda texts: [(statistics(x),) for x in texts]

    return map_texts(docs, prepare, "stats array<double>", keep_text=False)


def score_quality(rows: DataFrame, model: Model | None) -> DataFrame:
    """Rows of ``add_statistics`` with ``quality_score`` (0 to 1) in place of ``stats``."""
    if model is None:
        return rows.drop("stats").withColumn("quality_score", F.lit(0.0))
    return _raw_scores(rows, model).withColumnRenamed("raw", "quality_score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from training."""
    rows = cut(add_statistics(read_table(spark, base, "documents").select("doc_id", "text")))
    labels = read_table(spark, base, "labels").where("quality in (0, 1)").where(fold("doc_id", 4) != 2)
    clear = labels.groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    scored = score_quality(rows, learn_quality(cut(rows.join(clear, "doc_id").select("stats", "quality"))))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted")
    )
