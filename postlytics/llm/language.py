"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent character n-grams (one to three
letters, with word edges) from the most frequent down.  A document gets the
language whose profile is nearest by out-of-place distance: the sum, over the
document's own most frequent n-grams, of how far each one's rank is from its
rank in the profile, with the profile's length for n-grams it lacks.

Null texts and texts without a letter get ``und`` and score 0.  Languages
without a training row can't be predicted; with no training row at all every
document gets ``und``.  Equal distances go to the language first in
alphabetical order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import cut, fold, map_texts, read_table
from postlytics.llm.ngrams import codes

PROFILE_SIZE = 400
Profiles = dict[str, list[int]]


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the text's n-grams, ascending, and their counts."""
    c = codes(text).astype(np.int64)
    one, two, three = c[1:-1], c[:-1] << 21 | c[1:], c[:-2] << 42 | c[1:-1] << 21 | c[2:]
    keys = np.concatenate([one[one > 0], two[(c[:-1] > 0) | (c[1:] > 0)], three[c[1:-1] > 0]])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.diff(first, append=len(keys))


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent keys by falling count; ties by key."""
    return keys[np.argsort(-counts, kind="stable")[:size]]


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language, summed over each batch."""
    for batch in batches:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found.setdefault(lang, []).append(count_ngrams(text))
        for lang, parts in found.items():
            keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
            yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "ngram", "n"])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, rows_per_language: int = 5000) -> Profiles:
    """Profiles from rows with ``doc_id``, ``text`` and ``lang``.

    Of each language about ``rows_per_language`` documents are counted, picked
    by a hash of their id; only the finished profiles reach the driver.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(rows_per_language) / F.count("*")).alias("share"))
    drawn = (F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 20) - 1)) / (1 << 20)) < F.col("share")
    counts = cut(
        rows.join(F.broadcast(shares), "lang")  # one row for each language
        .where(drawn)
        .select("lang", "text")
        .mapInArrow(_partial_counts, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    profiles = {}
    for (lang,) in counts.select("lang").distinct().collect():
        best = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "ngram").limit(size)
        profiles[lang] = [r.ngram for r in best.collect()]
    return profiles


def _classifier(profiles: Profiles, size: int) -> Callable[[bytes], tuple[str, float]]:
    names = sorted(profiles)
    tables = []
    for name in names:
        ngrams = np.array(profiles[name], np.int64)
        order = np.argsort(ngrams)
        tables.append((ngrams[order], order))

    def classify(text: bytes) -> tuple[str, float]:
        keys, counts = count_ngrams(text.decode())
        if not len(keys) or not tables:
            return "und", 0.0
        own = most_frequent(keys, counts, size)
        ranks = np.arange(len(own))
        away = []
        for ngrams, order in tables:
            at = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
            away.append(np.where(ngrams[at] == own, np.minimum(np.abs(order[at] - ranks), size), size).sum())
        best = int(np.argmin(away))
        return names[best], 1.0 - float(away[best]) / (size * len(own))

    return classify


def identify_language(docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1, higher: nearer to the profile).

    Columns of these names are replaced; all other columns stay.
    """

    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        classify = _classifier(profiles, size)
        return lambda texts: [classify(x) for x in texts]

    return map_texts(docs, prepare, "lang_pred string, lang_score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, base, "documents")
    profiles = learn_profiles(docs.where(fold("doc_id", 5) != 0))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
