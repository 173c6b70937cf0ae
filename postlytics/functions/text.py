"""Tokens, lengths, hashtags and hashed term buckets as Column expressions.

The text rules follow the classic JVM string semantics the original jobs were
written against:

* Tokens come from splitting at U+0020 only.  Leading and inner empty tokens
  are kept and trailing empty tokens are dropped, so ``''`` is one empty
  token and an all-space text has none.  Tabs, newlines, no-break and
  zero-width spaces do not split, and case and punctuation are untouched.
* Length is counted in UTF-16 code units: a character outside the Basic
  Multilingual Plane (an emoji) counts 2.
* A hashtag is any token whose first character is ``#``; its tag is the token
  minus exactly that character, so ``#`` gives ``''`` and ``##a`` gives ``#a``.
* Term buckets use Spark's ``hash`` (32-bit MurmurHash3 x86, seed 42, over the
  UTF-8 bytes) and the non-negative remainder modulo the bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Array of U+0020-separated tokens, trailing empty tokens dropped."""
    trimmed = F.rtrim(text)  # Spark's rtrim removes U+0020 only
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def n_words(text: Column) -> Column:
    """Number of tokens; null text gives null."""
    return F.when(text.isNotNull(), F.size(tokens(text))).cast("int")


def utf16_len(text: Column) -> Column:
    """Length in UTF-16 code units; null text gives null."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def hashtag_tags(toks: Column) -> Column:
    """Tags of a token array, in token order, repeats kept."""
    return F.transform(
        F.filter(toks, lambda t: t.startswith("#")), lambda t: t.substr(F.lit(2), F.length(t))
    )


def term_buckets(toks: Column, num_features: int = 100) -> Column:
    """Hash bucket of every token, in token order."""
    return F.transform(toks, lambda t: F.pmod(F.hash(t), F.lit(num_features)))


def bucket_counts(buckets: Column, num_features: int = 100) -> Column:
    """Dense array of ``num_features`` token counts per bucket.

    Built row-locally (no explode and regroup), so hashing a table costs no
    shuffle.  The outer one-element array binds the buckets, so that each text
    is split and hashed once and not once for every bucket.
    """
    every = F.sequence(F.lit(0), F.lit(num_features - 1))
    counted = F.transform(
        F.array(buckets), lambda own: F.transform(every, lambda b: F.size(F.filter(own, lambda x: x == b)))
    )
    return F.when(buckets.isNotNull(), counted[0])
