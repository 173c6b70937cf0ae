"""Column expressions shared by every job (JVM-side, no Python UDFs)."""

from postlytics.functions.text import (
    bucket_counts,
    hashtag_tags,
    n_words,
    term_buckets,
    tokens,
    utf16_len,
)
from postlytics.functions.time import bucket_start, epoch_micros

__all__ = [
    "bucket_counts",
    "bucket_start",
    "epoch_micros",
    "hashtag_tags",
    "n_words",
    "term_buckets",
    "tokens",
    "utf16_len",
]
