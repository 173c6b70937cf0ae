"""Epoch-aligned time buckets as plain integer arithmetic on microseconds.

Batches (1 s) and panes (30 s) are aligned to the Unix epoch in UTC, the same
alignment Spark's ``window`` function uses, but computed without the
``Expand`` node so that they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long bucket holding ``ts``."""
    us = F.unix_micros(ts)
    width = F.lit(seconds * MICROS)
    return F.timestamp_micros(us - F.pmod(us, width))
