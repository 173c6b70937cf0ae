"""Benchmark decontamination by q-gram filtering and banded alignment.

Benchmark items are cut into overlapping segments.  A segment that stands in a
text with at most ``e`` edits shares at least ``m + 1 - q * (e + 1)`` of its
q-grams with it, all near one diagonal (place in the text minus place in the
segment).  Shared q-grams are counted in overlapping bands of diagonals;
regions that reach the bound are verified by an alignment within the band.

Case, punctuation and white space don't matter.  Items shorter than two
q-grams must stand in a text as they are, at word boundaries.  Null items, and
those without a letter or digit, are left out; null and empty texts hold no leak.
Repeated rows get equal leaks.  The benchmark is taken in blocks of bounded size, one
after the other, so it may be large; each block is compared with every text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import cut, map_texts, read_table
from postlytics.session import run_folder

Q = 8  # bytes, so that a q-gram is one 64-bit integer
SEGMENT = 160
BUDGET = 0.08  # edits for each byte of a segment
BLOCK_BYTES = 4_000_000
FILTER_BITS = 22
LEAKS = "array<struct<item_id:bigint,edits:int>>"

#: Bytes as they are compared: letters in lower case, digits and all beyond ASCII as they are, the rest as spaces.
PLAIN = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain(text: bytes) -> bytes:
    return b" ".join(text.translate(PLAIN).split())


def qgrams(text: bytes) -> np.ndarray:
    """The q-gram at every byte."""
    return np.ndarray((max(len(text) - Q + 1, 0),), "<u8", text, strides=(1,)).copy() if len(text) >= Q else np.empty(0, np.uint64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def align(segment: bytes, region: bytes, budget: int) -> int:
    """Fewest edits between the segment and any part of the region; over ``budget`` if more than that.

    The region begins up to ``2 * budget`` bytes before the segment's likely place.
    """
    if segment in region:
        return 0
    width = 4 * budget + 1
    padded = np.zeros(len(segment) + width, np.int16) - 1
    padded[: min(len(region), len(padded))] = np.frombuffer(region[: len(padded)], np.uint8)
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)  # the alignment may begin anywhere in the band
    for i, byte in enumerate(segment):
        kept = cost + (padded[i : i + width] != byte)
        dropped = np.append(cost[1:], budget + 1) + 1
        best = np.minimum(kept, dropped)
        cost = np.minimum.accumulate(best - steps) + steps  # bytes that only the region has
        if cost.min() > budget:
            return budget + 1
    return int(cost.min())


class Index(NamedTuple):
    """Segments of one benchmark block, and where their q-grams stand.

    ``short`` has the items without segments by their first words, with a space at both ends.
    """

    short: dict[bytes, list[tuple[bytes, int]]]
    items: list[int]
    segments: list[bytes]
    budgets: np.ndarray
    least: np.ndarray  # shared q-grams that a segment's region must have
    grams: np.ndarray  # distinct, ascending
    first: np.ndarray  # of each gram's places; one more at the end
    owner: np.ndarray
    place: np.ndarray


def build_index(items: list[tuple[int, str]]) -> Index:
    cut, short = [], {}
    for item, text in items:
        text = plain(text.encode())
        if 0 < len(text) < 2 * Q:
            short.setdefault(text.split()[0], []).append((b" " + text + b" ", item))
        for start in range(0, max(len(text) - SEGMENT // 2, 1), SEGMENT // 2):
            start = max(min(start, len(text) - SEGMENT), 0)
            if len(text) >= 2 * Q:
                cut.append((item, text[start : start + SEGMENT]))
    cut = list(dict.fromkeys(cut))
    sizes = np.array([len(s) for _, s in cut], np.int64)
    budgets = np.maximum(np.minimum((BUDGET * sizes).astype(np.int64), sizes // Q - 2), 0)
    grams = [qgrams(s) for _, s in cut]
    every = np.concatenate([*grams, np.empty(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    distinct, first = np.unique(every[order], return_index=True)
    owner = np.repeat(np.arange(len(cut)), [len(g) for g in grams])[order]
    place = np.concatenate([*map(np.arange, map(len, grams)), np.empty(0, np.int64)])[order]
    return Index(short, [i for i, _ in cut], [s for _, s in cut], budgets, sizes + 1 - Q * (budgets + 1), distinct, np.append(first, len(every)), owner, place)


def find_leaks(text: bytes, index: Index, present: np.ndarray) -> list[tuple[int, int]]:
    """Items that the text holds, each with the fewest edits of a segment.  ``present``: hash filter of the index's q-grams."""
    text = plain(text)
    best: dict[int, int] = {}
    if index.short:
        padded = b" " + text + b" "
        for word in index.short.keys() & {*text.split()}:
            best.update((item, 0) for short, item in index.short[word] if short in padded)
    grams = qgrams(text)
    at = np.flatnonzero(present[_slots(grams)])
    if not len(at):
        return _by_id(best)
    found = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    same = index.grams[found] == grams[at]
    at, found = at[same], found[same]
    counts = index.first[found + 1] - index.first[found]
    rows = np.repeat(index.first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    owner, diagonal = index.owner[rows], np.repeat(at, counts) - index.place[rows] + SEGMENT
    # Bands are two budgets wide and overlap by half, so each holds some region whole.
    half = index.budgets[owner] + 1
    band = diagonal // half
    keys = owner * (len(text) + 2 * SEGMENT) + band
    met, shared = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
    segment, band = np.divmod(met, len(text) + 2 * SEGMENT)
    for s, b in zip(*(x[shared >= index.least[segment]].tolist() for x in (segment, band)), strict=True):
        budget = int(index.budgets[s])
        start = b * (budget + 1) - SEGMENT - budget
        end = start + len(index.segments[s]) + 4 * budget + 2
        # Zero bytes, which no plain text has, stand for what lies before the text: an item may have lost its first letters.
        edits = align(index.segments[s], b"\0" * -start + text[max(start, 0) : max(end, 0)], budget + 1)
        if edits <= budget:
            best[index.items[s]] = min(edits, best.get(index.items[s], edits))
    return _by_id(best)


def _by_id(leaks: dict[int, int]) -> list[tuple[int, int]]:
    return sorted(leaks.items(), key=lambda x: (x[0] is not None, x[0] or 0))


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items dealt by hash into blocks of about ``BLOCK_BYTES``."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(-(-size // BLOCK_BYTES), 1)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i) for i in range(count)]


def _index(block: DataFrame) -> Broadcast[Index]:
    """Some 100 bytes for each byte of the block."""
    return block.sparkSession.sparkContext.broadcast(build_index([(r.item_id, r.text) for r in block.collect()]))


def _search(docs: DataFrame, index: Broadcast[Index], keep_text: bool) -> DataFrame:
    """``docs`` with ``leaks`` from one block."""

    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        present = np.zeros(1 << FILTER_BITS, bool)
        present[_slots(index.value.grams)] = True

        def leaks(texts: list[bytes]) -> list[tuple]:
            return [([{"item_id": i, "edits": e} for i, e in find_leaks(x, index.value, present)],) for x in texts]

        return leaks

    return map_texts(docs, prepare, f"leaks {LEAKS}", keep_text)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (``item_id``, ``edits``) that each text holds.

    With several blocks, the leaks of each are written before the next is
    indexed, so only one index is in memory.  They are kept by the text's
    digest, as equal texts hold the same items whatever their ids.
    """
    blocks = _blocks(benchmark)
    if len(blocks) == 1:
        return _search(docs, _index(blocks[0]), keep_text)
    folder, digest = run_folder(docs.sparkSession, "leaks"), F.sha2("text", 256).alias("_digest")
    for block in blocks:
        index = _index(block)
        found = _search(docs.select("text", digest), index, keep_text=False)
        found.select("_digest", F.inline("leaks")).write.mode("append").parquet(folder)
        index.destroy()
    written = docs.sparkSession.read.schema("_digest string, item_id bigint, edits int").parquet(folder)
    least = written.groupBy("_digest", "item_id").agg(F.min("edits").alias("edits"))
    leaks = cut(least.groupBy("_digest").agg(F.array_sort(F.collect_list(F.struct("item_id", "edits"))).alias("leaks")))
    marked = docs.drop("leaks").select("*", digest).join(leaks, "_digest", "left").drop("_digest")
    marked = marked.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS)))
    return marked if keep_text else marked.drop("text")


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    marked = mark_leaks(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"), keep_text=False)
    return marked.select("doc_id", F.inline("leaks"))
