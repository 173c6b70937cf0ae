"""Removal of passages that repeat anywhere in the collection.

A window is ``width`` consecutive words of one document.  Every word that a
window covers whose words also start earlier (in a document with a smaller id,
or earlier in the same one) is removed; the first copy of a passage stays.
Windows are judged on the input texts, so the result doesn't depend on any
order of removal.

Each batch of documents computes Rabin-Karp hashes of all its windows, settles
repeats within the batch, and deals the others out by hash.  There the
earliest place of each hash is found, and the later ones go back to their
documents, where they merge into maximal intervals.  A passage that half the
documents share costs one hash for each batch, not one for each document.

Windows count as equal if they agree in a 64-bit hash and in their bucket, which
a second, independent hash chooses.  The number of buckets grows with the texts,
so chance matches stay near one in ten trillion windows at any size.

Null and empty texts have no words.  A row without an id comes after all
others.  Rows that share an id count as one document: a window isn't earlier
than one at the same place of another such row.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlytics.llm.common import read_table

WIDTH = 20
BYTES_PER_BUCKET = 16_000_000  # of text
HELD_WINDOWS = 1_000_000  # of one task at a time, some 70 bytes each
LAST = (1 << 63) - 1
BYTE_BASE, WORD_BASE, BUCKET_BASE = 0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
PLACES = np.dtype([("id", "<i8"), ("crc", "<u4"), ("start", "<i4")])
PACKED = "bucket int, size long, places binary, hashes binary"


def _powers(base: int, size: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:  # kept from text to text
    if base not in known or len(known[base]) < size:
        known[base] = np.cumprod(np.append(np.uint64(1), np.full(2 * size, base, np.uint64)))
    return known[base][:size]


def _rolling(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash, modulo 2 ** 64, of ``values[start:end]`` for every pair."""
    inverse = pow(base, -1, 1 << 64)
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, len(values))))
    return (sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts]


def _mix(values: np.ndarray, factor: int) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * np.uint64(factor)


def hash_windows(text: bytes, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the window that starts at each word: one to compare, one to choose a bucket."""
    words = text.split()
    if len(words) < width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(raw == 32)
    tokens = _rolling(raw.astype(np.uint64), BYTE_BASE, np.append(0, ends[:-1] + 1), ends)
    tokens = (tokens ^ tokens >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    tokens ^= tokens >> np.uint64(29)
    starts = np.arange(len(words) - width + 1)
    hashes = _rolling(tokens, WORD_BASE, starts, starts + width)
    others = _rolling(_mix(tokens, 0xFF51AFD7ED558CCD), BUCKET_BASE, starts, starts + width)
    return _mix(hashes, 0x94D049BB133111EB), _mix(others, 0xC4CEB9FE1A85EC53) >> np.uint64(20)


def later_copies(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each window whether an equal one is at an earlier (id, start)."""
    if not len(hashes):
        return np.empty(0, bool)
    by_hash = np.argsort(hashes)
    groups = np.flatnonzero(np.append(True, np.diff(hashes[by_hash]) != 0))
    sizes = np.diff(groups, append=len(hashes))
    repeated = by_hash[np.repeat(sizes > 1, sizes)]
    order = repeated[np.lexsort((places["start"][repeated], places["id"][repeated], hashes[repeated]))]
    first = np.repeat(np.cumsum(sizes[sizes > 1]) - sizes[sizes > 1], sizes[sizes > 1])
    own, earliest = places[order], places[order[first]]
    later = np.zeros(len(hashes), bool)
    later[order] = (own["id"] != earliest["id"]) | (own["start"] != earliest["start"])
    return later


def _deal(places: np.ndarray, hashes: np.ndarray | None, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows packed into one row for each bucket."""
    order = np.lexsort((places["start"], places["id"], buckets))
    edges = [*np.flatnonzero(np.diff(buckets[order], prepend=-1)).tolist(), len(order)]
    for a, b in zip(edges, edges[1:], strict=False):
        own = places[order[a:b]]
        # By column and as differences, which compress well.
        columns = [np.diff(own["id"], prepend=0), np.diff(own["crc"].astype(np.int64), prepend=0).astype("<i8"), np.diff(own["start"], prepend=0).astype("<i4")]
        packed = pa.compress(b"".join(c.view(np.uint8).reshape(b - a, -1).T.tobytes() for c in columns), "zstd", asbytes=True)
        values = b"" if hashes is None else hashes[order[a:b]].tobytes()
        yield pa.record_batch([pa.array([int(buckets[order[a]])], pa.int32()), pa.array([b - a]), pa.array([packed]), pa.array([values])], ["bucket", "size", "places", "hashes"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of packed rows; rows without hashes have places only."""
    places, hashes = [np.empty(0, PLACES)], [np.empty(0, np.uint64)]
    for size, packed, values in zip(*(table[c].to_pylist() for c in ("size", "places", "hashes")), strict=True):
        raw, own = np.frombuffer(pa.decompress(packed, 20 * size, "zstd", asbytes=True), np.uint8), np.empty(size, PLACES)
        for name, kind, a, b in (("id", "<i8", 0, 8), ("crc", "<i8", 8, 16), ("start", "<i4", 16, 20)):
            own[name] = np.cumsum(raw[a * size : b * size].reshape(b - a, size).T.copy().view(kind).ravel())
        places.append(own)
        hashes.append(np.frombuffer(values, np.uint64))
    return np.concatenate(places), np.concatenate(hashes)


def repeated_intervals(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``id``, ``crc`` and the word intervals (``start``, ``end``) to remove, for every text with repeats."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BYTES_PER_BUCKET

    def home(places: np.ndarray) -> np.ndarray:
        """Bucket of a document's repeats, apart from those of the hashes."""
        mixed = (places["id"].view(np.uint64) ^ places["crc"].astype(np.uint64) << np.uint64(20)) * np.uint64(WORD_BASE)
        return (buckets + (mixed >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)

    def deal_out(places: list[np.ndarray], hashes: list[np.ndarray], chosen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        place, value = np.concatenate(places), np.concatenate(hashes)
        later = later_copies(value, place)
        yield from _deal(place[~later], value[~later], np.concatenate(chosen)[~later])
        yield from _deal(place[later], None, home(place[later]))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, hashes, chosen, held = [np.empty(0, PLACES)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                text = text.as_py()
                found, others = hash_windows(text, width)
                own = np.empty(len(found), PLACES)
                own["id"], own["crc"], own["start"] = doc_id.as_py(), crc32(text), np.arange(len(found))
                places.append(own)
                hashes.append(found)
                chosen.append((others % np.uint64(buckets)).astype(np.int64))
                held += len(found)
                if held >= HELD_WINDOWS:
                    yield from deal_out(places, hashes, chosen)
                    places, hashes, chosen, held = places[:1], hashes[:1], chosen[:1], 0
        yield from deal_out(places, hashes, chosen)

    def settle(table: pa.Table) -> pa.Table:
        places, hashes = _unpack(table)
        if len(hashes):
            places = places[later_copies(hashes, places)]
        return pa.Table.from_batches(_deal(places, None, home(places)), pa.schema([("bucket", pa.int32()), ("size", pa.int64()), ("places", pa.binary()), ("hashes", pa.binary())]))

    def merge(table: pa.Table) -> pa.Table:
        places = np.sort(_unpack(table)[0], order=["id", "crc", "start"])
        new_doc = np.append(True, (np.diff(places["id"]) != 0) | (np.diff(places["crc"].astype(np.int64)) != 0))[: len(places)]
        opens = new_doc | np.append(True, np.diff(places["start"]) > width)[: len(places)]
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(places)) - 1
        lists = np.append(np.flatnonzero(new_doc[first]), len(first))
        docs_ = places[first[lists[:-1]]]
        pairs = [pa.array(places["start"][first]), pa.array(places["start"][last] + np.int32(width))]
        intervals = pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.StructArray.from_arrays(pairs, ["start", "end"]))
        return pa.table({"id": docs_["id"], "crc": docs_["crc"].astype(np.int64), "intervals": intervals})

    keyed = docs.select(_id(), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    spread_out = keyed.mapInArrow(spread, PACKED)
    # As many partitions as the texts need, whatever the session's setting, and one bucket of hashes in each.
    settled = spread_out.repartitionById(buckets, F.col("bucket")).groupBy("bucket").applyInArrow(settle, PACKED)
    return settled.repartitionById(1 + buckets // 8, F.col("bucket")).groupBy("bucket").applyInArrow(merge, "id long, crc long, intervals array<struct<start:int,end:int>>")


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id")


def cut_words(text: bytes, intervals: list[dict]) -> bytes:
    """``text`` without the words of the intervals; of the two gaps around a cut, that with more line breaks stays."""
    raw = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13)), [True]])
    edges = np.flatnonzero(np.diff(space))
    starts, ends = np.append(edges[::2], len(text)), np.append(0, edges[1::2])  # ends[i] is that of the word before word i
    parts, at = [], 0
    for x in intervals:
        before, after = text[ends[x["start"]] : starts[x["start"]]], text[ends[x["end"]] : starts[x["end"]]]
        first = before.count(b"\n") >= after.count(b"\n")
        parts.append(text[at : starts[x["start"]] if first else ends[x["start"]]])
        at = starts[x["end"]] if first else ends[x["end"]]
    return b"".join([*parts, text[at:]])


def remove_repeats(docs: DataFrame, width: int = WIDTH, keep_text: bool = True, keep_spacing: bool = False) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` is the words left, joined by one space, or with ``keep_spacing`` the text as it was around what is
    removed.  Columns of these names are replaced; the original ``text`` stays if ``keep_text``.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    intervals = repeated_intervals(docs.select("doc_id", "text"), width).select(F.col("id").alias("_id"), F.col("crc").alias("_crc"), F.col("intervals").alias("_intervals"))
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.select("*", _id().alias("_id"), F.crc32(binary).alias("_crc"))
    rest = docs if keep_text else docs.drop("text")
    joined = keyed.join(intervals, ["_id", "_crc"], "left").select(*(f"`{c}`" for c in rest.columns), binary.alias("_text"), "_intervals")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, intervals in zip(batch["_text"], batch["_intervals"].to_pylist(), strict=True):
                text = text.as_py()
                words = text.split()
                size = len(words)
                for x in reversed(intervals or []):
                    del words[x["start"] : x["end"]]
                left = cut_words(text, intervals or []) if keep_spacing else b" ".join(words)
                rows.append((left.decode(), size, size - len(words)))
            kept, sizes, removed = zip(*rows, strict=True) if rows else ((), (), ())
            batch = batch.drop_columns(["_text", "_intervals"])
            yield pa.record_batch(
                [*batch.columns, pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                [*batch.schema.names, "kept_text", "n_words", "n_removed"],
            )

    added = StructType.fromDDL("kept_text string, n_words long, n_removed long")
    return joined.mapInArrow(keep, StructType([*rest.schema.fields, *added.fields]))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"), keep_text=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
