"""Near-duplicate detection by SimHash and exact tiled comparison.

A fingerprint has 64 bits: a bit is set if it is set in over half of the
XXH64 hashes of the document's word shingles.  Two fingerprints link when they
differ in at most ``radius`` bits; documents joined by links, directly or in
steps, form a component.

Every pair of distinct fingerprints within the radius is found.  Fingerprints
are laid out in tiles by the population counts of their four 16-bit quarters.
Each differing bit changes one of these counts by one, so only tiles whose
counts differ by ``radius`` in all are compared, by exclusive-or and bit
counts.  A compared pair of tiles returns links that connect what belongs
together, not all pairs, and copies are one fingerprint from the start.

Null and empty texts have fingerprint zero and link like any other.  Rows that
share a ``doc_id`` are kept and get a fingerprint each.  Rows without an id
get the component of another row with their fingerprint, or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.common import cut, map_texts, read_table
from postlytics.llm.components import connected_components

TILE = 2048  # fingerprints
QUARTERS = 4
BASE = 32  # of a tile's key, whose digits are the quarters' counts from 0 to 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over lower-case (A-Z) word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[min(shingle, len(ends)) - 1 :], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def add_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (64 bits as a signed long) in place of ``text``."""
    return map_texts(docs, lambda: lambda texts: [(fingerprint(x, shingle),) for x in texts], "fingerprint long", keep_text=False)


def _offsets(radius: int) -> list[int]:
    """Differences of tile keys within the radius, one for each unordered pair of tiles."""
    steps = range(-radius, radius + 1)
    near = (d for d in product(steps, repeat=QUARTERS) if sum(map(abs, d)) <= radius)
    return sorted(x for d in near if (x := sum(n * BASE**k for k, n in enumerate(d))) >= 0)


def link_tiles(left: np.ndarray, right: np.ndarray, radius: int, rows: int = 256) -> list[tuple[int, int]]:
    """Positions (left, right) of links that connect all that the pairs within the radius connect."""
    links: list[tuple[int, int]] = []
    group = np.arange(len(right))  # of the right tile, as connected so far
    for start in range(0, len(left), rows):
        near = np.bitwise_count(left[start : start + rows, None] ^ right[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            at = np.flatnonzero(near[i])
            met, first = np.unique(group[at], return_index=True)
            links += [(start + i, x) for x in at[first]]
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    return links


def near_links(points: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between ids whose fingerprints lie within ``radius`` bits.

    ``points`` has distinct ``fingerprint`` values, each with an ``id``.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    points = points.withColumn("key", sum((q * BASE**k for k, q in enumerate(quarters)), F.lit(0)))
    # At most 17 ** QUARTERS rows, however many fingerprints there are.
    parts = points.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = cut(
        points.join(F.broadcast(parts), "key")
        .groupBy("key", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("fingerprint", "id")).alias("tile"))
        .select("key", "part", F.col("tile.fingerprint").alias("prints"), F.col("tile.id").alias("ids"))
    )
    offsets = F.explode(F.array(*map(F.lit, _offsets(radius)))).alias("offset")
    others = tiles.select("*", offsets).select(
        (F.col("key") + F.col("offset")).alias("key"),
        F.when(F.col("offset") == 0, F.col("part")).alias("twin"),
        F.col("prints").alias("other_prints"),
        F.col("ids").alias("other_ids"),
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends = [np.empty((2, 0), np.int64)]
            for _, rows in frame.groupby(["key", "part"], sort=False):
                prints, ids = rows["prints"].iloc[0].view(np.uint64), rows["ids"].iloc[0]
                other_prints, other_ids = np.concatenate(rows["other_prints"].to_list()).view(np.uint64), np.concatenate(rows["other_ids"].to_list())
                a, b = np.array(link_tiles(prints, other_prints, radius), np.int64).reshape(-1, 2).T
                ends.append(np.stack([ids[a], other_ids[b]]))
            a, b = np.concatenate(ends, axis=1)
            yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    pairs = tiles.join(others, "key").where("twin is null or part <= twin")
    return pairs.select("key", "part", "prints", "ids", "other_prints", "other_ids").mapInPandas(compare, "a long, b long")


def _components(prints: DataFrame, id: Column, radius: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` (smallest id in the component).  ``id``: aggregate that names a fingerprint."""
    points = cut(prints.groupBy("fingerprint").agg(id.alias("id")))
    roots = connected_components(near_links(points, radius))
    return points.join(roots, points.id == roots.node, "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in the component) for every row."""
    prints = cut(add_fingerprint(docs.select("doc_id", "text"), shingle))
    members = _components(prints.where("doc_id is not null"), F.min("doc_id"), radius)
    return prints.join(members, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate component: that with the smallest id, or any if none has an id.

    Rows are told apart by id and text together, so ids may repeat or be null.
    """
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))
    keyed = docs.withColumn("_row_key", key)
    prints = cut(add_fingerprint(keyed.select("doc_id", "_row_key", "text"), shingle))
    members = _components(prints, F.min("fingerprint"), radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key")
    least = prints.groupBy("fingerprint").agg(F.min(order).alias("least"))  # copies are one row before the join
    kept = least.join(members, "fingerprint").groupBy("component_id").agg(F.min("least").alias("least")).select("least._row_key")
    # Rows equal in id and text share a key.  They lie together after the join, so numbering them moves nothing.
    number = F.row_number().over(Window.partitionBy("_row_key").orderBy("_row_key"))
    return keyed.join(kept, "_row_key", "left_semi").withColumn("_number", number).where("_number = 1").drop("_row_key", "_number")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
