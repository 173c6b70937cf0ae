"""Distribution of documents over shards of nearly equal size.

Documents are ordered by a hash of their text, then by id, so equal texts lie
together.  Splitters drawn from a size-weighted sample of these keys cut the
order into many ranges; ranges that turn out overfull are sampled and cut
again.  Exact range totals then give every document its place in the order,
and with it its shard.

Copies of one text share a shard.  Groups that would upset the even sizes are
placed first, largest first, where most room is left, and the shards are filled up around
them; only a group for which no shard has room is cut.  A row's size is its text's UTF-8 length plus 8; null
texts count as empty.  Rows alike in text and id can't be told apart and share
a range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.common import cut, read_table

DRAWN = 32  # sampled keys for each range
ROWS_PER_RANGE = 500_000
LEAST_RANGES = 256
LARGE = 0.02  # of a shard; groups of copies above are placed first
FIRST = -(1 << 63)
Key = tuple[int, int]


def draw_splitters(rows: DataFrame, ranges: int) -> list[Key]:
    """Boundaries at the quantiles of a sample in which a row's chance grows with its ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64("text_hash", "id", F.lit(7)), 11) + 1) / float(1 << 53)
    total = rows.agg(F.sum("weight")).first()[0] or 1.0
    drawn = rows.where(uniform * total < F.col("weight") * ranges * DRAWN)  # about ``ranges * DRAWN`` rows
    keys = sorted((r.text_hash, r.id) for r in drawn.select("text_hash", "id").collect())
    return keys[DRAWN::DRAWN]


def whole_groups(splitters: list[Key]) -> list[Key]:
    """Splitters moved to the start of their text's copies, unless these fill a range."""
    texts = [text for text, _ in splitters]
    hot = {a for a, b in zip(texts, texts[1:], strict=False) if a == b}
    return sorted({(text, id_ if text in hot else FIRST) for text, id_ in splitters})


def place_large_groups(rows: DataFrame, share: float, shards: int) -> tuple[DataFrame, list[float]]:
    """A home for each large group of equal texts, and the room left in every shard.

    ``text_hash``, ``home`` and ``rows_ahead`` (in large groups placed there before).  There are ``shards / LARGE`` large groups at most.
    """
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"), F.count("*").alias("n")).where((F.col("size") > LARGE * share) & (F.col("n") > 1))
    room, ahead, homes = [share] * shards, [0] * shards, []
    for group in sorted(groups.collect(), key=lambda g: (-g["size"], g.text_hash)):
        home = max(range(shards), key=lambda s: room[s])
        if group["size"] <= room[home]:
            homes.append((group.text_hash, home, ahead[home]))
            room[home] -= group["size"]
            ahead[home] += group.n
    return rows.sparkSession.createDataFrame(homes, "text_hash long, home int, rows_ahead long"), room


def put_in_ranges(rows: DataFrame, splitters: list[Key]) -> DataFrame:
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(range=[bisect_right(splitters, key) for key in zip(frame["text_hash"], frame["id"], strict=True)])

    return rows.drop("range").mapInPandas(place, ", ".join(f"{c} {t}" for c, t in [*rows.drop("range").dtypes, ("range", "int")]))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0, without gaps, in each shard) for every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut(
        docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
        .withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)))
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    homes, room = place_large_groups(rows, max(total, 1) / shards, shards)
    rows = rows.join(F.broadcast(homes), "text_hash", "left").withColumn("flow", F.when(F.col("home").isNull(), F.col("size")).otherwise(0))
    # Ranges shall be even in bytes and in rows.
    rows = rows.withColumn("weight", F.col("size") + total / max(count, 1))
    ranges = max(LEAST_RANGES, count // ROWS_PER_RANGE)
    splitters = whole_groups(draw_splitters(rows, ranges))
    while True:
        placed = cut(put_in_ranges(rows, splitters))
        sums = {r.range: r for r in placed.groupBy("range").agg(F.count("*").alias("n"), F.sum("flow").alias("flow"), F.sum("weight").alias("weight")).collect()}
        overfull = [k for k, r in sums.items() if r.weight > 8 * total / ranges and r.n > 1]
        more = {key for k in overfull for key in draw_splitters(placed.where(F.col("range") == k), 8)}
        finer = whole_groups(sorted({*splitters, *more}))
        if finer == splitters:
            break
        splitters = finer

    offsets, bytes_, n = [], 0, 0
    for k in sorted(sums):
        offsets.append((k, bytes_, n))
        bytes_, n = bytes_ + sums[k].flow, n + sums[k].n
    starts = rows.sparkSession.createDataFrame(offsets, "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("text_hash", "id", "size")
    copies = Window.partitionBy("range", "text_hash")
    through = placed.join(F.broadcast(starts), "range").select(  # one row for each range
        "*",
        (F.col("bytes_before") + F.sum("flow").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("place"),
    )
    grouped = through.withColumns({"group_start": F.min(F.col("end") - F.col("flow")).over(copies), "group_size": F.sum("flow").over(copies)})
    small = F.col("group_size") <= LARGE * max(total, 1) / shards
    middle = F.when(small, F.col("group_start") + F.col("group_size") / 2).otherwise(F.col("end") - F.col("flow") / 2)
    full = F.array(*(F.lit(float(edge)) for edge in accumulate(room[:-1])))  # where the flow passes on to the next shard
    shard = F.coalesce("home", F.size(F.filter(full, lambda edge: edge <= middle)))
    dealt = cut(grouped.select("doc_id", "size", "text_crc32", "text_hash", "place", "home", "rows_ahead", shard.alias("shard")))

    # A homed group stands in a row by place, and so does a shard's part of the flow but for the homed groups in between.
    groups = dealt.where("home is not null").groupBy("text_hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).collect()
    homed = dealt.where("home is not null").join(F.broadcast(rows.sparkSession.createDataFrame([(g.text_hash, g.first) for g in groups], "text_hash long, first long")), "text_hash")
    starts = [(g.first, g.n) for g in groups]
    gaps = F.array(*(F.struct(F.lit(a).cast("long").alias("first"), F.lit(n).cast("long").alias("n")) for a, n in starts)) if starts else F.array().cast("array<struct<first:long,n:long>>")
    skipped = F.aggregate(F.filter(gaps, lambda g: g["first"] < F.col("place")), F.lit(0).cast("long"), lambda done, g: done + g["n"])
    flow = dealt.where("home is null").withColumn("place", F.col("place") - skipped)
    ranges_ = flow.groupBy("shard").agg(F.min("place").alias("first"), F.count("*").alias("n"))  # one row for each shard
    own = flow.join(F.broadcast(ranges_), "shard").withColumn("slot", F.col("place") - F.col("first"))
    behind = homed.join(F.broadcast(ranges_.select("shard", F.col("n").alias("in_flow"))), "shard", "left")
    behind = behind.withColumn("slot", F.coalesce("in_flow", F.lit(0)) + F.col("rows_ahead") + F.col("place") - F.col("first"))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return own.select(columns).unionByName(behind.select(columns))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal bytes."""
    dealt = assign_shards(read_table(spark, base, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
