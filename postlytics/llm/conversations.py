"""A prefix trie of conversations, which shows how much of them is shared.

A node is a distinct sequence of first turns; the conversations that start with
it are its members.  The root is the empty sequence.

Conversations are cut into blocks of a few turns, and every block gets a digest
of all turns up to its end.  Conversations are grouped by these digests first, so
copies become one row for each block.  Where all members of a block go on alike,
its turns are nodes at once; where siblings diverge, the turns of the
distinct blocks are regrouped one by one.

A conversation owns the nodes of which it is the smallest member: all turns of it
that no smaller one shares.  So figures over a subtree are sums over its members,
and no step goes down the trie level by level.

Turns are ordered by ``turn`` (nulls first); equal numbers by role, then by the
beginning of the text, then by a hash of it.  A null role or text counts as empty.
Rows without a conversation are left out; repeated rows are turns of their own; an empty
table has no nodes.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import read_table
from postlytics.llm.ordering import add_earlier, written

BLOCK = 4  # turns
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["depth", "a", "b"]  # of a node: the number of turns and a 128-bit digest of them


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``a``, ``b`` (digest of role and text) and ``words`` of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(40)).alias("start"), F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), words
    )
    return add_earlier(turns, "conv_id", ["turn", "role", "start", "a"], {"place": F.lit(1)}).select("conv_id", "place", "a", "b", "words")


def cut_blocks(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its blocks of ``turns``, with the digest of all turns ``before`` the block and ``through`` its end.

    A digest combines hashes of the turns and their places.  The root is a turn at place 0 of every conversation.
    """
    root = turns.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("words"))
    every = root.unionByName(turns.where("depth is not null").select(root.columns))
    placed = every.select("conv_id", "depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b", F.lit(1)).alias("b"), "words")
    turn = F.struct("depth", "a", "b", "words")
    blocks = placed.groupBy("conv_id", F.floor(F.col("depth") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"), F.sum("words").alias("own_words")
    )
    earlier = add_earlier(blocks, "conv_id", ["block"], {"words": F.col("own_words")}, {"a": F.col("own_a"), "b": F.col("own_b")})
    through = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    return earlier.select("conv_id", "block", "turns", F.struct("a", "b").alias("before"), through.alias("through"), "words", (F.col("words") + F.col("own_words")).alias("words_through"))


def _turn_nodes(groups: DataFrame, figures: list[str]) -> DataFrame:
    """A row for every turn of each block, with the digest of all turns through it and the words before it."""

    def add(done: Column, turn: Column) -> Column:
        last = F.element_at(done, -1)
        a, b = last["a"].bitwiseXOR(turn["a"]), last["b"].bitwiseXOR(turn["b"])
        return F.concat(done, F.array(F.struct(turn["depth"].alias("depth"), a.alias("a"), b.alias("b"), last["a"].alias("up_a"), last["b"].alias("up_b"), turn["words"].alias("words"), (last["above"] + last["words"]).alias("above"))))

    zero = F.lit(0).cast("long")
    start = F.array(F.struct(F.lit(-1).cast("long").alias("depth"), F.col("before.a").alias("a"), F.col("before.b").alias("b"), zero.alias("up_a"), zero.alias("up_b"), zero.alias("words"), F.col("words").alias("above")))
    through = F.aggregate("turns", start, add)
    return groups.select(F.inline(F.slice(through, 2, BLOCK)), *figures)


def trie_nodes(blocks: DataFrame, figures: dict[str, str]) -> DataFrame:
    """Every node with its digest, its parent's (``up_a``, ``up_b``), ``words``, words ``above``, and ``figures`` over the members.

    ``figures`` names the aggregates and says how each is merged: ``sum`` or ``min``.
    """

    def merged() -> list[Column]:
        return [F.expr(f"{how}({name})").alias(name) for name, how in figures.items()]

    groups = written(blocks.groupBy("block", "before", "through").agg(F.first("turns").alias("turns"), F.first("words").alias("words"), *merged()), "blocks")
    # The members of the first block are all conversations, so its siblings are always taken apart.
    siblings = groups.where("block > 0").groupBy(F.col("before").alias("_before")).agg(F.count("*").alias("siblings"))
    later = groups.where("block > 0").join(siblings, F.col("before") == F.col("_before"))
    alike = _turn_nodes(later.where("siblings = 1"), [*figures])
    diverging = _turn_nodes(groups.where("block = 0").unionByName(later.where("siblings > 1").select(groups.columns)), [*figures])
    refined = diverging.groupBy(*KEY).agg(*(F.first(c).alias(c) for c in ("up_a", "up_b", "words", "above")), *merged())
    return alike.unionByName(refined)


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ids of the conversations that end at each node.

    Ids are joined to long texts first, across all tasks; these are then hashed in order, one at a time.
    """
    key = ["last.a", "last.b"]

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.groupby(["a", "b"], sort=False)["conv_id"].agg(first="first", ids=lambda x: ",".join(map(str, x))).reset_index()

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, sha256()
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"], strict=True):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["end_a", "end_b", "ends"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["end_a", "end_b", "ends"])

    ids = ends.select(*key, "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    texts = ids.mapInPandas(join, "a long, b long, first long, ids string")
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(digest, "end_a long, end_b long, ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the conversations given as ``conv_id``, ``depth`` (from 1), ``a``, ``b`` and ``words``.

    A conversation without turns has one row with a null ``depth``.
    """
    blocks = written(cut_blocks(turns), "blocks")
    owned = trie_nodes(blocks.withColumn("owner", F.col("conv_id")), {"owner": "min"})
    owned = written(owned, "nodes")
    inner = owned.select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).groupBy("a", "b").agg(F.count("*").alias("n_children"))
    owned = owned.join(inner, ["a", "b"], "left")
    # What a conversation shares with smaller ones is all above its first own node.
    owners = owned.groupBy(F.col("owner").alias("conv_id")).agg(F.min("above").alias("own_from"), F.sum(F.when(F.col("n_children").isNull(), 1).otherwise(0)).alias("leaves"))
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct("through.a", "through.b", F.col("words_through").alias("words")), "block").alias("last"))
    ends = written(last.join(owners, "conv_id", "left").select("conv_id", "last", F.coalesce("own_from", "last.words").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")), "conversations")

    counted = blocks.join(ends.select("conv_id", "shared", "leaves"), "conv_id").withColumns({"n_convs": F.lit(1), "least": F.struct("conv_id", "shared")})
    nodes = written(trie_nodes(counted, {"least": "min", "n_convs": "sum", "shared": "sum", "leaves": "sum"}), "nodes")
    # A member other than the owner saves all words of its shared turns, from this node on.
    saved = F.col("shared") - F.col("least.shared") - (F.col("n_convs") - 1) * F.col("above")
    children = nodes.groupBy(F.col("up_a").alias("_a"), F.col("up_b").alias("_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("_up_a"), F.col("b").alias("_up_b"), F.col("least.conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")), "left")
        .join(digest_ends(ends), (F.col("a") == F.col("end_a")) & (F.col("b") == F.col("end_b")), "left")
        .join(parents, (F.col("up_a") == F.col("_up_a")) & (F.col("up_b") == F.col("_up_b")), "left")
        .select(
            F.col("least.conv_id").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            saved.alias("saved_tokens"),
            F.coalesce("ends", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def share_openings(turns: DataFrame, group: int = 20, most: int = 4) -> DataFrame:
    """Conversations rebuilt so that those of a group of ids open alike.

    Conversation ``c`` takes its first ``crc32(c) % most`` turns from the group's first conversation (all
    it has, if fewer) and goes on with its own turns after as many.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).alias("taken")
    opener = (F.col("conv_id") - F.col("conv_id") % group).alias("opener")
    conversations = turns.groupBy("conv_id").agg(F.count("*").alias("n")).select("conv_id", "n", taken, opener)
    openings = turns.where((F.col("conv_id") % group == 0) & (F.col("place") < most - 1)).withColumnRenamed("conv_id", "of")
    given = conversations.join(openings, (F.col("opener") == F.col("of")) & (F.col("place") < F.col("taken")))
    sizes = conversations.where(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("of"), F.col("n").alias("has"))
    # Few openers are shorter than what is taken; only then do later turns move up.
    short = written(conversations.join(sizes, F.col("opener") == F.col("of"), "left").select("conv_id", (F.col("taken") - F.coalesce("has", F.lit(0))).alias("missing")).where("missing > 0"), "short")
    own = turns.select("*", taken).where("place >= taken").join(short, "conv_id", "left").withColumn("place", F.col("place") - F.coalesce("missing", F.lit(0)))
    columns = ["conv_id", (F.col("place") + 1).alias("depth"), "a", "b", "words"]
    nothing = [F.lit(None).cast("long").alias(c) for c in ("depth", "a", "b", "words")]
    return given.select(columns).unionByName(own.select(columns)).unionByName(conversations.select("conv_id", *nothing))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The trie of all conversations, rebuilt so that groups of twenty share openings."""
    turns = written(digest_turns(read_table(spark, base, "conversations")), "turns")
    return prefix_trie(share_openings(turns))
