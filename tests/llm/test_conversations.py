"""The prefix trie against a plain dictionary of prefixes.  All turns here are made up."""

import hashlib
import random
import re
from zlib import crc32

import pytest

from postlytics.llm.conversations import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(own)] for c, own in turns.items()}
    built = {}
    for c, own in turns.items():
        taken = crc32(str(c).encode()) % 4
        built[c] = tuple(turns.get(c - c % 20, [])[:taken] + own[taken:])
    members, children = {}, {}
    for c, own in built.items():
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * words
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def branching():
    """Many conversations over few different turns, so that they part at every depth; copies of one; a long one."""
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "bot", None]), draw.choice(["a b", "c", "", None])) for c in range(150) for t in range(draw.randrange(1, 12))]
    rows += [(c, t, "user", f"hello number {t}") for c in range(1000, 1400) for t in range(6)]
    rows += [(2000, t, "bot", f"turn {t}") for t in range(3000)]
    rows += [(None, 1, "user", "lost"), (3001, None, "user", "first"), (3001, 0, "user", "then"), (3001, 0, "user", "then"), (3001, 0, None, None)]
    return rows


@pytest.mark.parametrize("rows", [branching(), [(21, 0, "user", "only")], []])
def test_trie_equals_a_dictionary_of_prefixes(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    found = conversation_trie(spark, str(tmp_path))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
