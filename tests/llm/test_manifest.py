"""The Merkle manifest against a plain tree of nested lists.  All documents here are made up."""

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from postlytics.llm.manifest import build_manifest, climb, document_digest, document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))


def tree(digests):
    """The top digest, and for every leaf its place in each run on the way and that run."""
    ways, nodes = [[] for _ in digests], [(x, [i]) for i, x in enumerate(digests)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for place, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append((place, [x for x, _ in run]))
            parents.append((h(*(x for x, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], ways


def expected(rows):
    languages = {}
    for row in rows:
        languages.setdefault(row[2], []).append(row)
    names = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    members = [sorted(languages[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))) for n in names]
    trees = [tree([leaf(r, r[1]) for r in m]) for m in members]
    root, over = tree([top for top, _ in trees])
    out = []
    for own, (top, ways), above in zip(members, trees, over, strict=True):
        for row, way in zip(own, ways, strict=True):
            text = row[1]
            if row[0] is not None and text is not None and crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded, siblings = leaf(row, text), []
            for place, run in way + above:
                siblings += run[:place] + run[place + 1 :]
                folded = h(*run[:place], folded, *run[place + 1 :])
            out.append((row[0], leaf(row, row[1]), top, root, h(*siblings), folded, folded == root))
    return sorted(out, key=repr)


ODD = [
    *((i, f"Text {i} É", "en", "a", i) for i in range(700)),  # four levels
    *((i, "Same", "de", None, None) for i in range(9)),
    (3, "x", None, "a", 1),
    (None, None, "fr", "", 0),
    (None, None, "fr", "", 0),
    (5, "", "fr", "a", 0),
    (5, None, "fr", "a", 0),
    (1, "Long " * 50_000, "", "a", 1),
]


@pytest.mark.parametrize("rows", [ODD, [(12, "Alone", "en", "a", 5)], []])
def test_proofs_equal_a_plain_tree(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_proofs(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == (expected(rows) if rows else [])


def test_lower_nodes_are_climbed_by_shuffles_and_other_columns_stay(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumns({"height": F.lit(1), "node": F.lit("kept")})
    manifest = build_manifest(docs.select("doc_id", "lang", "height", "node", document_digest().alias("leaf")))
    few, many = (climb(manifest, "leaf", top_nodes=n) for n in (3, 1000))
    assert few.columns == ["doc_id", "lang", "node", "leaf", "subroot", "folded", "proof"]
    assert few.exceptAll(many).isEmpty() and few.count() == len(ODD)
    assert {x.folded.hex() for x in few.select("folded").distinct().collect()} == {manifest.root}
