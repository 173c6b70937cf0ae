"""Operators that compare documents or vectors with each other, against brute force.

All texts are made up for the tests.
"""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlytics.llm import shards, simhash, substrings, topk
from postlytics.llm.components import connected_components


@pytest.fixture(scope="module")
def documents():
    """Copies, near copies, shared passages, and null, empty and short texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=55))
    rows = []
    for i in range(120):
        own = rng.choices(words, k=rng.choice([3, 19, 20, 60, 200]))
        if i % 4 == 0:
            own[len(own) // 2 : len(own) // 2] = [passage]
        rows.append((i, " ".join(own)))
    long = rows[7][1] + " " + " ".join(rng.choices(words, k=600))
    rows += [(200 + i, long.replace("w1 ", f"v{i} ", 1)) for i in range(15)]
    rows += [(300, rows[5][1]), (301, None), (302, ""), (303, "\t "), (304, "same " * 50), (-5, passage.replace(" ", "\n")), (None, passage)]
    return rows


@pytest.fixture(scope="module")
def frame(spark, documents):
    return spark.createDataFrame([(*r, "x", 0) for r in documents], "doc_id long, text string, fingerprint string, n_words int")


def test_near_duplicates(frame, documents):
    prints = {i: simhash.fingerprint((t or "").encode()) % (1 << 64) for i, t in documents if i is not None}
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame).collect() if r.doc_id is not None}
    assert got == group
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_one_row_of_each_component_stays(spark, frame):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d)]  # ids repeat or lack
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs.selectExpr("*", "'' lang", "'' source", "0L n_chars"), "").select("doc_id", "text").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d)]
    least = {r.component_id for r in simhash.near_duplicates(frame.where("doc_id is not null")).collect()}
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(frame.where("doc_id is not null")).collect()) == sorted(least)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_repeated_passages(frame, documents):
    rows = sorted(((i is None, i or 0), (t or "").split()) for i, t in documents)
    seen, want = set(), []
    for key, words in rows:
        drop = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                drop |= {*range(start, start + 20)}
            seen.add(window)
        want.append((key, " ".join(w for k, w in enumerate(words) if k not in drop), len(words), len(drop)))
    rows = substrings.remove_repeats(frame, keep_text=False).collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.kept_text, r.n_words, r.n_removed) for r in rows) == want
    assert substrings.remove_repeats(frame.limit(0)).count() == 0


def test_spacing_around_a_removed_passage_stays(spark):
    passage = "\n".join(map(str, range(25)))
    texts = [passage, f"\tOne,  two\n\n{passage} three\u00a0x\n", f"one {passage}\n\ntwo", f"{passage}  a", f"a\n{passage}\n", f" {passage} ", "  as it\r\n was "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in substrings.remove_repeats(docs, keep_spacing=True).collect()}
    assert kept == {0: passage, 1: "\tOne,  two\n\nthree\u00a0x\n", 2: "one\n\ntwo", 3: "a", 4: "a\n", 5: " ", 6: "  as it\r\n was "}


def test_partitions_grow_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BYTES_PER_BUCKET", 1000)
    docs = spark.createDataFrame([(i, " ".join(map(str, range(i, i + 100)))) for i in range(60)], "doc_id long, text string")
    size = sum(len(r.text) for r in docs.collect())
    found = substrings.repeated_intervals(docs)
    assert "direct_shuffle_partition_id(bucket#" in (plan := found._jdf.queryExecution().toString()) and f", {1 + size // 1000})" in plan
    assert found.count() == 59


def test_the_two_hashes_of_a_window_are_independent():
    text = " ".join(str(i * i) for i in range(3000)).encode()
    pair = substrings.hash_windows(text + b" " + text)
    assert all((h[:2981] == h[3000:]).all() and len(np.unique(h)) == 3000 for h in pair)
    agree = [((pair[0] >> np.uint64(i)) ^ (pair[1] >> np.uint64(j)) ^ np.uint64(1)) & np.uint64(1) for i in range(0, 64, 7) for j in range(0, 44, 7)]
    assert all(0.45 < bits.mean() < 0.55 for bits in agree)


def test_rows_that_share_an_id_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in substrings.remove_repeats(rows).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_top_scores_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(700)]
    odd = [(900, None), (901, []), (902, [1.0, float("nan")]), (903, [None, 1.0]), (904, [float("inf")]), (None, [1.0])]
    kept = topk.quantize(spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>"))
    assert kept.count() == 700
    got = sorted(map(tuple, topk.nearest(kept.where("vec_id % 100 = 0"), kept, 10).collect()))
    want = []
    for q in range(0, 700, 100):
        scores = sorted((-int(np.dot(vectors[q][1], v) * 1024**2), i) for i, v in vectors if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])]
    assert got == want
    assert topk.nearest(kept.limit(0), kept).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, frame, documents):
    rows = shards.assign_shards(frame, 4).collect()
    assert len(rows) == len(documents)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert shards.assign_shards(frame.limit(0), 4).count() == 0
    copies = spark.createDataFrame([(i, "the same text") for i in range(1000)], "doc_id long, text string")
    counts = [r["count"] for r in shards.assign_shards(copies, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 1


def test_larger_groups_of_copies_stay_whole(spark):
    """Four shards of about 3,000 bytes: groups of half a shard fit, one of two shards is cut."""
    texts = ["half " * 2] * 80 + ["third " * 2] * 50 + ["more than a shard"] * 250 + [f"own text {i}" for i in range(150)]
    rows = shards.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    homes, sizes, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and {len(h) for t, h in homes.items() if t != "more than a shard"} == {1}
    assert max(sizes) - min(sizes) < 100 and all(sorted(s) == list(range(len(s))) for s in slots)


def test_small_groups_stay_whole_when_ranges_are_cut_again(spark, monkeypatch):
    """The first splitters are poor, so all rows lie in one range at first."""
    draw, calls = shards.draw_splitters, []

    def poor(rows, ranges):
        calls.append(ranges)
        return [] if len(calls) == 1 else draw(rows, ranges)

    monkeypatch.setattr(shards, "draw_splitters", poor)
    docs = spark.createDataFrame([(i, f"text {i % 1500}") for i in range(6000)], "doc_id long, text string")
    found = shards.assign_shards(docs, 8).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n"))
    assert len(calls) > 1 and found.where("n > 1").isEmpty()
