"""Operators that look at one text at a time, against plain definitions.

All texts are made up for the tests.
"""

import re
import time
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from postlytics.llm import decontaminate, language, pieces, quality, toxicity

ODD_TEXTS = [None, "", " ", "\n", "  two  spaces ", "tab\tand\nline\n", "▁ raw ▁▁ mark", "naïve café — 漢字 🎈", "x" * 3000, "a b " * 2000, "İstanbul ẞ", "\x00\x01 odd"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and repeated ids, and extra columns whose names clash with the operators' own."""
    rows = [(None if i == 3 else i // 2, text, "x", 1.5) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, leaks double")


def test_pieces_equal_the_library(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.encode_and_decode(odd_docs, pieces.default_model()).collect()
    got = sorted((np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in rows)
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for t in ODD_TEXTS]
    assert got == sorted((x, library.decode(x)) for x in ids)


def test_long_stretches_merge_as_short_ones():
    codec = pieces.PieceCodec(open(pieces.default_model(), "rb").read())
    words = ["▁the", "ing", "▁▁▁▁", "aaaaaaa", "information", "n"]
    assert codec.merge_short(words) == [codec.merge_long(w) for w in words]


def test_languages(spark, odd_docs):
    seed = {"en": "the cat and the dog are in the house with that other one", "de": "der Hund und die Katze sind nicht in dem Haus mit der Frau"}
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(seed.items())], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    found = language.identify_language(odd_docs.limit(0).unionByName(odd_docs), profiles)
    by_text = {r.text: (r.lang_pred, r.lang_score) for r in found.collect()}
    assert by_text[None] == by_text[""] == by_text[" "] == ("und", 0.0)
    assert all(0 <= s <= 1 for _, s in by_text.values())
    again = {r.lang: r.lang_pred for r in language.identify_language(docs, profiles).collect()}
    assert again == {"en": "en", "de": "de"}
    assert {r.lang_pred for r in language.identify_language(docs, language.learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_leaks_survive_small_edits(spark, odd_docs):
    item = "What is the largest number of pieces into which four straight cuts divide a round cake of even height?"
    edited = item.replace("largest", "greatest").replace("round", "Round,")
    texts = [f"before. {item} after", f"x {edited.upper()} y", item[:40], "clean text of no interest " * 20]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short"), (1, item)], "item_id long, text string")
    marked = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontaminate.mark_leaks(docs, bench).collect() if r.leaks}
    assert marked.keys() == {100, 101} and marked[100] == [(1, 0)] and marked[101][0][1] > 0
    assert decontaminate.mark_leaks(odd_docs, bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_leaks_at_the_text_start_may_lack_their_first_word():
    item = "What is the largest number of pieces into which four straight cuts divide a round cake of even height?"
    index = decontaminate.build_index([(1, item)])
    present = np.ones(1 << decontaminate.FILTER_BITS, bool)
    text = item.removeprefix("What ").replace("straight", "straght")
    for after in ("", " And some more text follows." * 9):
        assert decontaminate.find_leaks((text + after).encode(), index, present) == [(1, 6)]


def test_blocks_are_searched_one_after_the_other(spark, odd_docs, monkeypatch):
    items = [(i, " ".join(f"{w}{i}" for w in ("seven", "wild", "geese", "crossed", "the", "frozen", "lake"))) for i in range(12)]
    texts = [(100, f"{items[3][1]} and {items[8][1]}"), (100, items[5][1]), (101, items[5][1]), (None, items[0][1])]
    docs = odd_docs.select("doc_id", "text", "leaks").union(spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id long, text string, leaks double"))
    bench = spark.createDataFrame(items, "item_id long, text string")

    def rows():
        return sorted((str(r.doc_id), r.text or "", [tuple(x) for x in r.leaks]) for r in decontaminate.mark_leaks(docs, bench).collect())

    whole, alive, most = rows(), [], []
    build, destroy = decontaminate._index, decontaminate.Broadcast.destroy
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 150)
    monkeypatch.setattr(decontaminate, "_index", lambda block: (alive.append(1), most.append(len(alive)), build(block))[-1])
    monkeypatch.setattr(decontaminate.Broadcast, "destroy", lambda self, *a: (alive.pop(), destroy(self, *a))[-1])
    assert rows() == whole and sum(map(bool, (r[2] for r in whole))) == 4
    assert len(most) > 2 and max(most) == 1 and not alive


def test_alignment_counts_edits():
    assert decontaminate.align(b"abcdefgh", b"xxabcdefghxx", 2) == 0
    assert decontaminate.align(b"abcdefgh", b"xxabXdefghxx", 2) == 1
    assert decontaminate.align(b"abcdefgh", b"xxabdefghxx", 2) == 1
    assert decontaminate.align(b"abcdefgh", b"xxabcXdefghxx", 2) == 1
    assert decontaminate.align(b"abcdefgh", b"qqqqqqqqqqqq", 2) == 3


def _labelled(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")


def test_quality_on_held_out_documents(spark, sf001, odd_docs):
    docs, labels = _labelled(spark, sf001)
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert docs.count() == quality.document_quality(spark, sf001).count()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0
    assert quality.learn_quality(quality.add_statistics(odd_docs).selectExpr("stats", "1.0d as quality").limit(0)) is None
    assert quality.score_quality(quality.add_statistics(odd_docs), None).count() == len(ODD_TEXTS)


def test_rising_is_isotonic():
    assert quality.rising(np.array([0.0, 1.0, 0.0, 1.0]), np.array([1, 1, 3, 1])).tolist() == [0.0, 0.25, 0.25, 1.0]


def test_toxicity_on_held_out_documents(spark, sf001, odd_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows) > 0
    none = toxicity.learn_toxicity(odd_docs, labels.limit(0))
    assert {r.toxicity for r in toxicity.score_toxicity(odd_docs, none).collect()} == {0.0}


def test_short_items_are_found_at_word_boundaries(spark):
    bench = spark.createDataFrame([(1, "What is 2 + 2?"), (None, "ten apples"), (3, "?!"), (4, None)], "item_id long, text string")
    texts = ["so: what is 2+2, then", "what is 2 22", "often apples", "Ten apples. What is 2 2", "", None]
    marked = decontaminate.mark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in marked.collect()}
    assert found == {0: [(1, 0)], 1: [], 2: [], 3: [(None, 0), (1, 0)], 4: [], 5: []}


def test_long_stretches_are_encoded_fast():
    """Lines of made-up Chinese characters without spaces."""
    codec = pieces.PieceCodec(Path(pieces.default_model()).read_bytes())
    lines = ["".join(chr(0x4E00 + (i * 37 + k * k * 11) % 5000) for k in range(100)) for i in range(500)]
    codec.encode(lines[:1])
    start = time.process_time()
    found = codec.encode(lines)
    assert time.process_time() - start < 2  # about 0.3 s; 9 s when the vocabulary's tables were built for every line
    assert [codec.decode(ids) for ids in found] == lines
