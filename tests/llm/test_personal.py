"""Personal data: open identifiers against plain patterns, disguised ones by example.

All addresses and numbers here are made up for the test.
"""

import hashlib
import random
import re

import pytest

from postlytics.llm.personal import document_personal, find_personal, identifiers, mark_personal

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_search(text):
    digits = {m.span(): re.sub("[^0-9]", "", m[0]) for p in (CARD, PHONE) for m in p.finditer(text)}
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits[m.span()]) <= 19 and luhn(digits[m.span()])]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits[m.span()]) <= 15]
    return sorted(found)


def test_open_identifiers_equal_plain_patterns():
    draw = random.Random(5)
    for letters in ("a1@.-_ +", "4 -1", "0125.", "+1() .-"):
        for _ in range(10_000):
            text = "".join(draw.choices(letters, k=draw.randrange(40)))
            assert identifiers(text) == plain_search(text), text


@pytest.mark.parametrize(
    ("text", "kind", "part"),
    [
        ("write to jo (at) mail [dot] example now", "email", "jo (at) mail [dot] example"),
        ("é jo.x at mail dot example dot com, or", "email", "jo.x at mail dot example dot com"),
        ("😀 а.b@mаil.com x", "email", "а.b@mаil.com"),  # Cyrillic letters
        ("me@ex​ample.org", "email", "me@ex​ample.org"),
        ("call plus four nine one five two 5 5 5 1 2 3 4 today", "phone", "plus four nine one five two 5 5 5 1 2 3 4"),
        ("call +49 one five two-five five five-one two three now", "phone", "+49 one five two-five five five-one two three"),
        ("host 10 dot 0 dot 0 dot 7!", "ip", "10 dot 0 dot 0 dot 7"),
        ("４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),  # full-width digits
    ],
)
def test_disguised_identifiers_are_found_at_their_source(text, kind, part):
    assert [(k, text[a:b]) for k, a, b, disguised in find_personal(text) if disguised] == [(kind, part)]


def test_ordinary_texts_are_left_alone():
    for text in ["", "Meet me at example.com at one.", "one two three four five six seven eight nine", "look at the dot (at) noon", "price: 1 200 300 - 5"]:
        assert find_personal(text) == []


def test_documents(spark, tmp_path):
    rows = [(1, "a@b.cd and +1 (555) 010-0000", "x"), (1, "a@b.cd and +1 (555) 010-0000", "x"), (2, None, None), (3, "", ""), (None, "word " * 200_000 + "jo (at) b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_personal(spark, str(tmp_path)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[1]) == (1, 1, 0, 0, 1, hashlib.sha256(b"email:0:6,phone:11:28").hexdigest(), "email:0:6,phone:11:28")
    assert tuple(found[2]) == (2, 0, 0, 0, 0, nothing, "") and tuple(found[3])[1:] == tuple(found[2])[1:]
    assert tuple(found[None]) == (None, 0, 0, 0, 0, nothing, "email:1000000:1000012")
    marked = mark_personal(docs)
    assert marked.columns == ["doc_id", "text", "spans"] and marked.count() == len(rows)
    assert mark_personal(docs.limit(0)).count() == 0
