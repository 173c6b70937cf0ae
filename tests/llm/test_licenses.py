"""License detection against a plain search.  All texts are made up for the tests."""

import re

import pytest

from postlytics.llm import licenses

TEMPLATES = licenses.read_templates(licenses.NOTICES.read_text())
PERMISSION = " ".join(next(t.words for t in TEMPLATES if t.label == "mit" and not t.named))
TEXTS = [
    None,
    "",
    " \n",
    "Released under the MIT License. under the mit license!",
    "CC BY-NC, cc by nc",
    "Licensed under the Apache License, Version 2.0.",
    "under the mit",
    "mit license under the",
    "the mit license under the mit license",
    "license version 2 apache license version 2",
    "GNU General Public License, see the GNU Lesser General Public License",
    f"Copyright (c) Somebody. {PERMISSION} -- under the MIT license",
    f"{PERMISSION[:300]} and no more",
    "x" * 70_000,
    "cc by nc nc cc by " * 3000,
    "naïve café — 漢字 under the mit license",
    "naïve café — 漢字 under the mit license",
]


def plain_search(text: str | None) -> tuple[list[str], list[tuple]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = []
    for t in TEMPLATES:
        places = [[s for s in range(len(words)) if words[s : s + b - a] == t.words[a:b]] for a, b in t.phrases]
        for (a, _), starts in zip(t.phrases, places, strict=True):
            for s in starts if all(places) else []:
                same = sum(0 <= s - a + k < len(words) and words[s - a + k] == w for k, w in enumerate(t.words))
                found.append((t.label, t.named, s, same / len(t.words)))
    return words, sorted(found)


def test_licenses_equal_a_plain_search(spark):
    rows = [(i // 2 or None, text, "x", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, places int")
    found = licenses.find_licenses(docs, licenses.build_index(docs, TEMPLATES))
    assert found.columns == ["doc_id", "places", "words", "licenses"]
    got = sorted((r.words, sorted(map(tuple, r.licenses))) for r in found.collect())
    assert got == sorted(map(plain_search, TEXTS))
    assert any(label == "mit" and not named and share == 1 for _, matches in got for label, named, _, share in matches)


def test_index_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(docs, licenses.build_index(docs, TEMPLATES)).count() == 0


def test_more_templates_leave_the_plan_as_it_is(spark, capsys):
    docs = spark.createDataFrame([(1, "license 150 of somebody, also license 7 of somebody")], "doc_id long, text string")
    more = licenses.read_templates("\n\n".join(f"own-{i}\n[license {i} of somebody]" for i in range(200)))
    steps = []
    for templates in (TEMPLATES, TEMPLATES + more):
        found = licenses.find_licenses(docs, licenses.build_index(docs, templates))
        found.explain("formatted")
        steps.append(re.findall(r"^\(\d+\) .*", capsys.readouterr().out, re.M))
    assert steps[0] == steps[1]
    assert sorted(m.label for m in found.first().licenses) == ["own-150", "own-7"]


@pytest.mark.parametrize("text, row", [
    ("A under the MIT license, b. cc by nc. Under the mit license", (13, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit")),
    ("Free, under CC BY-SA 4.0", (7, 0, None, None, "", "cc-by-sa")),
    (None, (0, 0, None, None, "", "")),
])
def test_report(spark, tmp_path, text, row):
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.document_licenses(spark, str(tmp_path)).first()
    assert tuple(found)[1:7] == row and (0 < found.score <= 1) == bool(row[5])
