"""License detection by a positional index of rare license words.

Templates are license texts with key phrases that must stand in a text word
for word.  Inverse document frequencies over the whole table pick the two
rarest words of every key phrase; the index lists, for each such word, the
phrases that hold it and its position there.  A text's license words are looked
up in it, rarest first.  Each of their places, less the position in the phrase,
says where the phrase may start; starts that both words agree on are
intersected, and there the whole key phrase is verified.  As every place of a
phrase holds its rarest words, none is missed.  A template counts where all its
key phrases stand in the text.

The index is one constant of the query, of the templates' size.  More templates
add to that constant, not to the plan.

Texts are lower-cased and split at ASCII characters other than letters and
digits.  Null and empty texts have no words, no labels and score 0.  Each row
is judged by itself, so repeated rows get equal results.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import read_table

NOTICES = Path(__file__).with_name("license_notices.txt")
RARE_WORDS = 2  # of each key phrase
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 1 << 32  # a phrase's number times this, plus a place, is one long
INDEX = """words array<string>, postings map<string, array<struct<phrase: bigint, rank: int, position: int>>>,
    phrases array<struct<words: array<string>, template: int, position: int>>,
    templates array<struct<label: string, named: boolean, words: array<string>, phrases: array<bigint>>>"""


class Template(NamedTuple):
    label: str
    named: bool  # its places are counted apart
    words: list[str]
    phrases: list[tuple[int, int]]  # first word and end of each key phrase


def plain_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def read_templates(notices: str) -> list[Template]:
    """Templates from blocks of text: a line with the label, then the notice with its key phrases in brackets."""
    templates = []
    for block in re.split(r"\n\s*\n", notices.strip()):
        head, _, notice = block.partition("\n")
        if head.startswith("#"):
            continue
        words, phrases = [], []
        for i, part in enumerate(re.split(r"[\[\]]", notice)):
            start = len(words)
            words += plain_words(part)
            if i % 2:
                phrases.append((start, len(words)))
        label, _, kind = head.partition(",")
        templates.append(Template(label.strip(), kind.strip() == "named", words, phrases))
    return templates


def words(text: str) -> Column:
    """Lower-case words of the text column; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), lambda w: w != "")


def build_index(docs: DataFrame, templates: list[Template]) -> Column:
    """The index as one constant; how many texts hold a license word decides which words of a phrase are its rarest."""
    vocabulary = sorted({w for t in templates for a, b in t.phrases for w in t.words[a:b]})
    held = docs.select(F.explode(F.array_intersect(F.split(F.lit(" ".join(vocabulary)), " "), words("text"))).alias("word"))
    frequency = {r.word: r.n for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}

    def rarity(word: str) -> tuple[int, str]:
        return frequency.get(word, 0), word

    phrases, postings, entries = [], {}, []
    for number, t in enumerate(templates):
        own = range(len(phrases), len(phrases) + len(t.phrases))
        entries.append({"label": t.label, "named": t.named, "words": t.words, "phrases": list(own)})
        for phrase, (a, b) in zip(own, t.phrases, strict=True):
            phrases.append({"words": t.words[a:b], "template": number, "position": a})
            rare = sorted({*t.words[a:b]}, key=rarity)[:RARE_WORDS]
            for rank in range(RARE_WORDS):
                word = rare[min(rank, len(rare) - 1)]  # a phrase of one word has it twice
                postings.setdefault(word, []).append({"phrase": phrase, "rank": rank, "position": t.words.index(word, a) - a})
    index = {"words": sorted(postings, key=rarity), "postings": postings, "phrases": phrases, "templates": entries}
    return F.from_json(F.lit(json.dumps(index)), INDEX)


def find_licenses(docs: DataFrame, index: Column) -> DataFrame:
    """``docs`` with ``words`` in place of ``text`` and ``licenses``: for every place of a key phrase the label,
    whether it is a named one, the start word, and the share of the template's words that stand around it in place.

    Columns with these two names are replaced; all others stay.
    """
    rest = [c for c in docs.columns if c not in ("text", "words", "licenses")]
    split = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest), F.lit(0).alias("_")).alias("row"), words("text").alias("words"))

    def look_up(word: Column) -> Column:
        places = F.filter(F.transform("words", lambda w, i: F.when(w == word, i)), lambda i: i.isNotNull())
        return F.struct(F.element_at(index["postings"], word).alias("postings"), places.alias("places"))

    def starts(rank: int) -> Column:
        """Phrases and where they may start, by their words of this rank."""

        def of_word(hit: Column) -> Column:
            own = F.filter(hit["postings"], lambda p: p["rank"] == rank)
            return F.flatten(F.transform(own, lambda p: F.transform(F.filter(hit["places"], lambda i: i >= p["position"]), lambda i: p["phrase"] * SPAN + i - p["position"])))

        return F.flatten(F.transform("hits", of_word))

    def phrase(found: Column) -> Column:
        return F.get(index["phrases"], F.shiftright(found, 32).cast("int"))

    def start(found: Column) -> Column:
        return found.bitwiseAND(SPAN - 1).cast("int")

    def template(found: Column) -> Column:
        return F.get(index["templates"], phrase(found)["template"])

    def describe(found: Column) -> Column:
        first = start(found) - phrase(found)["position"]
        same = F.filter(template(found)["words"], lambda w, k: F.get("words", first + k) == w)
        return F.struct(
            template(found)["label"].alias("label"),
            template(found)["named"].alias("named"),
            start(found).cast("long").alias("start"),
            (F.size(same) / F.size(template(found)["words"])).alias("share"),
        )

    hits = split.withColumn("hits", F.transform(F.array_intersect(index["words"], "words"), look_up))
    agreed = hits.withColumn("found", reduce(F.array_intersect, map(starts, range(RARE_WORDS)))).drop("hits")
    verified = agreed.withColumn("found", F.filter("found", lambda f: F.slice("words", start(f) + 1, F.size(phrase(f)["words"])) == phrase(f)["words"]))
    held = verified.withColumn("held", F.array_distinct(F.transform("found", lambda f: F.shiftright(f, 32))))
    whole = F.filter("found", lambda f: F.forall(template(f)["phrases"], lambda p: F.array_contains("held", p)))
    return held.select(*(F.col("row")[c].alias(c) for c in rest), "words", F.transform(whole, describe).alias("licenses"))


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License labels of every document, and where the phrases of the named notices stand."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_licenses(docs, build_index(docs, read_templates(NOTICES.read_text())))
    named = F.filter("licenses", lambda m: m["named"])
    starts = F.transform(named, lambda m: m["start"])
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(named).alias("base_labels"),
        _labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
