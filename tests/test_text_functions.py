"""Token, length and hashtag rules on hand-written edge cases and random text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlytics.functions import hashtag_tags, n_words, tokens, utf16_len

# (text, UTF-16 length, words, tags)
CASES = [
    ("a b", 3, 2, []),
    ("a  b", 4, 3, []),
    (" a", 2, 2, []),
    ("a b  ", 5, 2, []),
    ("", 0, 1, []),
    (" ", 1, 0, []),
    ("a😀", 3, 1, []),
    ("a\n#b c#d", 8, 2, []),
    ("# ##a", 5, 2, ["", "#a"]),
    ("#A #a #a, #a", 12, 4, ["A", "a", "a,", "a"]),
    ("a b\tc", 5, 1, []),
    ("é é", 4, 2, []),
]


def _measure(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    t = F.col("text")
    return df.select(utf16_len(t).alias("c"), n_words(t).alias("w"), hashtag_tags(tokens(t)).alias("tags")).collect()


def test_edge_cases(spark):
    rows = _measure(spark, [c[0] for c in CASES])
    for (text, chars, words, tags), r in zip(CASES, rows):
        assert (r.c, r.w, r.tags) == (chars, words, tags), text


def test_null_text_gives_null(spark):
    r = _measure(spark, [None])[0]
    assert r.c is None and r.w is None


def _java_split(text):
    parts = text.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if text != "" and parts == [""]:
        return []
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab# \t\n😀é")), max_size=12), min_size=1, max_size=25))
def test_tokens_match_plain_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(tokens(F.col("text"))).collect()]
    assert got == [_java_split(t) for t in texts]
    lens = [r[0] for r in df.select(utf16_len(F.col("text"))).collect()]
    assert lens == [len(t.encode("utf-16-le")) // 2 for t in texts]


def test_bucket_anchors(spark):
    words = ["", "a", "bad", "good", "movie", "é"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = [r[0] for r in df.select(F.pmod(F.hash("t"), F.lit(100))).collect()]
    assert got == [72, 70, 86, 68, 5, 6]
