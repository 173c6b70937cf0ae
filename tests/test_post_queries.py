"""Queries on the post feed against plain Python, on a few hand-written posts.

All posts here are made up for the test.
"""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations, product
from math import log

import pytest

from postlytics.plans import authors, tags, trends
from postlytics.sources.posts import POSTS_SCHEMA
from postlytics.streaming.jobs import add_tag_scores

DAY = dt.datetime(2024, 1, 1)
TEXTS = [
    "#a #a #b one", "", "   ", None, " lead  #b #c ", "#a,\t#not #é", "😀 #", "##a #a", "plain words", "#b #a #c", "a\n#b", "#A #a #a",
]
# (post_id, seconds after midnight or None, arrival, author, text); some posts are delivered again, changed.
FEED = [(i, None if i % 11 == 5 else 37.5 * i + (i % 3) / 4, 37 * i + 1, i % 4, TEXTS[i % len(TEXTS)]) for i in range(60)]
FEED += [(0, 900.0, 5000, 9, "#late"), (3, 1.0, 5001, 3, "#late"), (7, 262.75, 5002, 3, TEXTS[7]), (7, 262.75, 5002, 3, TEXTS[7])]
FEED += [(100 + i, 3000.0 + i % 2, 3001 + i, 7, "#hot #a") for i in range(40)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    rows = [(p, None if s is None else DAY + dt.timedelta(seconds=s), DAY + dt.timedelta(seconds=a), u, "en", t) for p, s, a, u, t in FEED]
    spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    return str(folder)


FIRST = {}
for post in sorted(FEED, key=lambda p: p[2]):
    FIRST.setdefault(post[0], post)
COUNTED = [p for p in FIRST.values() if p[4] is not None]
TIMED = [p for p in COUNTED if p[1] is not None]


def toks(text):
    return [""] if text == "" else text.rstrip(" ").split(" ") if text.strip(" ") else []


def tags_of(text):
    return [t[1:] for t in toks(text) if t.startswith("#")]


def chars(text):
    return len(text.encode("utf-16-le")) // 2


def rows(df):
    out = []
    for row in df.collect():
        out.append(tuple((v - DAY).total_seconds() if isinstance(v, dt.datetime) else v for v in row))
    return sorted(out, key=repr)


def grouped(length, slide):
    """Posts by the start of every window that holds them."""
    found = defaultdict(list)
    for p in TIMED:
        last = p[1] // slide * slide
        for k in range(length // slide):
            found[last - k * slide].append(p)
    return found


def test_per_post_queries(spark, base):
    every = list(FIRST.values())
    assert rows(trends.post_texts(spark, base)) == sorted(((p[0], p[4]) for p in every), key=repr)
    assert rows(trends.post_char_counts(spark, base)) == sorted(((p[0], p[4], None if p[4] is None else chars(p[4])) for p in every), key=repr)
    assert rows(trends.post_word_counts(spark, base)) == sorted(((p[0], p[4], None if p[4] is None else len(toks(p[4]))) for p in every), key=repr)
    tokens = [(p[0], i, t) for p in COUNTED for i, t in enumerate(toks(p[4]))]
    assert rows(trends.post_tokens(spark, base)) == sorted(tokens, key=repr)
    signed = [t for t in tokens if t[2].startswith("#")]
    assert rows(trends.post_hashtag_tokens(spark, base)) == sorted(signed, key=repr)
    assert rows(trends.post_hashtags(spark, base)) == sorted(((p, i, t[1:]) for p, i, t in signed), key=repr)


def test_totals_and_pairs(spark, base):
    n, held, both = Counter(), Counter(), Counter()
    for p in COUNTED:
        own = tags_of(p[4])
        n.update(own)
        held.update({*own})
        both.update(combinations(sorted({*own}), 2))
    assert rows(trends.hashtag_totals(spark, base)) == sorted(((t, k, held[t]) for t, k in n.items()), key=repr)
    top = sorted(n, key=lambda t: (-n[t], t.encode()))[:10]
    assert rows(trends.top_hashtags_overall(spark, base)) == sorted(((i, t, n[t]) for i, t in enumerate(top, 1)), key=repr)
    pairs = [(a, b, k, k / (held[a] + held[b] - k)) for (a, b), k in both.items()]
    assert rows(trends.hashtag_pairs(spark, base)) == sorted(pairs, key=repr)
    peaks = {r.tag: r for r in trends.hashtag_peak_window(spark, base).collect()}
    assert {t: r.n_total for t, r in peaks.items()} == n
    windows = {start: Counter(t for p in own for t in tags_of(p[4])) for start, own in grouped(300, 30).items()}
    assert {t: r.n for t, r in peaks.items()} == {t: max((c[t] for c in windows.values()), default=0) for t in n}


@pytest.mark.parametrize(("prefix", "length", "slide"), [("batch", 1, 1), ("window", 300, 30)])
def test_batches_and_windows(spark, base, prefix, length, slide):
    found = grouped(length, slide)
    query = {name: getattr(trends, f"{prefix}_{name}")(spark, base) for name in ("post_counts", "avg_chars", "avg_words", "hashtag_counts")}
    assert rows(query["post_counts"]) == sorted(((s, s + length, len(own)) for s, own in found.items()), key=repr)
    for name, measure in (("avg_chars", chars), ("avg_words", lambda t: len(toks(t)))):
        means = {s: sum(measure(p[4]) for p in own) // len(own) for s, own in found.items()}
        assert {(r[0], r[-1]) for r in rows(query[name])} == {*means.items()}
    counts = {(s, t, n) for s, own in found.items() for t, n in Counter(t for p in own for t in tags_of(p[4])).items()}
    assert {(r[0], *r[-2:]) for r in rows(query["hashtag_counts"])} == counts


def test_first_seen(spark, base):
    seen = defaultdict(lambda: defaultdict(set))
    for p in COUNTED:
        for t in tags_of(p[4]):
            seen[t][float("inf") if p[1] is None else p[1] // 1].add(p[3])
    expected = [(t, None, []) if min(s) == float("inf") else (t, min(s), sorted(s[min(s)])) for t, s in seen.items()]
    assert rows(tags.hashtag_first_seen(spark, base)) == sorted(expected, key=repr)


def test_sessions(spark, base):
    expected, by_author = [], defaultdict(list)
    for p in FIRST.values():
        if p[1] is not None:
            by_author[p[3]].append((p[1], p[4]))
    for author, own in by_author.items():
        sessions = []
        for ts, text in sorted(own, key=lambda x: x[0]):
            if not sessions or ts - sessions[-1][-1][0] > 120:
                sessions.append([])
            sessions[-1].append((ts, text))
        expected += [(author, s[0][0], s[-1][0], len(s), len({t for _, t in s if t is not None})) for s in sessions]
    assert len(expected) > len(by_author)
    assert rows(authors.posting_sessions(trends.posts_table(spark, base), break_s=120)) == sorted(expected, key=repr)


def test_communities(spark, base):
    """Two groups, linked by one weak pair."""
    pairs = [(a, b, 1, 0.5) for group in ("abcd", "wxyz") for a, b in combinations(group, 2)] + [("d", "w", 1, 0.1), ("a", "q", 1, 0.0001)]
    for parts in (1, 7):
        frame = spark.createDataFrame(pairs, "tag_a string, tag_b string, n_posts long, share double").repartition(parts)
        assert rows(tags.tag_communities(frame)) == [(t, "a" if t in "abcd" else "w", 4) for t in "abcdwxyz"]


def test_scores_can_be_brought_up_to_date(spark, base):
    posts, schema = trends.posts_table(spark, base).dropDuplicates(["post_id"]), "tag string, as_of timestamp, score double"
    none = spark.createDataFrame([], schema)
    whole = {r.tag: r for r in add_tag_scores(posts, none).collect()}
    parts = add_tag_scores(posts.where("post_id >= 20"), add_tag_scores(posts.where("post_id < 20"), none))
    assert {r.tag: r.score for r in parts.collect()} == pytest.approx({t: r.score for t, r in whole.items()})
    hot = sum(2 ** ((s % 2 - 1) / 300) for s in range(40))
    assert whole["hot"].score == pytest.approx(hot) and whole["hot"].as_of == DAY + dt.timedelta(seconds=3001)


def cheapest(slots, share, start_cost):
    """All sequences of states, by brute force: total gain, and slots in a burst."""
    gain = [r * log(2) + (d - r) * log((1 - 2 * share) / (1 - share)) for r, d in slots]
    best = (0.0, 0, ())
    for states in product((0, 1), repeat=len(slots)):
        starts = sum(b > a for a, b in zip((0, *states), states))
        total = sum(g for g, s in zip(gain, states) if s) - start_cost * starts
        best = max(best, (round(total, 9), -sum(states), states))
    return best[2] or (0,) * len(slots)


def test_bursts_equal_the_cheapest_sequence():
    import random

    draw = random.Random(2)
    for _ in range(150):
        slots = [(draw.choice([0, 0, 1, 5]), 5 + draw.randrange(3)) for _ in range(9)]
        total = sum(d for _, d in slots)
        share = sum(r for r, _ in slots) / total
        if not 0 < share < 0.5:
            continue
        held = [(i, r, d, sum(x for _, x in slots[:i])) for i, (r, d) in enumerate(slots) if r]
        states = [0] * len(slots)
        for first, last, _ in tags.burst_runs(held, share, log(len(slots))):
            states[held[first][0] : held[last][0] + 1] = [1] * (held[last][0] - held[first][0] + 1)
        assert tuple(states) == cheapest(slots, share, log(len(slots)))


def test_a_burst_in_the_feed(spark, base):
    found = {r[0]: r for r in rows(tags.hashtag_bursts(spark, base))}
    assert found["hot"][1:4] == (3000.0, 3030.0, 40)
    assert all(r[2] > r[1] and r[4] > 0 for r in found.values())


def test_a_post_with_thousands_of_tags(spark, tmp_path):
    text = " ".join(f"#t{i % 3000}" for i in range(5000))
    spark.createDataFrame([(1, DAY, DAY, 1, "en", text)], POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    assert trends.hashtag_pairs(spark, str(tmp_path)).count() == 3000 * 2999 // 2
    assert trends.hashtag_totals(spark, str(tmp_path)).where("n = 2").count() == 2000
