"""Trends by group, missing spam flags, and the sentiment model on files and folds."""

from collections import Counter

from postlytics.plans import geo, sentiment, spam


def test_trends_of_each_group(spark):
    rows = [(0, 0, "#a #a #b x"), (0, 599_999, "#a ##"), (0, 1_800_000, "#b #c"), (1, -1, "#B"), (1, 10**18, "#late"), (1, None, "#no"), (0, 5, None)]
    got = geo.trending_by_group(spark.createDataFrame(rows, "g int, ts_ms long, text string"), ["g"], k=2)
    want = []
    counts = {}
    for group, time, text in rows:
        if time is None or text is None:
            continue
        for back in range(3):
            start = time // 600_000 * 600_000 - back * 600_000
            counts.setdefault((group, start), Counter()).update(w[1:] for w in text.split(" ") if w.startswith("#"))
    for (group, start), own in counts.items():
        best = sorted(own.items(), key=lambda x: (-x[1], x[0]))[:2]
        want += [(group, start, rank, tag, n) for rank, (tag, n) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_spam_flags_come_from_the_words(spark):
    rows = [(i, "win cash now" if i % 2 else "lunch with friends", i % 2) for i in range(40)]
    rows += [(50, "win cash now", None), (51, "lunch with friends", None), (52, "", None)]
    posts = spark.createDataFrame(rows, "line_id long, text string, spam int")
    filled = spam.fill_spam_flags(posts, spam.learn_spam_weights(posts)).collect()
    assert {r.line_id: r.spam for r in filled if r.line_id < 52} == {50: 1, 51: 0} and len(filled) == 3


def test_text_files_are_split_and_classified(spark, sf001, tmp_path):
    folder = str(tmp_path / "lines")
    sentiment.review_lines(spark, sf001).select("value").repartition(3).write.text(folder)
    valid = Counter((r.text, r.label) for r in sentiment.load_labelled_text(spark, sf001).collect())
    found = sentiment.classify_text_files(spark, folder).collect()
    n = sum(valid.values())
    assert 0 < len(found) <= 0.4 * n + 3 * (0.24 * n) ** 0.5
    assert all(valid[pair] == times for pair, times in Counter((r.text, r.label) for r in found).items())
    assert sum(r.prediction == r.label for r in found) >= 0.65 * len(found)


def test_folds_share_no_example(spark, sf001):
    rows = sentiment.featurized(spark, sf001).select("counts", "label")
    n, report = rows.count(), sentiment.cross_validate(rows, folds=2).collect()
    assert [r.fold for r in report] == [0, 1]
    assert sum(r.n_test for r in report) == n and all(r.n_train + r.n_test == n for r in report)
    assert all(r.auroc > 0.7 for r in report)
    assert [r.auroc for r in sentiment.cross_validate(rows.limit(0), folds=2).collect()] == [None, None]
