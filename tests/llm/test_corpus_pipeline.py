"""The whole corpus pipeline on a small collection.  All texts are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which river flows through the four largest towns of the northern province before it meets the sea?"


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 8))) for _ in range(900)]

    def text(n=120):
        return " ".join(draw.choices(words, k=n))

    passage = text(60)
    clean = [text() for _ in range(20)]
    texts = dict(enumerate(clean))
    texts |= {
        20: f"{text()}\n\n{passage}",
        21: f"{text(90)}\n\n{passage}\n\nlast  line",
        22: clean[3],
        23: f"{text()} {ITEM} {text()}",
        24: None,
        25: "12 34 !?",
        26: passage,
    }
    rows = [(i, t, "en", "x", len(t or "")) for i, t in texts.items()]
    found = {r.doc_id: r for r in write(spark, tmp_path, rows).collect()}
    assert found.keys() == texts.keys() - {22, 23, 24, 25, 26}
    assert all(found[i].text == texts[i] for i in range(20))
    own = texts[21].split("\n")[0]
    assert found[21].text == f"{own}\n\nlast  line"
    assert all(r.n_tokens * 4 == len(r.token_ids) > 8 for r in found.values())


def test_an_empty_table(spark, tmp_path):
    assert write(spark, tmp_path, []).count() == 0
