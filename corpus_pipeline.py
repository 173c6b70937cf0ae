"""Cleaning and tokenizing a text collection, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base)``: the
documents that the stage before it kept, and the folder of the other tables.
``run`` writes every stage's result to the shared checkpoint folder and reads
it back for the next, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import read_table
from postlytics.llm.decontaminate import mark_leaks
from postlytics.llm.language import identify_language, learn_profiles
from postlytics.llm.pieces import default_model, encode_and_decode
from postlytics.llm.simhash import keep_one_of_each
from postlytics.llm.substrings import remove_repeats
from postlytics.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Set ``lang`` from the text; documents without a language (null, or no letter) go."""
    found = identify_language(docs, learn_profiles(docs))
    return found.where("lang_pred <> 'und'").withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate component, that with the smallest id."""
    return keep_one_of_each(docs).select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take passages that stand earlier in the collection out of the texts; emptied documents go."""
    kept = remove_repeats(docs.select(COLUMNS), keep_spacing=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = kept.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return mark_leaks(docs, read_table(spark, base, "benchmark")).where(F.size("leaks") == 0).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids (packed, with begin and end) of every document; the model lies in the folder ``TOKENIZER_DIR``."""
    coded = encode_and_decode(docs.select(COLUMNS), default_model())
    return coded.select("doc_id", "lang", "source", F.col("decoded").alias("text"), "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``."""
    docs = read_table(spark, base, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
