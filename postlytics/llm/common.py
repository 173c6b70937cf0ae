"""What the operators share: reading tables, cutting lineage, held-out folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postlytics.session import checkpoint_root, table_path


TEXT = "_utf8_text"  # name of the text column on its way to Python


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps read the written rows, so a lost executor costs no more than
    its own unfinished tasks.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of the key as text, modulo ``folds`` (null: the empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[bytes]], list[tuple]]], fields: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with new columns computed from each whole text, in Arrow batches.

    ``prepare`` runs once in each task and returns the function from a batch's
    UTF-8 texts (null: empty) to the values of ``fields``, a DDL string, of each.  Columns of
    these names are replaced; all others stay, ``text`` only if it is kept.
    """
    added = StructType.fromDDL(fields)
    kept = docs.drop(*added.names)
    rest = kept if keep_text else kept.drop("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            rows = compute([text or b"" for text in batch[TEXT].to_pylist()])
            columns = zip(*rows, strict=True) if rows else [()] * len(added)
            new = [pa.array(values, to_arrow_type(f.dataType)) for values, f in zip(columns, added, strict=True)]
            batch = batch.drop_columns([TEXT])
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, *added.names])

    source = kept.select(*(kept[f"`{c}`"] for c in rest.columns), kept["text"].cast("binary").alias(TEXT))
    return source.mapInArrow(apply, StructType([*rest.schema.fields, *added.fields]))
