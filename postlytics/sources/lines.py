"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read UTF-8 text files into a ``value`` column, one row per line.

    A line ends at a line feed, a carriage return plus line feed, or a lone
    carriage return; the line end is not part of the value.  Empty lines give
    empty strings.  Files are split across tasks, so large inputs are read in
    parallel.
    """
    return spark.read.text(paths, wholetext=False).select(F.col("value"))


def numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``line_id``: the one they have, or else a 64-bit hash of the line.

    Lines of plain text files have no number of their own.  The hash is the
    same on every read; equal lines share it.
    """
    return lines if "line_id" in lines.columns else lines.withColumn("line_id", F.xxhash64("value"))
