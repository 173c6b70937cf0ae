"""Labelled review lines: ``sentence<space><space><tab>label``.

The separator is the three bytes ``20 20 09``.  The text is the field before
the first separator, untrimmed.  The label is the next field with leading and
trailing characters up to U+0020 (space, tab, carriage return) stripped, read
as a decimal number; later fields are ignored.  A line without a separator,
or whose label field is empty or not a number, is malformed and goes to the
quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.sources.lines import numbered

SEPARATOR = "  \t"
# Characters up to U+0020 at either end, removed from the label field.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """``line_id, value, text, label, reason`` for every line (reason null when valid)."""
    lines = numbered(lines)
    fields = F.split(F.col("value"), SEPARATOR, -1)
    raw_label = F.regexp_replace(F.get(fields, 1), CONTROL_EDGES, "")
    parsed = lines.select(
        "line_id",
        "value",
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("text"),
        raw_label.alias("_label"),
    )
    reason = (
        F.when(F.col("_n") < 2, F.lit("no separator"))
        .when(F.col("_label") == "", F.lit("empty label"))
        .when(~F.col("_label").rlike(DECIMAL_PATTERN), F.lit("label not a number"))
    )
    return parsed.select(
        "line_id",
        "value",
        "text",
        F.when(reason.isNull(), F.col("_label").try_cast("double")).alias("label"),
        reason.alias("reason"),
    )


def load_labelled_text(lines: DataFrame) -> DataFrame:
    """Valid labelled lines: ``line_id, text, label``."""
    return (
        parse_labelled_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "text", "label")
    )


def review_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed labelled lines, value unchanged, with a reason."""
    return (
        parse_labelled_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "value", "reason")
    )
