"""Geo-tagged post lines: ``lon,lat,ts_ms,user_id[,spam],text``.

The layout has no quoting and an optional flag, so the field count does not
tell the layout apart and a CSV reader cannot load it.  Lines are read from
the left instead: four comma-separated fields, then an optional ``0,`` or
``1,`` spam flag, then the whole remainder as the message (commas kept).  A
flag-less message that starts with ``0,`` or ``1,`` is therefore read as
flagged.  One final carriage return is a line end and is removed.

Parsing uses ``split`` with a limit plus anchored patterns, all JVM-side; a
malformed line never fails the job but is routed to a quarantine with the
first failing field as the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.sources.lines import numbered

GEO_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("spam", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

# A decimal number with optional sign, fraction and exponent, white space allowed around it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A whole number with optional sign, white space allowed around it.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# The characters the patterns' \s accepts around a number.
WHITESPACE = " \t\n\u000b\f\r"


def strip_final_cr(value: Column) -> Column:
    """The value without one trailing carriage return."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def _finite_double(raw: Column) -> Column:
    number = F.when(raw.rlike(DECIMAL_PATTERN), F.trim(raw, F.lit(WHITESPACE)).try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def _long(raw: Column) -> Column:
    return F.when(raw.rlike(INTEGER_PATTERN), F.trim(raw, F.lit(WHITESPACE)).try_cast("bigint"))


def parse_geo_lines(lines: DataFrame) -> DataFrame:
    """Typed columns plus a ``reason`` (null for valid lines) for every line.

    Input columns: ``value`` and, where lines are numbered, ``line_id``.  Output keeps both and adds
    ``lon, lat, ts_ms, user_id, spam, text, reason``.
    """
    lines = numbered(lines)
    line = strip_final_cr(F.col("value"))
    parts = F.split(line, ",", 5)
    rest = F.get(parts, 4)
    flagged = rest.substr(2, 1).eqNullSafe(",") & rest.substr(1, 1).isin("0", "1")
    parsed = lines.select(
        "line_id",
        "value",
        F.size(parts).alias("_n"),
        _finite_double(F.get(parts, 0)).alias("lon"),
        _finite_double(F.get(parts, 1)).alias("lat"),
        _long(F.get(parts, 2)).alias("ts_ms"),
        _long(F.get(parts, 3)).alias("user_id"),
        F.when(flagged, rest.substr(1, 1).cast("int")).alias("spam"),
        F.when(flagged, rest.substr(F.lit(3), F.length(rest))).otherwise(rest).alias("text"),
    )
    reason = (
        F.when(F.col("_n") < 5, F.lit("too few fields"))
        .when(F.col("lon").isNull(), F.lit("bad lon"))
        .when(F.col("lat").isNull(), F.lit("bad lat"))
        .when(F.col("ts_ms").isNull(), F.lit("bad ts_ms"))
        .when(F.col("user_id").isNull(), F.lit("bad user_id"))
    )
    return parsed.withColumn("reason", reason).drop("_n")


def load_geo_posts(lines: DataFrame) -> DataFrame:
    """Valid geo lines as typed columns (malformed lines give no row)."""
    return (
        parse_geo_lines(lines)
        .where(F.col("reason").isNull())
        .select(*[f.name for f in GEO_SCHEMA.fields])
    )


def geo_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed geo lines, value unchanged, with the first failing field."""
    return (
        parse_geo_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "value", "reason")
    )
