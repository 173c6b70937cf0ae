"""Running totals within ordered groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import run_folder


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` from a new table in the shared folder, whose size Spark knows when it plans joins."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def add_earlier(rows: DataFrame, group: str, order: list[str], sums: dict[str, Column], xors: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with totals over the earlier rows of the same ``group`` by ``order`` (nulls first).

    ``sums`` adds up columns and ``xors`` combines them bit by bit; both start from 0.  Rows are
    put in order across all tasks.  Each stretch has totals of its own and takes over those
    of its group's earlier stretches, so no task holds a whole group.
    """
    xors = xors or {}
    values = {name: F.coalesce(c, F.lit(0)).cast("long") for name, c in {**sums, **xors}.items()}
    in_order = rows.withColumns(values).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = written(in_order.withColumn("_row", F.monotonically_increasing_id()), "ordered").withColumn("_stretch", F.shiftright("_row", 33))

    def total(name: str, column: str) -> Column:
        return F.bit_xor(column) if name in xors else F.sum(column)

    stretches = placed.groupBy(F.col(group).alias("_group"), F.col("_stretch").alias("_of")).agg(*(total(name, name).alias(f"_{name}") for name in values))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = stretches.select(
        "_group", "_of", F.count("*").over(before).alias("_n"), *(total(name, f"_{name}").over(before).alias(f"_{name}") for name in values)
    ).where("_n > 0")  # only a stretch's first group can go on from an earlier one
    here = Window.partitionBy("_stretch", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select(*(c for c in placed.columns if c not in values), *(F.coalesce(total(name, name).over(here), F.lit(0)).alias(name) for name in values))
    joined = local.join(F.broadcast(taken_over), (F.col("_stretch") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")), "left")
    whole = {name: F.coalesce(f"_{name}", F.lit(0)) for name in values}
    joined = joined.withColumns({name: F.col(name).bitwiseXOR(c) if name in xors else F.col(name) + c for name, c in whole.items()})
    return joined.select(*(f"`{c}`" for c in rows.columns if c not in values), *values)
