"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.plans.catalog import ensure_checkpoint_dir


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, Column], by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with a column for each of ``totals``: its sum over the group's rows up to this one, itself included.

    Groups are the distinct values of ``by`` (null is one of them), the whole
    table without any.  ``order`` names the columns that put a group's rows in
    order, nulls first; rows equal in all of them follow each other in any
    order.  Nulls add nothing to a total.

    No group has to fit in one task.  Spark deals the rows by range, so each
    task holds one stretch of the order.  The sums of all stretches, one row
    per task and group, give what lies before each stretch, and a window runs
    within stretches only.  The dealt rows are checkpointed, so that both
    steps see the same stretches.  Spark samples ``rows`` before it deals
    them: pass a stored table, not one that is dear to compute.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.withColumns(totals).repartitionByRange(*by, *order).withColumn("_stretch", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*by, "_stretch").agg(*[F.sum(name).alias(name) for name in totals])
    before = sums.select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(by)],
        F.col("_stretch").alias("_at"),
        *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in totals],
    )
    same = F.col("_stretch") == F.col("_at")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_{i}"))
    within = Window.partitionBy(*by, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    upto = {name: F.coalesce(F.sum(name).over(within), F.lit(0)) + F.coalesce(f"_before_{name}", F.lit(0)) for name in totals}
    return dealt.join(before, same).withColumns(upto).select(*rows.columns, *totals)
