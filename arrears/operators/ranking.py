"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.ingest import Stage


def with_ranks(df: DataFrame, order: list[Column], stage: Stage, out: str = "rank") -> DataFrame:
    """Number the rows from 0 in the given order, which must tell all rows apart.

    Rows are dealt to ranges, numbered within each, and moved on by the sizes of
    the ranges before.  Only these sizes, one per range, meet in one place.
    """
    dealt = stage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(offsets, "_range").withColumn(out, F.col("_before") + F.col("_own")).drop("_range", "_own", "_before")
