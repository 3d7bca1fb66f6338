"""Releasing payment behaviour in groups too large to single anybody out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.labels import amount_tier, month_start
from arrears.operators.ingest import Stage

COLUMNS = ("currency", "tier", "due_month", "product_category", "channel")


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def anonymized_release(settled: DataFrame, k: int, stage: Stage) -> DataFrame:
    """Groups of transactions with at least ``k`` distinct customers.

    Rows of smaller groups go on to the next level, which leaves out one more
    column; what is left after the last level is withheld.
    """
    tiers = settled.select("customer_id", "currency", amount_tier(F.col("amount")).alias("tier"), month_start(F.col("due_date")).alias("due_month"), "product_category", "channel", "has_violation")
    # One row per customer and finest group carries all that the levels need.
    left = stage(tiers.groupBy("customer_id", *COLUMNS).agg(F.count("*").alias("n"), F.count_if("has_violation").alias("v")), "release")
    levels = []
    for level in range(4):
        columns = COLUMNS[: len(COLUMNS) - level]
        # Counting customers after a first grouping by them needs no distinct count of a large group in one task.
        groups = left.groupBy("customer_id", *columns).agg(F.sum("n").alias("n"), F.sum("v").alias("v")).groupBy(*columns).agg(
            F.count("*").alias("customers"), F.sum("n").alias("n_transactions"), F.sum("v").alias("n_violating")
        )
        released = stage(groups.filter(F.col("customers") >= k), f"released_{level}")
        absent = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in COLUMNS[len(columns) :]]
        levels.append(released.select(F.lit(level).alias("level"), *columns, *absent, "n_transactions", "n_violating"))
        left = stage(left.join(released, _same(left, released, columns), "left_anti"), f"unreleased_{level}")
    return reduce(DataFrame.unionByName, levels)
