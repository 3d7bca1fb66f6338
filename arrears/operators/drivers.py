"""How strongly each attribute of a sale goes with late payment.

Pearson's chi-square test compares, for every attribute, how many transactions
of each value have a violation with how many would if the attribute made no
difference.  All attributes are counted in one aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALE_ATTRIBUTES = ("product_category", "channel", "sales_rep", "terms_days", "installments", "discount_applied", "currency")
ATTRIBUTES = (*SALE_ATTRIBUTES, "payment_method")


def chi_square_tail(statistic: float, freedom: int) -> float:
    """The chance of a chi-square value of at least ``statistic``, in closed form for whole degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    odd = freedom % 2
    terms = (math.exp((j - odd / 2) * math.log(half) - half - math.lgamma(j + 1 - odd / 2)) for j in range(odd, (freedom + odd) // 2))
    return min((math.erfc(math.sqrt(half)) if odd else 0.0) + math.fsum(terms), 1.0)


def delinquency_drivers(settled: DataFrame, running: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per attribute with its chi-square statistic, tail probability and Cramér's V.

    The payment method is that of a transaction's first effective payment;
    transactions without one count for the other attributes only.
    """
    sales = settled.select("transaction_id", "has_violation").join(transactions.select("transaction_id", *SALE_ATTRIBUTES), "transaction_id")
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in SALE_ATTRIBUTES])
    rows = sales.select("has_violation", F.explode(values).alias("a")).select("a.attribute", "a.value", "has_violation")
    methods = running.filter("seq = 1").select(F.lit("payment_method").alias("attribute"), F.col("payment_method").alias("value"), "has_violation")
    groups = rows.unionByName(methods).groupBy("attribute", "value").agg(F.count("*").alias("n"), F.count_if("has_violation").alias("k"))
    whole = Window.partitionBy("attribute")
    share = F.sum("k").over(whole) / F.sum("n").over(whole)
    groups = groups.withColumn("share", share)
    expected = F.col("n") * F.col("share")
    spread = (F.col("k") - expected) * (F.col("k") - expected) / F.nullif(expected * (1 - F.col("share")), F.lit(0.0))
    tested = groups.withColumn("part", spread).groupBy("attribute").agg(
        F.sum("n").alias("n_transactions"), F.count("*").alias("n_groups"), F.when(F.count("*") > 1, F.sum("part")).alias("chi_square")
    )
    found = {r["attribute"]: r for r in tested.collect()}  # one row per attribute
    rows = []
    for attribute in ATTRIBUTES:
        n, k, statistic = found[attribute][1:] if attribute in found else (0, 0, None)
        tested_both = statistic is not None
        rows.append((attribute, n, k, statistic, chi_square_tail(statistic, k - 1) if tested_both else None, math.sqrt(statistic / n) if tested_both else None))
    return settled.sparkSession.createDataFrame(rows, "attribute string, n_transactions bigint, n_groups bigint, chi_square double, p_value double, cramers_v double")
