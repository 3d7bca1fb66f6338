"""The two delinquency criteria and the customer classification.

A violation is a delay event inside the period (six months ending at
``as_of``) more than 15 days late.  criterion 2: the customer has a violation.
criterion 1: a violation more than 30 days late dated more than three months
after the customer's anchor, its earliest collectible transaction.  Since
the date condition is monotone, criterion 1 holds exactly when the latest
severe violation falls after anchor + 3 months, so the whole classification is
one partial aggregation per customer, with no join and no per-customer
collection, however many transactions one customer holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.config import Rules
from arrears.operators.settlement import as_of_col, in_period

CUSTOMER_COLUMNS = (
    "customer_id", "as_of", "criterion_1", "criterion_2", "inadimplente", "n_violations", "max_days_late",
)


def violations(events: DataFrame, as_of: dt.date | str, rules: Rules = Rules()) -> DataFrame:
    """Delay events inside the period and more than ``late_days`` late."""
    return events.filter(in_period(F.col("event_date"), as_of, rules) & (F.col("days_late") > rules.late_days))


def customer_anchors(settled: DataFrame) -> DataFrame:
    """The population: customers with a collectible transaction, and their anchor date."""
    return settled.groupBy("customer_id").agg(F.min("transaction_date").alias("anchor"))


def classify_customers(
    settled: DataFrame, events: DataFrame, as_of: dt.date | str, rules: Rules = Rules()
) -> DataFrame:
    """One row per population customer with both criteria and the delinquency flag."""
    v = violations(events, as_of, rules)
    rows = settled.select(
        "customer_id", F.col("transaction_date").alias("_tx_date"),
        F.lit(None).cast("int").alias("_days"), F.lit(None).cast("date").alias("_severe_date"),
    ).unionByName(
        v.select(
            "customer_id", F.lit(None).cast("date").alias("_tx_date"), F.col("days_late").alias("_days"),
            F.when(F.col("days_late") > rules.severe_days, F.col("event_date")).alias("_severe_date"),
        )
    )
    agg = rows.groupBy("customer_id").agg(
        F.min("_tx_date").alias("anchor"),
        F.count("_days").alias("n_violations"),
        F.max("_days").alias("max_days_late"),
        F.max("_severe_date").alias("last_severe"),
    )
    c1 = F.coalesce(F.col("last_severe") > F.add_months("anchor", rules.tenure_months), F.lit(False))
    c2 = F.col("n_violations") > 0
    return agg.filter(F.col("anchor").isNotNull()).select(
        "customer_id",
        as_of_col(as_of).alias("as_of"),
        c1.alias("criterion_1"),
        c2.alias("criterion_2"),
        (c1 | c2).alias("inadimplente"),
        F.col("n_violations").cast("bigint").alias("n_violations"),
        F.col("max_days_late").cast("int").alias("max_days_late"),
        "anchor",
    )


def criterion_customers(
    settled: DataFrame, events: DataFrame, as_of: dt.date | str, criterion: int, rules: Rules = Rules()
) -> DataFrame:
    """Customers meeting one criterion, with the count, worst delay and first date of their qualifying events."""
    v = violations(events, as_of, rules)
    if criterion == 1:
        anchors = customer_anchors(settled)
        v = v.filter(F.col("days_late") > rules.severe_days).join(anchors, "customer_id").filter(
            F.col("event_date") > F.add_months("anchor", rules.tenure_months)
        )
    return v.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("days_late").cast("int").alias("max_days_late"),
        F.min("event_date").alias("first_event_date"),
    )


def delinquency_rate(customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of population customers classified delinquent, in percent."""
    agg = customers.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("inadimplente")).alias("n_delinquent"),
    )
    return agg.select(
        as_of_col(as_of).alias("as_of"),
        F.col("n_customers").cast("bigint"),
        F.col("n_delinquent").cast("bigint"),
        F.try_divide(F.col("n_delinquent") * 100.0, F.col("n_customers")).cast("double").alias("pct_delinquent"),
    )


def delinquent_violations(
    customers: DataFrame, events: DataFrame, as_of: dt.date | str, rules: Rules = Rules()
) -> DataFrame:
    """Each violation of a delinquent customer, marking which alone meet criterion 1."""
    v = violations(events, as_of, rules)
    flagged = customers.filter("inadimplente").select("customer_id", "anchor")
    joined = v.join(flagged, "customer_id")
    c1 = (F.col("days_late") > rules.severe_days) & (F.col("event_date") > F.add_months("anchor", rules.tenure_months))
    return joined.select(
        "customer_id", "transaction_id", "payment_id", "kind", "due_date", "event_date", "days_late",
        "amount", "currency", c1.alias("criterion_1"), F.lit(True).alias("criterion_2"),
    )
