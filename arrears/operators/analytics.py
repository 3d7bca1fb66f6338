"""Analyses of reconciled receivables: behaviour, segments, aging and scores.

Inputs are the settlement rows, delay events, effective payments and customer
classes of :class:`arrears.operators.reconcile.Reconciled`.  Groupings keep
currencies apart: money is never added across currencies, and a null
currency (or category, channel, method) is its own group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.labels import amount_tier, delay_bucket, month_start
from arrears.functions.typing import MONEY
from arrears.operators.settlement import as_of_col


def with_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The aggregate has exactly one row, so it is broadcast; this is an
    equi-join on a constant key rather than a product of two tables.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def rate(n: Column, d: Column) -> Column:
    return F.try_divide(n.cast("double"), d.cast("double"))


def customer_behavior(settled: DataFrame) -> DataFrame:
    delay = F.datediff("settled_date", "due_date")
    return settled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if(F.col("settled_date") <= F.col("due_date")).alias("n_on_time"),
        F.count_if(F.col("settled_date") > F.col("due_date")).alias("n_late"),
        F.count_if(F.col("settled_date").isNull()).alias("n_open"),
        F.avg(delay).cast("double").alias("avg_settle_delay"),
        F.max("max_days_late").cast("int").alias("max_days_late"),
    )


def scenario() -> Column:
    """The payment scenario of a settlement row; the first matching rule wins."""
    return (
        F.when(F.col("n_payments") == 0, F.lit("no_payment"))
        .when(F.col("balance") < 0, F.lit("overpayment"))
        .when((F.col("n_payments") > 1) | (F.col("balance") > 0), F.lit("partial_multiple"))
        .when(F.col("settled_date") > F.col("due_date"), F.lit("full_late"))
        .when(F.col("settled_date") < F.col("due_date"), F.lit("early_payment"))
        .otherwise(F.lit("full_on_time"))
    )


def payment_scenarios(settled: DataFrame) -> DataFrame:
    return settled.select("transaction_id", "customer_id", scenario().alias("scenario"))


def delay_buckets(events: DataFrame) -> DataFrame:
    return events.select("transaction_id", "kind", "payment_id", "days_late", delay_bucket(F.col("days_late")).alias("bucket"))


def delay_distribution(events: DataFrame) -> DataFrame:
    return events.groupBy(delay_bucket(F.col("days_late")).alias("bucket"), "kind", "currency").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("amount").cast(MONEY).alias("total_amount")
    )


def overpayments(settled: DataFrame) -> DataFrame:
    return settled.filter(F.col("balance") < 0).groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum(-F.col("balance")).cast(MONEY).alias("excess")
    )


def partial_payment_impact(settled: DataFrame) -> DataFrame:
    plan = F.when(F.col("n_payments") == 1, F.lit("single")).otherwise(F.lit("multiple"))
    agg = settled.filter(F.col("n_payments") >= 1).groupBy(plan.alias("plan"), "currency").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if("has_violation").alias("n_violating"),
        F.sum("late_payment_event_value").alias("_late"),
        F.sum("payment_event_value").alias("_all"),
    )
    return agg.select(
        "plan", "currency", "n_transactions", "n_violating",
        rate(F.col("n_violating"), F.col("n_transactions")).alias("violation_rate"),
        F.when(F.col("_all") != 0, rate(F.col("_late"), F.col("_all"))).alias("late_value_share"),
    )


def early_payment_risk(settled: DataFrame, customers: DataFrame) -> DataFrame:
    early = settled.groupBy("customer_id").agg(
        F.coalesce(F.bool_or(F.col("settled_date") < F.col("due_date")), F.lit(False)).alias("early_payer")
    )
    joined = customers.select("customer_id", "inadimplente").join(early, "customer_id", "left")
    payer = F.coalesce(F.col("early_payer"), F.lit(False))
    agg = joined.groupBy(payer.alias("early_payer")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("inadimplente").alias("n_delinquent")
    )
    return agg.select("early_payer", "n_customers", "n_delinquent", (rate(F.col("n_delinquent"), F.col("n_customers")) * 100).alias("pct_delinquent"))


def _segment_rates(settled: DataFrame, key: Column, name: str, extra: list[Column] | None = None) -> DataFrame:
    agg = settled.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if("has_violation").alias("n_violating"),
        *(extra or []),
    )
    cols = [name, "n_transactions", "n_violating", rate(F.col("n_violating"), F.col("n_transactions")).alias("violation_rate")]
    return agg.select(*cols, *[c for c in agg.columns if c not in {name, "n_transactions", "n_violating"}])


def delinquency_by_category(settled: DataFrame) -> DataFrame:
    return _segment_rates(settled, F.col("product_category"), "product_category")


def delinquency_by_channel(settled: DataFrame) -> DataFrame:
    return _segment_rates(settled, F.col("channel"), "channel")


def delinquency_by_sales_rep(settled: DataFrame) -> DataFrame:
    return _segment_rates(settled, F.col("sales_rep"), "sales_rep", [F.count_distinct("customer_id").alias("n_customers")])


def delinquency_by_method(settled: DataFrame, running: DataFrame) -> DataFrame:
    """A transaction counts once per distinct method of its effective payments, or under ``none``."""
    methods = running.select("transaction_id", "payment_method", F.lit(True).alias("_paid")).dropDuplicates(
        ["transaction_id", "payment_method"]
    )
    joined = settled.select("transaction_id", "has_violation").join(methods, "transaction_id", "left")
    method = F.when(F.col("_paid").isNull(), F.lit("none")).otherwise(F.col("payment_method"))
    return _segment_rates(joined, method, "payment_method")


def delinquency_by_amount(settled: DataFrame) -> DataFrame:
    """Violation rate per currency and tier, with the currency's amount-violation correlation."""
    v = F.col("has_violation").cast("double")
    a = F.col("amount").cast("double")
    tiered = settled.withColumn("tier", amount_tier(F.col("amount")))
    sets = tiered.groupingSets([["currency", "tier"], ["currency"]], "currency", "tier").agg(
        F.grouping("tier").alias("_g"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if("has_violation").alias("n_violating"),
        F.try_divide(F.covar_samp(a, v), F.stddev_samp(a) * F.stddev_samp(v)).alias("_corr"),
    )
    by_currency = Window.partitionBy("currency")
    spread = sets.withColumn("correlation", F.max(F.when(F.col("_g") == 1, F.col("_corr"))).over(by_currency))
    return spread.filter(F.col("_g") == 0).select(
        "currency", "tier", "n_transactions", "n_violating",
        rate(F.col("n_violating"), F.col("n_transactions")).alias("violation_rate"),
        F.col("correlation").cast("double"),
    )


def delinquency_score(settled: DataFrame) -> DataFrame:
    d = F.least(F.greatest(F.coalesce(F.col("max_days_late"), F.lit(0)), F.lit(0)), F.lit(120))
    return settled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"), (F.avg(d) * 100.0 / 120.0).cast("double").alias("score")
    )


def customer_ltv(running: DataFrame) -> DataFrame:
    agg = running.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("applied").alias("_applied"),
        F.sum(F.coalesce(F.col("fee_amount"), F.lit(0))).alias("_fees"),
    )
    return agg.select(
        "customer_id", "currency", "n_payments",
        F.col("_applied").cast(MONEY).alias("applied_total"),
        F.col("_fees").cast(MONEY).alias("fees"),
        (F.col("_applied") - F.col("_fees")).cast(MONEY).alias("ltv"),
    )


def delinquency_cube(settled: DataFrame) -> DataFrame:
    """Due month x category x channel with every subtotal, always split by currency."""
    dims = ["due_month", "product_category", "channel"]
    sets = []
    for mask in range(8):
        sets.append(["currency"] + [d for bit, d in zip((4, 2, 1), dims) if not mask & bit])
    rows = settled.withColumn("due_month", month_start(F.col("due_date")))
    agg = rows.groupingSets(sets, "currency", *dims).agg(
        (F.grouping("due_month") * 4 + F.grouping("product_category") * 2 + F.grouping("channel")).alias("rollup"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if("has_violation").alias("n_violating"),
        F.sum(F.when(F.col("balance") > 0, F.col("balance")).otherwise(F.lit(0))).cast(MONEY).alias("open_balance"),
    )
    return agg.select("currency", *dims, F.col("rollup").cast("int"), "n_transactions", "n_violating", "open_balance")


def aging_report(settled: DataFrame, as_of: dt.date | str) -> DataFrame:
    age = F.datediff(as_of_col(as_of), F.col("due_date"))
    return settled.filter(F.col("balance") > 0).groupBy("currency", delay_bucket(age).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("balance").cast(MONEY).alias("open_amount"),
        F.count_if("evidence_incomplete").alias("n_incomplete"),
    )


def cohort_delinquency(customers_with_anchor: DataFrame) -> DataFrame:
    agg = customers_with_anchor.groupBy(month_start(F.col("anchor")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("inadimplente").alias("n_delinquent")
    )
    return agg.select("cohort_month", "n_customers", "n_delinquent", (rate(F.col("n_delinquent"), F.col("n_customers")) * 100).alias("pct_delinquent"))


STATEMENT_FIELDS = ("transaction_id", "currency", "amount", "due_date", "total_paid", "balance", "settled_date")


def customer_statement(settled: DataFrame) -> DataFrame:
    """One row per customer listing every settlement, ordered by due date then ID.

    A statement is by definition one row per customer, so its list grows with
    the customer's transaction count; ``statement_lines`` gives the same
    content one row per transaction for customers too large to hold in a row.
    """
    item = F.struct(F.col("due_date").alias("_k1"), F.col("transaction_id").alias("_k2"), *[F.col(c) for c in STATEMENT_FIELDS])
    agg = settled.groupBy("customer_id").agg(
        F.count_if(F.col("balance") > 0).alias("n_open"),
        F.array_sort(F.collect_list(item)).alias("_items"),
    )
    return agg.select(
        "customer_id", "n_open",
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in STATEMENT_FIELDS])).alias("transactions"),
    )


def statement_lines(settled: DataFrame) -> DataFrame:
    """The statement content as one row per customer and transaction."""
    return settled.select("customer_id", *STATEMENT_FIELDS)


def installment_gaps(payments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Payment order per transaction and days since the previous payment or the purchase.

    The window is per transaction, whose payments the source bounds to a few
    instalments.
    """
    joined = payments.select("payment_id", "transaction_id", "installment", "payment_date").join(
        transactions.select("transaction_id", "transaction_date"), "transaction_id"
    )
    w = Window.partitionBy("transaction_id").orderBy("payment_date", "payment_id")
    prev = F.coalesce(F.lag("payment_date").over(w), F.col("transaction_date"))
    return joined.select(
        "payment_id", "transaction_id", F.row_number().over(w).cast("int").alias("payment_order"),
        "installment", "payment_date", F.datediff("payment_date", prev).cast("int").alias("days_since_previous"),
    )


def days_late_quantiles(running: DataFrame) -> DataFrame:
    """Approximate median and upper percentiles of payment delay per currency and method.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant
    group is summarised map-side rather than gathered in one task.
    """
    events = running.filter("payment_event")
    q = F.percentile_approx("payment_days", [0.5, 0.9, 0.99], 10000)
    agg = events.groupBy("currency", "payment_method").agg(F.count(F.lit(1)).alias("n_events"), q.alias("_q"))
    return agg.select(
        "currency", "payment_method", "n_events",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"),
    )
