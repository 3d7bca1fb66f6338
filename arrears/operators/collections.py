"""What is collected of due debt and when, and money that found no debt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.labels import month_start
from arrears.functions.typing import MONEY
from arrears.operators.analytics import rate
from arrears.operators.settlement import as_of_col


def collection_curves(settled: DataFrame, running: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of each due month's debt collected within 0, 1, 2 and more months, per currency.

    Payments are first added up by the month they count from, so the running
    total goes over at most one row per group and month.
    """
    end = F.date_add(as_of_col(as_of), 1)  # a month is over when the next day begins another
    last = F.floor(F.months_between(F.trunc(end, "month"), "due_month")).cast("int") - 1
    billed = settled.groupBy("currency", month_start(F.col("due_date")).alias("due_month")).agg(F.sum("amount").alias("billed"))
    grid = billed.filter(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("months_after"))
    months = F.months_between(F.trunc("payment_date", "month"), month_start(F.col("due_date"))).cast("int")
    paid = running.groupBy("currency", month_start(F.col("due_date")).alias("due_month"), F.greatest(months, F.lit(0)).alias("months_after")).agg(F.sum("applied").alias("paid"))
    rows = grid.join(paid, grid["currency"].eqNullSafe(paid["currency"]) & (grid["due_month"] == paid["due_month"]) & (grid["months_after"] == paid["months_after"]), "left")
    window = "sum(paid) OVER (PARTITION BY currency, due_month ORDER BY months_after)"
    rows = rows.select(grid["currency"], grid["due_month"], grid["months_after"], "billed", "paid").withColumn("collected", F.coalesce(F.expr(window), F.lit(0)))
    return rows.select(
        "currency", "due_month", "months_after", F.col("billed").cast(MONEY), F.col("collected").cast(MONEY), rate(F.col("collected"), F.col("billed")).alias("share")
    )


def match_orphan_payments(typed_payments: DataFrame, settled: DataFrame, as_of: dt.date | str) -> DataFrame:
    """For each completed payment without a known transaction, the open debt of exactly its amount."""
    lost = typed_payments.filter(
        ((F.col("reasons") == F.array(F.lit("orphan"))) | (F.col("reasons") == F.array(F.lit("missing_transaction_id"))))
        & (F.col("status") == "completed") & (F.col("payment_date") <= as_of_col(as_of))
    ).select("payment_id", "customer_id", "currency", "amount_paid", "payment_date")
    debts = settled.filter("balance > 0").select(
        "transaction_id", F.col("customer_id").alias("_customer"), F.col("currency").alias("_currency"), "balance", "transaction_date"
    )
    pairs = lost.join(
        debts,
        (F.col("customer_id") == F.col("_customer")) & F.col("currency").eqNullSafe(F.col("_currency"))
        & (F.col("amount_paid") == F.col("balance")) & (F.col("transaction_date") <= F.col("payment_date")),
    ).select("payment_id", "transaction_id")
    claims = pairs.groupBy("transaction_id").agg(F.count("*").alias("n_claims"))
    found = pairs.join(claims, "transaction_id").groupBy("payment_id").agg(
        F.count("*").alias("n"), F.min("transaction_id").alias("_tx"), F.max("n_claims").alias("n_claims")
    )
    matched = (F.col("n") == 1) & (F.col("n_claims") == 1)
    return lost.join(found, "payment_id", "left").select(
        *lost.columns, F.coalesce("n", F.lit(0)).alias("n_candidates"),
        F.when(F.col("n").isNull(), "none").when(matched, "matched").otherwise("ambiguous").alias("outcome"),
        F.when(matched, F.col("_tx")).alias("transaction_id"),
    )


def time_to_pay(settled: DataFrame, as_of: dt.date | str) -> DataFrame:
    """How many debts of each payment term are still unpaid after so many days (product-limit estimate).

    A debt that isn't paid yet counts as at risk up to its age at ``as_of`` and
    is then no longer observed; it is never taken for a paid one.
    """
    end = F.coalesce("settled_date", as_of_col(as_of))
    debts = settled.select(
        F.datediff("due_date", "transaction_date").alias("terms_days"), F.datediff(end, F.col("transaction_date")).alias("day"), F.col("settled_date").isNotNull().alias("paid")
    )
    days = debts.groupBy("terms_days", "day").agg(F.count("*").alias("n"), F.count_if("paid").alias("n_settled"))
    # One row per term and day from here on.
    term = Window.partitionBy("terms_days")
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(term.orderBy(F.desc("day"))))
    left = F.product(1 - F.col("n_settled") / F.col("n_at_risk")).over(term.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("share_unpaid", left).filter("n_settled > 0").select("terms_days", "day", "n_at_risk", "n_settled", "share_unpaid")


def double_payments(payments: DataFrame, days: int = 7) -> DataFrame:
    """Completed payments that repeat one made at most ``days`` days before under another ID.

    Like payments have the same customer, currency and amount.  They are compared
    with the one just before them only, so a customer with very many payments
    costs no more than others, and is dealt out by amount.
    """
    like = Window.partitionBy("customer_id", "currency", "amount_paid").orderBy("payment_date", "payment_id")
    before = F.lag(F.struct("payment_id", "payment_date", "transaction_id")).over(like)
    rows = payments.filter("status = 'completed'").withColumn("before", before)
    apart = F.datediff("payment_date", "before.payment_date")
    return rows.filter(apart <= days).select(
        "payment_id", F.col("before.payment_id").alias("original_id"), "customer_id", "currency", "amount_paid", "payment_date",
        apart.alias("days_apart"), F.col("transaction_id").eqNullSafe(F.col("before.transaction_id")).alias("same_transaction"),
    )


def received_money(typed_payments: DataFrame, settled: DataFrame, running: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Where the money of all payment records went, per currency.

    A payment is rejected, failed, processing, later than ``as_of`` or for a
    transaction that isn't collected; the money of all others was applied to a
    debt or paid in excess of it.  The amounts add up to all payments' amounts.
    """
    paid = typed_payments.filter("amount_paid > 0").select("payment_id", "transaction_id", "currency", "currency_inherited", "amount_paid", "payment_date", "status", (F.size("reasons") > 0).alias("rejected"))
    collectible = settled.select("transaction_id", F.lit(True).alias("collectible"))
    applied = running.select("payment_id", "applied")
    # Rejected payments name no payment that was applied.
    taken = paid.filter("not rejected").join(collectible, "transaction_id", "left").join(applied, "payment_id", "left")
    state = (
        F.when(F.col("status") != "completed", F.col("status")).when(F.col("payment_date") > as_of_col(as_of), "later").when(F.col("collectible").isNull(), "not_collectible")
    )
    used = F.coalesce("applied", F.lit(0)).cast(MONEY)
    parts = F.when(state.isNotNull(), F.array(F.struct(state.alias("state"), F.col("amount_paid").alias("amount")))).otherwise(
        F.array(F.struct(F.lit("applied").alias("state"), used.alias("amount")), F.struct(F.lit("excess").alias("state"), (F.col("amount_paid") - used).cast(MONEY).alias("amount")))
    )
    rows = taken.select("currency", F.inline(parts)).unionByName(
        paid.filter("rejected").select(F.when(~F.col("currency_inherited"), F.col("currency")).alias("currency"), F.lit("rejected").alias("state"), F.col("amount_paid").alias("amount"))
    )
    return rows.filter("amount > 0").groupBy("currency", "state").agg(F.count("*").alias("n_payments"), F.sum("amount").cast(MONEY).alias("amount"))
