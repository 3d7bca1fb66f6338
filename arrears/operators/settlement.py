"""Reconciliation of payments against what is owed, at an evaluation date.

All of it runs over one *ledger*: collectible transactions, effective payments
and evidence flags unioned and shuffled once by ``transaction_id``.  Windows
over that single partitioning give each payment its running balance and each
transaction its totals, settlement date and delay events, so settlements,
running balances and delay events share one exchange instead of three joins.

Definitions at ``as_of``:

* collectible transaction - accepted, pending or completed, dated on or before
  ``as_of``;
* effective payment - accepted, completed, dated on or before ``as_of``, for a
  collectible transaction; payments apply in (payment_date, payment_id) order;
* delay events - ``payment``: an effective payment made while a balance was
  still open; ``open_balance``: a positive balance past due at ``as_of`` whose
  evidence is complete.  days_late = event_date - due_date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.config import COLLECTIBLE_STATUSES, Rules
from arrears.functions.typing import MONEY

ROW_TX, ROW_PAYMENT, ROW_FLAG = 0, 1, 2

SETTLEMENT_COLUMNS = (
    "transaction_id", "customer_id", "currency", "amount", "transaction_date", "due_date",
    "total_paid", "balance", "n_payments", "settled_date", "evidence_incomplete", "max_days_late",
)
EVENT_COLUMNS = (
    "transaction_id", "customer_id", "payment_id", "kind", "due_date", "event_date",
    "days_late", "amount", "currency",
)


def as_date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def collectible_transactions(transactions: DataFrame, as_of: dt.date | str) -> DataFrame:
    return transactions.filter(
        F.col("status").isin(*COLLECTIBLE_STATUSES) & (F.col("transaction_date") <= as_of_col(as_of))
    )


def as_of_col(as_of: dt.date | str) -> Column:
    return as_date(as_of)


def in_period(event_date: Column, as_of: dt.date | str, rules: Rules) -> Column:
    """add_months(as_of, -months) < event_date <= as_of."""
    a = as_of_col(as_of)
    return (event_date > F.add_months(a, -rules.period_months)) & (event_date <= a)


def nul(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def build_ledger(
    transactions: DataFrame,
    payments: DataFrame,
    incomplete_ids: DataFrame,
    as_of: dt.date | str,
    rules: Rules = Rules(),
) -> DataFrame:
    """One row per collectible transaction and per effective payment, annotated.

    Transaction rows (row_type 0) carry total_paid, balance, n_payments,
    settled_date, evidence_incomplete, max_days_late and has_violation.
    Payment rows (row_type 1) carry seq, cumulative_paid, open_before, applied
    and remaining.  Both carry the transaction's customer, currency, amount and
    dates.
    """
    a = as_of_col(as_of)
    tx = collectible_transactions(transactions, as_of).select(
        "transaction_id", F.lit(ROW_TX).alias("row_type"), "customer_id", "currency", "amount",
        "transaction_date", "due_date", "product_category", "channel", "sales_rep",
        nul("string").alias("payment_id"), nul("date").alias("payment_date"),
        nul(MONEY).alias("amount_paid"), nul("string").alias("payment_method"),
        nul(MONEY).alias("fee_amount"),
    )
    pay = payments.filter((F.col("status") == "completed") & (F.col("payment_date") <= a)).select(
        "transaction_id", F.lit(ROW_PAYMENT).alias("row_type"), nul("string").alias("customer_id"),
        nul("string").alias("currency"), nul(MONEY).alias("amount"), nul("date").alias("transaction_date"),
        nul("date").alias("due_date"), nul("string").alias("product_category"), nul("string").alias("channel"),
        nul("string").alias("sales_rep"), "payment_id", "payment_date", "amount_paid", "payment_method", "fee_amount",
    )
    flag = incomplete_ids.select(
        "transaction_id", F.lit(ROW_FLAG).alias("row_type"), *[
            nul(t).alias(c) for c, t in (
                ("customer_id", "string"), ("currency", "string"), ("amount", MONEY),
                ("transaction_date", "date"), ("due_date", "date"), ("product_category", "string"),
                ("channel", "string"), ("sales_rep", "string"), ("payment_id", "string"),
                ("payment_date", "date"), ("amount_paid", MONEY), ("payment_method", "string"),
                ("fee_amount", MONEY),
            )
        ]
    )
    rows = tx.unionByName(pay).unionByName(flag)

    whole = Window.partitionBy("transaction_id")
    running = Window.partitionBy("transaction_id").orderBy("row_type", "payment_date", "payment_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_pay = F.col("row_type") == ROW_PAYMENT
    spread = rows.select(
        "transaction_id", "row_type", "payment_id", "payment_date", "amount_paid", "payment_method", "fee_amount",
        *[F.max(c).over(whole).alias(c) for c in (
            "customer_id", "currency", "amount", "transaction_date", "due_date", "product_category", "channel", "sales_rep",
        )],
        F.max((F.col("row_type") == ROW_TX).cast("int")).over(whole).alias("_has_tx"),
        F.max((F.col("row_type") == ROW_FLAG).cast("int")).over(whole).alias("_flagged"),
        F.when(is_pay, F.sum("amount_paid").over(running)).alias("_cum"),
        F.when(is_pay, F.count("payment_id").over(running)).alias("_seq"),
    ).filter((F.col("_has_tx") == 1) & (F.col("row_type") != ROW_FLAG))

    cum = F.col("_cum")
    open_before = F.col("amount") - (cum - F.col("amount_paid"))
    days_pay = F.datediff(F.col("payment_date"), F.col("due_date"))
    pay_event = is_pay & (open_before > 0)
    late_days = rules.late_days
    stepped = spread.select(
        "*",
        F.when(pay_event, days_pay).alias("_event_days"),
        F.when(pay_event & in_period(F.col("payment_date"), as_of, rules) & (days_pay > late_days), 1).alias("_viol"),
        F.sum(F.when(is_pay, F.col("amount_paid"))).over(whole).alias("_total"),
        F.count(F.when(is_pay, F.lit(1))).over(whole).alias("_n"),
        F.min(F.when(is_pay & (cum >= F.col("amount")), F.col("payment_date"))).over(whole).alias("_settled"),
        F.sum(F.when(pay_event, F.least(F.col("amount_paid"), open_before))).over(whole).alias("_event_value"),
        F.sum(F.when(pay_event & (days_pay > 0), F.least(F.col("amount_paid"), open_before))).over(whole).alias("_late_value"),
    )
    balance = F.col("amount") - F.coalesce(F.col("_total"), F.lit(0))
    open_event = (balance > 0) & (F.col("due_date") < a) & (F.col("_flagged") == 0)
    days_open = F.datediff(a, F.col("due_date"))
    return stepped.select(
        "transaction_id", "row_type", "customer_id", "currency", "amount", "transaction_date", "due_date",
        "product_category", "channel", "sales_rep",
        "payment_id", "payment_date", "amount_paid", "payment_method", "fee_amount",
        F.coalesce(F.col("_total"), F.lit(0)).cast(MONEY).alias("total_paid"),
        balance.cast(MONEY).alias("balance"),
        F.col("_n").cast("bigint").alias("n_payments"),
        F.col("_settled").alias("settled_date"),
        (F.col("_flagged") == 1).alias("evidence_incomplete"),
        F.greatest(
            F.max("_event_days").over(whole), F.when(open_event, days_open)
        ).cast("int").alias("max_days_late"),
        (
            F.coalesce(F.max("_viol").over(whole), F.lit(0)).cast("boolean")
            | (open_event & (days_open > late_days))
        ).alias("has_violation"),
        open_event.alias("open_event"),
        F.coalesce("_event_value", F.lit(0)).cast("decimal(28,2)").alias("payment_event_value"),
        F.coalesce("_late_value", F.lit(0)).cast("decimal(28,2)").alias("late_payment_event_value"),
        days_open.alias("open_days"),
        F.col("_seq").cast("int").alias("seq"),
        cum.cast(MONEY).alias("cumulative_paid"),
        F.when(is_pay, F.least(F.col("amount_paid"), F.greatest(open_before, F.lit(0)))).cast(MONEY).alias("applied"),
        (F.col("amount") - cum).cast(MONEY).alias("remaining"),
        pay_event.alias("payment_event"),
        days_pay.alias("payment_days"),
    )


def settlements(ledger: DataFrame) -> DataFrame:
    """One row per collectible transaction with its totals and worst delay."""
    return ledger.filter(F.col("row_type") == ROW_TX)


def running_balances(ledger: DataFrame) -> DataFrame:
    """One row per effective payment with its running totals."""
    return ledger.filter(F.col("row_type") == ROW_PAYMENT)


def delay_events(ledger: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Payments made while a balance was open, and past-due open balances."""
    pay = ledger.filter((F.col("row_type") == ROW_PAYMENT) & F.col("payment_event")).select(
        "transaction_id", "customer_id", "payment_id", F.lit("payment").alias("kind"), "due_date",
        F.col("payment_date").alias("event_date"), F.col("payment_days").cast("int").alias("days_late"),
        F.col("applied").alias("amount"), "currency",
    )
    open_ = ledger.filter((F.col("row_type") == ROW_TX) & F.col("open_event")).select(
        "transaction_id", "customer_id", F.lit(None).cast("string").alias("payment_id"),
        F.lit("open_balance").alias("kind"), "due_date", as_of_col(as_of).alias("event_date"),
        F.col("open_days").cast("int").alias("days_late"), F.col("balance").alias("amount"), "currency",
    )
    return pay.unionByName(open_)
