"""Payments that settle several open debts at once.

A payment without a known transaction may be the sum of some of its customer's
open debts.  The reachable sums are the bits of one whole number, a bit for each
cent, and adding a debt is a shift.  A second number marks the sums reached in
more than one way, at which point a payment is ambiguous and the search stops; so
a customer with very many debts is settled after a few dozen of them.

Before that, debts of equal balance that no payment of the customer could settle
all at once are cut to one more than it could: what uses some of them is
ambiguous with or without the rest.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOLUTION_SCHEMA = "payment_id string, n_solutions int, transaction_ids array<string>"


def count_solutions(balances: list[int], amount: int) -> int:
    """How many sets of ``balances`` add up to ``amount``: 0, 1, or 2 for more."""
    if sum(balances) < amount:
        return 0
    within = (1 << (amount + 1)) - 1
    once, again = 1, 0
    for balance in balances:
        again = (again | again << balance | once & once << balance) & within
        once = (once | once << balance) & within
        if again >> amount:
            return 2
    return once >> amount


def only_solution(balances: list[int], amount: int) -> list[int]:
    """The places of the balances in the only set that adds up to ``amount``.

    The sums of the first half meet what the second half leaves of the amount in
    a single value, so each half can be solved by itself.
    """
    if not amount or len(balances) == 1:
        return [0] if amount else []
    middle = len(balances) // 2
    up, left = 1, 1 << amount
    for balance in balances[:middle]:
        up |= up << balance
    for balance in balances[middle:]:
        left |= left >> balance
    share = (up & left).bit_length() - 1
    return only_solution(balances[:middle], share) + [middle + i for i in only_solution(balances[middle:], amount - share)]


def solve(payments: pd.DataFrame, debts: pd.DataFrame) -> pd.DataFrame:
    """For each payment of one customer and currency the debts it settles, if there is only one way."""
    rows = []
    debts = debts.sort_values(["transaction_date", "transaction_id"])
    for payment in payments.itertuples():
        open_debts = debts[(debts["transaction_date"] <= payment.payment_date) & (debts["cents"] <= payment.cents)]
        balances = open_debts["cents"].tolist()
        found = count_solutions(balances, payment.cents)
        ids = sorted(open_debts["transaction_id"].iloc[only_solution(balances, payment.cents)]) if found == 1 else None
        rows.append((payment.payment_id, found, ids))
    return pd.DataFrame(rows, columns=["payment_id", "n_solutions", "transaction_ids"])


def lump_payments(matches: DataFrame, settled: DataFrame) -> DataFrame:
    """The sets of open debts that lost payments settle, for those that no single debt explains.

    ``matches`` are all lost payments with their single debts.  A debt is given
    to one payment at most: where two lay claim to it, both are ambiguous.
    """
    cents = (F.col("amount_paid") * 100).cast("long")
    lost = matches.filter("outcome = 'none'")
    # Currency null is a value of its own here, which grouping by an empty text keeps.
    of = [F.col("customer_id").alias("customer"), F.coalesce("currency", F.lit("")).alias("code")]
    asked = lost.filter("customer_id != ''").select(*of, "payment_id", cents.alias("cents"), "payment_date")
    most = asked.groupBy("customer", "code").agg(F.max("cents").alias("most"), F.max("payment_date").alias("until"))
    debts = settled.filter("balance > 0").select(*of, "transaction_id", (F.col("balance") * 100).cast("long").alias("cents"), "transaction_date")
    debts = debts.join(most, ["customer", "code"]).filter("cents <= most AND transaction_date <= until")
    like = Window.partitionBy("customer", "code", "cents").orderBy("transaction_date", "transaction_id")
    debts = debts.withColumn("_place", F.row_number().over(like)).filter(F.col("_place") <= F.floor(F.col("most") / F.col("cents")) + 1)
    debts = debts.select("customer", "code", "transaction_id", "cents", "transaction_date")
    solved = asked.groupBy("customer", "code").cogroup(debts.groupBy("customer", "code")).applyInPandas(solve, SOLUTION_SCHEMA)

    sets = solved.filter("n_solutions = 1").select("payment_id", F.explode("transaction_ids").alias("transaction_id"))
    claims = sets.unionByName(matches.filter("outcome = 'matched'").select("payment_id", "transaction_id"))
    disputed = claims.groupBy("transaction_id").agg(F.count("*").alias("n")).filter("n > 1")
    losers = sets.join(disputed, "transaction_id", "left_semi").select("payment_id", F.lit(True).alias("disputed")).distinct()
    matched = (F.col("n_solutions") == 1) & F.col("disputed").isNull()
    return lost.drop("transaction_id", "outcome").join(solved, "payment_id", "left").join(losers, "payment_id", "left").select(
        "payment_id", "customer_id", "currency", "amount_paid", "payment_date",
        F.when(F.coalesce("n_solutions", F.lit(0)) == 0, "none").when(matched, "matched").otherwise("ambiguous").alias("outcome"),
        F.when(matched, F.col("transaction_ids")).alias("transaction_ids"),
    )
