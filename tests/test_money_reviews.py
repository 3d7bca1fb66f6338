"""Lump payments, money received, breaks in collections and private rates against plain versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.operators.breaks import best_split, collection_breaks
from arrears.operators.lump_payments import count_solutions, only_solution
from arrears.operators.private_release import noise
from arrears.plans import jobs
from tests.helpers import land, pay, tx


def test_sets_of_balances_equal_trying_all():
    rng = random.Random(5)
    seen = Counter()
    for _ in range(400):
        balances = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        amount = rng.randint(1, 90)
        sets = [s for n in range(len(balances) + 1) for s in itertools.combinations(range(len(balances)), n) if sum(balances[i] for i in s) == amount]
        found = count_solutions(balances, amount)
        assert found == min(len(sets), 2)
        seen[found] += 1
        if found == 1:
            assert tuple(only_solution(balances, amount)) == sets[0]
    assert min(seen[0], seen[1], seen[2]) > 20
    # Thousands of debts are settled after the first few.
    assert count_solutions([rng.randint(5_000, 5_000_000) for _ in range(20_000)], 4_000_000) == 2


def test_lump_payments(spark, tmp_path):
    debts = {"a": [100, 250, 370], "b": [100, 100, 50], "c": [10, 20, 70], "d": [5, 6], "e": [5] * 30}
    transactions = [tx(c, f"{c}{i}", amount=float(v)) for c, values in debts.items() for i, v in enumerate(values)]
    transactions.append(tx("a", "a9", amount=130.0, td="2024-12-01", dd="2024-12-31"))  # bought after the payment
    lost = {"p1": ("a", 350), "p2": ("b", 150), "p3": ("c", 30), "p4": ("c", 90), "p5": ("d", 12), "p6": ("e", 25), "p7": ("a", 100), "p8": ("x", 9)}
    payments = [pay(c, "unknown", p, "2024-11-01", amount=float(v)) for p, (c, v) in lost.items()]
    found = {r["payment_id"]: (r["outcome"], r["transaction_ids"]) for r in jobs.lump_payments(spark, land(spark, str(tmp_path / "in"), transactions, payments)).collect()}
    assert found == {
        "p1": ("ambiguous", None),  # its debt a0 is what p7 settles
        "p2": ("ambiguous", None),  # either of two equal debts
        "p3": ("ambiguous", None), "p4": ("ambiguous", None),  # both claim c1
        "p5": ("none", None), "p6": ("ambiguous", None), "p8": ("none", None),
    }
    alone = land(spark, str(tmp_path / "alone"), transactions, payments[:1])
    assert [(r["outcome"], r["transaction_ids"]) for r in jobs.lump_payments(spark, alone).collect()] == [("matched", ["a0", "a1"])]


def test_received_money(spark, tmp_path):
    transactions = [tx("a", "t1", amount=100.0), tx("a", "t2", amount=100.0, status="cancelled")]
    payments = [
        pay("a", "t1", "p1", "2024-10-01", amount=70.0), pay("a", "t1", "p2", "2024-10-02", amount=50.0), pay("a", "t1", "p2", "2024-10-02", amount=50.0),
        pay("a", "t2", "p3", "2024-10-02", amount=5.0), pay("a", "t1", "p4", "2025-02-02", amount=6.0), pay("a", "t1", "p5", "2024-10-02", amount=7.0, status="failed"),
        pay("a", "t1", "p6", "2024-10-02", amount=8.0, status="processing"), pay("a", "gone", "p7", "2024-10-02", amount=9.0, currency=" usd"),
        pay("a", "t1", None, "2024-10-02", amount=1.0, currency=None), pay("a", "t1", None, "2024-10-03", amount=1.5, currency=""), pay("a", "t1", "p8", "2024-10-02", amount=-4.0),
    ]
    found = {(r["currency"], r["state"]): (r["n_payments"], str(r["amount"])) for r in jobs.received_money(spark, land(spark, str(tmp_path / "in"), transactions, payments)).collect()}
    assert found == {
        ("BRL", "applied"): (2, "100.00"), ("BRL", "excess"): (1, "20.00"), ("BRL", "not_collectible"): (1, "5.00"), ("BRL", "later"): (1, "6.00"),
        ("BRL", "failed"): (1, "7.00"), ("BRL", "processing"): (1, "8.00"), ("USD", "rejected"): (1, "9.00"), (None, "rejected"): (2, "2.50"),
    }


def test_no_money_is_lost(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    total = jobs.received_money(spark, root).agg(F.sum("amount")).first()[0]
    assert total == jobs.ingested(spark, root).typed_payments.filter("amount_paid > 0").agg(F.sum("amount_paid")).first()[0] > Decimal(0)


def plain_split(days: list[float], least: int) -> list[int]:
    """The cheapest split by trying all."""
    n = len(days)
    v = sum((b - a) ** 2 for a, b in zip(days, days[1:])) / (n - 1) / 2
    tried = []
    for k in range(n // least):
        for breaks in itertools.combinations(range(1, n), k):
            ends = [0, *breaks, n]
            if all(b - a >= least for a, b in zip(ends, ends[1:])):
                cost = sum(float(np.var(days[a:b])) * (b - a) for a, b in zip(ends, ends[1:])) + 2 * v * math.log(n) * (k + 1)
                tried.append((round(cost, 6), k, [0, *breaks]))
    return min(tried)[2]


def test_splits_equal_trying_all():
    rng = np.random.default_rng(3)
    several = 0
    for _ in range(150):
        days = rng.integers(0, 4, rng.integers(6, 14))
        days = days + np.where(np.arange(len(days)) >= rng.integers(2, 9), rng.integers(0, 12), 0)
        least = int(rng.integers(2, 4))
        found = best_split(days.astype(float), least)
        assert found == (plain_split(days.tolist(), least) if np.ptp(days) else [0])
        assert found == best_split(days * 10.0, least)
        several += len(found) > 1
    assert several > 20


def test_planted_breaks_are_found(spark):
    rng = random.Random(1)
    rows = []
    for day in range(300):
        level = 1000 if day < 100 else 3000 if day < 220 else 1500
        rows += [("BRL", "completed", dt.date(2024, 1, 1) + dt.timedelta(day), Decimal(level + rng.randint(-200, 200)))] * (day != 50)
    rows += [(None, "completed", dt.date(2024, 5, 5), Decimal(3)), ("USD", "failed", dt.date(2024, 5, 5), Decimal(3)), ("USD", "completed", dt.date(2025, 5, 5), Decimal(3))]
    payments = spark.createDataFrame(rows, "currency string, status string, payment_date date, amount_paid decimal(18,2)")
    found = sorted((tuple(r)[:5] for r in collection_breaks(payments, "2024-12-31").collect()), key=str)
    begin = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in (0, 100, 220, 300)]
    want = [("BRL", n + 1, a, b - dt.timedelta(1), (b - a).days) for n, (a, b) in enumerate(zip(begin, begin[1:]))]
    assert found == sorted([*want, (None, 1, dt.date(2024, 5, 5), dt.date(2024, 5, 5), 1)], key=str)


def test_noise_has_the_stated_distribution():
    draws = Counter(noise(0.5) for _ in range(40_000))
    a = math.exp(-0.5)
    for k in range(-4, 5):
        assert draws[k] / 40_000 == pytest.approx((1 - a) / (1 + a) * a ** abs(k), abs=0.01)


def test_private_rates(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    customers = jobs.customer_delinquency(spark, root)
    exact = customers.filter("inadimplente").count(), customers.filter("not inadimplente").count()
    for _ in range(2):
        rows = jobs.private_rates(spark, root, epsilon=2.0, releases=str(tmp_path / "releases")).collect()
        assert Counter(r["breakdown"] for r in rows) == {"channel": 5, "product_category": 8}
        assert {r["epsilon_spent"] for r in rows} == {1.0}
        for breakdown, n in (("channel", 5), ("product_category", 8)):
            for column, total in zip(("n_delinquent", "n_current"), exact):
                assert abs(sum(r[column] for r in rows if r["breakdown"] == breakdown) - total) <= 15 * n
    kept = spark.read.parquet(str(tmp_path / "releases"))
    assert kept.select("release").distinct().count() == 2 and kept.count() == 26
