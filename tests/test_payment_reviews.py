"""Tests of late payment, double payments and time to pay against plain versions on small data."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from arrears.operators.drivers import chi_square_tail
from arrears.plans import jobs
from tests.helpers import land, pay, tx


def test_chi_square_tail():
    # From published tables: critical values at 5 and 1 percent.
    for freedom, five, one in ((1, 3.841, 6.635), (2, 5.991, 9.210), (5, 11.070, 15.086), (10, 18.307, 23.209)):
        assert chi_square_tail(five, freedom) == pytest.approx(0.05, abs=2e-4)
        assert chi_square_tail(one, freedom) == pytest.approx(0.01, abs=1e-4)
    assert chi_square_tail(0.0, 3) == 1.0 and 0 <= chi_square_tail(5000.0, 19) < 1e-300


def test_drivers_of_a_two_by_two_table(spark, tmp_path):
    """Of 10 book sales 8 are late, of 10 toy sales 3: chi-square 5.0505, one degree of freedom."""
    transactions, payments = [], []
    for i in range(20):
        toy, late = i >= 10, i < 8 or i >= 17
        transactions.append(tx("c", f"t{i}", metadata={"product_category": "toys" if toy else "books", "channel": None}))
        payments.append(pay("c", f"t{i}", f"p{i}", "2024-11-20" if late else "2024-09-20", payment_method="pix" if late else "cash"))
    root = land(spark, str(tmp_path / "in"), transactions, payments)
    found = {r["attribute"]: tuple(r)[1:] for r in jobs.delinquency_drivers(spark, root).collect()}
    assert len(found) == 8
    assert found["product_category"] == pytest.approx((20, 2, 5.0505, 0.02462, 0.50252), abs=1e-4)
    assert found["channel"] == (20, 1, None, None, None)
    assert found["payment_method"][:3] == pytest.approx((20, 2, 20.0))
    empty = jobs.delinquency_drivers(spark, root, "2020-01-01").collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, None, None, None)}


def test_model_groups(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    groups = jobs.backtest_delinquency_model(spark, root).orderBy("group_no").collect()
    features = jobs.delinquency_features(spark, root)
    sizes = [g["n_customers"] for g in groups]
    assert [g["group_no"] for g in groups] == list(range(1, 11))
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1 and sum(sizes) == features.count()
    assert sum(g["n_delinquent"] for g in groups) == features.filter("label").count()
    assert all(a["mean_probability"] >= b["mean_probability"] for a, b in zip(groups, groups[1:]))
    assert len({g["auc"] for g in groups}) == 1 and 0 < groups[0]["auc"] <= 1


def test_time_to_pay_equals_a_plain_estimate(spark, data_dir):
    root, as_of = f"{data_dir}/sf0.001", dt.date(2024, 12, 31)
    terms = defaultdict(list)
    for r in jobs.settle_transactions(spark, root).collect():
        terms[(r["due_date"] - r["transaction_date"]).days].append((((r["settled_date"] or as_of) - r["transaction_date"]).days, r["settled_date"] is not None))
    want = {}
    for term, debts in terms.items():
        share = 1.0
        for day, n in sorted(Counter(d for d, paid in debts if paid).items()):
            at_risk = sum(d >= day for d, _ in debts)
            share *= 1 - n / at_risk
            want[term, day] = (at_risk, n, pytest.approx(share))
    assert {(r["terms_days"], r["day"]): tuple(r)[2:] for r in jobs.time_to_pay(spark, root).collect()} == want


def test_double_payments_equal_comparing_all(spark, data_dir, tmp_path):
    payments = [pay("a", "t1", f"p{i}", f"2024-10-{d:02}", amount=a, status=s) for i, (d, a, s) in enumerate([(1, 10.0, "completed"), (2, 10.0, "completed"), (2, 10.0, "completed"), (9, 10.0, "completed"), (17, 10.0, "completed"), (3, 11.0, "completed"), (4, 11.0, "failed")])]
    root = land(spark, str(tmp_path / "in"), [tx("a", "t1")], payments)
    for folder in (root, f"{data_dir}/sf0.001"):
        accepted = sorted((r for r in jobs.ingest_payments(spark, folder).collect() if r["status"] == "completed"), key=lambda r: (r["payment_date"], r["payment_id"]))
        like, want = defaultdict(list), {}
        for r in accepted:
            earlier = like[r["customer_id"], r["currency"], r["amount_paid"]]
            near = [e for e in earlier if (r["payment_date"] - e["payment_date"]).days <= 7]
            if near:
                want[r["payment_id"]] = (near[-1]["payment_id"], (r["payment_date"] - near[-1]["payment_date"]).days, near[-1]["transaction_id"] == r["transaction_id"])
            earlier.append(r)
        found = jobs.double_payments(spark, folder).collect()
        assert {r["payment_id"]: (r["original_id"], r["days_apart"], r["same_transaction"]) for r in found} == want
