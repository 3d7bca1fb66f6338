"""Rule boundaries on hand-built records.

Every record below is made up for this test.  Dates are 2024 unless stated and
the evaluation date is 2024-12-31, so the period runs from 2024-07-01 to
2024-12-31.  By default a customer has one pending BRL 1000.00 transaction
dated 09-01, due 10-01 on 30-day terms, and payments are completed.
"""

import datetime as dt
import json

import pytest

from arrears.plans import jobs
from tests.helpers import pay, tx


TRANSACTIONS = [
    tx("c01", "t01"), tx("c02", "t02"), tx("c03", "t03"),
    tx("c04", "t04a", td="2024-01-10", dd="2024-02-09"), tx("c04", "t04"),
    tx("c05", "t05a", td="2024-01-10", dd="2024-02-09"), tx("c05", "t05"),
    tx("c06", "t06"), tx("c07", "t07"), tx("c08", "t08"), tx("c09", "t09"), tx("c10", "t10"),
    tx("c11", "t11", status="cancelled"),
    tx("c12", "t12", td="2024-04-01", dd="2024-05-01"),
    tx("c13", "t13", td="2024-04-01", dd="2024-05-01"),
    tx("c14", "t14", td="2024-12-15", dd="2025-01-14"),
    tx("c15", "t15", td="2024-11-01", dd="2024-12-01"),
    tx("c16", "t16", amount="1000.00", dd="invalid-date"),
    tx("c17", "t17", amount=None),
    tx("c18", "t18", amount=-1000.0),
    tx("c19", "t19"),
    tx("c20", "t20", status="refunded"),
]
PAYMENTS = [
    pay("c01", "t01", "p01", "2024-10-01"), pay("c02", "t02", "p02", "2024-10-16"), pay("c03", "t03", "p03", "2024-10-17"),
    pay("c04", "t04a", "p04a", "2024-02-01"), pay("c04", "t04", "p04", "2024-10-31"),
    pay("c05", "t05a", "p05a", "2024-02-09"), pay("c05", "t05", "p05", "2024-11-01T00:00:00"),
    pay("c06", "t06", "p06", "2024-11-01"),
    pay("c08", "t08", "p08a", "2024-09-20", amount=700.0), pay("c08", "t08", "p08b", "2024-11-15", amount=299.99999999999994),
    pay("c09", "t09", "p09", "2024-09-20", status="failed"),
    pay("c10", "t10", "p10", "2024-09-20", amount=1150.0),
    pay("c12", "t12", "p12", "2024-06-30"), pay("c13", "t13", "p13", "2024-07-01"),
    pay("c15", "t15", "p15", "2025-01-10"), pay("c16", "t16", "p16", "2024-10-21"),
    pay("c18", "t18", "p18", "2024-10-01"), pay("c19", "t19", "p19", "invalid-date"),
    pay("c20", "t20", "p20", "2024-11-15"), pay("c99", "t99", "p99", "2024-10-01"),
]
ARRIVAL = dt.datetime(2025, 1, 2, 8, 0, 0)


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    tx_rows = [("landing/transactions/a.json", i, b) for i, b in enumerate(TRANSACTIONS)]
    pay_rows = [("landing/payments/b.json", i, b) for i, b in enumerate(PAYMENTS)]
    feed = "source_file string, record_no int, body string"
    spark.createDataFrame(tx_rows, feed).write.parquet(str(root / "transaction_feed.parquet"))
    spark.createDataFrame(pay_rows, feed).write.parquet(str(root / "payment_feed.parquet"))
    spark.createDataFrame(
        [("landing/transactions/a.json", "transactions", ARRIVAL, len(tx_rows)),
         ("landing/payments/b.json", "payments", ARRIVAL, len(pay_rows))],
        "source_file string, dataset string, arrived_at timestamp, declared_records int",
    ).write.parquet(str(root / "feed_files.parquet"))
    return str(root)


EXPECTED = {  # customer: (criterion_1, criterion_2, worst violation in days or None)
    "c01": (False, False, None), "c02": (False, False, None), "c03": (False, True, 16),
    "c04": (False, True, 30), "c05": (True, True, 31), "c06": (False, True, 31),
    "c07": (True, True, 91), "c08": (False, True, 45), "c09": (True, True, 91),
    "c10": (False, False, None), "c12": (False, False, None), "c13": (False, True, 61),
    "c14": (False, False, None), "c15": (False, True, 30), "c16": (False, True, 20),
    "c19": (False, False, None),
}


def test_classification(spark, golden_root):
    got = {
        r["customer_id"]: (r["criterion_1"], r["criterion_2"], r["max_days_late"])
        for r in jobs.customer_delinquency(spark, golden_root).collect()
    }
    assert got == EXPECTED
    rate = jobs.delinquency_rate(spark, golden_root).first()
    assert (rate["n_customers"], rate["n_delinquent"]) == (16, 10)
    assert rate["pct_delinquent"] == pytest.approx(62.5)


def test_quarantine_reasons(spark, golden_root):
    q = {(r["dataset"], json.loads(r["raw_json"]).get("transaction_id")): r["reasons"] for r in jobs.quarantine_records(spark, golden_root).collect()}
    assert q[("transactions", "t17")] == ["bad_amount"]
    assert q[("transactions", "t18")] == ["bad_amount"]
    assert q[("payments", "t18")] == ["parent_rejected"]
    assert q[("payments", "t19")] == ["bad_date"]
    assert q[("payments", "t99")] == ["orphan"]
    assert len(q) == 5


def test_repair_and_coercion(spark, golden_root):
    t16 = jobs.ingest_transactions(spark, golden_root).filter("transaction_id = 't16'").first()
    assert str(t16["amount"]) == "1000.00"
    assert t16["due_date"] == dt.date(2024, 10, 1)
    assert "due_date_repaired" in t16["warnings"] and "amount_as_text" in t16["warnings"]
    p08 = jobs.ingest_payments(spark, golden_root).filter("payment_id = 'p08b'").first()
    assert str(p08["amount_paid"]) == "300.00"


def test_settlements(spark, golden_root):
    s = {r["transaction_id"]: r for r in jobs.settle_transactions(spark, golden_root).collect()}
    assert s["t08"]["balance"] == 0 and s["t08"]["settled_date"] == dt.date(2024, 11, 15)
    assert s["t10"]["balance"] < 0
    assert s["t19"]["evidence_incomplete"] is True
    assert s["t15"]["total_paid"] == 0 and s["t15"]["max_days_late"] == 30
    assert "t11" not in s and "t20" not in s and "t17" not in s


def test_violation_detail(spark, golden_root):
    rows = jobs.delinquent_customer_violations(spark, golden_root).collect()
    by = {(r["customer_id"], r["kind"]): r for r in rows}
    assert by[("c07", "open_balance")]["payment_id"] is None
    assert by[("c07", "open_balance")]["criterion_1"] is True
    assert by[("c06", "payment")]["criterion_1"] is False
    assert all(r["criterion_2"] for r in rows)
    assert {r["customer_id"] for r in rows} == {c for c, v in EXPECTED.items() if v[1]}


def test_apparent_rate_counts_orphans_and_cancellations(spark, golden_root):
    summary = jobs.dataset_summary(spark, golden_root).first()
    assert summary["n_transactions"] == 22
    # t07, t11, t14, t17 have no payment row; the orphan t99 makes subtraction give 3.
    assert summary["unpaid_by_subtraction"] == 22 - 19
    apparent = jobs.apparent_delinquency_rate(spark, golden_root).first()
    assert apparent["n_unpaid"] == 4
    assert apparent["pct_unpaid"] == pytest.approx(18.2)
