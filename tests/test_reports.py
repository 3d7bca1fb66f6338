"""Reports over a handful of records whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from arrears.plans import jobs
from tests.helpers import land, pay, tx

SHOP = {"product_category": "books", "sales_rep": "rep_001", "channel": "store"}
TRANSACTIONS = [
    tx("a", "t1"), tx("a", "t2", amount=3000.0), tx("b", "t3", amount=20000.0, metadata=SHOP), tx("b", "t4", td="invalid-date"),
    tx("c", "t5", amount=None, metadata=SHOP | {"channel": "kiosk"}), tx("c", "t6", td="invalid-date", dd="soon"),
]
# A made-up browser and address.
SEEN = {"processor": "acme", "fee_amount": 1.0, "reference_number": "ref_123456", "ip_address": "10.1.2.3", "user_agent": "Browser/5.0 (X)"}
# Paid 50 days late, 11 days early and on the due date; t3 stays open, 91 days past due.
PAYMENTS = [pay("a", "t1", "p1", "2024-11-20", metadata=SEEN), pay("a", "t2", "p2", "2024-09-20", amount=3000.0), pay("b", "t4", "p3", "2024-10-01"), '{"payment_id": "p4']


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    return land(spark, str(tmp_path_factory.mktemp("reports") / "in"), TRANSACTIONS, PAYMENTS)


def rows(df, *columns: str) -> set[tuple]:
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_raw_records(spark, root):
    landed = {("transactions", i, body) for i, body in enumerate(TRANSACTIONS)} | {("payments", i, body) for i, body in enumerate(PAYMENTS)}
    assert rows(jobs.land_raw_records(spark, root), "dataset", "record_no", "raw_json") == landed


def test_record_checks(spark, root):
    september, october = dt.date(2024, 9, 1), dt.date(2024, 10, 1)
    repaired = rows(jobs.repair_dates(spark, root), "transaction_id", "transaction_date", "due_date", "terms_days", "repaired_field", "repairable")
    assert repaired == {("t4", september, october, 30, "transaction_date", True), ("t6", None, None, 30, None, False)}
    outside = rows(jobs.check_domains(spark, root).filter("field NOT LIKE '%_id'"), "dataset", "record_no", "field", "bad_value")
    assert outside == {("transactions", 4, "metadata.channel", "kiosk")}
    assert jobs.check_domains(spark, root).count() == 1 + 2 * 6 + 3 * 3  # no ID has the usual form
    defects = {("transactions", "bad_amount", 1, 1 / 6), ("transactions", "bad_date", 1, 1 / 6), ("payments", "malformed", 1, 1 / 4)}
    assert rows(jobs.quality_report(spark, root), "dataset", "reason", "n_records", "rate") == defects
    late = {("transactions", "over_90", 4, 122), ("payments", "over_90", 2, 103), ("payments", "31_90", 1, 42)}
    assert rows(jobs.late_arrival_report(spark, root), "dataset", "bucket", "n_records", "max_lateness") == late


def test_accepted_tables(spark, root):
    shares = {(r["attribute"], r["observed_value"]): (r["observed_count"], r["observed_share"], r["difference"]) for r in jobs.distribution_check(spark, root).collect()}
    assert len(shares) == 10
    assert shares["tier", "low"] == pytest.approx((2, 0.5, -0.2)) and shares["currency", "BRL"] == pytest.approx((4, 1.0, 0.15)) and shares["status", "refunded"] == pytest.approx((0, 0.0, -0.02))
    profile = {(r["dataset"], r["column_name"]): tuple(r)[2:] for r in jobs.profile_columns(spark, root).collect()}
    assert profile["transactions", "amount"] == (4, 0, 3, "1000.00", "20000.00")
    assert profile["transactions", "transaction_date"] == (4, 0, 1, "2024-09-01", "2024-09-01")
    assert profile["payments", "ip_address"] == (3, 2, 1, "10.1.2.3", "10.1.2.3")
    masked = {r["payment_id"]: tuple(r)[1:] for r in jobs.mask_payments(spark, root).collect()}
    assert masked["p1"] == ("10.1.2.0", "Browser/5.0", "ref_****56") and masked["p2"][:2] == (None, None)


def test_delays(spark, root):
    delays = {("31_60", "payment", "BRL", 1, Decimal(1000)), ("not_late", "payment", "BRL", 2, Decimal(4000)), ("61_120", "open_balance", "BRL", 1, Decimal(20000))}
    assert rows(jobs.delay_distribution(spark, root), "bucket", "kind", "currency", "n_events", "total_amount") == delays
    assert rows(jobs.days_late_quantiles(spark, root)) == {("BRL", "pix", 3, 0, 50, 50)}
    tiers = {r["tier"]: (r["n_transactions"], r["n_violating"], r["violation_rate"], r["correlation"]) for r in jobs.delinquency_by_amount(spark, root).collect()}
    # Amounts 1000, 3000, 20000, 1000 against late, not late, late, not late.
    correlation = (21000 - 2 * 6250) / (4 * 0.5 * (((2 * 1000**2 + 3000**2 + 20000**2) / 4 - 6250**2) ** 0.5))
    assert {t: v[:3] for t, v in tiers.items()} == {"low": (2, 1, 0.5), "high": (1, 0, 0.0), "very_high": (1, 1, 1.0)}
    assert all(v[3] == pytest.approx(correlation) for v in tiers.values())
    cube = {(r["rollup"], r["channel"]): (r["n_transactions"], r["n_violating"], r["open_balance"]) for r in jobs.delinquency_cube(spark, root).filter("rollup >= 6").collect()}
    assert cube == {(7, None): (4, 2, Decimal(20000)), (6, "online"): (3, 1, Decimal(0)), (6, "store"): (1, 1, Decimal(20000))}


def test_statements(spark, root):
    statements = {r["customer_id"]: (r["n_open"], [(t["transaction_id"], t["balance"], t["settled_date"]) for t in r["transactions"]]) for r in jobs.customer_statement(spark, root).collect()}
    assert statements == {
        "a": (0, [("t1", Decimal(0), dt.date(2024, 11, 20)), ("t2", Decimal(0), dt.date(2024, 9, 20))]),
        "b": (1, [("t3", Decimal(20000), None), ("t4", Decimal(0), dt.date(2024, 10, 1))]),
    }
    assert rows(jobs.statement_lines(spark, root), "customer_id", "transaction_id") == {("a", "t1"), ("a", "t2"), ("b", "t3"), ("b", "t4")}
