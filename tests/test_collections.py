"""Collection curves, matches for lost payments, restated rates and the field inventory on small records."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from arrears.plans import jobs
from tests.helpers import land, pay, tx


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    transactions = [
        tx("a", "t1", td="2024-08-01", dd="2024-09-10", amount=100.0), tx("b", "t2", td="2024-08-05", dd="2024-09-20", amount=300.0),
        tx("c", "t3", amount=70.0), tx("d", "t4", amount=50.0), tx("d", "t5", amount=50.0), ("z-late", tx("e", "t6", td="2024-01-05", dd="2024-01-20", amount=10.0)),
    ]
    payments = [
        pay("a", "t1", "p1", "2024-08-20", amount=100.0), pay("b", "t2", "p2", "2024-11-05", amount=60.0),
        pay("c", "gone", "p3", "2024-10-01", amount=70.0), pay("d", "gone", "p4", "2024-10-01", amount=50.0), pay("a", "gone", "p5", "2024-10-01", amount=1.0),
    ]
    return land(spark, str(tmp_path_factory.mktemp("collections") / "in"), transactions, payments)


def test_collection_curves(spark, root):
    rows = jobs.collection_curves(spark, root).filter("due_month = '2024-09-01'").orderBy("months_after").collect()
    assert [(r["months_after"], r["billed"], r["collected"], r["share"]) for r in rows] == [
        (0, Decimal("400.00"), Decimal("100.00"), 0.25), (1, Decimal("400.00"), Decimal("100.00"), 0.25),
        (2, Decimal("400.00"), Decimal("160.00"), 0.4), (3, Decimal("400.00"), Decimal("160.00"), 0.4),
    ]
    assert jobs.collection_curves(spark, root, "2024-09-29").filter("due_month = '2024-09-01'").isEmpty()


def test_lost_payments(spark, root):
    found = {r["payment_id"]: (r["n_candidates"], r["outcome"], r["transaction_id"]) for r in jobs.match_orphan_payments(spark, root).collect()}
    assert found == {"p3": (1, "matched", "t3"), "p4": (2, "ambiguous", None), "p5": (0, "none", None)}


def test_release_groups_are_large_enough(spark, root, data_dir):
    everybody = jobs.anonymized_release(spark, root, k=1)
    assert {r["level"] for r in everybody.collect()} == {0}
    found = [tuple(r) for r in jobs.anonymized_release(spark, root, k=4).collect()]
    # No month has debts of four customers, so the groups are merged until months are left out.
    assert found == [(3, "BRL", "low", None, None, None, 6, 5)]
    large = f"{data_dir}/sf0.01"
    released = jobs.anonymized_release(spark, large).agg({"n_transactions": "sum"}).first()[0]
    assert 0 < released <= jobs.settle_transactions(spark, large).count()


def test_restated_rates(spark, tmp_path):
    folder = land(spark, str(tmp_path / "in"), [tx("a", "t1", td="2024-01-05", dd="2024-01-10")], [pay("a", "t1", "p1", "2024-01-09")])
    rows = jobs.delinquency_restatement(spark, folder).orderBy("as_of").collect()
    # Everything arrived in 2025, so nothing could be reported in 2024.
    assert [r["reported_customers"] for r in rows] == [0] * 12 and rows[0]["reported_pct"] is None
    assert [r["restated_customers"] for r in rows] == [1] * 12 and [r["n_changed"] for r in rows] == [1] * 12


def test_field_inventory(spark, tmp_path):
    odd = json.dumps({"transaction_id": 5, "metadata": {"a.b": {"c": None}}, "new": [1]})
    folder = land(spark, str(tmp_path / "in"), [odd, odd[:-1]], [pay("a", "t", "p", "2024-01-09")])
    found = {(r["path"], r["json_type"]): (r["n_records"], r["known"]) for r in jobs.schema_inventory(spark, folder).filter("dataset = 'transactions'").collect()}
    assert found == {
        ("transaction_id", "number"): (1, False), ("metadata", "object"): (1, True), ("metadata.a.b", "object"): (1, False),
        ("metadata.a.b.c", "null"): (1, False), ("new", "array"): (1, False),
    }
    first = jobs.schema_inventory(spark, folder).first()["first_arrived_at"]
    assert first == dt.datetime(2025, 1, 1)
