"""Results on a few hand-built records, and what the jobs do about odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrears.functions.records import object_value, parse_body
from arrears.functions.typing import to_money
from arrears.plans import jobs
from tests.helpers import land, pay, tx

BODIES = {
    '{"a":1}': True, '\n\t{"a":1} \n': True, '{"a":[{"b":1}]}': True,
    '{"a":1} x': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1}] x': False, '{"a":1}] x}': False,
    '[{"a":1}]': False, "null": False, "": False, '{"a":': False,
}


def test_a_body_is_one_object_and_nothing_else(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    found = rows.select("body", object_value(F.col("body"), parse_body(F.col("body"))).isNotNull()).collect()
    assert dict(map(tuple, found)) == BODIES


def test_amounts_are_rounded_once(spark):
    want = {"10.004999999999999": "10.00", "10.005": "10.01", "299.99999999999994": "300.00", "-1.005": "-1.01", "1E3": "1000.00", ".5": "0.50"}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", to_money(F.col("t")).cast("string")).collect()
    assert dict(map(tuple, rows)) == want


def test_a_final_line_break_is_part_of_a_value(spark, tmp_path):
    root = land(spark, str(tmp_path / "in"), [tx("cust_00000001\n", "txn_000000000001", td="2024-09-01\n")], [pay("c", "t", "p", "2024-10-01")])
    dates = {r["field"]: r["form"] for r in jobs.parse_dates(spark, root).filter("dataset = 'transactions'").collect()}
    assert dates == {"transaction_date": "invalid", "due_date": "date"}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Customers a (late), b (on time) and c (first seen in March); one payment file sent twice."""
    transactions = [tx("a", "t1", td="2024-03-01", dd="2024-03-31"), tx("b", "t2", td="2024-03-05", dd="2024-04-04"), tx("c", "t3", td="2024-03-20", dd="2024-12-01", amount=50.0)]
    payments = [("1", pay("a", "t1", "p1", "2024-05-10")), ("1", pay("b", "t2", "p2", "2024-04-01")), ("2", pay("a", "t1", "p1", "2024-05-10")), ("2", pay("b", "t2", "p2", "2024-04-01"))]
    return land(spark, str(tmp_path_factory.mktemp("small") / "in"), transactions, payments)


def test_evaluation_date_and_changes(spark, small):
    late = {d: {r["customer_id"] for r in jobs.customer_delinquency(spark, small, d).filter("inadimplente").collect()} for d in ("2024-06-30", "2024-12-31")}
    assert late == {"2024-06-30": {"a"}, "2024-12-31": {"c"}}
    changes = jobs.delinquency_changes(spark, small, dt.date(2024, 6, 30)).collect()
    assert {(r["customer_id"], r["transition"]) for r in changes} == {("a", "cured"), ("c", "new_delinquent")}


def test_a_file_sent_again_is_found(spark, small):
    rows = jobs.resent_files(spark, small).collect()
    assert [(r["source_file"], r["original_file"], r["n_records"]) for r in rows] == [("landing/payments/2", "landing/payments/1", 2)]


def test_role_views_and_column_tags(spark, small):
    report = {(r["dataset"], r["column_name"]): (r["access"], r["n_rows"], r["n_values"], r["n_distinct"]) for r in jobs.publish_role_views(spark, small).collect()}
    assert report == {
        ("payments", "payment_id"): ("read", 2, 2, 2), ("payments", "customer_id"): ("token", 2, 2, 2),
        ("payments", "metadata.ip_address"): ("mask", 2, 0, 0), ("transactions", "payment_terms"): ("read", 3, 3, 1),
    }
    assert spark.table("payments_clerk").columns == ["payment_id", "customer_id", "ip_address"]
    jobs.publish_tables(spark, small).collect()
    assert spark.table("payments").schema["customer_id"].metadata == {"sensitivity": "internal", "allowed_roles": ["clerk"]}


def test_a_run_without_violations_or_quarantine(spark, tmp_path):
    root = land(spark, str(tmp_path / "in"), [tx("a", "t1")], [pay("a", "t1", "p1", "2024-09-20")])
    assert jobs.delinquency_run(spark, root).first()["n_violations"] == 0
    counts = {r["table_name"]: r["n_rows"] for r in jobs.publish_tables(spark, root).collect()}
    assert len(counts) == 8 and counts["quarantine"] == counts["violations"] == 0 and counts["raw_records"] == 2


def test_new_files_are_noticed_and_earlier_results_stay_readable(spark, tmp_path):
    root = land(spark, str(tmp_path / "in"), [tx("a", "t1", td="2024-03-01", dd="2024-03-31")], [pay("a", "t1", "p1", "2024-05-10")])
    first, again = jobs.delinquency_features(spark, root), jobs.delinquency_features(spark, root)
    assert first.collect() == again.collect() == first.collect()
    assert jobs.ingest_transactions(spark, root).count() == 1
    land(spark, root, [("later", tx("b", "t2"))], [("later", pay("b", "t2", "p2", "2024-05-10"))], mode="append")
    assert jobs.ingest_transactions(spark, root).count() == 2


def test_secrets_have_no_default(spark, small, monkeypatch):
    secret = spark.conf.get("arrears.tokenSecret")
    monkeypatch.delenv("ARREARS_TOKEN_SECRET", raising=False)
    spark.conf.unset("arrears.tokenSecret")
    try:
        with pytest.raises(ValueError, match="tokenSecret"):
            jobs.pseudonymize_ids(spark, small)
    finally:
        spark.conf.set("arrears.tokenSecret", secret)


def test_the_model_is_better_than_chance(spark, data_dir):
    from arrears.operators.ml import area_under_roc

    assert area_under_roc(jobs.predict_delinquency(spark, f"{data_dir}/sf0.01")) >= 0.6
