"""Laws the results obey on the test tables, whatever the data holds."""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from arrears.operators.versions import VersionStore, merge_versions
from arrears.plans import jobs
from arrears.plans.history import HistoryTable
from arrears.sources.feeds import load_feeds

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_every_feed_row_is_accounted_for(spark, root):
    i = jobs.ingested(spark, root)
    feeds = load_feeds(spark, root)
    counts = {(r["dataset"], r["state"]): r["n_rows"] for r in i.accounting.collect()}
    for dataset, feed in (("transactions", feeds.transaction_feed), ("payments", feeds.payment_feed)):
        total = sum(v for (d, _), v in counts.items() if d == dataset)
        assert total == feed.count()
    accepted = counts[("transactions", "accepted")] + counts[("payments", "accepted")]
    assert accepted == i.transactions.count() + i.payments.count()


def test_quarantine_reasons_are_never_empty_and_malformed_stands_alone(spark, root):
    q = jobs.quarantine_records(spark, root)
    assert q.filter(F.size("reasons") == 0).count() == 0
    assert q.filter(F.array_contains("reasons", "malformed") & (F.size("reasons") > 1)).count() == 0


def test_keys_are_unique(spark, root):
    for df, key in (
        (jobs.ingest_transactions(spark, root), ["transaction_id"]),
        (jobs.ingest_payments(spark, root), ["payment_id"]),
        (jobs.settle_transactions(spark, root), ["transaction_id"]),
        (jobs.customer_delinquency(spark, root), ["customer_id"]),
    ):
        assert df.count() == df.select(*key).distinct().count()


def test_criterion_1_implies_criterion_2(spark, root):
    c = jobs.customer_delinquency(spark, root)
    assert c.filter(F.col("criterion_1") & ~F.col("criterion_2")).count() == 0
    assert c.filter(F.col("inadimplente") != (F.col("criterion_1") | F.col("criterion_2"))).count() == 0


def test_amount_is_paid_plus_balance(spark, root):
    s = jobs.settle_transactions(spark, root)
    assert s.filter(F.col("amount") != F.col("total_paid") + F.col("balance")).count() == 0
    last = jobs.running_balance(spark, root).groupBy("transaction_id").agg(F.max_by("remaining", "seq").alias("last"))
    joined = last.join(s, "transaction_id")
    assert joined.filter(F.col("last") != F.col("balance")).count() == 0


def test_violations_match_customer_counts(spark, root):
    v = jobs.delinquent_customer_violations(spark, root).groupBy("customer_id").count()
    c = jobs.customer_delinquency(spark, root).filter("n_violations > 0")
    assert v.join(c, "customer_id").filter(F.col("count") != F.col("n_violations")).count() == 0
    assert v.count() == c.count()


def test_versions_resume_with_the_remaining_files(spark, root, tmp_path):
    feeds = load_feeds(spark, root)
    parsed = jobs.ingested(spark, root).parsed("payments")
    files = feeds.feed_files.filter("dataset = 'payments'").select("source_file").distinct()
    whole = sorted(merge_versions(VersionStore(spark, str(tmp_path / "a"), "payments"), parsed, feeds.feed_files).collect())
    # Two stops, files in no order, one of them applied twice, and a new store object each time.
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    for chosen in (part == 2, part == 0, part == 0):
        VersionStore(spark, str(tmp_path / "b"), "payments").apply(parsed, files.filter(chosen))
    again = VersionStore(spark, str(tmp_path / "b"), "payments")
    assert sorted(again.current().collect()) != whole
    assert sorted(merge_versions(again, parsed, feeds.feed_files).collect()) == whole
    stored = jobs.merge_payment_versions(spark, root, str(tmp_path / "b"))
    assert stored.count() == len(whole)
    assert again.applied().groupBy("source_file").count().filter("count > 1").isEmpty()


def test_role_views_deny_by_default(spark, root):
    analyst = jobs.role_view(spark, root, "analyst")
    assert "ip_address" not in analyst.columns and "user_agent" not in analyst.columns
    assert analyst.columns == [
        "payment_id", "transaction_id", "customer_id", "amount_paid", "currency", "payment_date",
        "payment_method", "payment_type", "status", "processor", "fee_amount", "reference_number",
    ]
    nobody = jobs.role_view(spark, root, "no_such_role")
    assert nobody.columns == []


def test_tokens_join_like_ids(spark, root):
    t = jobs.pseudonymize_ids(spark, root)
    i = jobs.ingested(spark, root)
    by_id = i.transactions.join(i.payments, "customer_id").count()
    tx_t = t.filter("dataset = 'transactions'").alias("a")
    pay_t = t.filter("dataset = 'payments'").alias("b")
    assert tx_t.join(pay_t, F.col("a.customer_token") == F.col("b.customer_token")).count() == by_id


def test_history_upsert_replaces_one_month(spark, data_dir, tmp_path):
    import datetime as dt

    root = f"{data_dir}/sf0.001"
    table = HistoryTable(spark, str(tmp_path / "history"))
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    table.upsert(jan, jobs.reconciled(spark, root, jan).customers)
    table.upsert(feb, jobs.reconciled(spark, root, feb).customers)
    first = sorted(table.read().collect())
    table.upsert(feb, jobs.reconciled(spark, root, feb).customers)
    assert sorted(table.read().collect()) == first


def test_trend_ends_at_the_default_rate(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    trend = {r["as_of"].isoformat(): r for r in jobs.monthly_delinquency_trend(spark, root).collect()}
    rate = jobs.delinquency_rate(spark, root).first()
    assert len(trend) == 12
    assert trend["2024-12-31"]["n_delinquent"] == rate["n_delinquent"]


def test_approximate_distinct_is_exact_for_small_groups(spark, root):
    approx = jobs.approx_distinct_customers(spark, root)
    pay = jobs.ingest_payments(spark, root).filter("status = 'completed'")
    exact = pay.groupBy(F.trunc("payment_date", "month").alias("pay_month"), "currency").agg(F.count_distinct("customer_id").alias("exact"))
    joined = approx.join(exact, [approx["pay_month"] == exact["pay_month"], approx["currency"].eqNullSafe(exact["currency"])])
    assert joined.filter(F.col("n_customers") != F.col("exact")).count() == 0
