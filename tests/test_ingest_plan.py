"""Typing moves typed values between tasks, not whole records."""

import re

from arrears.functions.typing import DATETIME_PATTERN
from arrears.operators.ingest import ingest, transaction_fields
from arrears.sources.feeds import load_feeds
from tests.helpers import land, pay, tx


def test_only_typed_values_are_shuffled(spark, tmp_path, capsys):
    root = land(spark, str(tmp_path), [tx("a", "t1")], [pay("a", "t1", "p1", "2024-11-20")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Staged tables are read back, so that each plan begins with the parsed columns.
        i = ingest(load_feeds(spark, root), lambda df, name: df.write.parquet(f"{tmp_path}/{name}") or spark.read.parquet(f"{tmp_path}/{name}"))
        i.parsed_transactions, i.transaction_bodies
        i.stage = lambda df, name: df
        i.typed_transactions.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any(re.search(r"\b(r|body)#", columns) for columns in moved)


def test_records_are_shuffled_once_to_find_their_latest_version(spark, tmp_path, capsys):
    root = land(spark, str(tmp_path), [tx("a", "t1"), tx("a", "t1", status="completed")], [pay("a", "t1", "p1", "2024-11-20")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        i = ingest(load_feeds(spark, root), lambda df, name: df.write.parquet(f"{tmp_path}/{name}") or spark.read.parquet(f"{tmp_path}/{name}"))
        i.parsed_transactions
        i.stage = lambda df, name: df
        latest = i.typed_transactions
        latest.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange\nInput \[\d+\]", capsys.readouterr().out)) == 1
    assert [(r["status"], r["n_versions"], r["n_rows"]) for r in latest.collect()] == [("completed", 2, 2)]


def test_each_date_of_a_transaction_is_read_once(spark, tmp_path, capsys):
    root = land(spark, str(tmp_path), [tx("a", "t1")], [pay("a", "t1", "p1", "2024-11-20")])
    i = ingest(load_feeds(spark, root), lambda df, name: df.write.parquet(f"{tmp_path}/{name}") or spark.read.parquet(f"{tmp_path}/{name}"))
    transaction_fields(i.parsed_transactions).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # Once for each date's value and once for the form that it is written in.
    assert plan.count(DATETIME_PATTERN) == 4
