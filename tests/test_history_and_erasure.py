"""Versions with their periods, and erased customers, on records made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from arrears.operators.record_history import HISTORY_COLUMNS, RecordHistory, field_values, state_at
from arrears.plans import jobs
from tests.helpers import land, pay, spark_rows, tx


def history_of(df):
    return {(r["record_id"], r["version_no"]): (r["status"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["changed"]) for r in df.collect()}


def test_values_are_compared_as_json(spark):
    pairs = {('{"a":1,"b":{"x":1,"y":2}}', '{"b":{"y":2,"x":1},"a":1.0}'): True, ('{"a":1}', '{"a":"1"}'): False, ('{"a":null}', "{}"): False, ('{"a":1e2}', '{"a":100}'): True}
    rows = spark.createDataFrame([(*p,) for p in pairs], "a string, b string")
    texts = rows.select("a", "b", *[F.array_sort(F.map_entries(field_values(F.col(c)))).alias(f"v{c}") for c in "ab"]).collect()
    assert {(r["a"], r["b"]): r["va"] == r["vb"] for r in texts} == pairs


def test_versions_close_and_follow(spark, tmp_path):
    first, paid = tx("a", "t1"), tx("a", "t1", status="completed")
    reordered = json.dumps(dict(reversed(json.loads(paid).items())))
    one = land(spark, str(tmp_path / "one"), [("a", first), ("c", paid), ("c", tx("b", "", status="x")), ("c", "{broken")], [("a", pay("a", "t1", "p1", "2024-10-01", status="processing"))])
    store = str(tmp_path / "store")
    key = ("t1", 1)
    history = history_of(jobs.record_history(spark, one, store))
    assert history == {key: ("pending", 0, 1, []), ("t1", 2): ("completed", 1, None, ["status"]), ("p1", 1): ("processing", 0, None, [])}
    again = jobs.record_history(spark, one, store)
    assert history_of(again) == history

    # A later file adds a version, a known body adds none, and a file that lands late goes between.
    extra = json.loads(paid) | {"note": None}
    extra.pop("currency")
    records = [("a", first), ("c", paid), ("b", tx("a", "t1", amount="1000.0")), ("d", json.dumps(extra)), ("e", first), ("f", reordered)]
    two = land(spark, str(tmp_path / "two"), records, [("a", pay("a", "t1", "p1", "2024-10-01", status="processing"))])
    fresh = jobs.record_history(spark, two).filter("dataset = 'transactions'")
    assert history_of(fresh) == {
        key: ("pending", 0, 1, []), ("t1", 2): ("pending", 1, 2, ["amount"]), ("t1", 3): ("completed", 2, 3, ["amount", "status"]),
        ("t1", 4): ("completed", 3, 5, ["currency", "note"]), ("t1", 5): ("completed", 5, None, ["currency", "note"]),
    }
    moment = F.lit(dt.datetime(2025, 1, 1, 2, 30)).cast("timestamp")
    assert [r["version_no"] for r in state_at(fresh, moment).collect()] == [3]
    merged = jobs.merge_transaction_versions(spark, two).first()
    last = fresh.orderBy(F.desc("version_no")).first()
    assert (merged["current_file"], merged["status"], merged["n_versions"]) == (last["source_file"], last["status"], last["version_no"])


def test_files_applied_in_steps_give_the_same_history(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    files = jobs.load_feeds(spark, root).feed_files.filter("dataset = 'payments'")
    history = RecordHistory(spark, str(tmp_path / "store"), "payments")
    for part in (1, 0, 2, 1):  # out of order, and one part twice
        history.apply(jobs.ingested(spark, root).parsed_payments, files.filter(F.crc32("source_file") % 3 == part))
    whole = jobs.record_history(spark, root).filter("dataset = 'payments'").select(*HISTORY_COLUMNS)
    assert spark_rows(history.read().select(*HISTORY_COLUMNS)) == spark_rows(whole)
