"""Files of JSON arrays: which are sound, and that their layout and repetition don't matter."""

import datetime as dt
import json

from pyspark.sql import functions as F

from arrears.plans import jobs
from arrears.sources.arrays import FILE_SCHEMA, element_texts, feeds_of, is_sound, read_landing_folder, rejected_files
from tests.helpers import land, pay, tx


def test_sound_files(spark):
    texts = {"[]": 0, " [1, {}]\n": 2, "[[1]]": 1, '[{"a":"]"}]': 1, "[1": None, "[1]]": None, "[1] x": None, "[1][2]": None, "{}": None, "": None, "[1]] x]": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_sound(F.col("t")).alias("sound"))
    assert {r["t"]: len(element_texts(r["t"])) if r["sound"] else None for r in rows.collect()} == texts


def test_elements_keep_their_text():
    records = ['{"b":1.50,"a":[1e2,{"x , ]":"\\\\"}]}', '"a b, [c]\\""', "-0.0", "null", '{"é":{}}', "[]"]
    assert element_texts("\n[" + " ,\t".join(r.replace(":", " : ") for r in records) + " ] ") == records
    assert element_texts("[ ]") == [] and element_texts('[""]') == ['""']


def test_same_customers_as_single_records(spark, tmp_path):
    """A version is told by its text: keys in another order make a newer one, here as in the feeds."""
    old, new = tx("a", "t1"), tx("a", "t1", status="cancelled")
    again = json.dumps(dict(reversed(json.loads(old).items())))
    feed = land(spark, str(tmp_path / "feed"), [("1", old), ("2", new), ("3", again)], [pay("b", "t9", "p1", "2024-12-20")])
    at = dt.datetime(2025, 1, 1)
    rows = [(f"exports/transactions/{n}", "transactions", at + dt.timedelta(hours=n), f"[\n  {body}\n]") for n, body in enumerate((old, new, again))]
    single = sorted(jobs.customer_delinquency(spark, feed).collect())
    assert sorted(jobs.run_array_files(spark.createDataFrame(rows, FILE_SCHEMA), str(tmp_path / "run")).collect()) == single and len(single) == 1


def test_layout_and_repeated_files_change_nothing(spark, tmp_path):
    transactions = [json.loads(tx(c, f"t{c}")) for c in "abc"]
    payments = [json.loads(pay("a", "ta", "p1", "2024-12-20")), json.loads(pay("b", "tb", "p2", "2024-09-10"))]
    at = dt.datetime(2025, 1, 2)
    plain = [("exports/transactions/1", "transactions", at, json.dumps(transactions)), ("exports/payments/1", "payments", at, json.dumps(payments))]
    other = [(p, d, a, "\n" + json.dumps(json.loads(c), indent=4)) for p, d, a, c in plain]
    other += [("exports/payments/2", "payments", at + dt.timedelta(1), json.dumps(payments)), ("exports/payments/3", "payments", at, json.dumps(payments)[:-9])]
    results = []
    for n, rows in enumerate((plain, other)):
        files = spark.createDataFrame(rows, FILE_SCHEMA)
        results.append(sorted(jobs.run_array_files(files, str(tmp_path / f"run{n}")).collect()))
    assert results[0] == results[1] and len(results[0]) == 3
    assert {r["customer_id"] for r in results[0] if r["inadimplente"]} == {"a", "c"}
    assert [r["file_path"] for r in rejected_files(files).collect()] == ["exports/payments/3"]

    folder = tmp_path / "landing"
    for path, _, _, content in other:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
    landed = feeds_of(read_landing_folder(spark, str(folder)))
    assert (landed.transaction_feed.count(), landed.payment_feed.count()) == (3, 4)
