"""Comparison of Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ("transaction_feed", "payment_feed", "feed_files", "access_policy")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


# Records made up for the tests.


def tx(cust, tid, amount=1000.0, td="2024-09-01", dd="2024-10-01", terms="30_days", status="pending", **extra):
    body = {
        "transaction_id": tid, "customer_id": cust, "amount": amount, "currency": "BRL",
        "transaction_date": td, "due_date": dd, "payment_terms": terms, "status": status,
        "metadata": {"product_category": "books", "sales_rep": "rep_001", "channel": "online", "discount_applied": 0, "installments": 1},
    }
    body.update(extra)
    return json.dumps(body)


def pay(cust, tid, pid, date, amount=1000.0, status="completed", **extra):
    body = {
        "payment_id": pid, "transaction_id": tid, "customer_id": cust, "amount_paid": amount, "currency": "BRL",
        "payment_date": date, "payment_method": "pix", "payment_type": "full", "status": status,
        "metadata": {"processor": "acme", "fee_amount": 10.0, "reference_number": "ref_123456", "ip_address": None, "user_agent": None},
    }
    body.update(extra)
    return json.dumps(body)


def land(spark, root: str, transactions: list, payments: list, mode: str = "error") -> str:
    """Write feeds of records under ``root``; a record is a body, or (file, body) with files arriving by name."""
    feed = "source_file string, record_no int, body string"
    notices = []
    for dataset, records in (("transactions", transactions), ("payments", payments)):
        rows = [(f"landing/{dataset}/{r[0]}", i, r[1]) if isinstance(r, tuple) else (f"landing/{dataset}/a", i, r) for i, r in enumerate(records)]
        spark.createDataFrame(rows, feed).write.mode(mode).parquet(f"{root}/{dataset[:-1]}_feed.parquet")
        for n, file in enumerate(sorted({r[0] for r in rows})):
            notices.append((file, dataset, dt.datetime(2025, 1, 1, n), sum(r[0] == file for r in rows)))
    spark.createDataFrame(notices, "source_file string, dataset string, arrived_at timestamp, declared_records int").write.mode(mode).parquet(f"{root}/feed_files.parquet")
    policy = [("payments", c, "internal", "clerk", a) for c, a in (("payment_id", "read"), ("customer_id", "token"), ("metadata.ip_address", "mask"), ("status", "deny"))]
    policy += [("transactions", "payment_terms", "public", "clerk", "read")]
    spark.createDataFrame(policy, "dataset string, column_name string, sensitivity string, role string, access string").write.mode(mode).parquet(f"{root}/access_policy.parquet")
    return root
