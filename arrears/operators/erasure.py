"""Which landed records belong to a customer whose data must be erased.

A record goes when it names the customer, when the customer's ID stands anywhere
in its text, or when it names one of the customer's transactions.  Records that
aren't valid JSON are searched for complete ID pairs, since an upload that broke
off can still name a transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.records import string_value

TRANSACTION_PAIR = r'"transaction_id"\s*:\s*"([^"\\]+)"'


def _one_of(column: Column, ids: list[str]) -> Column:
    return F.coalesce(column.isin(*ids), F.lit(False)) if ids else F.lit(False)


def transactions_of(parsed_transactions: DataFrame, customer_ids: list[str]) -> DataFrame:
    """The distinct transaction IDs that any version of the customers' transactions carries."""
    theirs = parsed_transactions.filter("is_object").filter(_one_of(string_value(F.col("r")["customer_id"]), customer_ids))
    return theirs.select(string_value(F.col("r")["transaction_id"]).alias("transaction_id")).filter("transaction_id != ''").distinct()


def records_left(parsed: DataFrame, transactions: DataFrame, customer_ids: list[str]) -> DataFrame:
    """The parsed rows of one feed that neither name the customers nor any of their ``transactions``."""
    named = _one_of(string_value(F.col("r")["customer_id"]), customer_ids)
    for customer_id in customer_ids:
        named = named | F.col("body").contains(customer_id)
    others = parsed.filter(~named)
    own = string_value(F.col("r")["transaction_id"])
    whole = others.filter("is_object").withColumn("_id", own).join(transactions.withColumnRenamed("transaction_id", "_id"), "_id", "left_anti").drop("_id")
    broken = others.filter("not is_object")
    pairs = broken.select("source_file", "record_no", "content_id", F.explode(F.regexp_extract_all("body", F.lit(TRANSACTION_PAIR), F.lit(1))).alias("transaction_id"))
    gone = pairs.join(transactions, "transaction_id", "left_semi").select("source_file", "record_no", "content_id").distinct()
    return whole.unionByName(broken.join(gone, ["source_file", "record_no", "content_id"], "left_anti").select(*whole.columns))
