"""Erasing customers from everything a run has written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.config import DEFAULT_AS_OF, Rules
from arrears.operators.erasure import records_left, transactions_of
from arrears.operators.ingest import Ingested, ingest
from arrears.plans.pipeline import run_on
from arrears.plans.storage import ParquetStage, drop_folder, new_run_folder
from arrears.sources.feeds import Feeds


def feeds_of_raw(raw: DataFrame) -> Feeds:
    """The feeds that a run's raw layer was landed from, without the senders' declared counts."""
    rows = raw.select("dataset", "source_file", "record_no", F.col("raw_json").alias("body"))
    notices = raw.select("source_file", "dataset", "arrived_at").distinct().withColumn("declared_records", F.lit(None).cast("int"))
    return Feeds(rows.filter("dataset = 'transactions'").drop("dataset"), rows.filter("dataset = 'payments'").drop("dataset"), notices)


def erase_from_run(
    spark: SparkSession, folder: str, customer_ids: list[str], as_of: dt.date | str = DEFAULT_AS_OF, rules: Rules = Rules(), database: str | None = None
) -> DataFrame:
    """Rewrite all tables of the run in ``folder`` as if the customers' records had never landed.

    Returns the records left in the raw layer.  The raw layer is rewritten first
    and all other tables follow from it, so a run that was stopped half-way is
    completed by erasing again.  Working copies are deleted at the end.  Landed
    files and the staged tables of earlier runs are not in ``folder``; whoever
    keeps them has to drop them too.
    """
    work = new_run_folder(spark, "erasure")
    stage = ParquetStage(spark, work)
    before = ingest(feeds_of_raw(spark.read.parquet(f"{folder}/raw_records")), stage)
    theirs = stage(transactions_of(before.parsed_transactions, customer_ids), "erased-transactions")
    after = Ingested(before.feeds, stage)
    after.parsed_transactions = stage(records_left(before.parsed_transactions, theirs, customer_ids), "transactions-left")
    after.parsed_payments = stage(records_left(before.parsed_payments, theirs, customer_ids), "payments-left")
    tables = run_on(after, folder, as_of, rules, database)
    drop_folder(spark, work)
    return tables["raw_records"]
