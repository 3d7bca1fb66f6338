"""The landed feeds as Spark tables.

A feed holds one row per record found in a landed file: ``source_file``,
``record_no`` and the record's JSON ``body``.  ``feed_files`` holds one arrival
notice per landed file (a notice can repeat).  Everything downstream orders
records by arrival: the file's ``arrived_at``, then ``source_file``, then
``record_no``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("declared_records", T.IntegerType()),
    ]
)
ACCESS_POLICY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("sensitivity", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("access", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Feeds:
    """The three inputs of the receivables job."""

    transaction_feed: DataFrame
    payment_feed: DataFrame
    feed_files: DataFrame

    def feed(self, dataset: str) -> DataFrame:
        return self.transaction_feed if dataset == "transactions" else self.payment_feed


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet`` read with its declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(root, f"{name}.parquet"))


def load_feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(
        transaction_feed=read_table(spark, root, "transaction_feed", FEED_SCHEMA),
        payment_feed=read_table(spark, root, "payment_feed", FEED_SCHEMA),
        feed_files=read_table(spark, root, "feed_files", FEED_FILES_SCHEMA),
    )


def load_access_policy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_policy", ACCESS_POLICY_SCHEMA)


def file_arrivals(feed_files: DataFrame) -> DataFrame:
    """One row per landed file: dataset, arrival time, declared count and notice count.

    Repeated notices of a file agree, so any of them gives the values; the
    aggregation is partial on the map side and the result has one row per file.
    """
    return feed_files.groupBy("source_file").agg(
        F.min("dataset").alias("dataset"),
        F.min("arrived_at").alias("arrived_at"),
        F.max("declared_records").alias("declared_records"),
        F.count(F.lit(1)).cast("int").alias("n_notices"),
    )


def with_arrival(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Feed rows with their file's ``arrived_at``.

    The manifest has one row per file, orders of magnitude fewer than records;
    adaptive execution broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    arrivals = file_arrivals(feed_files).select("source_file", "arrived_at")
    return feed.join(arrivals, "source_file", "left")
