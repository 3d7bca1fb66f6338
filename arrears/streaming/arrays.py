"""Streaming JSON array files from a landing folder, each file once and whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.records import kind_from_schema, text_from_variant
from arrears.functions.typing import amount_value
from arrears.sources.arrays import elements

RECORD_SCHEMA = (
    "file_path string, dataset string, rejected boolean, record_no int, transaction_id string, payment_id string, "
    "customer_id string, amount decimal(18,2), status string, user_agent string"
)


def read_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """New files of a landing folder, partitioned by file_path and dataset, with their whole text."""
    reader = spark.readStream.schema("value string, file_path string, dataset string").format("text").option("wholetext", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch).load(landing)


def records(files: DataFrame) -> DataFrame:
    """One row per element of each sound file and one per rejected file; needs no state."""
    found = files.select("file_path", "dataset", "value", elements(F.col("value")).alias("_e"))
    rows = found.select("file_path", "dataset", "value", F.col("_e").isNull().alias("rejected"), F.posexplode(F.coalesce("_e", F.array(F.lit(None).cast("variant")))).alias("_n", "_v"))

    def field(path: str) -> F.Column:
        value = F.variant_get("_v", path, "variant")
        kind = kind_from_schema(value, F.schema_of_variant(value))
        return F.struct(kind.alias("kind"), text_from_variant(value, kind).alias("text"))

    def text(path: str) -> F.Column:
        return F.when(field(path)["kind"] == "string", field(path)["text"])

    amount = F.when(F.col("dataset") == "payments", amount_value(field("$.amount_paid"))).otherwise(amount_value(field("$.amount")))
    return rows.select(
        "file_path", "dataset", "rejected", F.when(~F.col("rejected"), F.col("_n")).alias("record_no"),
        text("$.transaction_id").alias("transaction_id"), text("$.payment_id").alias("payment_id"), text("$.customer_id").alias("customer_id"),
        amount.alias("amount"), text("$.status").alias("status"), text("$.metadata.user_agent").alias("user_agent"),
        F.when(F.col("rejected"), F.col("value")).alias("rejected_text"),
    )


def ingest_stream(files: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the records of all files that have landed to ``out`` and return the whole table.

    The file sink and the checkpoint together write each file's records once,
    also after a stop.  Rejected files keep their text in ``rejected_text``.
    """
    spark = files.sparkSession
    query = records(files).writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    query.awaitTermination()
    return spark.read.schema(f"{RECORD_SCHEMA}, rejected_text string").parquet(out)
