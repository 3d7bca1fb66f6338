"""Current-state tables of record versions, merged file by file in arrival order.

The store keeps two Parquet tables under its folder, and each applied batch of
files adds one partition to both:

* ``bodies`` - one row per record ID and distinct body of the batch's files,
  with the arrival of its first copy and the fields the current state reports;
* ``applied`` - one row per applied file, written last.

A file that is already logged is passed over.  After a stop between the two
writes the files are simply applied again: copies of a body count once, at
their earliest arrival, so neither a repeat nor the order or size of batches
changes the current state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.records import DATASET_ID, string_value
from arrears.functions.typing import clean_code
from arrears.session import apply_runtime_conf

BODY_SCHEMA = "record_id string, content_id string, arrived_at timestamp, source_file string, record_no int, status string"
APPLIED_SCHEMA = "source_file string"


class VersionStore:
    """The versions of one dataset's records in a folder that outlives the session."""

    def __init__(self, spark: SparkSession, root: str, dataset: str):
        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.dataset = dataset
        # Empty first partitions, so that both tables can always be read.
        for table, schema in (("bodies", BODY_SCHEMA), ("applied", APPLIED_SCHEMA)):
            spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{self.root}/{table}/batch=none")

    def bodies(self) -> DataFrame:
        return self.spark.read.schema(BODY_SCHEMA).parquet(f"{self.root}/bodies")

    def applied(self) -> DataFrame:
        return self.spark.read.schema(APPLIED_SCHEMA).parquet(f"{self.root}/applied")

    def apply(self, parsed: DataFrame, files: DataFrame) -> None:
        """Merge the parsed feed rows of those ``files`` (source_file) that aren't applied yet."""
        batch = uuid.uuid4().hex
        todo = files.select("source_file").distinct().join(self.applied(), "source_file", "left_anti")
        record_id = string_value(F.col("r")[DATASET_ID[self.dataset]])
        rows = parsed.join(todo, "source_file", "left_semi").filter("is_object").select(
            record_id.alias("record_id"), "content_id", "arrived_at", "source_file", "record_no",
            clean_code(string_value(F.col("r")["status"])).alias("status"),
        ).filter("record_id != ''")
        first = rows.groupBy("record_id", "content_id").agg(F.min(F.struct("arrived_at", "source_file", "record_no", "status")).alias("f"))
        first.select("record_id", "content_id", "f.*").write.parquet(f"{self.root}/bodies/batch={batch}")
        todo.write.parquet(f"{self.root}/applied/batch={batch}")

    def current(self) -> DataFrame:
        """One row per record ID: the latest body's status and file, version count and first arrival."""
        first = self.bodies().groupBy("record_id", "content_id").agg(F.min(F.struct("arrived_at", "source_file", "record_no", "status")).alias("v"))
        agg = first.groupBy("record_id").agg(
            F.max("v").alias("last"), F.min("v").alias("first"), F.count(F.lit(1)).cast("int").alias("n_versions")
        )
        return agg.select(
            "record_id", "last.status", F.col("first.status").alias("first_status"), "n_versions",
            F.col("last.source_file").alias("current_file"), "last.arrived_at", F.col("first.arrived_at").alias("first_arrived_at"),
        )


def merge_versions(store: VersionStore, parsed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Apply every landed file that the store doesn't have yet and return the current state."""
    store.apply(parsed, feed_files.filter(F.col("dataset") == store.dataset))
    return store.current()
