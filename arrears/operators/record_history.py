"""Every version of each record with the time in which it was the current one.

The history is a Parquet table that grows by one batch for each set of newly
landed files.  A batch holds all versions of the records it touches, so the
version that was open is closed and the next one added in the same write, also
when a file lands late and its versions belong before or between known ones.
Readers take each record's rows from the last batch that has any.

The log of applied files is written after the batch.  A batch without a log
entry is not read, so a run that stopped half-way is simply repeated, and files
that were applied before change nothing.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions.records import DATASET_ID, string_value
from arrears.functions.typing import clean_code
from arrears.session import apply_runtime_conf

VERSION_SCHEMA = (
    "record_id string, version_no int, content_id string, source_file string, record_no int, status string, "
    "valid_from timestamp, valid_to timestamp, changed array<string>, fields map<string,bigint>, seq int"
)
APPLIED_SCHEMA = "source_file string, seq int"
HISTORY_COLUMNS = ("record_id", "version_no", "source_file", "status", "valid_from", "valid_to", "changed")


def field_values(body: Column) -> Column:
    """A digest of every top-level value of a JSON object, by key.

    Objects are compared without regard to key order.  A number equals the same
    number written otherwise, but not its text.
    """
    fields = F.variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    return F.transform_values(fields, lambda _, value: F.xxhash64(F.regexp_replace(F.to_json(value), r"^(-?\d+)\.0$", "$1")))


def changed_keys(before: Column, after: Column) -> Column:
    """Sorted keys that were added, removed or given another value."""
    keys = F.array_sort(F.array_union(F.map_keys(before), F.map_keys(after)))
    return F.filter(keys, lambda key: ~F.try_element_at(before, key).eqNullSafe(F.try_element_at(after, key)))


class RecordHistory:
    """The versions of one dataset's records in a folder that outlives the session."""

    def __init__(self, spark: SparkSession, root: str, dataset: str):
        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.dataset = dataset
        # Empty first partitions, so that both tables can always be read.
        for table, schema in (("versions", VERSION_SCHEMA), ("applied", APPLIED_SCHEMA)):
            spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{self.root}/{table}/batch=none")

    def applied(self) -> DataFrame:
        return self.spark.read.schema(f"{APPLIED_SCHEMA}, batch string").parquet(f"{self.root}/applied")

    def read(self) -> DataFrame:
        """All versions of all records, as of the last complete batch."""
        complete = self.applied().select("batch").distinct()
        rows = self.spark.read.schema(f"{VERSION_SCHEMA}, batch string").parquet(f"{self.root}/versions").join(complete, "batch", "left_semi")
        last = F.max("seq").over(Window.partitionBy("record_id"))
        return rows.withColumn("_last", last).filter("seq = _last").drop("_last", "batch", "seq")

    def apply(self, parsed: DataFrame, files: DataFrame) -> None:
        """Add the versions in those ``files`` (source_file) that haven't been applied yet."""
        applied = self.applied()
        todo = files.select("source_file").distinct().join(applied, "source_file", "left_anti")
        if todo.isEmpty():
            return
        batch, seq = uuid.uuid4().hex, (applied.agg(F.max("seq")).first()[0] or 0) + 1
        place = ("valid_from", "source_file", "record_no")
        new = parsed.join(todo, "source_file", "left_semi").filter("is_object").select(
            string_value(F.col("r")[DATASET_ID[self.dataset]]).alias("record_id"), "content_id",
            F.col("arrived_at").alias("valid_from"), "source_file", "record_no",
            clean_code(string_value(F.col("r")["status"])).alias("status"), field_values(F.col("body")).alias("fields"),
        ).filter("record_id != ''")
        known = self.read().select(*new.columns).join(new.select("record_id").distinct(), "record_id", "left_semi")
        bodies = new.unionByName(known).groupBy("record_id", "content_id").agg(
            F.min_by(F.struct(*place, "status", "fields"), F.struct(*place)).alias("v")
        ).select("record_id", "content_id", "v.*")
        record = Window.partitionBy("record_id").orderBy(*place)
        before = F.lag("fields").over(record)
        versions = bodies.select(
            "*", F.row_number().over(record).alias("version_no"), F.lead("valid_from").over(record).alias("valid_to"), before.alias("_before")
        ).withColumn("changed", F.when(F.col("version_no") == 1, F.array().cast("array<string>")).otherwise(changed_keys(F.col("_before"), F.col("fields"))))
        versions = versions.withColumn("seq", F.lit(seq)).select(*[column.split()[0] for column in VERSION_SCHEMA.split(", ")])
        versions.write.parquet(f"{self.root}/versions/batch={batch}")
        todo.withColumn("seq", F.lit(seq)).write.parquet(f"{self.root}/applied/batch={batch}")


def state_at(history: DataFrame, moment: Column) -> DataFrame:
    """The version of each record that was current at ``moment``."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
