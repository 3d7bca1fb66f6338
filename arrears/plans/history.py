"""A history of customer classifications, one partition per evaluation date.

Writing a snapshot replaces exactly the folder of its date, so recomputing a
month replaces that month only and a rerun is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("criterion_1", T.BooleanType()),
        T.StructField("criterion_2", T.BooleanType()),
        T.StructField("inadimplente", T.BooleanType()),
        T.StructField("n_violations", T.LongType()),
        T.StructField("max_days_late", T.IntegerType()),
        T.StructField("as_of", T.DateType()),
    ]
)


class HistoryTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def upsert(self, as_of: dt.date, customers: DataFrame) -> None:
        """Replace the snapshot of ``as_of`` with ``customers``."""
        cols = [f.name for f in HISTORY_SCHEMA.fields if f.name != "as_of"]
        customers.select(*cols).write.mode("overwrite").parquet(f"{self.root}/as_of={as_of.isoformat()}")

    def read(self) -> DataFrame:
        df = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.root)
        return df.select("as_of", "customer_id", "criterion_1", "criterion_2", "inadimplente", "n_violations", "max_days_late")
