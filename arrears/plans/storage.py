"""Where jobs keep their outputs and intermediate tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  A
session that runs on one machine may leave it unset; outputs then go under its
warehouse folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from arrears.session import shared_checkpoint_dir, typing_plans


def work_root(spark: SparkSession) -> str:
    base = shared_checkpoint_dir(spark)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back, cutting its lineage.

    A lost executor then recomputes from the written files, not from the
    whole upstream plan.
    """
    with typing_plans(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ParquetStage:
    """Writes staged tables under a run folder and reads them back.

    Every call writes a folder of its own, so a table that is staged again
    under the same name never takes the files from readers of the first one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, self.spark, f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}")


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all its files; only for folders that the calling function made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
