"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.plans.storage import materialize, new_run_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps then start from files: a lost executor costs no recomputation
    of what came before, and Spark knows the table's true size.
    """
    spark = df.sparkSession
    return materialize(df, spark, new_run_folder(spark, purpose))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


#: Rows whose values are Python objects at one time.
PORTION_ROWS = 500


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, since texts take several times their size while they are worked on."""
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION_ROWS):
            yield batch.slice(start, PORTION_ROWS)


def per_row(function: Callable[..., tuple], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lift a function of one row's values to the batches of ``mapInArrow``.

    Text arrives as bytes with null as empty, every other value as it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            columns = [as_bytes(c) if pa.types.is_string(c.type) else c.to_pylist() for c in batch.columns]
            rows = [function(*values) for values in zip(*columns)]
            made = zip(*rows) if rows else ([] for _ in schema)
            yield pa.record_batch([pa.array(list(v), f.type) for v, f in zip(made, schema)], schema=schema)

    return run


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` staged with a number for each row, ``_row``, since IDs may be missing or repeated."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def by_number(rows: DataFrame) -> DataFrame:
    """Numbered rows with their number as document ID, for operators that report by ID."""
    return rows.withColumn("doc_id", F.col("_row"))


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Numbered ``rows`` without those whose numbers are in ``gone`` (one column), and without the numbers.

    The numbers are staged first: Spark then knows their size and moves the
    texts only when they are too many to be sent to every executor.
    """
    gone = staged(gone.toDF("_gone_row"), "dropped-rows")
    return rows.join(gone, rows["_row"] == gone["_gone_row"], "left_anti").drop("_row")


def one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """One of the numbered ``rows`` for each group in ``groups`` (row number, group).

    ``chosen`` aggregates a group's ``doc_id`` and ``_row`` to the number of the row that stays.
    """
    members = staged(rows.select("_row", "doc_id").join(groups.toDF("_row", "group"), "_row"), "group-members")
    kept = members.groupBy("group").agg(chosen.alias("_row")).select("_row")
    return without(rows, members.join(kept, "_row", "left_anti").select("_row"))
