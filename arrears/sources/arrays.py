"""Files that hold one JSON array of records each.

A file is sound when its text is exactly one JSON array, with nothing but
white space around it.  The elements of sound files become feed rows, numbered
from 0, and take the same way as records landed one by one.  They keep their keys'
order and the way their numbers are written, so that a record is the same one
however it lands.  All other files, such as uploads that broke off, are rejected
whole and kept with their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.records import parse_body, sole_value
from arrears.sources.feeds import Feeds, read_table

FILE_SCHEMA = "file_path string, dataset string, arrived_at timestamp, content string"


#: What the elements of an array are told apart by: texts, brackets, commas; and the white space between.
MARKS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},]|[ \t\r\n]+', re.DOTALL)


def elements(content: Column) -> Column:
    """The elements of a file's array as VARIANTs, or null for a file that isn't sound."""
    value = sole_value(content, parse_body(content))
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), value).try_cast("array<variant>")


def is_sound(content: Column) -> Column:
    """Whether a file's text is exactly one JSON array."""
    return elements(content).isNotNull()


def element_texts(array: str) -> list[str]:
    """The text of each element of a valid JSON array, without white space outside strings."""
    found: list[str] = []
    parts: list[str] = []
    depth = after = 0
    for mark in MARKS.finditer(array):
        sign = mark[0]
        if depth:
            parts.append(array[after : mark.start()])
        after = mark.end()
        depth += (sign in ("[", "{")) - (sign in ("]", "}"))
        if depth == 1 and sign == "," or not depth and sign == "]":
            found.append("".join(parts))
            parts = []
        elif not sign.isspace() and (depth > 1 or sign != "["):
            parts.append(sign)
    return found if len(found) > 1 or any(found) else []


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of sound files, one file at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            texts = element_texts(batch.column("content")[i].as_py())
            source = {name: pa.array([batch.column(name)[i].as_py()] * len(texts), pa.string()) for name in ("dataset", "source_file")}
            yield pa.record_batch(source | {"record_no": pa.array(range(len(texts)), pa.int32()), "body": pa.array(texts, pa.string())})


def load_array_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "array_files", spark.createDataFrame([], FILE_SCHEMA).schema)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files below a landing folder, by the first folder of their path that names a dataset."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    dataset = F.regexp_extract("path", r"/(transactions|payments)/", 1)
    return files.select(F.col("path").alias("file_path"), dataset.alias("dataset"), F.col("modificationTime").alias("arrived_at"), F.col("content").cast("string").alias("content"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that aren't one JSON array, with their text."""
    return files.filter(~is_sound(F.col("content")))


def feeds_of(files: DataFrame) -> Feeds:
    """The records of all sound files as feeds; white space outside strings is dropped."""
    sound = files.filter(is_sound(F.col("content"))).select("dataset", F.col("file_path").alias("source_file"), "content")
    rows = sound.mapInArrow(split_files, "dataset string, source_file string, record_no int, body string")
    notices = files.select(F.col("file_path").alias("source_file"), "dataset", "arrived_at", F.lit(None).cast("int").alias("declared_records"))
    return Feeds(
        transaction_feed=rows.filter("dataset = 'transactions'").drop("dataset"),
        payment_feed=rows.filter("dataset = 'payments'").drop("dataset"),
        feed_files=notices,
    )
