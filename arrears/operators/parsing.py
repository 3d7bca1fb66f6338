"""Parsing landed feed rows and picking the version of each record that counts.

Every feed row is parsed once.  Identical bodies count once, at their first
arrival; among the distinct bodies that carry the same record ID, the one that
arrived last is the record's latest version.  Typed rows are shuffled once, by
record key, and both choices are made where they then lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.records import (
    DATASET_ID,
    object_value,
    parse_body,
    present_string,
    with_fields,
)
from arrears.sources.feeds import with_arrival


def arrival():
    """Arrival order of a feed row: file arrival time, then file name, then record number."""
    return F.struct("arrived_at", "source_file", "record_no")


def parse_feed(feed: DataFrame, feed_files: DataFrame, dataset: str) -> DataFrame:
    """One row per feed row with its arrival, content hash and declared fields.

    Columns: dataset, source_file, record_no, arrived_at, body, content_id,
    is_object, r (struct of struct(kind, text) per declared field), record_id
    (the record's ID as written, when a non-empty string) and rec_key (the
    record ID, or the content hash for rows without one).
    """
    rows = with_arrival(feed, feed_files)
    parsed = rows.select(
        F.lit(dataset).alias("dataset"),
        "source_file",
        "record_no",
        "arrived_at",
        "body",
        parse_body(F.col("body")).alias("_v"),
    )
    flagged = parsed.withColumn("_v", object_value(F.col("body"), F.col("_v"))).select(
        "dataset",
        "source_file",
        "record_no",
        "arrived_at",
        "body",
        F.md5("body").alias("content_id"),
        F.col("_v").isNotNull().alias("is_object"),
        "_v",
    )
    typed = with_fields(flagged, "_v", dataset)
    record_id = F.when(F.col("is_object"), present_string(F.col("r")[DATASET_ID[dataset]]))
    return typed.withColumn("record_id", record_id).withColumn(
        "rec_key",
        F.coalesce(F.concat(F.lit("i:"), "record_id"), F.concat(F.lit("h:"), "content_id")),
    )


def distinct_bodies(rows: DataFrame) -> DataFrame:
    """One row per record key and distinct body, with its fields where it first arrived.

    ``rows`` has rec_key, content_id, first_arrival, n_rows (feed rows that the row
    stands for) and any further fields, which should be typed values rather than
    whole records: each row is moved once, to the others of its record key.
    """
    keys = ("rec_key", "content_id", "first_arrival", "n_rows")
    fields = F.struct(*[c for c in rows.columns if c not in keys])
    first = rows.repartition("rec_key").groupBy("rec_key", "content_id").agg(
        F.min("first_arrival").alias("first_arrival"), F.sum("n_rows").alias("n_rows"), F.min_by(fields, "first_arrival").alias("f")
    )
    return first.select(*keys, "f.*")


def latest_versions(bodies: DataFrame) -> DataFrame:
    """One row per record key: the distinct body that arrived last, with its fields.

    Adds n_versions (distinct bodies under the key); n_rows then counts the feed rows
    under the key.  ``bodies`` lie together by record key already, so none is moved.
    """
    fields = F.struct(*[c for c in bodies.columns if c not in ("rec_key", "n_rows")])
    return bodies.groupBy("rec_key").agg(
        F.max_by(fields, F.struct("first_arrival", "content_id")).alias("v"),
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("n_rows").alias("n_rows"),
    ).select("rec_key", "v.*", "n_versions", "n_rows")
