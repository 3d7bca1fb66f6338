"""Spark session settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONF = {
    # Dates carry no time zone; arrival timestamps are UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # The jobs build wide expression trees; capturing a Python call site for
    # every column expression multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TIME_ZONE = "spark.sql.session.timeZone"
CONSTRAINTS = "spark.sql.constraintPropagation.enabled"
WHOLE_STAGES = "spark.sql.codegen.wholeStage"


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    return builder


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the time zone the jobs rely on in an already running session."""
    spark.conf.set(TIME_ZONE, SESSION_CONF[TIME_ZONE])


@contextmanager
def typing_plans(spark: SparkSession) -> Iterator[None]:
    """Plan wide record typing quickly while a table is written.

    Inferring constraints over its many aliased CASE expressions grows
    combinatorially.  The setting is put back afterwards, so that all other
    queries of the session keep the filters inferred from it.
    """
    with _setting(spark, CONSTRAINTS, "false"):
        yield


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Compile each operator on its own instead of whole stages.

    The typing of a wide record as part of a whole stage is one method so long
    that the JVM never compiles it and interprets it for every row.
    """
    with _setting(spark, WHOLE_STAGES, "false"):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
