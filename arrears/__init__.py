"""Receivables and delinquency analytics on Spark.

The library ingests dirty JSON transaction and payment records, repairs or
quarantines them without losing any, reconciles payments against what is owed,
classifies customers as delinquent by two delay rules and publishes the results
as partitioned Parquet tables that Spark SQL can query.
"""

from arrears.config import Rules

__all__ = ["Rules"]
