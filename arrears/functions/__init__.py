"""Column expressions: JSON field extraction, typing, labels and masks.

Every function here returns a ``pyspark.sql.Column`` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""
