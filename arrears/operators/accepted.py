"""Queries over the accepted transactions and payments, with no evaluation date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.config import EXPECTED_SHARES
from arrears.functions.labels import amount_tier, month_start
from arrears.functions.typing import MONEY
from arrears.operators.analytics import rate, with_total


def payable_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("status") != "cancelled").select(
        "transaction_id", "customer_id", "amount", "currency", "status", "due_date"
    )


def unpaid_transactions(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Accepted transactions that no accepted payment names, whatever its status or date."""
    return transactions.join(payments.select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", "customer_id", "amount", "currency", "due_date", "status"
    )


def inherit_parent_fields(typed_payments: DataFrame) -> DataFrame:
    return typed_payments.filter(F.size("reasons") == 0).select(
        "payment_id", "customer_id", "currency", "customer_inherited", "currency_inherited"
    )


def payment_consistency(typed_payments: DataFrame) -> DataFrame:
    """One row per latest payment version and consistency finding against its transaction."""
    return typed_payments.filter(F.col("transaction_id").isNotNull()).select(
        "payment_id", "transaction_id", F.explode("findings").alias("finding")
    )


def due_date_from_terms(transactions: DataFrame) -> DataFrame:
    derived = F.date_add("transaction_date", F.col("terms_days"))
    return transactions.select(
        "transaction_id", "transaction_date", "terms_days", "due_date",
        derived.alias("derived_due_date"), (derived == F.col("due_date")).alias("agrees"),
    )


def amount_tiers(transactions: DataFrame) -> DataFrame:
    return transactions.select("transaction_id", "currency", "amount", amount_tier(F.col("amount")).alias("tier"))


def installment_numbers(payments: DataFrame) -> DataFrame:
    known = (F.col("payment_type") == "full") | F.col("installment").isNotNull()
    return payments.select("payment_id", "payment_type", "installment", F.coalesce(known, F.lit(False)).alias("known"))


def top_customers(transactions: DataFrame, k: int = 50) -> DataFrame:
    """The k customers with the most accepted transactions and their share of all of them.

    The top k is taken per partition and merged (a bounded top-k), never by
    sorting all customers in one task.
    """
    counts = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_transactions"))
    top = counts.orderBy(F.desc("n_transactions"), F.asc("customer_id")).limit(k)
    total = transactions.agg(F.count(F.lit(1)).alias("_total"))
    ranked = with_total(top, total)
    w = Window.orderBy(F.desc("n_transactions"), F.asc("customer_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("customer_rank"),
        "customer_id", "n_transactions", rate(F.col("n_transactions"), F.col("_total")).alias("share"),
    )


def distribution_check(spark: SparkSession, transactions: DataFrame) -> DataFrame:
    """Observed shares of currency, status and amount tier against the documented ones."""
    expected = spark.createDataFrame(
        [(attr, value, share) for attr, shares in EXPECTED_SHARES.items() for value, share in shares.items()],
        T.StructType(
            [T.StructField("attribute", T.StringType()), T.StructField("observed_value", T.StringType()), T.StructField("expected_share", T.DoubleType())]
        ),
    )
    values = transactions.select(
        F.explode(
            F.array(
                F.struct(F.lit("currency").alias("attribute"), F.col("currency").alias("observed_value")),
                F.struct(F.lit("status").alias("attribute"), F.col("status").alias("observed_value")),
                F.struct(F.lit("tier").alias("attribute"), amount_tier(F.col("amount")).alias("observed_value")),
            )
        ).alias("v")
    ).select("v.*")
    observed = values.groupBy("attribute", "observed_value").agg(F.count(F.lit(1)).alias("observed_count"))
    cond = (observed["attribute"] == expected["attribute"]) & observed["observed_value"].eqNullSafe(expected["observed_value"])
    joined = observed.join(expected, cond, "full").select(
        F.coalesce(observed["attribute"], expected["attribute"]).alias("attribute"),
        F.when(observed["attribute"].isNotNull(), observed["observed_value"]).otherwise(expected["observed_value"]).alias("observed_value"),
        F.coalesce(F.col("observed_count"), F.lit(0)).alias("observed_count"),
        "expected_share",
    )
    total = transactions.agg(F.count(F.lit(1)).alias("_total"))
    with_n = with_total(joined, total)
    share = rate(F.col("observed_count"), F.col("_total"))
    return with_n.select(
        "attribute", "observed_value", F.col("observed_count").cast("bigint"), share.alias("observed_share"),
        F.col("expected_share"), (share - F.col("expected_share")).alias("difference"),
    )


def profile_columns(accepted: dict[str, DataFrame]) -> DataFrame:
    """Nulls, distinct values and typed range of every column of the accepted tables.

    Counts and ranges come from one pass per table; distinct counts from
    (column, value) pairs de-duplicated with map-side partial aggregation.
    """
    frames = []
    for dataset, df in accepted.items():
        cols = [c for c in df.columns if c != "warnings"]
        stats = df.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count(c).alias(f"_c_{i}") for i, c in enumerate(cols)],
            *[F.min(c).alias(f"_lo_{i}") for i, c in enumerate(cols)],
            *[F.max(c).alias(f"_hi_{i}") for i, c in enumerate(cols)],
        )
        rows = stats.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col("_n").cast("bigint").alias("n_rows"),
                            (F.col("_n") - F.col(f"_c_{i}")).cast("bigint").alias("n_null"),
                            _text_of(df, c, F.col(f"_lo_{i}")).alias("min_value"),
                            _text_of(df, c, F.col(f"_hi_{i}")).alias("max_value"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("s")
        ).select("s.*")
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _text_of(df, c, F.col(c)).alias("value")) for c in cols])).alias("p")
        ).select("p.*").filter(F.col("value").isNotNull())
        distinct = pairs.groupBy("column_name", "value").count().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
        frames.append(
            rows.join(distinct, "column_name", "left").select(
                F.lit(dataset).alias("dataset"), "column_name", "n_rows", "n_null",
                F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"), "min_value", "max_value",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _text_of(df: DataFrame, column: str, value: F.Column) -> F.Column:
    if isinstance(df.schema[column].dataType, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def processor_fees(payments: DataFrame) -> DataFrame:
    agg = payments.filter(F.col("status") == "completed").groupBy("processor", "currency").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount_paid").alias("_gross"),
        F.sum(F.coalesce(F.col("fee_amount"), F.lit(0))).alias("_fees"),
    )
    return agg.select(
        "processor", "currency", "n_payments",
        F.col("_gross").cast(MONEY).alias("gross"), F.col("_fees").cast(MONEY).alias("fees"),
        (F.col("_gross") - F.col("_fees")).cast(MONEY).alias("net"),
        F.when(F.col("_gross") != 0, rate(F.col("_fees"), F.col("_gross"))).alias("fee_rate"),
    )


def daily_collections(payments: DataFrame) -> DataFrame:
    """Money collected per day and currency with a trailing 30-day total.

    The window runs over the per-day totals of one currency, at most one row
    per calendar day, however many payments there are.
    """
    daily = payments.filter(F.col("status") == "completed").groupBy("payment_date", "currency").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount_paid").alias("_collected")
    )
    day_no = F.datediff("payment_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("currency").orderBy(day_no).rangeBetween(-29, 0)
    return daily.select(
        "payment_date", "currency", "n_payments", F.col("_collected").cast(MONEY).alias("collected"),
        F.sum("_collected").over(w).cast(MONEY).alias("rolling_30d"),
    )


#: A sketch keeps up to 2 to this power hashes; smaller sets are counted exactly.
SKETCH_ENTRIES = 14


def approx_distinct_customers(payments: DataFrame) -> DataFrame:
    """Distinct paying customers per month and currency, from one theta sketch per group.

    The sketch is exact while it can hold every customer's hash, and beyond
    that within about one percent.
    """
    return payments.filter(F.col("status") == "completed").groupBy(month_start(F.col("payment_date")).alias("pay_month"), "currency").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", SKETCH_ENTRIES)).cast("bigint").alias("n_customers"),
        F.count(F.lit(1)).cast("bigint").alias("n_payments"),
    )
