"""Typing, repair and quarantine of the latest version of each record.

``ingest(feeds)`` returns an :class:`Ingested` bundle of lazily built
DataFrames: accepted transactions and payments, the per-version verdicts and
the quarantine.  Every feed row ends in exactly one of four states:

* accepted - the first row of the latest version of an accepted record;
* quarantined - the first row of the latest version of a rejected record, or
  of a body that is not a JSON object;
* superseded - the first row of an earlier version of a record;
* duplicate - a later row repeating a body already counted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.config import PAYMENT_STATUSES, TRANSACTION_STATUSES, CURRENCIES
from arrears.functions.records import present_string, string_value
from arrears.functions.typing import (
    MONEY,
    amount_form,
    amount_value,
    clean_code,
    clean_currency,
    date_form,
    date_value,
    installment_number,
    integer_value,
    terms_days,
)
from arrears.operators.parsing import arrival, distinct_bodies, latest_versions, parse_feed
from arrears.sources.feeds import Feeds

TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "amount", "currency", "transaction_date", "due_date",
    "terms_days", "status", "product_category", "sales_rep", "channel", "discount_applied",
    "installments", "warnings",
)
PAYMENT_COLUMNS = (
    "payment_id", "transaction_id", "customer_id", "amount_paid", "currency", "payment_date",
    "payment_method", "payment_type", "installment", "status", "processor", "fee_amount",
    "reference_number", "ip_address", "user_agent", "warnings",
)


def _flags(*pairs: tuple[Column, str]) -> Column:
    """Sorted array of the labels whose condition holds."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))
    )


VERSION_COLUMNS = ("rec_key", "content_id", "is_object", "first_arrival", "n_versions", "n_rows")


def _row() -> list[Column]:
    """What choosing versions needs to know of a parsed row."""
    return [F.col("rec_key"), F.col("content_id"), F.col("is_object"), arrival().alias("first_arrival"), F.lit(1).cast("bigint").alias("n_rows")]


def type_transactions(bodies: DataFrame) -> DataFrame:
    """The latest version of each transaction among its distinct typed bodies.

    ``reasons`` is empty for accepted records.
    """
    latest = latest_versions(bodies)
    return latest.select(*VERSION_COLUMNS, *[c for c in latest.columns if c not in VERSION_COLUMNS])


def transaction_fields(parsed: DataFrame) -> DataFrame:
    """Every parsed transaction row typed and repaired, with its rejection reasons."""
    r = F.col("r")
    # Values that several columns need are columns first, so that each is read once per row.
    read = parsed.select(
        *_row(),
        F.col("record_id").alias("transaction_id"),
        "r",
        date_value(r["transaction_date"]).alias("_td0"),
        date_value(r["due_date"]).alias("_dd0"),
        terms_days(string_value(r["payment_terms"])).alias("terms_days"),
        amount_value(r["amount"]).alias("amount"),
        string_value(r["status"]).alias("_status_raw"),
        clean_code(string_value(r["status"])).alias("_status"),
        string_value(r["currency"]).alias("_currency_raw"),
        clean_currency(string_value(r["currency"])).alias("currency"),
        present_string(r["customer_id"]).alias("customer_id"),
    )
    td0, dd0, terms, amount = F.col("_td0"), F.col("_dd0"), F.col("terms_days"), F.col("amount")
    td = F.coalesce(td0, F.when(terms.isNotNull(), F.date_sub(dd0, terms)))
    dd = F.coalesce(dd0, F.when(terms.isNotNull(), F.date_add(td0, terms)))
    status_raw, status = F.col("_status_raw"), F.col("_status")
    currency_raw, currency = F.col("_currency_raw"), F.col("currency")
    customer = F.col("customer_id")
    typed = read.select(
        "rec_key", "content_id", "is_object", "first_arrival", "n_rows",
        "transaction_id",
        "customer_id",
        "amount",
        "currency",
        td.alias("transaction_date"),
        dd.alias("due_date"),
        "terms_days",
        F.when(status.isin(*TRANSACTION_STATUSES), status).alias("status"),
        string_value(r["product_category"]).alias("product_category"),
        string_value(r["sales_rep"]).alias("sales_rep"),
        string_value(r["channel"]).alias("channel"),
        integer_value(r["discount_applied"]).alias("discount_applied"),
        integer_value(r["installments"]).alias("installments"),
        _flags(
            (F.col("transaction_id").isNull(), "missing_transaction_id"),
            (customer.isNull(), "missing_customer_id"),
            (amount.isNull() | (amount <= 0), "bad_amount"),
            (td.isNull() | dd.isNull(), "bad_date"),
            (~F.coalesce(status.isin(*TRANSACTION_STATUSES), F.lit(False)), "bad_status"),
        ).alias("_reasons"),
        _flags(
            (amount_form(r["amount"]) == "text", "amount_as_text"),
            ((currency_raw.isNotNull()) & currency.isNull(), "currency_empty"),
            (currency.isNotNull() & ~currency.isin(*CURRENCIES), "currency_unknown"),
            (currency_raw != F.coalesce(currency, F.lit("")), "currency_normalised"),
            (status_raw != status, "status_normalised"),
            (td0.isNull() & td.isNotNull(), "transaction_date_repaired"),
            (dd0.isNull() & dd.isNotNull(), "due_date_repaired"),
            (date_form(r["transaction_date"]) == "datetime", "transaction_date_datetime"),
            (date_form(r["due_date"]) == "datetime", "due_date_datetime"),
            (td0.isNotNull() & dd0.isNotNull() & terms.isNotNull() & (F.date_add(td0, terms) != dd0), "due_date_disagrees_with_terms"),
            (r["metadata"]["kind"] != "object", "metadata_missing"),
        ).alias("warnings"),
    )
    reasons = F.when(~F.col("is_object"), F.array(F.lit("malformed"))).otherwise(F.col("_reasons"))
    return typed.withColumn("reasons", reasons).drop("_reasons")


def transaction_lookup(typed_tx: DataFrame) -> DataFrame:
    """One row per transaction ID found in any parsed transaction body.

    ``tx_accepted`` tells whether its latest version is accepted; the typed
    values are those of the accepted version.
    """
    return typed_tx.filter(F.col("transaction_id").isNotNull()).select(
        F.col("transaction_id").alias("tx_id"),
        (F.size("reasons") == 0).alias("tx_accepted"),
        F.col("customer_id").alias("tx_customer_id"),
        F.col("currency").alias("tx_currency"),
        F.col("transaction_date").alias("tx_date"),
    )


def payment_fields(parsed: DataFrame) -> DataFrame:
    """Every parsed payment row typed, before it is checked against its transaction."""
    r = F.col("r")
    tid = present_string(r["transaction_id"])
    amount = amount_value(r["amount_paid"])
    pdate = date_value(r["payment_date"])
    status_raw = string_value(r["status"])
    status = clean_code(status_raw)
    own_customer = F.trim(present_string(r["customer_id"]))
    currency_raw = string_value(r["currency"])
    own_currency = clean_currency(currency_raw)
    method_raw = string_value(r["payment_method"])
    return parsed.select(
        *_row(),
        F.col("record_id").alias("payment_id"),
        F.when(F.col("is_object"), tid).alias("transaction_id"),
        own_customer.alias("own_customer_id"),
        own_currency.alias("own_currency"),
        currency_raw.alias("currency_raw"),
        amount.alias("amount_paid"),
        pdate.alias("payment_date"),
        date_form(r["payment_date"]).alias("payment_date_form"),
        clean_code(method_raw).alias("payment_method"),
        (method_raw != clean_code(method_raw)).alias("_method_normalised"),
        string_value(r["payment_type"]).alias("payment_type"),
        installment_number(string_value(r["payment_type"])).alias("installment"),
        status.alias("status_clean"),
        (status_raw != status).alias("_status_normalised"),
        string_value(r["processor"]).alias("processor"),
        amount_value(r["fee_amount"]).alias("fee_amount"),
        string_value(r["reference_number"]).alias("reference_number"),
        string_value(r["ip_address"]).alias("ip_address"),
        string_value(r["user_agent"]).alias("user_agent"),
        (amount_form(r["amount_paid"]) == "text").alias("_amount_as_text"),
        (r["metadata"]["kind"] != "object").alias("_metadata_missing"),
    )


def type_payments(bodies: DataFrame, lookup: DataFrame) -> DataFrame:
    """The latest version of each payment among its distinct typed bodies, checked against its transaction.

    ``reasons`` is empty for accepted records and ``findings`` lists the
    consistency findings against the transaction.
    """
    base = latest_versions(bodies)
    joined = base.join(lookup, base["transaction_id"] == lookup["tx_id"], "left")
    has_parent = F.col("tx_id").isNotNull()
    accepted_parent = has_parent & F.col("tx_accepted")
    findings = _flags(
        (F.col("transaction_id").isNotNull() & ~has_parent, "orphan"),
        (has_parent & ~F.col("tx_accepted"), "parent_rejected"),
        (accepted_parent & F.col("own_customer_id").isNotNull() & (F.col("own_customer_id") != F.col("tx_customer_id")), "customer_mismatch"),
        (accepted_parent & F.col("own_currency").isNotNull() & F.col("tx_currency").isNotNull() & (F.col("own_currency") != F.col("tx_currency")), "currency_mismatch"),
        (accepted_parent & F.col("payment_date").isNotNull() & (F.col("payment_date") < F.col("tx_date")), "before_purchase"),
    )
    status_ok = F.coalesce(F.col("status_clean").isin(*PAYMENT_STATUSES), F.lit(False))
    own_reasons = _flags(
        (F.col("payment_id").isNull(), "missing_payment_id"),
        (F.col("transaction_id").isNull(), "missing_transaction_id"),
        (F.col("amount_paid").isNull() | (F.col("amount_paid") <= 0), "bad_amount"),
        (F.col("payment_date").isNull(), "bad_date"),
        (~status_ok, "bad_status"),
    )
    reasons = F.when(~F.col("is_object"), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_union(own_reasons, findings))
    )
    customer_inherited = F.col("own_customer_id").isNull()
    currency_inherited = F.col("own_currency").isNull()
    return joined.select(
        *VERSION_COLUMNS,
        "payment_id", "transaction_id",
        F.coalesce("own_customer_id", "tx_customer_id").alias("customer_id"),
        "amount_paid",
        F.coalesce("own_currency", "tx_currency").alias("currency"),
        "payment_date", "payment_method", "payment_type", "installment",
        F.when(status_ok, F.col("status_clean")).alias("status"),
        F.col("status_clean").alias("status_text"),
        "processor", "fee_amount", "reference_number", "ip_address", "user_agent",
        customer_inherited.alias("customer_inherited"),
        currency_inherited.alias("currency_inherited"),
        findings.alias("findings"),
        reasons.alias("reasons"),
        _flags(
            (F.col("_amount_as_text"), "amount_as_text"),
            (F.col("payment_date_form") == "datetime", "payment_date_datetime"),
            (customer_inherited, "customer_inherited"),
            (currency_inherited, "currency_inherited"),
            (F.col("_method_normalised"), "payment_method_normalised"),
            (F.col("_status_normalised"), "status_normalised"),
            (F.col("installment").isNull() & (F.col("payment_type") != "full"), "payment_type_unknown"),
            (F.col("_metadata_missing"), "metadata_missing"),
        ).alias("warnings"),
    )


def quarantined_rows(parsed: DataFrame, typed: DataFrame) -> DataFrame:
    """Every feed row whose body equals a rejected latest version, with its reasons.

    Rows of malformed bodies are included, repeats too; superseded and accepted
    records never appear.
    """
    rejected = typed.filter(F.size("reasons") > 0).select("rec_key", "content_id", "reasons")
    return parsed.join(rejected, ["rec_key", "content_id"], "inner").select(
        "dataset", "source_file", "record_no", F.col("body").alias("raw_json"), "reasons"
    )


def row_accounting(typed: DataFrame, dataset: str) -> DataFrame:
    """Feed rows per state: accepted, quarantined, superseded, duplicate.

    The four counts add up to the feed's row count.
    """
    states = typed.select(
        F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("state"),
        F.lit(1).cast("bigint").alias("n"),
    ).unionByName(
        typed.select(F.lit("superseded").alias("state"), (F.col("n_versions") - 1).cast("bigint").alias("n"))
    ).unionByName(
        typed.select(F.lit("duplicate").alias("state"), (F.col("n_rows") - F.col("n_versions")).cast("bigint").alias("n"))
    )
    return states.groupBy("state").agg(F.sum("n").cast("bigint").alias("n_rows")).select(
        F.lit(dataset).alias("dataset"), "state", "n_rows"
    )


Stage = Callable[[DataFrame, str], DataFrame]


def no_stage(df: DataFrame, name: str) -> DataFrame:
    return df


class Ingested:
    """Lazily built ingest results of both feeds.

    ``stage`` is applied to the large intermediate tables (parsed feeds and
    typed versions); a job passes one that writes them to shared storage and
    reads them back, so later steps start from compact Parquet and a lost
    executor never replays the JSON parsing.
    """

    def __init__(self, feeds: Feeds, stage: Stage = no_stage):
        self.feeds = feeds
        self.stage = stage

    @cached_property
    def parsed_transactions(self) -> DataFrame:
        return self.stage(parse_feed(self.feeds.transaction_feed, self.feeds.feed_files, "transactions"), "parsed_transactions")

    @cached_property
    def parsed_payments(self) -> DataFrame:
        return self.stage(parse_feed(self.feeds.payment_feed, self.feeds.feed_files, "payments"), "parsed_payments")

    def known_on(self, day: str) -> "Ingested":
        """The ingest as it would have come out of the files that had arrived by the end of ``day`` (UTC)."""
        then = Ingested(self.feeds, self.stage)
        arrived = F.col("arrived_at") < F.date_add(F.lit(day).cast("date"), 1)
        then.parsed_transactions = self.parsed_transactions.filter(arrived)
        then.parsed_payments = self.parsed_payments.filter(arrived)
        return then

    def parsed(self, dataset: str) -> DataFrame:
        return self.parsed_transactions if dataset == "transactions" else self.parsed_payments

    @cached_property
    def transaction_bodies(self) -> DataFrame:
        """The distinct typed bodies of all transactions."""
        return distinct_bodies(transaction_fields(self.parsed_transactions))

    @cached_property
    def payment_bodies(self) -> DataFrame:
        """The distinct typed bodies of all payments, before they are checked against their transactions."""
        return distinct_bodies(payment_fields(self.parsed_payments))

    @cached_property
    def typed_transactions(self) -> DataFrame:
        return self.stage(type_transactions(self.transaction_bodies), "typed_transactions")

    @cached_property
    def typed_payments(self) -> DataFrame:
        lookup = transaction_lookup(self.typed_transactions)
        return self.stage(type_payments(self.payment_bodies, lookup), "typed_payments")

    @cached_property
    def transactions(self) -> DataFrame:
        """Accepted transactions, one row per transaction_id."""
        return self.typed_transactions.filter(F.size("reasons") == 0).select(*TRANSACTION_COLUMNS)

    @cached_property
    def payments(self) -> DataFrame:
        """Accepted payments, one row per payment_id."""
        return self.typed_payments.filter(F.size("reasons") == 0).select(*PAYMENT_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected feed rows of both feeds with every reason they fail."""
        return quarantined_rows(self.parsed_transactions, self.typed_transactions).unionByName(
            quarantined_rows(self.parsed_payments, self.typed_payments)
        )

    @cached_property
    def incomplete_evidence(self) -> DataFrame:
        """Transaction IDs named by a rejected payment that may have been paid.

        A rejected latest payment version counts when its status is completed
        or unreadable; its transaction then may look unpaid only because the
        payment record is damaged.
        """
        t = self.typed_payments
        return (
            t.filter((F.size("reasons") > 0) & F.col("transaction_id").isNotNull())
            .filter(F.coalesce(F.col("status_text"), F.lit("")).isin("completed") | F.col("status").isNull())
            .select("transaction_id")
            .distinct()
        )

    @cached_property
    def accounting(self) -> DataFrame:
        return row_accounting(self.typed_transactions, "transactions").unionByName(
            row_accounting(self.typed_payments, "payments")
        )


def ingest(feeds: Feeds, stage: Stage = no_stage) -> Ingested:
    return Ingested(feeds, stage)
