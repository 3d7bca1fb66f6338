"""Declared record layouts and the JSON field extraction that reads them.

Bodies are parsed once into Spark's VARIANT type.  For every declared field we
keep two things: its JSON kind (absent, null, string, number, boolean, object,
array) and its value as text.  Nothing is inferred: only declared fields are
read, and typing happens in a second step so that a dirty value never turns the
whole record into a parse failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    path: str


TRANSACTION_FIELDS = (
    Field("transaction_id", "$.transaction_id"),
    Field("customer_id", "$.customer_id"),
    Field("amount", "$.amount"),
    Field("currency", "$.currency"),
    Field("transaction_date", "$.transaction_date"),
    Field("due_date", "$.due_date"),
    Field("payment_terms", "$.payment_terms"),
    Field("status", "$.status"),
    Field("metadata", "$.metadata"),
    Field("product_category", "$.metadata.product_category"),
    Field("sales_rep", "$.metadata.sales_rep"),
    Field("channel", "$.metadata.channel"),
    Field("discount_applied", "$.metadata.discount_applied"),
    Field("installments", "$.metadata.installments"),
)

PAYMENT_FIELDS = (
    Field("payment_id", "$.payment_id"),
    Field("transaction_id", "$.transaction_id"),
    Field("customer_id", "$.customer_id"),
    Field("amount_paid", "$.amount_paid"),
    Field("currency", "$.currency"),
    Field("payment_date", "$.payment_date"),
    Field("payment_method", "$.payment_method"),
    Field("payment_type", "$.payment_type"),
    Field("status", "$.status"),
    Field("metadata", "$.metadata"),
    Field("processor", "$.metadata.processor"),
    Field("fee_amount", "$.metadata.fee_amount"),
    Field("reference_number", "$.metadata.reference_number"),
    Field("ip_address", "$.metadata.ip_address"),
    Field("user_agent", "$.metadata.user_agent"),
)

# Top-level keys a complete record carries, in source order.
TRANSACTION_KEYS = tuple(f.name for f in TRANSACTION_FIELDS if f.path.count(".") == 1)
PAYMENT_KEYS = tuple(f.name for f in PAYMENT_FIELDS if f.path.count(".") == 1)
TRANSACTION_METADATA = tuple(f.name for f in TRANSACTION_FIELDS if f.path.startswith("$.metadata."))
PAYMENT_METADATA = tuple(f.name for f in PAYMENT_FIELDS if f.path.startswith("$.metadata."))

DATASET_FIELDS = {"transactions": TRANSACTION_FIELDS, "payments": PAYMENT_FIELDS}
DATASET_KEYS = {"transactions": TRANSACTION_KEYS, "payments": PAYMENT_KEYS}
DATASET_ID = {"transactions": "transaction_id", "payments": "payment_id"}
DATASET_AMOUNT = {"transactions": "amount", "payments": "amount_paid"}


def parse_body(body: Column) -> Column:
    """The body as the only element of a VARIANT array, or null when it is not valid JSON.

    The parser stops after the first complete value.  Inside brackets it has to
    read on to the end of the body, so text after the value is not overlooked.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))


def sole_value(body: Column, parsed: Column) -> Column:
    """The body's value as a VARIANT when the body is exactly one JSON value, else null."""
    alone = F.variant_get(parsed, "$[1]", "variant").isNull()
    # A bracket of the body's own could close the array early; inside braces it is an error.
    closed = F.when(body.contains("]"), F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()).otherwise(True)
    return F.when(alone & closed, F.variant_get(parsed, "$[0]", "variant"))


def object_value(body: Column, parsed: Column) -> Column:
    """The record as a VARIANT when the body is exactly one JSON object, else null."""
    value = sole_value(body, parsed)
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value)


def kind_from_schema(value: Column, schema: Column) -> Column:
    """JSON kind from a VARIANT and its schema; ``absent`` when the path is missing."""
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def text_from_variant(value: Column, kind: Column) -> Column:
    """The string itself for JSON strings, the JSON text for other non-null values."""
    return F.when(kind == "string", F.variant_get(value, "$", "string")).when(
        kind.isin("number", "boolean", "object", "array"), F.to_json(value)
    )


def with_fields(df: DataFrame, parsed: str, dataset: str, out: str = "r") -> DataFrame:
    """Adds column ``out``: struct(kind, text) for every declared field of the dataset.

    The work is staged in three projections (value, schema, kind/text) so each
    VARIANT lookup is computed once per row instead of once per reference.
    """
    fields = DATASET_FIELDS[dataset]
    keep = [c for c in df.columns if c != parsed]
    values = df.select(*keep, *[F.variant_get(F.col(parsed), f.path, "variant").alias(f"_v_{f.name}") for f in fields])
    schemas = values.select(
        *keep,
        *[F.col(f"_v_{f.name}") for f in fields],
        *[F.schema_of_variant(F.col(f"_v_{f.name}")).alias(f"_s_{f.name}") for f in fields],
    )
    kinds = schemas.select(
        *keep,
        *[F.col(f"_v_{f.name}") for f in fields],
        *[kind_from_schema(F.col(f"_v_{f.name}"), F.col(f"_s_{f.name}")).alias(f"_k_{f.name}") for f in fields],
    )
    return kinds.select(
        *keep,
        F.struct(
            *[
                F.struct(
                    F.col(f"_k_{f.name}").alias("kind"),
                    text_from_variant(F.col(f"_v_{f.name}"), F.col(f"_k_{f.name}")).alias("text"),
                ).alias(f.name)
                for f in fields
            ]
        ).alias(out),
    )


def string_value(field: Column) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(field["kind"] == "string", field["text"])


def present_string(field: Column) -> Column:
    """The JSON string value when it is not empty after trimming, else null."""
    s = string_value(field)
    return F.when(F.trim(s) != "", s)
