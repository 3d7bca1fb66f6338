"""Typing of raw JSON field values: amounts, dates, integers and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Patterns end with \z, since $ would let a final line break pass.
# A decimal numeral with an optional sign, as accepted in text amounts.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The two ISO forms the source writes: a date, or a date at midnight.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00\z"
TERMS_PATTERN = r"^([0-9]+)_days\z"
INSTALLMENT_PATTERN = r"^partial_([0-9]+)\z"


def amount_form(field: Column) -> Column:
    """number, text, null, absent or other: how the amount was written."""
    kind = field["kind"]
    return (
        F.when(kind == "number", F.lit("number"))
        .when(kind == "string", F.lit("text"))
        .when(kind.isin("null", "absent"), kind)
        .otherwise(F.lit("other"))
    )


def to_money(text: Column) -> Column:
    """Exact decimal text rounded half up to two places; null when it does not fit.

    Only the first three places decide, so the rest is cut off: a cast to a
    fixed scale would round 10.004999999999999 up before the two places are taken.
    """
    plain = F.regexp_extract(text, r"^[+-]?[0-9]*(\.[0-9]{0,3})?", 0).try_cast("decimal(38,3)")
    scientific = text.try_cast("decimal(38,18)")
    return F.round(F.when(text.rlike("[eE]"), scientific).otherwise(plain), 2).try_cast(MONEY)


def amount_value(field: Column) -> Column:
    """The amount as decimal(18,2): JSON numbers, or numeric text after trimming."""
    kind = field["kind"]
    text = F.trim(field["text"])
    return (
        F.when(kind == "number", to_money(field["text"]))
        .when((kind == "string") & text.rlike(NUMERAL_PATTERN), to_money(text))
        .otherwise(F.lit(None).cast(MONEY))
    )


def date_form(field: Column) -> Column:
    """date, datetime, invalid, null or absent, as the source writes its dates."""
    kind = field["kind"]
    text = field["text"]
    real = text.substr(1, 10).try_cast("date").isNotNull()
    return (
        F.when(kind.isin("null", "absent"), kind)
        .when((kind == "string") & text.rlike(DATE_PATTERN) & real, F.lit("date"))
        .when((kind == "string") & text.rlike(DATETIME_PATTERN) & real, F.lit("datetime"))
        .otherwise(F.lit("invalid"))
    )


def date_value(field: Column) -> Column:
    """The calendar date of a date or datetime field, else null."""
    text = field["text"]
    ok = (field["kind"] == "string") & (text.rlike(DATE_PATTERN) | text.rlike(DATETIME_PATTERN))
    return F.when(ok, text.substr(1, 10).try_cast("date"))


def terms_days(terms_text: Column) -> Column:
    """n for payment terms written exactly as n_days with n a positive integer."""
    n = F.regexp_extract(terms_text, TERMS_PATTERN, 1).try_cast("int")
    return F.when(terms_text.rlike(TERMS_PATTERN) & (n > 0), n)


def integer_value(field: Column) -> Column:
    """The value of a JSON integer literal that fits an int, else null."""
    text = field["text"]
    return F.when((field["kind"] == "number") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def installment_number(payment_type: Column) -> Column:
    """n of partial_n with n a positive integer, else null."""
    n = F.regexp_extract(payment_type, INSTALLMENT_PATTERN, 1).try_cast("int")
    return F.when(payment_type.rlike(INSTALLMENT_PATTERN) & (n > 0), n)


def clean_code(text: Column) -> Column:
    """Trimmed and lower-cased, as statuses and payment methods are compared."""
    return F.lower(F.trim(text))


def clean_currency(text: Column) -> Column:
    """Trimmed and upper-cased currency code; an empty code becomes null."""
    code = F.upper(F.trim(text))
    return F.when(code != "", code)
