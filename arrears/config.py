"""Business thresholds and value domains in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class Rules:
    """Thresholds of the two delinquency criteria.

    criterion 2: a delay of more than ``late_days`` inside the period of
    ``period_months`` months ending at the evaluation date.
    criterion 1: a delay of more than ``severe_days`` inside the same period,
    happening more than ``tenure_months`` after the customer's first
    collectible transaction.
    """

    late_days: int = 15
    severe_days: int = 30
    period_months: int = 6
    tenure_months: int = 3


# Value domains of the source records, as the source system writes them.
CURRENCIES = ("BRL", "USD", "EUR")
TRANSACTION_STATUSES = ("pending", "completed", "cancelled", "refunded")
PAYMENT_STATUSES = ("completed", "processing", "failed")
COLLECTIBLE_STATUSES = ("pending", "completed")
PAYMENT_TERMS = ("15_days", "30_days", "45_days", "60_days", "90_days")
PRODUCT_CATEGORIES = ("electronics", "clothing", "books", "home", "sports", "automotive", "health")
CHANNELS = ("online", "store", "phone", "mobile_app")
PAYMENT_METHODS = ("credit_card", "debit_card", "pix", "bank_transfer", "cash", "boleto")
# Sales representatives are rep_001 .. rep_020; payment types full or partial_1 .. partial_5.
SALES_REP_PATTERN = r"^rep_(00[1-9]|01[0-9]|020)\z"
PAYMENT_TYPE_PATTERN = r"^(full|partial_[1-5])\z"
TRANSACTION_ID_PATTERN = r"^txn_[0-9a-f]{12}\z"
PAYMENT_ID_PATTERN = r"^pay_[0-9a-f]{12}\z"
CUSTOMER_ID_PATTERN = r"^cust_[0-9a-f]{8}\z"

# Shares the source documents for its generated data.
EXPECTED_SHARES = {
    "currency": {"BRL": 0.85, "USD": 0.10, "EUR": 0.05},
    "status": {"pending": 0.70, "completed": 0.25, "cancelled": 0.03, "refunded": 0.02},
    "tier": {"low": 0.70, "high": 0.20, "very_high": 0.10},
}
