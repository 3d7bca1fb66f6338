"""Labels derived from values: amount tiers, delay buckets, months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier edges in the row's own currency: below 2,000 low, below 10,000 high.
TIER_HIGH_FROM = 2000
TIER_VERY_HIGH_FROM = 10000
# Delay bucket labels, in order of increasing delay.
DELAY_BUCKETS = ("not_late", "1_15", "16_30", "31_60", "61_120", "over_120")


def amount_tier(amount: Column) -> Column:
    return (
        F.when(amount < TIER_HIGH_FROM, F.lit("low"))
        .when(amount < TIER_VERY_HIGH_FROM, F.lit("high"))
        .when(amount.isNotNull(), F.lit("very_high"))
    )


def delay_bucket(days_late: Column) -> Column:
    return (
        F.when(days_late <= 0, F.lit("not_late"))
        .when(days_late <= 15, F.lit("1_15"))
        .when(days_late <= 30, F.lit("16_30"))
        .when(days_late <= 60, F.lit("31_60"))
        .when(days_late <= 120, F.lit("61_120"))
        .when(days_late.isNotNull(), F.lit("over_120"))
    )


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
