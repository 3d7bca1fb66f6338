"""Delinquency rates for publication that don't give away any one customer.

Every customer counts once in each breakdown, and every count gets random noise
of its own from a two-sided geometric distribution.  Half of the privacy budget
goes to each breakdown, so one customer more or less changes the chance of any
release by at most the factor e to the budget.

Noise protects only if it is drawn once.  A release is therefore a finished
table, never a query that draws again when it is read.
"""

from __future__ import annotations

import math
from random import SystemRandom

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.config import CHANNELS, PRODUCT_CATEGORIES

BREAKDOWNS = {"channel": CHANNELS, "product_category": PRODUCT_CATEGORIES}
OTHER = "other"
RELEASE_SCHEMA = "breakdown string, segment string, n_delinquent bigint, n_current bigint, rate double, epsilon_spent double"

_random = SystemRandom()


def noise(epsilon: float) -> int:
    """The difference of two geometric draws: k has a chance in proportion to exp(-epsilon * |k|)."""
    first, second = (int(-math.log(1 - _random.random()) / epsilon) for _ in range(2))
    return first - second


def segment_counts(settled: DataFrame, customers: DataFrame) -> DataFrame:
    """Delinquent and current customers per breakdown and segment, by each customer's first collectible transaction."""
    first = settled.groupBy("customer_id").agg(F.min_by(F.struct(*BREAKDOWNS), F.struct("transaction_date", "transaction_id")).alias("first"))
    known = [F.when(F.col(f"first.{b}").isin(*values), F.col(f"first.{b}")).otherwise(OTHER) for b, values in BREAKDOWNS.items()]
    places = F.array(*[F.struct(F.lit(b).alias("breakdown"), value.alias("segment")) for b, value in zip(BREAKDOWNS, known)])
    rows = customers.select("customer_id", "inadimplente").join(first, "customer_id").select("inadimplente", F.explode(places).alias("p"))
    return rows.groupBy("p.breakdown", "p.segment").agg(F.count_if("inadimplente").alias("n_delinquent"), F.count_if(~F.col("inadimplente")).alias("n_current"))


def private_rates(settled: DataFrame, customers: DataFrame, epsilon: float = 1.0) -> DataFrame:
    """Noisy counts and rates for every segment, also those without customers."""
    if not epsilon > 0:
        raise ValueError("the privacy budget must be above zero")
    # As many rows as there are segments, which are fixed.
    exact = {(r["breakdown"], r["segment"]): (r["n_delinquent"], r["n_current"]) for r in segment_counts(settled, customers).collect()}
    share = epsilon / len(BREAKDOWNS)
    rows = []
    for breakdown, values in BREAKDOWNS.items():
        for segment in (*values, OTHER):
            delinquent, current = (n + noise(share) for n in exact.get((breakdown, segment), (0, 0)))
            total = delinquent + current
            rows.append((breakdown, segment, delinquent, current, min(max(delinquent / total, 0.0), 1.0) if total > 0 else None, share))
    return settled.sparkSession.createDataFrame(rows, RELEASE_SCHEMA)
