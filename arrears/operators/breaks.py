"""Dates at which the level of daily collections changed for good.

Each currency's daily totals are cut into the segments that explain them best: a
segment costs the squared deviations from its mean, and every further segment
has to earn a penalty measured by the noise between neighbouring days.  The
cheapest cut is found exactly, by dynamic programming over the days.  Spark adds up
the payments first, so a series holds one number a day, however many payments
there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.settlement import as_of_col

#: Costs that differ by less than this share of the whole series' cost are equal.
EQUAL_COSTS = 1e-9

SEGMENT_SCHEMA = "currency string, segment_no int, first_day date, last_day date, n_days int, mean_collected double"


def best_split(days: np.ndarray, min_days: int) -> list[int]:
    """Where the segments of the cheapest split begin, the first at 0.

    Among equally cheap splits the one with the fewest segments counts, then the
    one with the earliest breaks.
    """
    n = len(days)
    if n < 2 * min_days or np.ptp(days) == 0:
        return [0]
    days = (days - days.mean()) / days.std()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (days, days * days))
    penalty = np.mean(np.diff(days) ** 2) * np.log(n)  # twice half the mean squared step, times ln n
    equal = EQUAL_COSTS * n
    # For each number of first days: the cost of their best split, its segments, and where the last one begins.
    cost, segments, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    # A start that is beaten at some day stays beaten wherever a segment may begin at that day.
    beaten_from = np.full(n + 1, n + 1)
    starts = np.zeros(1, int)

    def begins(end: int) -> list[int]:
        found = []
        while end:
            end = last[end]
            found.append(int(end))
        return found[::-1]

    for end in range(min_days, n + 1):
        if end >= 2 * min_days:
            starts = np.append(starts[beaten_from[starts] > end], end - min_days)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        through = cost[starts] + np.maximum(spread, 0.0)
        cost[end] = through.min() + penalty
        cheapest = starts[through <= through.min() + equal]
        cheapest = cheapest[segments[cheapest] == segments[cheapest].min()]
        last[end] = cheapest[0] if len(cheapest) == 1 else min(cheapest, key=lambda s: [*begins(s), int(s)])
        segments[end] = segments[last[end]] + 1
        beaten = starts[through > cost[end] + equal]
        beaten_from[beaten] = np.minimum(beaten_from[beaten], end + min_days)
    return begins(n)


def collection_breaks(payments: DataFrame, as_of: dt.date | str, min_days: int = 28) -> DataFrame:
    """The segments of each currency's daily collections, with their days and mean."""
    if min_days < 1:
        raise ValueError("a segment has at least one day")
    collected = payments.filter("status = 'completed'").filter(F.col("payment_date") <= as_of_col(as_of))
    daily = collected.groupBy("currency", "payment_date").agg(F.sum("amount_paid").cast("double").alias("collected"))

    def segments(group: pd.DataFrame) -> pd.DataFrame:
        day = (pd.to_datetime(group["payment_date"]).to_numpy().astype("datetime64[D]")).astype(int)
        series = np.zeros(day.max() - day.min() + 1)
        series[day - day.min()] = group["collected"]
        begin = best_split(series, min_days)
        ends = [*begin[1:], len(series)]
        first = [dt.date(1970, 1, 1) + dt.timedelta(int(day.min()) + b) for b in begin]
        return pd.DataFrame(
            {
                "currency": group["currency"].iloc[0],
                "segment_no": range(1, len(begin) + 1),
                "first_day": first,
                "last_day": [f + dt.timedelta(e - b - 1) for f, b, e in zip(first, begin, ends)],
                "n_days": [e - b for b, e in zip(begin, ends)],
                "mean_collected": [series[b:e].mean() for b, e in zip(begin, ends)],
            }
        )

    return daily.groupBy("currency").applyInPandas(segments, SEGMENT_SCHEMA)
