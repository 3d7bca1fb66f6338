import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrears.llm import mixing


@pytest.mark.parametrize("rate", [0.0, 0.3, 1.0, 7.5, 300.0])
def test_poisson_steps(spark, rate):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
    assert steps[0] == pytest.approx(math.exp(-rate))
    k = min(5, len(steps) - 1)
    assert steps[k] == pytest.approx(sum(math.exp(-rate) * rate**i / math.factorial(i) for i in range(k + 1)))
    assert steps[-1] == pytest.approx(1)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small", i) for i in range(20_000)] + [(90_000, None, None, 0), (90_001, "", "blank", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate long")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3}, epochs=2).cache()
    assert mixed.columns == docs.columns
    chars = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert set(chars) == {"big", "small"}
    assert chars["small"] / chars["big"] == pytest.approx(3, rel=0.05)
    assert sum(chars.values()) == pytest.approx(4_000_000, rel=0.05)
    # Copies of one document follow the Poisson distribution with its source's rate.
    rate = 2 * 20_000 / 4 / 18_000
    copies = Counter(Counter(r["doc_id"] for r in mixed.where("source = 'big'").select("doc_id").collect()).values())
    assert copies[1] / 18_000 == pytest.approx(rate * math.exp(-rate), rel=0.05)
    again = mixing.mix_sources(docs, {"big": 1, "small": 3}, epochs=2)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    order = [r["doc_id"] for r in mixed.select("doc_id").limit(500).collect()]
    assert order != sorted(order)


def test_rows_without_an_id_of_their_own_are_drawn_each(spark):
    for i, text in ((None, "text {}"), (7, "text {}"), (None, "equal")):
        docs = spark.createDataFrame([(i, text.format(k), "s") for k in range(1000)], "doc_id long, text string, source string")
        assert 850 < mixing.mix_sources(docs).count() < 1150
        if text != "equal":
            assert 550 < mixing.mix_sources(docs).distinct().count() < 720


def test_large_rates_are_met(spark):
    docs = spark.createDataFrame([(i, "x", "small") for i in range(20)] + [(99, "x" * 59_980, "big")], "doc_id long, text string, source string")
    copies = Counter(r["doc_id"] for r in mixing.mix_sources(docs, {"small": 1}).select("doc_id").collect())
    assert len(copies) == 20 and sum(copies.values()) == pytest.approx(60_000, rel=0.02)
    assert len(set(copies.values())) > 10 and all(2_600 < n < 3_400 for n in copies.values())


def test_default_weights_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, "text", None) for i in range(300)] + [(1000, None, "empty")], "doc_id long, text string, source string")
    assert 200 < mixing.mix_sources(docs).count() < 400
    assert mixing.mix_sources(docs.limit(0)).count() == 0
