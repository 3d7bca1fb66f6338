"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: the characters it should contribute
over the characters it has.  A document's number of copies is drawn from the
Poisson distribution with that mean, by inverting the distribution at a number
hashed from the document's ID, its text and a seed, so the draw is the same on
every run and needs no coordination.  Rows that are equal in both are told apart
by their place in the input.  The copies are then shuffled over the whole corpus
in the order of another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import documents, staged

SEED = 20
#: Highest rate drawn at once; a larger one is the sum of independent draws with equal parts of it.
LARGEST_RATE = 500
#: Target weights follow the sources' sizes to this power: below 1, small sources gain.
BALANCE = 0.7


def unit_hash(*values: Column) -> Column:
    """A number in [0, 1) hashed from the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, source_column: str = "source") -> DataFrame:
    """Each source's mean repetition rate: source, rate.

    ``weights`` gives sources their shares of the result, relative to each
    other; a source that isn't named gets none.  Without weights, shares are
    the sources' sizes to the power ``BALANCE``.  The result has ``epochs``
    times the corpus's characters.  A source without any text keeps a rate of
    ``epochs`` unless its weight is zero.  Documents without a source share one.
    """
    sizes = docs.groupBy(docs[source_column].alias("source")).agg(F.sum(F.length(F.coalesce(docs["text"], F.lit("")))).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(BALANCE))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(0.0)).cast("double")
    sizes = staged(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    wanted = F.col("weight") * F.lit(epochs * (total["chars"] or 0) / (total["weight"] or 1))
    rate = F.when(F.col("chars") > 0, wanted / F.col("chars")).when(F.lit(weights is None) | (F.col("weight") > 0), F.lit(float(epochs))).otherwise(0.0)
    return sizes.select("source", rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ..., as far as doubles tell it from 1.

    Each entry is the sum of the probabilities so far.  The rate must not be
    above ``LARGEST_RATE``, or the first probability would vanish.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["sums"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, source_column: str = "source", seed: int = SEED) -> DataFrame:
    """The documents repeated to their source's target weight, in random order.

    All columns stay as they are; a document drawn zero times is absent and one
    drawn twice occurs twice.  Every row is drawn on its own, also without an ID or
    with that of another row.
    """
    rates = repetition_rates(docs, weights, epochs, source_column).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int"))
    steps = rates.select(F.col("source").alias("_mix_source"), F.col("parts").alias("_mix_parts"), poisson_steps(F.col("rate") / F.col("parts")).alias("_mix_steps"))
    steps = staged(steps, "repetition-steps")
    # Numbered before any join, so that a repeated task draws the same.
    keyed = docs.withColumn("_mix_key", F.xxhash64("doc_id", "text")).withColumn("_mix_place", F.monotonically_increasing_id())
    equal = staged(keyed.groupBy("_mix_key").count().where("count > 1").select(F.col("_mix_key").alias("_mix_equal")), "equal-rows")
    joined = keyed.join(steps, keyed[source_column].eqNullSafe(steps["_mix_source"])).join(equal, keyed["_mix_key"] == equal["_mix_equal"], "left")
    place = F.when(F.col("_mix_equal").isNotNull(), F.col("_mix_place")).otherwise(0)
    joined = joined.withColumn("_mix_row", F.xxhash64("_mix_key", place))

    def draw(part: Column) -> Column:
        drawn = unit_hash(F.lit(seed), F.col("_mix_row"), part)
        return F.size(F.filter("_mix_steps", lambda step: step <= drawn))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_mix_parts")), F.lit(0), lambda total, part: total + draw(part))
    repeated = joined.select(*docs.columns, "_mix_row", F.explode(F.sequence(F.lit(1), F.when(copies > 0, copies))).alias("_mix_copy"))
    order = repeated.withColumn("_mix_order", F.xxhash64(F.lit(seed + 1), "_mix_row", "_mix_copy"))
    return order.repartition("_mix_order").sortWithinPartitions("_mix_order").drop("_mix_row", "_mix_copy", "_mix_order")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that smaller sources weigh more, in random order."""
    return mix_sources(documents(spark, root))
