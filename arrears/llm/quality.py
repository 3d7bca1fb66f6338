"""Quality rules for documents, judged together with the host they come from.

Each document is measured against rules of its own: length, repeated phrases,
symbols, repeated lines and word length.  Failures are added up by host, and
each host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, so that a host with three documents is
not condemned by two bad ones.

The host then decides how much a document may repeat and how many symbols it may
hold.  Where documents fail twice as often as elsewhere, half as much is allowed;
a host that is no worse than most changes nothing.  What comes from a host that
nearly always fails passed by luck and goes too.

Words are runs of characters other than ASCII white space.  A null text has no
words and fails.  Documents without a host share one host, the null host.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import by_number, documents, numbered, per_row, staged, without

#: Fewest words of a document.
MIN_WORDS = 50
#: Largest share of words inside phrases of three words that the text repeats, in percent.
MAX_REPEATED_PERCENT = 50
#: Largest number of markup-like symbols per word.
MAX_SYMBOLS_PER_WORD = 0.1
#: Largest share of a document's lines that repeat an earlier line.
MAX_REPEATED_LINES = 0.5
#: Mean word length of running text.
WORD_LENGTH = (2, 12)
#: Shrunk failure rate from which a host's documents all go.
MAX_HOST_RATE = 0.9

SYMBOLS = b"#*$%&|<>"

MEASURES = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")] + [("host", pa.string())])


def repeated_phrase_words(words: list[bytes], length: int = 3) -> int:
    """How many words lie in a phrase of ``length`` words that occurs twice or more."""
    phrases = list(zip(*(words[i:] for i in range(length))))
    if len(set(phrases)) == len(phrases):
        return 0
    times = Counter(phrases)
    covered = end = 0
    for start, phrase in enumerate(phrases):
        if times[phrase] > 1:
            covered += start + length - max(start, end)
            end = start + length
    return covered


def measure(doc_id: int | None, text: bytes, host: bytes | None) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    space = len(text) - sum(map(len, words))
    return (
        doc_id,
        len(words),
        len(text.decode("utf-8", "replace")) - space,
        sum(map(text.count, (bytes([s]) for s in SYMBOLS))),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_phrase_words(words),
        host,
    )


def measure_documents(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """One row per document with the counts that the rules use."""
    # The host is passed as bytes, which keeps a null host apart from an empty one.
    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"), docs[host_column].cast("binary").alias("host"))
    schema = ", ".join(f"{f.name} {'binary' if f.name == 'host' else 'long'}" for f in MEASURES)
    arrow = pa.schema([f if f.name != "host" else pa.field("host", pa.binary()) for f in MEASURES])
    return columns.mapInArrow(per_row(measure, arrow), schema).withColumn("host", F.col("host").cast("string"))


def exceeds(allowed: Column) -> Column:
    """Whether a document repeats itself or holds symbols beyond the ``allowed`` share (0 to 1) of the limits."""
    return (
        (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * allowed * F.col("n_words"))
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * allowed * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_REPEATED_LINES * allowed * F.col("n_lines"))
    )


def with_failures(measures: DataFrame) -> DataFrame:
    """The measures with ``base_failed`` (length, repetition) and ``failed`` (any rule)."""
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    unlike_text = ~F.col("word_chars").between(WORD_LENGTH[0] * F.col("n_words"), WORD_LENGTH[1] * F.col("n_words"))
    return measures.withColumns({"base_failed": base, "failed": base | exceeds(F.lit(1.0)) | unlike_text})


def host_rates(judged: DataFrame) -> DataFrame:
    """Each host's failure rate, shrunk by a beta prior with the hosts' own mean and spread, and that mean.

    The prior is fitted by moments: the spread between hosts beyond what chance
    gives sets how many documents the prior counts for.  Hosts that differ no
    more than chance would make them all get the common rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    hosts = staged(hosts, "host-failures")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk"), F.sum(F.col("n") * F.col("n")).alias("nn")).first()
    if not total["n"]:
        return hosts.withColumns({"rate": F.lit(0.0), "common_rate": F.lit(0.0)})
    mean = total["k"] / total["n"]
    within = mean * (1 - mean)
    # Weighted between-host sum of squares against its expectation.
    between = total["kk"] - total["n"] * mean * mean
    freedom = total["n"] - total["nn"] / total["n"]
    spread = (between - (total["hosts"] - 1) * within) / freedom if freedom > 0 else 0.0
    strength = within / spread - 1 if spread > 0 else 1e9
    strength = min(max(strength, 1.0), 1e9)
    return hosts.withColumns({"rate": (F.col("k") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)), "common_rate": F.lit(mean)})


def judge(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """Every document's measures, its failures, its host's rate and whether it is kept."""
    judged = staged(with_failures(measure_documents(docs, host_column)), "quality")
    # Without any failure there is nothing to be strict about.
    allowed = F.least(F.lit(1.0), F.coalesce(F.try_divide("common_rate", "rate"), F.lit(1.0)))
    hosts = staged(host_rates(judged).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"), allowed.alias("allowed")), "host-rates")
    joined = judged.join(hosts, judged["host"].eqNullSafe(hosts["_host"])).drop("_host")
    return joined.withColumn("kept", ~F.col("failed") & ~exceeds(F.col("allowed")) & (F.col("host_rate") < MAX_HOST_RATE)).drop("allowed")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass their own rules and come from a passable host."""
    rows = numbered(docs)
    return without(rows, judge(by_number(rows)).where(~F.col("kept")).select("doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_rate")
    return judge(documents(spark, root)).select(*columns)
