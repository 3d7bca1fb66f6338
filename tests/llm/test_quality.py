import re

import pytest
from pyspark.sql import functions as F

from arrears.llm import quality

GOOD = " ".join(f"word{i}" for i in range(60))


def repeated(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return sum(any(windows.count(windows[j]) > 1 for j in range(max(i - 2, 0), min(i + 1, len(windows)))) for i in range(len(words)))


@pytest.mark.parametrize(
    "text",
    ["", "one", "a b c a b c", "a a a a", "x y z\n\n x y z\nx y z\n", "no-break space\x1fstays $5 #1 <b>", "a b c d a b c e b c d a", " \t\v\f\r\n", "é è " * 9],
)
def test_measures_equal_a_plain_count(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    want = (1, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), repeated(words), None)
    assert quality.measure(1, text.encode(), None) == want


def test_documents_and_hosts(spark):
    rows = [(1, GOOD, "fine"), (2, None, "fine"), (3, GOOD + " ###### ***", "fine"), (4, GOOD, None), (5, GOOD, ""), (6, "too short", None)]
    # A host where nearly all documents fail, and a small one with a single failure.
    rows += [(i, "junk", "farm") for i in range(100, 299)] + [(299, GOOD, "farm"), (300, "junk", "tiny")]
    rows += [(i, GOOD, f"host{i % 20}") for i in range(1000, 1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("host", F.lit(1)).withColumn("kept", F.lit("clash"))
    judged = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert len(judged) == len(rows)
    assert [judged[i]["kept"] for i in range(1, 7)] == [True, False, False, True, True, False]
    assert not judged[299]["failed"] and not judged[299]["kept"]
    assert judged[300]["host_rate"] < quality.MAX_HOST_RATE
    assert all(judged[i]["kept"] for i in range(1000, 1400))
    left = quality.drop_low_quality(docs)
    assert left.columns == docs.columns and left.count() == 403


def verdicts(rows: list[tuple[int, str, str]]) -> dict[int, bool]:
    """The verdicts of a plain version, where all documents of ``rows`` have 60 words or fail for length."""
    measured = [(i, host, *quality.measure(i, text.encode(), None)[1:7]) for i, text, host in rows]

    def beyond(m: tuple, share: float) -> bool:
        _, _, n, _, symbols, lines, repeated_lines, repeats = m
        return repeats > 0.5 * share * n or symbols > 0.1 * share * n or repeated_lines > 0.5 * share * lines

    failed = {m[0]: m[2] < 50 or beyond(m, 1.0) for m in measured}
    hosts = {h: [failed[m[0]] for m in measured if m[1] == h] for h in {m[1] for m in measured}}
    n, mean = len(rows), sum(failed.values()) / len(rows)
    chance = mean * (1 - mean)
    between = sum(len(f) * (sum(f) / len(f) - mean) ** 2 for f in hosts.values())
    spread = (between - (len(hosts) - 1) * chance) / (n - sum(len(f) ** 2 for f in hosts.values()) / n)
    strength = max(chance / spread - 1, 1.0)
    rates = {h: (sum(f) + mean * strength) / (len(f) + strength) for h, f in hosts.items()}
    return {m[0]: not failed[m[0]] and not beyond(m, min(1.0, mean / rates[m[1]])) and rates[m[1]] < 0.9 for m in measured}


def test_worse_hosts_are_held_to_stricter_limits(spark):
    symbols = [GOOD + " #" * k for k in range(7)]
    lines = "\n".join([GOOD[i * 40 : i * 40 + 40] for i in range(9)] + [GOOD[:40]] * 4)
    texts = {"good": [GOOD] * 40, "mixed": [GOOD] * 30 + ["junk"] * 10, "poor": [GOOD] * 12 + ["junk"] * 28}
    rows = [(text, host) for host, own in texts.items() for text in own + symbols + [lines]]
    rows = [(i, *row) for i, row in enumerate(rows)]
    found = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == verdicts(rows)
    kept = {host: sum(found[i] for i, text, h in rows if h == host and text in symbols[1:]) for host in texts}
    assert kept["good"] == kept["mixed"] == 6 > kept["poor"] > 0


def test_no_documents(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_agrees_with_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    judged = quality.judge(spark.read.parquet(f"{root}/documents.parquet")).where("not base_failed").join(labels, "doc_id")
    total, right = judged.select(F.count("*"), F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()
    assert right / total > 0.98
