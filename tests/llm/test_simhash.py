import random

import numpy as np
import pytest
import xxhash

from arrears.llm import simhash
from arrears.llm.components import connected_components


def plain_fingerprint(text: str, width: int) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "  \n", "one", "Two words", "a b c d", "a b c d e a b c d e", "É é A a\tb", "w " * 5000])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


def components(values: list[int], most: int) -> dict[int, int]:
    """Smallest value reachable from each, by comparing all pairs."""
    label = dict(zip(values, values))
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= most and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("most,compared", [(4, 1000), (4, 3), (3, 1000), (0, 1000), (6, 1000)])
def test_links_connect_all_near_fingerprints(spark, most, compared):
    rng = random.Random(most)
    values = {0}
    for _ in range(12):  # families whose members lie up to a few bits from the one before
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.randint(1, most + 2)):
                value ^= 1 << rng.randrange(64)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), most, compared).collect()
    label = {v: v for v in values}

    def find(v: int) -> int:
        while label[v] != v:
            v = label[v]
        return v

    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= most
        a, b = sorted((find(a), find(b)))
        label[b] = a
    assert {v: find(v) for v in values} == components(sorted(values), most)


def test_plan_covers_the_distance():
    products = np.full((64, 64), 250_000)
    np.fill_diagonal(products, 500_000)
    for n in (10, 1_000_000):
        for most in range(7):
            plan = simhash.plan_search(n, products * n // 1_000_000, most)
            assert sum(distance + 1 for _, distance in plan) == most + 1
            assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(7, 7), (300, 200), (200, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 0 for i in range(40)} | {200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (3, text + " end"), (5, text.upper()), (1, None), (2, ""), (4, "something else entirely here"), (3, text + " end")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {9: 3, 3: 3, 5: 3, 1: 1, 2: 1, 4: 4}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 1, 4}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents_without_id_link_others(spark, monkeypatch):
    # Made-up fingerprints: 1 and 2 are eight bits apart, and only the unnamed document lies between them.
    prints = spark.createDataFrame([(1, 0), (None, 0b1111), (2, 0b11111111), (None, -1)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, width: prints)
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicate_groups(prints).collect()}
    assert found == {(1, 0): 1, (None, 0b1111): 1, (2, 0b11111111): 1, (None, -1): None}
