"""Near-duplicate detection with SimHash fingerprints and a generalised pigeonhole search.

A document's fingerprint has a bit set where over half of its shingles' 64-bit
hashes have it set.  Documents link when their fingerprints differ in few
bits.  To find all links without comparing all pairs, the 64 bits are split
into parts that keep correlated bits together.  If the allowed distances per
part, each plus one, add up to the total distance plus one, then two linked
fingerprints are near enough in at least one part.  Dynamic programming gives
each part the distance that makes the whole search cheapest, from the bit
frequencies of all fingerprints.

Every fingerprint is filed under the part's value and the values a few bits
away, so both ends of a link meet under some value, where their whole
fingerprints are compared.  A meeting place shared by very many fingerprints
isn't compared pair by pair: its members are filed under every value of all 64
bits within half the total distance, and any two under one value are linked.

A text without words has fingerprint zero and links like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import as_bytes, by_number, documents, numbered, one_of_each, staged
from arrears.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: From here on numbers stand for documents without an ID.
UNNAMED = 2**62
#: Cost of filing a fingerprint under one value, as a multiple of comparing two fingerprints.
FILING_COST = 50
#: Members of one meeting place that are compared with each other directly.
COMPARED_MEMBERS = 32_768

#: The eight bits of each byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[min(width, len(words)) - 1 :])])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8).astype(np.int64) + 256 * np.arange(8)
    set_bits = np.einsum("bv,vk->bk", np.bincount(table.ravel(), minlength=2048).reshape(8, 256), BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(table)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a (signed) long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, width) for text in as_bytes(batch.column(1))], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(values.view(np.int64))})

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return columns.mapInArrow(run, "doc_id long, fingerprint long")


def bit_products(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
            total, n = total + bits.T @ bits, n + len(bits)
        if n:
            counts = np.append(total.ravel(), n).astype(np.int64)
            yield pa.record_batch({"cell": pa.array(np.arange(len(counts))), "n": pa.array(counts)})

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1, np.int64)
    for row in cells.collect():  # 4097 sums, whatever the number of fingerprints
        found[row["cell"]] = row["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, products: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from a bit by its strongest correlations."""
    share = products / max(n, 1)
    ones = share.diagonal()
    deviation = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    strength = np.abs((share - np.outer(ones, ones)) / np.outer(deviation, deviation))
    free, result = list(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [free.pop(0)]
        while len(part) < -(-(len(free) + len(part)) // k):
            best = max(free, key=lambda bit: strength[bit, part].sum())
            free.remove(best)
            part.append(best)
        result.append(sorted(part))
    return result


def filed_values(size: int, distance: int) -> int:
    """Values that one fingerprint is filed under in a part of ``size`` bits: those within half the distance."""
    return sum(math.comb(size, k) for k in range((distance + 1) // 2 + 1)) if distance >= 0 else 0


def plan_search(n: int, products: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint with the distance to search in each, as cheap as possible overall.

    A part may go unsearched (distance -1).  The cost of a part is what is
    filed plus the pairs expected to meet, from the chance that two
    fingerprints agree in each bit.
    """
    ones = products.diagonal() / max(n, 1)
    differ = 2 * ones * (1 - ones)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for count in range(1, max_distance + 2):
        parts = correlated_parts(n, products, count)
        # plans[s]: the cheapest distances so far whose sum, each plus one, is s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            chance = np.array([1.0])
            for bit in part:
                chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
            extended: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in plans.items():
                for distance in range(-1, max_distance - spent + 1):
                    met = n * (n - 1) / 2 * chance[: distance + 1].sum()
                    total = cost + met + n * FILING_COST * filed_values(len(part), distance)
                    if total < extended.get(spent + distance + 1, (math.inf,))[0]:
                        extended[spent + distance + 1] = (total, [*chosen, distance])
            plans = extended
        cost, chosen = plans[max_distance + 1]
        if cost < best[0]:
            best = (cost, [(part, d) for part, d in zip(parts, chosen) if d >= 0])
    return best[1]


def _flips(bits: list[int], most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the given bits (0 is the highest)."""
    return np.array([sum(1 << (BITS - 1 - b) for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)], np.uint64)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _filed(plan: list[tuple[list[int], int]]):
    """File each fingerprint under its own and nearby values of every searched part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawers = [(_flips(bits, 1)[1:].sum(dtype=np.uint64), _flips(bits, (distance + 1) // 2)) for bits, distance in plan]
        for batch in batches:
            values = _unsigned(batch.column(0))
            for part, (mask, flips) in enumerate(drawers):
                keys = ((values & mask)[:, None] ^ flips).ravel()
                yield pa.record_batch(
                    {"part": pa.array(np.full(len(keys), part, np.int32)), "value": pa.array(keys.view(np.int64)), "fingerprint": pa.array(np.repeat(values, len(flips)).view(np.int64))}
                )

    return run


def _forest(members: np.ndarray, own: np.ndarray, value: np.uint64, most: int) -> list[tuple[int, int]]:
    """Links that join the members as far as they are near each other.

    Two members that share one value of the part meet under that value too, so
    elsewhere they are passed over.
    """
    found = []
    left = np.arange(len(members))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(members[left] ^ members[at]) <= most
            if own[at] != value:
                near &= own[left] != own[at]
            queue.extend(hit := left[near])
            found += [(members[at], members[other]) for other in hit]
            left = left[~near]
    return found


def _linked(plan: list[tuple[list[int], int]], most: int, compared: int):
    """Compare the fingerprints filed under one value; rows arrive sorted by part and value.

    Gives one row per link.  Members of a value that has too many of them come
    out alone instead, with a null partner.
    """
    masks = [_flips(bits, 1)[1:].sum(dtype=np.uint64) for bits, _ in plan]

    def links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

    def alone(members: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array(members.view(np.int64)), "b": pa.nulls(len(members), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.zeros((3, 0), np.uint64)  # the last value's rows, which may go on in the next batch
        for batch in chain(batches, [None]):
            rows = carried if batch is None else np.concatenate([carried, np.stack([_unsigned(c) for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            ends = np.append(starts[1:], rows.shape[1])
            if batch is not None:
                carried = rows[:, starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
                if carried.shape[1] > compared:
                    yield alone(carried[2])
                    carried = carried[:, -compared:]
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                part, value = int(rows[0, start]), rows[1, start]
                members = rows[2, start:end]
                if len(members) > compared:
                    yield alone(members)
                elif pairs := _forest(members, members & masks[part], value, most):
                    yield links(pairs)

    return run


def _crowded_links(members: DataFrame, most: int) -> DataFrame:
    """Links between the members of crowded values, through every value within half the distance.

    Fingerprints at most ``most`` bits apart share such a value, and any two
    that share one are at most ``most`` bits apart, so nothing is compared.
    """
    half = most // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _flips(list(range(BITS)), half)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                values = _unsigned(batch.column(0).slice(at, 256))
                yield pa.record_batch({"value": pa.array((values[:, None] ^ flips).ravel().view(np.int64)), "a": pa.array(np.repeat(values, len(flips)).view(np.int64))})

    near = members.mapInArrow(run, "value long, a long")
    first = near.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("other")).where("b < other").drop("other")
    return near.join(staged(first, "shared-values"), "value").where("a <> b").select("a", "b").distinct()


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, compared: int = COMPARED_MEMBERS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most ``max_distance`` bits apart.

    Not every near pair is listed, but every near pair is connected.  Values
    with more than ``compared`` members are handled by a method that needs an
    even distance; for an odd one they are compared, however many they are.
    """
    compared = compared if max_distance % 2 == 0 else 2**62
    plan = plan_search(*bit_products(prints), max_distance)
    filed = prints.select("fingerprint").mapInArrow(_filed(plan), "part int, value long, fingerprint long")
    met = filed.repartition("part", "value").sortWithinPartitions("part", "value")
    links = staged(met.mapInArrow(_linked(plan, max_distance, compared), "a long, b long"), "fingerprint-links")
    crowded = links.where("b is null").select("a").distinct()
    if not crowded.isEmpty():
        links = links.union(_crowded_links(crowded, max_distance))
    return links.where("b is not null")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and component: doc_id, fingerprint (long), component_id.

    A component holds all documents that links reach, also through documents
    without an ID; its ID is the smallest document ID in it, or null if none has
    one.  Document IDs lie below 2^62.
    """
    prints = staged(fingerprints(docs, width), "fingerprints")
    # Each distinct fingerprint stands for its documents under the smallest of their IDs, or one beyond all IDs.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    node = F.coalesce("doc_id", F.lit(UNNAMED) + F.monotonically_increasing_id())
    nodes = staged(distinct.select("fingerprint", node.alias("node")), "distinct-fingerprints")
    links = near_fingerprints(nodes, max_distance)
    left, right = (nodes.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")) for end in "ab")
    edges = links.join(left, "a").join(right, "b").select("a_node", "b_node")
    components = connected_components(edges)
    component = F.coalesce("component", "node")
    named = nodes.join(components, "node", "left").select("fingerprint", F.when(component < UNNAMED, component).alias("component_id"))
    return prints.join(staged(named, "fingerprint-components"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each component: one with the smallest ID, or without an ID if none has one."""
    rows = numbered(docs)
    groups = near_duplicate_groups(by_number(rows), width, max_distance).select("doc_id", "component_id")
    return one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"])


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
