"""Removal of passages that repeat across documents, with a count-min prefilter.

A window is a fixed number of consecutive words of one document.  A window is
removed, with all its words, where the same words also start in a document with
a smaller ID.  Most windows occur once, so comparing all of them would move far
more than the texts themselves.  Instead:

1. Every task counts its windows in a sketch: one small counter for many
   windows, chosen by hash.  The sketches are added up.  A counter never shows
   less than a window's true count, so a window whose counter shows one occurs
   once.
2. A second pass sends on only the windows whose counter shows two or more, and
   groups them exactly, by 96 bits of hash, to find the smallest document ID.

The sketch has a fixed size, whatever the corpus.  On a corpus too large for it
more windows pass the filter, up to all of them, and the result stays the same.

Words are runs of characters other than ASCII white space, compared as they
are.  Whether a window repeats is judged on the texts as they come in.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import as_bytes, documents

WINDOW_WORDS = 13
#: The sketch has 2 to this power counters; one bit of each is sent to every executor.
SKETCH_BITS = 30
#: Counters are merged in slices of 2 to this power.
SLICE_BITS = 22
#: Bytes of text hashed at a time, and windows a task gathers before it sends them on.
HASHED_BYTES = 2_000_000
GATHERED_WINDOWS = 4_000_000
#: Windows that are grouped together in one group of shards.
SHARD_WINDOWS = 1_000_000

_random = np.random.default_rng(13)
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
#: Odd multipliers for the places of bytes in a word and of words in a window.
BYTE_STEP, FIRST_STEP, SECOND_STEP = (np.uint64(int(x) * 8 + 3) for x in _random.integers(2**59, 2**60, 3))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(step: np.uint64, n: int) -> np.ndarray:
    """1, step, step squared and so on, modulo 2 to the power 64."""
    factors = np.full(n, step)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def window_hashes(texts: list[bytes], width: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts: two hashes, the text's place in the list and the first word's number."""
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    gap = np.concatenate([[True], IS_SPACE[raw], [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    # Hash of a word: the sum of its bytes' values times powers of a step, from sums over the whole text.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * _powers(BYTE_STEP, len(raw)))])
    back = _powers(np.uint64(pow(int(BYTE_STEP), -1, 2**64)), len(raw) + 1)[starts]
    words = _scrambled((sums[ends] - sums[starts]) * back ^ (ends - starts).astype(np.uint64))

    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts, "right")
    first_word = np.searchsorted(starts, np.concatenate([[0], text_ends[:-1]])) if texts else np.zeros(0, np.int64)
    n = max(len(words) - width + 1, 0)
    whole = np.flatnonzero(owner[:n] == owner[width - 1 :][:n]) if n else np.zeros(0, np.int64)
    first, second = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(width):
        first = first * FIRST_STEP + words[k : n + k]
        second = (second ^ words[k : n + k]) * SECOND_STEP
    owner = owner[whole]
    return _scrambled(first[whole]), _scrambled(second[whole]), owner, whole - first_word[owner]


def _gathered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The windows of (doc_id, text) batches, a bounded number of bytes of text at a time."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        texts = as_bytes(batch.column(1))
        portion = np.cumsum([len(t) for t in texts]) // HASHED_BYTES
        for chosen in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(portion)) + 1):
            first, second, owner, place = window_hashes([texts[i] for i in chosen], width)
            yield first, second, ids[chosen][owner], place


def _flushed(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same arrays put together until there are enough windows."""
    kept, held = [], 0
    for part in parts:
        kept.append(part)
        held += len(part[0])
        if held >= GATHERED_WINDOWS:
            yield tuple(map(np.concatenate, zip(*kept)))
            kept, held = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*kept)))


class RepeatedCounters:
    """Which counters of a sketch show two or more: a bit each, compressed in slices until a task needs them."""

    def __init__(self, slices: list[bytes], windows: int):
        self.slices = slices
        self.windows = windows

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(b"".join(map(zlib.decompress, self.slices)), np.uint8)

    def __getstate__(self) -> dict:
        return {"slices": self.slices, "windows": self.windows}


def repeated_counters(texts: DataFrame, width: int, sketch_bits: int = SKETCH_BITS) -> RepeatedCounters:
    """Sketch all windows and tell which counters show two or more, and how many windows these counted."""
    slice_bits = min(SLICE_BITS, sketch_bits)
    slices = 1 << (sketch_bits - slice_bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cells,) in _flushed(((first >> np.uint64(64 - sketch_bits)).astype(np.uint32),) for first, *_ in _gathered(batches, width)):
            cells = np.sort(cells)
            bounds = np.searchsorted(cells, np.arange(slices + 1, dtype=np.uint64) << np.uint64(slice_bits))
            parts = [_packed(cells[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"slice": pa.array(np.arange(slices, dtype=np.int32)), "cells": pa.array(parts, pa.binary())})

    def merge(sketches: pa.Table) -> pa.Table:
        number = sketches["slice"][0].as_py()
        counts = np.zeros(1 << slice_bits, np.uint32)
        for (cells,) in _flushed((_unpacked(part.as_py()),) for part in sketches["cells"]):
            counts += np.bincount(cells - (number << slice_bits), minlength=1 << slice_bits).astype(np.uint32)
        schema = pa.schema([("slice", pa.int32()), ("windows", pa.int64()), ("repeated", pa.binary())])
        return pa.table({"slice": [number], "windows": [int(counts[counts > 1].sum())], "repeated": [zlib.compress(np.packbits(counts > 1), 1)]}, schema)

    merged = texts.mapInArrow(sketch, "slice int, cells binary").groupBy("slice").applyInArrow(merge, "slice int, windows long, repeated binary")
    empty = zlib.compress(bytes(1 << (slice_bits - 3)), 1)
    found = {row["slice"]: row for row in merged.collect()}  # one bit per counter at most, whatever the corpus
    return RepeatedCounters([bytes(found[i]["repeated"]) if i in found else empty for i in range(slices)], sum(row["windows"] for row in found.values()))


def _packed(cells: np.ndarray) -> bytes:
    """Sorted numbers as their first and 16-bit steps; a longer step is written as several."""
    if not len(cells):
        return b""
    steps = np.diff(cells)
    long = steps // 65535
    out = np.full(len(steps) + int(long.sum()), 65535, np.uint16)
    out[np.cumsum(long + 1) - 1] = steps % 65535
    return cells[:1].astype(np.uint32).tobytes() + out.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.int64)
    steps = np.frombuffer(packed, np.uint16, offset=4)
    totals = np.cumsum(steps, dtype=np.int64)[steps != 65535]
    return int.from_bytes(packed[:4], "little") + np.concatenate([[0], totals])


def _grouped(keys: np.ndarray) -> list[np.ndarray]:
    """For each value of ``keys``, where it stands."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []


def _planes(numbers: np.ndarray) -> bytes:
    """Small numbers as all their lowest bytes, then all the next ones: mostly zeros, which Spark's shuffle compresses."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _later(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also start in a text with a smaller ID."""
    order = np.lexsort((ids, second, first))
    new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))
    smallest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > smallest
    return later


def _by_document(ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per document with the numbers of its windows' first words."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order].astype(np.uint32)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    offsets = np.append(starts, len(ids)).astype(np.int32) * 4
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(places)])
    return pa.record_batch({"doc_id": pa.array(ids[starts], pa.int64()), "places": packed})


def repeated_windows(texts: DataFrame, width: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Windows that also start in a document with a smaller ID: doc_id, places (uint32 word numbers).

    A task settles its own repeats, so a window that stands in very many
    documents leaves each task once at most.  Windows are brought together by
    hash to be settled, and then by document.
    """
    counters = repeated_counters(texts, width, sketch_bits)
    repeated = texts.sparkSession.sparkContext.broadcast(counters)
    shards = counters.windows // SHARD_WINDOWS + 1

    def counted_twice(part: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        cells = part[0] >> np.uint64(64 - sketch_bits)
        chosen = (repeated.value.bits[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8) & 128) > 0
        return tuple(values[chosen] for values in part)

    names = ("first", "second", "ids", "places")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, ids, places in _flushed(map(counted_twice, _gathered(batches, width))):
            later = _later(first, second.astype(np.uint32), ids)
            group = (second % np.uint64(shards)).astype(np.int64) * 2 + later
            for rows in _grouped(group):
                shard, settled = divmod(int(group[rows[0]]), 2)
                hashed = rows[:0] if settled else rows
                values = first[hashed].tobytes(), second[hashed].astype(np.uint32).tobytes(), ids[rows].tobytes(), _planes(places[rows])
                yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "settled": pa.array([bool(settled)]), **{n: pa.array([v], pa.binary()) for n, v in zip(names, values)}})

    def settle(sent: pa.Table) -> pa.Table:
        def column(name: str, kind: type, settled: bool) -> np.ndarray:
            values = sent.filter(pc.equal(sent["settled"], settled))[name].to_pylist()
            return np.concatenate([np.zeros(0, kind), *(_from_planes(v) if name == "places" else np.frombuffer(v, kind) for v in values)])

        ids, places = column("ids", np.int64, False), column("places", np.uint32, False)
        later = _later(column("first", np.uint64, False), column("second", np.uint32, False), ids)
        ids = np.concatenate([ids[later], column("ids", np.int64, True)])
        places = np.concatenate([places[later], column("places", np.uint32, True)])
        part = (_scrambled(ids.view(np.uint64)) % np.uint64(shards)).astype(np.int64)
        groups = _grouped(part)
        return pa.table({"part": pa.array([part[g[0]] for g in groups], pa.int32()), "ids": pa.array([ids[g].tobytes() for g in groups], pa.binary()), "places": pa.array([_planes(places[g]) for g in groups], pa.binary())})

    def gather(settled: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(settled["ids"].to_pylist()), np.int64)
        return pa.Table.from_batches([_by_document(ids, np.concatenate([_from_planes(p) for p in settled["places"].to_pylist()]))])

    sent = texts.mapInArrow(send, "shard int, settled boolean, first binary, second binary, ids binary, places binary")
    later = sent.groupBy("shard").applyInArrow(settle, "part int, ids binary, places binary")
    return later.groupBy("part").applyInArrow(gather, "doc_id long, places binary")


def drop_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Each document without its repeated windows: doc_id, n_words, n_removed, text.

    ``text`` has the remaining words joined by one space; a null text has none.
    A null ID counts as smaller than any other.  Rows that repeat an ID are
    taken to repeat its text.
    """
    key = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))
    texts = docs.select(key.alias("doc_id"), docs["text"].alias("text"))
    joined = texts.join(repeated_windows(texts, width, sketch_bits), "doc_id", "left").select("doc_id", "text", "places")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                n_words.append(len(words))
                if found:
                    starts = np.frombuffer(found, np.uint32)
                    ends = np.bincount(starts + width, minlength=len(words) + 1)
                    covered = np.cumsum(np.bincount(starts, minlength=len(words) + 1) - ends)[: len(words)] > 0
                    words = [words[i] for i in np.flatnonzero(~covered)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    cleaned = joined.mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of every document without its repeated passages."""
    cleaned = drop_repeated_passages(documents(spark, root))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
