"""Exact deduplication over an index of live digests held in cuckoo filters.

The index is a table with one row per shard of the digest space.  A row holds a
cuckoo filter, which answers "surely new" without touching any stored key, and
the stored keys themselves.  A filter hit is verified against the full digests
stored for the matching bucket, so a chance match of fingerprints never merges
two texts.  Digests can be added and deleted at any time; a filter that
overflows is rebuilt at twice the size from the stored keys.

Texts are equal when identical after lower-casing A to Z.  A null text equals
the empty text.  Of equal texts the row with the largest ID stays.  A null ID is
smaller than any other.  The list of groups marks rows that repeat an ID alike;
when copies are dropped, exactly one row of each group stays.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import by_number, documents, numbered, one_of_each, staged

SLOTS = 4
MAX_MOVES = 200
#: Live digests a shard is planned for; the number of shards follows the data.
SHARD_KEYS = 16_384
#: Distinct digests a task combines before it sends them on.
COMBINE_KEYS = 500_000

INDEX_SCHEMA = "shard int, shards int, marks binary, owners binary, digests binary, keep_ids binary, sizes binary"
CHANGE_SCHEMA = "shard int, digest binary, keep_id long, size long"
NO_ID = -(2**63)
DIGEST_BYTES = 32


class CuckooShard:
    """One shard: a cuckoo filter over stored digests with their group's kept ID and size.

    ``marks`` holds four 16-bit fingerprints per bucket (0: free) and
    ``owners`` the position of the stored digest behind each of them.
    """

    def __init__(self, expected: int = 0):
        self.digests: list[bytes | None] = []
        self.keep_ids: list[int] = []
        self.sizes: list[int] = []
        self._clear(1 << max(2, (expected * 5 // (4 * SLOTS)).bit_length()))

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = array("H", bytes(2 * SLOTS * buckets))
        self.owners = array("I", bytes(4 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x9E3779B1 >> 7 & self.mask)

    def _slot(self, digest: bytes) -> int:
        """The filter slot of a live digest, or -1; marks that match are verified by the stored digest."""
        mark, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.digests[self.owners[slot]] == digest:
                    return slot
        return -1

    def _put(self, owner: int) -> None:
        mark, first, second = self._places(self.digests[owner])
        bucket = first
        for move in range(MAX_MOVES):
            for place in (first, second) if not move else (bucket,):
                for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.owners[slot] = mark, owner
                        return
            slot = bucket * SLOTS + move % SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.owners[slot], owner = owner, self.owners[slot]
            bucket = self._other(bucket, mark)
        self._grow()

    def _grow(self) -> None:
        self._clear(2 * (self.mask + 1))
        for owner, digest in enumerate(self.digests):
            if digest is not None:
                self._put(owner)

    def add(self, digest: bytes, keep_id: int, size: int) -> None:
        slot = self._slot(digest)
        if slot >= 0:
            owner = self.owners[slot]
            self.keep_ids[owner] = max(self.keep_ids[owner], keep_id)
            self.sizes[owner] += size
            return
        self.digests.append(digest)
        self.keep_ids.append(keep_id)
        self.sizes.append(size)
        self._put(len(self.digests) - 1)

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.digests[self.owners[slot]] = None
        self.marks[slot] = 0
        return True

    def __contains__(self, digest: bytes) -> bool:
        return self._slot(digest) >= 0

    def to_row(self) -> tuple[bytes, ...]:
        """The filter and its live keys as they are stored, without the deleted ones."""
        live = [i for i, digest in enumerate(self.digests) if digest is not None]
        moved = dict(zip(live, range(len(live))))
        owners = array("I", (moved.get(o, 0) if m else 0 for m, o in zip(self.marks, self.owners)))
        ids, sizes = (array("q", (values[i] for i in live)) for values in (self.keep_ids, self.sizes))
        return self.marks.tobytes(), owners.tobytes(), b"".join(self.digests[i] for i in live), ids.tobytes(), sizes.tobytes()

    @classmethod
    def from_row(cls, marks: bytes, owners: bytes, digests: bytes, keep_ids: bytes, sizes: bytes) -> CuckooShard:
        shard = cls()
        shard.mask = len(marks) // (2 * SLOTS) - 1
        shard.marks, shard.owners = array("H", marks), array("I", owners)
        shard.digests = [digests[i : i + 32] for i in range(0, len(digests), 32)]
        shard.keep_ids, shard.sizes = list(array("q", keep_ids)), list(array("q", sizes))
        return shard


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its ID and the SHA-256 digest of its text with A to Z lower-cased."""
    text = F.translate(F.coalesce(docs[text_column], F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(docs[id_column].cast("long").alias("doc_id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def _combined(shards: int):
    """Combine a task's equal digests, so that a text copied a million times leaves each task once."""

    def flush(groups: dict[bytes, list[int]]) -> pa.RecordBatch:
        keys = list(groups)
        return pa.record_batch(
            {
                "shard": pa.array([int.from_bytes(k[8:12], "big") % shards for k in keys], pa.int32()),
                "digest": pa.array(keys, pa.binary()),
                "keep_id": pa.array([v[0] for v in groups.values()], pa.int64()),
                "size": pa.array([v[1] for v in groups.values()], pa.int64()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[bytes, list[int]] = {}
        for batch in batches:
            for doc_id, digest in zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist()):
                doc_id = NO_ID if doc_id is None else doc_id
                group = groups.setdefault(digest, [doc_id, 0])
                group[0] = max(group[0], doc_id)
                group[1] += 1
            if len(groups) >= COMBINE_KEYS:
                yield flush(groups)
                groups = {}
        if groups:
            yield flush(groups)

    return run


def _load(stored: pd.DataFrame, expected: int) -> CuckooShard:
    if stored.empty:
        return CuckooShard(expected)
    return CuckooShard.from_row(*(bytes(stored[c].iloc[0]) for c in ("marks", "owners", "digests", "keep_ids", "sizes")))


def _stored(key: tuple, shards: int, shard: CuckooShard) -> pd.DataFrame:
    names = [column.split()[0] for column in INDEX_SCHEMA.split(", ")]
    return pd.DataFrame([(key[0], shards, *shard.to_row())], columns=names)


def _changed(index: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """The index after ``changes``: digests with size 0 are deleted, then all others are added."""

    def change(key: tuple, new: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        shard = _load(stored, len(new))
        for digest in new["digest"][new["size"] == 0]:
            shard.delete(bytes(digest))
        for digest, keep_id, size in zip(new["digest"], new["keep_id"], new["size"]):
            if size:
                shard.add(bytes(digest), int(keep_id), int(size))
        return _stored(key, shards, shard)

    return changes.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(change, INDEX_SCHEMA)


def build_index(digests: DataFrame) -> DataFrame:
    """An index of all ``digests`` (doc_id, digest), one row per shard."""
    shards = max(1, -(-digests.count() // SHARD_KEYS))
    empty = digests.sparkSession.createDataFrame([], INDEX_SCHEMA)
    return _changed(empty, _changes(digests, shards), shards)


def _changes(digests: DataFrame, shards: int) -> DataFrame:
    return digests.select("doc_id", "digest").mapInArrow(_combined(shards), CHANGE_SCHEMA)


def add_digests(index: DataFrame, digests: DataFrame) -> DataFrame:
    """The index with more documents' digests added; its keys are dealt anew when the shards would get too large."""
    size = index.agg(F.max("shards").alias("shards"), F.sum(F.length("digests") / DIGEST_BYTES).alias("keys")).first()
    if size["shards"] is None:
        return build_index(digests)
    shards, needed = size["shards"], -(-(int(size["keys"]) + digests.count()) // SHARD_KEYS)
    if needed <= 2 * shards:
        return _changed(index, _changes(digests, shards), shards)
    place = F.conv(F.hex(F.substring("digest", 9, 4)), 16, 10).cast("long") % needed
    stored = index_entries(index).select(place.cast("int").alias("shard"), "digest", F.coalesce("keep_id", F.lit(NO_ID)), F.col("group_size"))
    return _changed(index.limit(0), _changes(digests, needed).union(stored), needed)


def delete_digests(index: DataFrame, deleted: DataFrame, live: DataFrame) -> DataFrame:
    """The index after documents were deleted.

    ``deleted`` and ``live`` hold the digests (doc_id, digest) of the deleted
    documents and of those that remain.  A text stays in the index as long as any
    document has it, under the largest ID that is left.
    """
    first = index.first()
    if first is None:
        return index
    gone = _changes(deleted, first["shards"]).withColumn("size", F.lit(0).cast("long"))
    left = live.join(deleted.select("digest").distinct(), "digest", "left_semi")
    return _changed(index, gone.union(_changes(left, first["shards"])), first["shards"])


def index_entries(index: DataFrame) -> DataFrame:
    """One row per live digest: digest, keep_id, group_size."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = [None if i == NO_ID else i for i in array("q", row["keep_ids"])]
                keys = [row["digests"][i : i + 32] for i in range(0, len(row["digests"]), 32)]
                yield pa.record_batch({"digest": pa.array(keys, pa.binary()), "keep_id": pa.array(ids, pa.int64()), "group_size": pa.array(array("q", row["sizes"]), pa.int64())})

    return index.select("digests", "keep_ids", "sizes").mapInArrow(unpack, "digest binary, keep_id long, group_size long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = staged(text_digests(docs), "digests")
    groups = staged(index_entries(build_index(digests)), "digest-groups")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each set of equal texts: one with the largest ID."""
    rows = numbered(docs)
    groups = exact_groups(by_number(rows)).select("doc_id", "keep_id")
    return one_of_each(rows, groups, -F.max(F.struct("doc_id", (-F.col("_row")).alias("earlier")))["earlier"])


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The exact-copy group of every document."""
    return exact_groups(documents(spark, root))
