import hashlib
import random

from pyspark.sql import DataFrame

from arrears.llm import exact_dedup as dedup
from arrears.llm.common import staged


def digest(i: int) -> bytes:
    return hashlib.sha256(str(i).encode()).digest()


def test_shard_grows_and_forgets_deleted_digests():
    shard = dedup.CuckooShard()
    for i in range(5000):
        shard.add(digest(i), i, 1)
    assert shard.mask + 1 >= 5000 / dedup.SLOTS
    assert all(digest(i) in shard for i in range(5000))
    assert not any(digest(i) in shard for i in range(5000, 9000))
    assert all(shard.delete(digest(i)) for i in range(0, 5000, 2))
    assert not shard.delete(digest(0))
    assert [digest(i) in shard for i in range(6)] == [False, True] * 3
    again = dedup.CuckooShard.from_row(*shard.to_row())
    assert len(again.digests) == 2500 and digest(1) in again and digest(2) not in again
    again.add(digest(2), 7, 3)
    assert digest(2) in again


def test_digests_with_equal_fingerprints_stay_apart():
    shard = dedup.CuckooShard(8)
    twins = [b"\x01\x02" + bytes(6) + i.to_bytes(24, "big") for i in range(40)]  # all want the same two buckets
    for i, twin in enumerate(twins[:8]):
        shard.add(twin, i, 1)
    assert all(t in shard for t in twins[:8]) and not any(t in shard for t in twins[8:])


ROWS = [(1, "Same Text", 0), (5, "same text", 0), (3, "SAME TEXT", 0), (2, None, 0), (4, "", 0), (6, "Ärger", 0), (7, "ärger", 0), (8, "x" * 100_000, 0), (None, "alone", 0)]


def test_groups_of_equal_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest int")
    rows = {r["doc_id"]: r for r in dedup.exact_groups(docs).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in rows.items()} == {
        1: (5, 3, False), 5: (5, 3, True), 3: (5, 3, False),
        2: (4, 2, False), 4: (4, 2, True),
        6: (6, 1, True), 7: (7, 1, True),  # only A to Z are lower-cased
        8: (8, 1, True), None: (None, 1, True),
    }
    assert rows[1]["text_sha256"] == hashlib.sha256(b"same text").hexdigest()
    kept = dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {5, 4, 6, 7, 8, None}


def test_index_changes_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SHARD_KEYS", 16)  # so that the index has to grow
    rng = random.Random(4)
    live: dict[int, str] = {}
    index = dedup.build_index(dedup.text_digests(spark.createDataFrame([], "doc_id long, text string")))

    def digests(ids) -> DataFrame:
        return dedup.text_digests(spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string"))

    texts = {i: f"text {rng.randrange(60)}" for i in range(300)}
    for step in range(5):
        added = [i for i in range(step * 50, step * 50 + 50)]
        index = staged(dedup.add_digests(index, digests(added)), "index")
        live |= {i: texts[i] for i in added}
        deleted = rng.sample(sorted(live), 30)
        live = {i: t for i, t in live.items() if i not in deleted}
        index = staged(dedup.delete_digests(index, digests(deleted), digests(live)), "index")
        want = {hashlib.sha256(t.encode()).digest(): (max(i for i in live if live[i] == t), list(live.values()).count(t)) for t in live.values()}
        assert {bytes(r["digest"]): (r["keep_id"], r["group_size"]) for r in dedup.index_entries(index).collect()} == want
    assert index.first()["shards"] > 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert dedup.exact_groups(docs).count() == 0
