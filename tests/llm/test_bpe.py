import hashlib

import pytest
from tokenizers import Tokenizer

from arrears.llm import bpe

TEXTS = [
    "", "It's a  test.\n\n  Don't!", "x" * 5000, " " * 3000 + "a", "ab1" * 2000, "<|endoftext|>" * 400, "!?" * 900 + "<|endoftext|>" + "é" * 3000,
    "日本語のテキスト" * 300, "a b'll\n\n x" * 500, "the and" * 700 + "'s", "\n" * 5000, "   x" * 500, "👩‍👩‍👧 emoji " * 100, "end <|endoftext",
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.mark.parametrize("piece", [bpe.PIECE_CHARS, 700, 50])
def test_same_tokens_as_the_library_for_any_cut(spark, reference, piece):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (99, None)]
    found = bpe.encode_documents(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int"), piece_chars=piece).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, _ in rows)
    for row in found:
        text = dict(rows)[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text, add_special_tokens=False).ids, text[:20]


def test_every_join_of_a_run(reference):
    vocabulary = bpe.load(bpe.vocabulary_path())
    run = "internationalisationsunbelievablethermodynamics" * 3
    whole = reference.encode(run, add_special_tokens=False).ids
    for cut in range(len(run) + 1):
        left, right = (vocabulary.encode_run(part.encode()) for part in (run[:cut], run[cut:]))
        assert vocabulary.join_runs(left, right) == whole


def test_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in bpe.decode_documents(bpe.encode_documents(docs)).collect()} == dict(enumerate(TEXTS))
    for row in bpe.round_trip(docs).collect():
        assert row["decoded_sha256"] == hashlib.sha256(TEXTS[row["doc_id"]].encode()).hexdigest()
    assert bpe.round_trip(docs.limit(0)).count() == 0
