"""Byte-pair encoding and decoding of whole texts, long ones in parallel pieces.

Long texts are cut into pieces that are encoded by different tasks.  Where the
text has white space after a word, the tokenizer always ends a token, so a cut
there changes nothing.  Inside a long stretch without such a place, the
stretch is halved again and again; when the halves' tokens are put together,
the text around the join is encoded anew in a window that grows until its first
and last tokens are the ones both sides already have.  Every token of the
result then stands beside a neighbour that the tokenizer itself put there,
which makes the sequence the one that encoding the whole text gives.

A null text is empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import as_bytes, documents, portions

#: Longest text, in characters, that is encoded in one go.
PIECE_CHARS = 32_768

#: Places where a token surely ends: white space after something else.
GAP = regex.compile(r"(?<=\S)[ \n\r\t]")

#: How the tokenizer splits text before merging: short endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """A byte-level BPE vocabulary from a tokenizer file: text to IDs and back."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # The file writes each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in stored["model"]["vocab"].items() if token not in self.special}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.bytes_of = [b""] * (1 + max([*ranks.values(), *self.special.values()]))
        self.decimal_of = [str(i).encode() for i in range(len(self.bytes_of))]
        for token, rank in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[rank] = token

    def encode(self, text: str) -> np.ndarray:
        """The text's token IDs; special tokens written out in the text count as such."""
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode_run(self, run: bytes) -> list[int]:
        """The IDs of bytes that the tokenizer doesn't split before merging."""
        return self._encoding._encode_single_piece(run) if run else []

    def join_runs(self, left: list[int], right: list[int]) -> list[int]:
        """The IDs of two neighbouring runs as one run, from the IDs of each.

        Encodes a window around the join, and doubles it until its first and
        last tokens are tokens that the two sides have there too.
        """
        size = 4
        while size < max(len(left), len(right)):
            before, after = left[-size:], right[:size]
            window = self.encode_run(self.decode_bytes(before + after))
            agree = (len(before) == len(left) or window[0] == before[0]) and (len(after) == len(right) or window[-1] == after[-1])
            if agree:
                return left[:-size] + window + right[size:]
            size *= 2
        return self.encode_run(self.decode_bytes(left + right))

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def decimals(self, ids: list[int]) -> bytes:
        """The IDs as decimal numbers joined by commas."""
        return b",".join(map(self.decimal_of.__getitem__, ids))


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file to use; by default the byte-level one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cut_text(text: str, specials: dict[str, int], limit: int = PIECE_CHARS) -> Iterator[tuple[int, bytes]]:
    """Pieces of a text in order: (run, bytes).

    Pieces with run 0 are encoded by themselves.  Pieces that share a higher
    number are parts of one stretch that the tokenizer doesn't split.
    """
    run = 0
    marks = "|".join(map(regex.escape, specials)) or r"(?!)"
    for part in regex.split(f"({marks})", text):
        start = 0
        while len(part) - start > limit:
            gaps = [m.start() for m in GAP.finditer(part, start + limit // 2, start + limit)]
            if gaps:
                yield 0, part[start : gaps[-1]].encode()
                start = gaps[-1]
                continue
            gap = GAP.search(part, start + limit)
            end = gap.start() if gap else len(part)
            begin = start
            for token in regex.finditer(SPLIT, part[start:end]):
                first, last = start + token.start(), start + token.end()
                if last - begin > limit and first > begin:
                    yield 0, part[begin:first].encode()
                    begin = first
                if last - first > limit:
                    run += 1
                    yield from ((run, piece) for piece in _halves(part[first:last].encode(), limit))
                    begin = last
            if begin < end:
                yield 0, part[begin:end].encode()
            start = end
        if start < len(part):
            yield 0, part[start:].encode()


def _halves(run: bytes, limit: int) -> Iterator[bytes]:
    if len(run) <= limit:
        yield run
    else:
        middle = len(run) // 2
        yield from _halves(run[:middle], limit)
        yield from _halves(run[middle:], limit)


def join_pieces(bpe: ByteBpe, pieces: list[tuple[int, list[int]]]) -> list[int]:
    """The IDs of a whole text from those of its pieces; parts of a run are joined as a tree."""
    ids: list[int] = []
    for run, group in groupby(pieces, key=lambda piece: piece[0]):
        parts = [part for _, part in group]
        while run and len(parts) > 1:
            parts = [bpe.join_runs(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        for part in parts:
            ids += part
    return ids


def encode_text(bpe: ByteBpe, text: str) -> list[int]:
    """The IDs of a text of any length in one task, long ones by way of their pieces."""
    if len(text) <= PIECE_CHARS:
        return bpe.encode(text).tolist()
    pieces = cut_text(text, bpe.special)
    return join_pieces(bpe, [(run, bpe.encode_run(part) if run else bpe.encode(part.decode()).tolist()) for run, part in pieces])


def _lists(ids: list[np.ndarray | list[int]]) -> pa.Array:
    """An Arrow column of ID lists."""
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Each document's tokens: doc_id, ids (array of int).  Repeated rows are encoded each."""
    path = vocabulary_path(vocabulary)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in portions(batches):
            ids = [bpe.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": _lists(ids)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = load(path).special
        for batch in portions(batches):
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                pieces = list(cut_text(text, specials, piece_chars))
                yield pa.record_batch(
                    {
                        "row": pa.array([row] * len(pieces), pa.int64()),
                        "doc_id": pa.array([doc_id] * len(pieces), pa.int64()),
                        "piece": pa.array(range(len(pieces)), pa.int32()),
                        "run": pa.array([run for run, _ in pieces], pa.int32()),
                        "part": pa.array([part for _, part in pieces], pa.binary()),
                    }
                )

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in portions(batches):
            pieces = zip(batch.column("run").to_pylist(), as_bytes(batch.column("part")))
            ids = [bpe.encode_run(part) if run else bpe.encode(part.decode("utf-8", "replace")) for run, part in pieces]
            yield pa.record_batch([*batch.columns[:4], _lists(ids)], names=["row", "doc_id", "piece", "run", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for i in range(batch.num_rows):
                parts = [(p["run"], p["ids"]) for p in batch.column(1)[i].as_py()]
                yield pa.record_batch({"doc_id": batch.column(0).slice(i, 1), "ids": _lists([join_pieces(bpe, parts)])})

    encoded = "doc_id long, ids array<int>"
    short = texts.where(F.length("text") <= piece_chars).mapInArrow(encode, encoded)
    long = (
        texts.where(F.length("text") > piece_chars)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(cut, "row long, doc_id long, piece int, run int, part binary")
        .repartition("row", "piece")
        .mapInArrow(encode_pieces, "row long, doc_id long, piece int, run int, ids array<int>")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "run", "ids"))).alias("parts"))
        .select("doc_id", "parts")
        .mapInArrow(join, encoded)
    )
    return short.union(long)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each document's text from its tokens: doc_id, text."""
    path = vocabulary_path(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in portions(batches):
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array([bpe.decode(ids) for ids in batch.column(1).to_pylist()], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document and digest both: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The IDs are digested as decimal numbers joined by commas, the decoded text in UTF-8.
    """
    path = vocabulary_path(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in portions(batches):
            lists = batch.column(1).to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_tokens": pa.array([len(ids) for ids in lists], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(bpe.decimals(ids)).hexdigest() for ids in lists], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(bpe.decode(ids).encode()).hexdigest() for ids in lists], pa.string()),
                }
            )

    return encode_documents(docs, vocabulary).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's encoding and decoding."""
    return round_trip(documents(spark, root))
