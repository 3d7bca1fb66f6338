"""Token counts per section of a document.

Encoding each section by itself would count wrongly, because the tokenizer
merges across section ends.  So every document is encoded once as a whole, the
tokens' character spans are laid over the sections' spans, and a token that
lies in several sections counts for the one that holds most of its characters,
the first of equals.  The sections' counts thus add up to the document's.

Sections are the lines of a text, each with the line break that ends it.  An
empty or null text is one empty section without tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arrears.llm.bpe import ByteBpe, encode_text, load, vocabulary_path
from arrears.llm.common import as_bytes, documents, portions


def token_spans(bpe: ByteBpe, text: bytes, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of every token; a character split between tokens belongs to each of them."""
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    ends = np.cumsum([len(bpe.bytes_of[i]) for i in ids], dtype=np.int64)
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[: len(ends)]
    return character[starts], character[ends - 1]


def attribute_tokens(first: np.ndarray, last: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The section of every token, for sections that start at ``starts`` and reach to the next."""
    section = np.searchsorted(starts, first, "right") - 1
    end = np.searchsorted(starts, last, "right") - 1
    for i in np.flatnonzero(end > section):
        inside = np.arange(section[i], end[i] + 1)
        until = np.append(starts, last[i] + 1)[inside + 1]
        held = np.minimum(until, last[i] + 1) - np.maximum(starts[inside], first[i])
        section[i] = inside[np.argmax(held)]
    return section


def section_starts(text: str) -> np.ndarray:
    """First character of every line; a line break at the very end starts none."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) == ord("\n")) + 1
    return np.concatenate([np.zeros(1, np.int64), breaks[breaks < len(text)]])


def count_section_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per section: doc_id, section (from 0), first_char, n_chars, n_tokens."""
    path = vocabulary_path(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in portions(batches):
            counts, starts, sizes = [], [], []
            for raw in as_bytes(batch.column(1)):
                text = raw.decode("utf-8", "replace")
                at = section_starts(text)
                ids = encode_text(bpe, text)
                section = attribute_tokens(*token_spans(bpe, text.encode(), ids), at) if ids else np.zeros(0, np.int64)
                counts.append(np.bincount(section, minlength=len(at)))
                starts.append(at)
                sizes.append(np.diff(np.append(at, len(text))))
            lengths = [len(at) for at in starts]
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(lengths)), lengths))),
                    "section": pa.array(np.concatenate([np.arange(n) for n in lengths]), pa.int64()),
                    "first_char": pa.array(np.concatenate(starts), pa.int64()),
                    "n_chars": pa.array(np.concatenate(sizes), pa.int64()),
                    "n_tokens": pa.array(np.concatenate(counts), pa.int64()),
                }
            )

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return columns.mapInArrow(count, "doc_id long, section long, first_char long, n_chars long, n_tokens long")


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(documents(spark, root))
