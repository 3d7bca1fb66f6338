"""Which licences the documents name or quote.

The licences' rare words find the places worth a look.  A first pass over all
documents counts how many of them hold each licence word.  In an index of word
positions every notice keeps only its rarest words.  A document's rare words are
looked up there; those that stand as far apart as in the notice agree on where
it would begin, and their weights add up.  Where enough weight meets, the
notice's key phrase must stand word for word.

Short phrases are found by their single rarest word and compared in full, so
none of their places is missed.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z
lower-cased.  A null text has no words.  Every row of a repeated document is
reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import as_bytes, documents, per_row, portions
from arrears.llm.license_notices import NOTICES, PHRASES

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words that stand for a notice in the index.
RARE_WORDS = 12
#: Share of these words' weight that has to meet at one place.
MIN_SHARE = 0.5
#: Words that may be missing or filled in between two words of a notice.
SLACK = 6

FOUND = pa.schema(
    [("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")), ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)
FOUND_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


@dataclass(frozen=True)
class Notice:
    label: str
    key: tuple[bytes, ...]
    words: tuple[bytes, ...]
    is_phrase: bool

    @property
    def key_at(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)


def known_notices() -> list[Notice]:
    phrases = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
    return [Notice(label, tuple(words_of(key.encode())), tuple(words_of(text.encode())), whole) for label, key, text, whole in [*phrases, *((*n, False) for n in NOTICES)]]


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """How many documents there are, and how many hold each word of the (small, fixed) vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for part in portions([batch]):
                for text in as_bytes(part.column(0)):
                    total[b""] += 1
                    total.update(vocabulary.intersection(words_of(text)))
        yield pa.record_batch({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequencies = {bytes(r["word"]): r["n"] for r in counted.collect()}
    return frequencies.pop(b"", 0), frequencies


class NoticeIndex:
    """Postings of the notices' rarest words: word to (notice, position, weight)."""

    def __init__(self, notices: list[Notice], n_docs: int, frequencies: dict[bytes, int]):
        self.notices = notices
        self.postings: dict[bytes, list[tuple[int, int, float]]] = defaultdict(list)
        self.weights: list[float] = []
        for number, notice in enumerate(notices):
            rarity = [math.log((n_docs + 2) / (frequencies.get(word, 0) + 1)) for word in notice.words]
            rarest = sorted(range(len(rarity)), key=lambda at: (-rarity[at], at))[: 1 if notice.is_phrase else RARE_WORDS]
            self.weights.append(sum(rarity[at] for at in rarest))
            for at in rarest:
                self.postings[notice.words[at]].append((number, at, rarity[at]))

    def starts(self, words: list[bytes]) -> dict[int, list[tuple[int, int, float]]]:
        """For each notice the places where it would begin (place, position in the notice, weight), in text order."""
        found: dict[int, list[tuple[int, int, float]]] = defaultdict(list)
        for at, word in enumerate(words):
            for notice, position, weight in self.postings.get(word, ()):
                found[notice].append((at - position, position, weight))
        return found

    def places(self, words: list[bytes], starts: list[tuple[int, int, float]], notice: Notice) -> list[int]:
        """Where a phrase really stands."""
        size = len(notice.words)
        return [start for start, _, _ in starts if start >= 0 and tuple(words[start : start + size]) == notice.words]

    def share(self, words: list[bytes], starts: list[tuple[int, int, float]], number: int) -> float:
        """The largest share of a notice's weight that meets at one place with its key phrase, or 0."""
        notice, best = self.notices[number], 0.0
        starts = sorted(starts)
        held: dict[int, list[float]] = defaultdict(list)
        first = 0
        weight = 0.0
        for last, (start, position, rarity) in enumerate(starts):
            weight += 0.0 if held[position] else rarity
            held[position].append(rarity)
            while starts[first][0] < start - SLACK:
                _, gone, lost = starts[first]
                held[gone].pop()
                weight -= 0.0 if held[gone] else lost
                first += 1
            share = weight / self.weights[number]
            if share > max(best, MIN_SHARE - 1e-9) and self._has_key(words, starts[first][0], start, notice):
                best = share
        return best

    def _has_key(self, words: list[bytes], low: int, high: int, notice: Notice) -> bool:
        size = len(notice.key)
        places = range(max(low + notice.key_at - SLACK, 0), high + notice.key_at + SLACK + 1)
        return any(tuple(words[at : at + size]) == notice.key for at in places)

    def scan(self, doc_id: int | None, text: bytes) -> tuple:
        words = words_of(text)
        places: list[int] = []
        base: set[str] = set()
        labels: dict[str, float] = {}
        for number, starts in self.starts(words).items():
            notice = self.notices[number]
            if notice.is_phrase:
                stands = self.places(words, starts, notice)
                places += stands
                if stands:
                    base.add(notice.label)
                    labels[notice.label] = 1.0
            elif share := self.share(words, starts, number):
                labels[notice.label] = max(min(share, 1.0), labels.get(notice.label, 0.0))
        return (
            doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
            sorted(base), sorted(labels), max(labels.values(), default=0.0),
        )


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences it names.

    n_words; n_base, first_word and last_word (how often the phrases stand in
    it, and where first and last, in words from 0); base_labels (of the phrases);
    labels (of phrases and notices); score (how much of its best notice is there, 0 to 1).
    """
    notices = known_notices()
    n_docs, frequencies = document_frequencies(docs, {word for notice in notices for word in notice.words})
    index = NoticeIndex(notices, n_docs, frequencies)
    scan: Callable[..., tuple] = index.scan
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(per_row(scan, FOUND), FOUND_SCHEMA)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences of every document, labels joined by commas."""
    found = find_licenses(documents(spark, root))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
