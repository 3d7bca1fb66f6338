"""Spelling variants: words that differ by one letter from a far more frequent word.

A word with one wrong letter keeps one of its halves.  So each word is looked up
twice: once by its exact end, allowing one inserted, deleted or replaced letter
before it, and once by its exact beginning, allowing one after it.  The lookups
run on an FM-index of the vocabulary, where each word stands between delimiters
and a search is an interval of suffix ranks that narrows letter by letter.  The
second lookup is the first one on reversed words, so the two indexes together
are searched in both directions.

Spark deals the words to indexes of bounded size by the half that has to match,
so a word meets every possible neighbour in one place.  A half shared by very
many words is dealt on to a grid of smaller indexes.

Texts and words that are null or empty add nothing.  Equally frequent neighbours
rank by code points, and repeated documents count each time.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import staged

#: Letters of a word: A to Z and the accented Latin letters.
LETTERS = "[a-zÀ-ÿ]+"
#: Shortest word that is compared, in code points.
MIN_LENGTH = 7
#: Fewest occurrences of a word that is compared.
MIN_COUNT = 2
#: How many times more frequent the proper form is than its variant.
MIN_RATIO = 10
#: Words of one index; its rank table takes about a kilobyte a word.
INDEX_WORDS = 20_000

#: Symbols beside the letters: one between words and one at the very end.
DELIMITER, END = "\1", "\0"


def document_words(docs: DataFrame) -> DataFrame:
    """One row per word of every text: doc_id, word, with A to Z lower-cased."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, length = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[: len(rank) - length] = rank[length:] + 1
        pairs = rank * (len(text) + 1) + after
        order = np.argsort(pairs, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) > 0)])
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


class WordIndex:
    """FM-index of distinct words; searches run from the end of a word to its beginning.

    A set of searches is an array with a column for each: the pattern's number
    and the first and last (exclusive) suffix rank that it still matches.
    """

    def __init__(self, words: list[str]):
        joined = DELIMITER + DELIMITER.join(words) + DELIMITER + END
        self.symbols, text = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
        order = suffix_order(text)
        before = text[order - 1]
        # The last column is for letters that no word of the index has.
        self.occurrences = np.zeros((len(text) + 1, len(self.symbols) + 1), np.int32)
        for symbol in range(len(self.symbols)):
            np.cumsum(before == symbol, out=self.occurrences[1:, symbol])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.symbols)))]).astype(np.int32)
        self.word_at = (np.cumsum(text == 1) - 1)[order]

    def codes(self, words: list[str]) -> np.ndarray:
        """Words of one length as rows of symbol numbers."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        found = np.searchsorted(self.symbols, letters)
        known = self.symbols[np.minimum(found, len(self.symbols) - 1)] == letters
        return np.where(known, found, len(self.symbols))

    def extend(self, searches: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
        """The searches with one given symbol more in front, without those that match nothing."""
        pattern, low, high = searches
        low, high = (self.first[symbols] + self.occurrences[at, symbols] for at in (low, high))
        return np.stack([pattern, low, high])[:, high > low]

    def extend_by_any(self, searches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The searches with every possible letter in front, and these letters."""
        pattern, low, high = searches
        lows, highs = (self.first[None, 2:-1] + self.occurrences[at, 2:-1] for at in (low, high))
        search, letter = np.nonzero(highs > lows)
        return np.stack([pattern[search], lows[search, letter], highs[search, letter]]), letter + 2

    def near(self, words: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and an indexed word with the same last ``exact`` letters and one error before.

        All given words have the same length.  Returns the numbers of both.
        """
        letters = self.codes(words)
        size = letters.shape[1]
        right = np.stack([np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.word_at))])
        right = self.extend(right, 1)
        for place in range(size - 1, size - exact - 1, -1):
            right = self.extend(right, letters[right[0], place])
        wrong = right[:, :0]
        for place in range(size - exact - 1, -1, -1):
            longer, letter = self.extend_by_any(right)
            wrong = np.concatenate([wrong, longer], axis=1)
            wrong = self.extend(wrong, letters[wrong[0], place])
            replaced = longer[:, letter != letters[longer[0], place]]
            wrong = np.concatenate([wrong, replaced, right], axis=1)
            right = self.extend(right, letters[right[0], place])
        wrong = np.concatenate([wrong, self.extend_by_any(right)[0]], axis=1)
        wrong = self.extend(wrong, 1)
        pairs = np.unique(np.stack([wrong[0], self.word_at[wrong[1]]]), axis=1)
        return pairs[0], pairs[1]


def search_index(words: pa.Table, index: pa.Table) -> pa.Table:
    """For each word (word, text, exact, skipped) its near words in the index (text, word, n): how many, and the first by frequency."""
    made: list[tuple[str, int, int, str]] = []
    known = {text: (word, n) for text, word, n in zip(*(index[c].to_pylist() for c in ("text", "word", "n")))}
    if known:
        searched = WordIndex(list(known))
        texts, values = list(known), list(known.values())
        groups: dict[tuple[int, int], list[tuple[str, str, int]]] = {}
        for word, text, exact, skipped in zip(*(words[c].to_pylist() for c in ("word", "text", "exact", "skipped"))):
            groups.setdefault((len(text), exact), []).append((word, text, skipped))
        for (_, exact), members in groups.items():
            found: dict[int, tuple[int, int, str]] = {}
            for at, near in zip(*(a.tolist() for a in searched.near([text for _, text, _ in members], exact))):
                _, text, skipped = members[at]
                if skipped and texts[near].startswith(text[:skipped]):
                    continue
                form, n = values[near]
                count, best, best_form = found.get(at, (0, 0, ""))
                best, best_form = min((best, best_form), (-n, form))
                found[at] = count + 1, best, best_form
            made += [(members[at][0], count, -best, form) for at, (count, best, form) in found.items()]
    columns = list(zip(*made)) or [[]] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table({name: pa.array(list(c), t) for name, c, t in zip(("word", "n_near", "form_n", "form"), columns, types)})


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """Words of ``vocabulary`` (word, n; distinct) that have near words: word, n_near, and the most frequent one as form, form_n."""
    size = F.length("word")
    sides = []
    # Looked up by the exact second half of the word, and of the reversed word, which is its first half.
    for reverse in (False, True):
        half = (lambda length: F.floor(length / 2)) if reverse else (lambda length: length - F.floor(length / 2))
        sides.append(
            vocabulary.select(
                "word", "n", F.lit(reverse).alias("reversed"), (F.reverse("word") if reverse else F.col("word")).alias("text"),
                half(size).cast("int").alias("exact"),
                # Both lookups find a neighbour whose error lies on the seam; the one by the first half reports it.
                (F.lit(0) if reverse else F.floor(size / 2)).cast("int").alias("skipped"),
                F.array_distinct(F.array(*[half(size + d).cast("int") for d in (-1, 0, 1)])).alias("halves"),
            )
        )
    rows = sides[0].union(sides[1])
    indexes = max(1, -(-2 * vocabulary.count() // index_words))  # of each side

    def place(length):
        return (2 * F.pmod(F.xxhash64(F.right("text", length)), F.lit(indexes)) + F.col("reversed").cast("int")).alias("place")

    lookups = rows.select("word", "text", "exact", "skipped", place(F.col("exact")))
    stored = rows.select("word", "n", "text", "reversed", F.explode("halves").alias("half")).select("word", "n", "text", place(F.col("half"))).distinct()
    crowded = stored.groupBy("place").count().where(F.col("count") > 2 * index_words)
    crowded = staged(crowded.select("place", F.ceil(F.col("count") / index_words).cast("int").alias("parts")), "crowded-indexes")
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    lookups = lookups.join(crowded, "place", "left").select("*", own.cast("int").alias("row")).select("*", every.alias("column"))
    stored = stored.join(crowded, "place", "left").select("*", own.cast("int").alias("column")).select("*", every.alias("row"))
    stored = stored.toDF(*stored.columns)  # columns apart from those of the lookups
    grid = ("place", "row", "column")
    found = lookups.groupBy(*grid).cogroup(stored.groupBy(*grid)).applyInArrow(search_index, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The vocabulary of ``words`` (a row per occurrence) with every word's proper form.

    Returns word, form (its near word of largest n, if that is at least
    ``min_ratio`` times its own n, above 1), root (the last form when forms are followed,
    the word itself if it has none), n, n_near and form_n.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = staged(counts.where(F.col("n") >= min_count), "vocabulary")
    proper = F.col("form_n") >= min_ratio * F.col("n")
    near = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(proper, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(proper, F.col("form_n")).alias("form_n")
    )
    near = staged(near, "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is min_ratio times as frequent as its variant, which bounds how long a chain can be.
    longest = math.log(max(near.agg(F.max("n")).first()[0] or 1, 2), min_ratio) + 1
    for _ in range(math.ceil(math.log2(longest))):
        roots = staged(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
