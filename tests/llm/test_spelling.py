import random
from collections import Counter, defaultdict

import pytest

from arrears.llm import spelling


def one_error(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(a[:i] + a[i + len(a) + 1 - len(b) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = defaultdict(list)
    for w in counts:
        near[w] = sorted((-counts[v], v) for v in counts if one_error(w, v))
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None for w, n in counts.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words() -> list[str]:
    draw = random.Random(5)
    words = ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 40 + ["aaaaaaaaa"] * 2 + ["straßen"] * 30 + ["strassen"] * 3 + ["strasen"] * 2
    # A chain of forms, each ten times as frequent as the one before.
    words += ["chained"] * 2 + ["chainer"] * 20 + ["chaiser"] * 200 + ["short", "", "únicode", "alonealone"]
    for _ in range(60):
        word = "".join(draw.choices("abc", k=draw.randint(7, 9)))
        words += [word] * draw.choice((2, 3, 25, 60))
        for _ in range(4):
            at = draw.randrange(len(word))
            words += [word[:at] + draw.choice(("", "a", "é")) + word[at + draw.randint(0, 1) :]] * 2
    return words


@pytest.mark.parametrize("index_words", [20_000, 15])
def test_equals_comparing_all_words(spark, monkeypatch, index_words):
    # Small indexes, so that crowded halves are dealt to several of them.
    monkeypatch.setattr(spelling.near_words, "__defaults__", (index_words,))
    words = made_up_words()
    rows = spark.createDataFrame([(i, w, 0) for i, w in enumerate(words)] + [(1, None, 0)], "doc_id long, word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(rows).collect()} == plain_variants(words)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Über-Maß ÀB x2y"), (2, None), (3, ""), (None, "a")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["word"]) for r in spelling.document_words(docs).collect()) == [(0, "a"), (1, "maß"), (1, "x"), (1, "y"), (1, "Àb"), (1, "Über")]
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0))).count() == 0
