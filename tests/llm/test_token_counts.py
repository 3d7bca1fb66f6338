import numpy as np

from arrears.llm import bpe, token_counts

TEXTS = ["", "one line", "first\nsecond line\n\n\n  third é\n", "\n\n\n", "日本\n語" * 50, "x" * 40_000 + "\ny"]


def test_sections_add_up(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (50, None), (1, TEXTS[1])], "doc_id long, text string").withColumnRenamed("section", "section")
    rows = token_counts.count_section_tokens(docs).collect()
    vocabulary = bpe.load(bpe.vocabulary_path())
    for i, text in enumerate(TEXTS):
        own = sorted({(r["section"], r["first_char"], r["n_chars"], r["n_tokens"]) for r in rows if r["doc_id"] == i})
        assert "".join(text[a : a + n] for _, a, n, _ in own) == text
        assert [n for _, _, n, _ in own] == [len(line) for line in text.split("\n")[:-1] for line in [line + "\n"]] + ([len(text.split("\n")[-1])] if text.split("\n")[-1] or not text else [])
        assert sum(n for *_, n in own) == len(vocabulary.encode(text))
    assert [tuple(r)[1:] for r in rows if r["doc_id"] == 50] == [(0, 0, 0, 0)]
    assert sum(r["doc_id"] == 1 for r in rows) == 2
    assert token_counts.count_section_tokens(docs.limit(0)).count() == 0


def test_very_long_stretches(spark):
    """A million spaces, and the same sections whether a text is encoded in pieces or at once."""
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b\nc")], "doc_id long, text string")
    assert [r["n_chars"] for r in token_counts.count_section_tokens(docs).collect()] == [1_000_003, 1]
    vocabulary = bpe.load(bpe.vocabulary_path())
    text = ("word, 12\n  é" * 300 + "x" * 200 + " " * 90) * 12
    assert bpe.encode_text(vocabulary, text) == vocabulary.encode(text).tolist()


def test_crossing_tokens_go_to_the_largest_share():
    # Sections 0-3, 4-5, 6-9; tokens: 0-1 | 2-4 | 5-8 | 9-9, and one over three sections.
    first, last, starts = np.array([0, 2, 5, 9]), np.array([1, 4, 8, 9]), np.array([0, 4, 6])
    assert list(token_counts.attribute_tokens(first, last, starts)) == [0, 0, 2, 2]
    assert list(token_counts.attribute_tokens(np.array([3, 2]), np.array([6, 5]), starts)) == [1, 0]
