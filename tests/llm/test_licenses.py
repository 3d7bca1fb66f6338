import random
import re

from arrears.llm import licenses
from arrears.llm.license_notices import NOTICES, PHRASES


def plain_phrases(text: str | None) -> tuple:
    """Every place of every phrase, by comparing all of them everywhere."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def made_up_texts() -> list[str | None]:
    draw = random.Random(2)
    pieces = ["all", "rights", "reserved", "CC", "by", "general", "public", "License", "É", "x_y", "İ", " ", "all rights reserved"]
    texts = [None, "", "...", "cc-by", "CC BY CC BY", "all rights\nreserved.", "reserved", "by", "all rights reserved " * 5_000]
    return texts + [draw.choice((" ", "-", ". ")).join(draw.choices(pieces, k=40)) for _ in range(60)]


def test_phrases_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([*enumerate(texts), (None, "CC BY"), (3, "cc-by")], "doc_id long, text string").selectExpr("*", "1 AS labels", "'x' AS source")
    found = licenses.find_licenses(docs).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "CC BY" if row["doc_id"] is None else texts[row["doc_id"]]
        assert (*(row[c] for c in ("n_words", "n_base", "first_word", "last_word")), row["base_labels"]) == plain_phrases(text)
        assert set(row["base_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1
        assert (row["score"] > 0) == bool(row["labels"])
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_whole_or_changed_a_little(spark):
    filler = "und dann kam the next day with words of no use to any person " * 20
    texts = [f"{filler}{passage}. {filler}" for _, _, passage in NOTICES]
    changed = "Permission is hereby granted, free of charge, to any person or company obtaining one copy of this software and documentation files, to deal in the Software"
    # The same words in another order, and words around a missing key phrase, are no notice.
    others = ["license mit the under released", "conditions met following that provided permitted are modification without or with", filler, "version 3 of the plan"]
    docs = spark.createDataFrame(enumerate([*texts, changed, *others]), "doc_id long, text string")
    labels = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs).collect()}
    assert all(label in labels[i] for i, (label, _, _) in enumerate(NOTICES))
    assert labels[len(texts)] == ["mit"]
    assert [labels[len(texts) + 1 + i] for i in range(len(others))] == [[]] * len(others)
