import random

import pytest

from arrears.llm import passages


def cleaned(rows: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int, str]]:
    """The same result from a table of all windows."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    result = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - width + 1) if first[tuple(own[k : k + width])] < i for j in range(width)}
        result[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return result


@pytest.mark.parametrize("sketch_bits", [6, 16, 24])
def test_equals_a_table_of_all_windows(spark, sketch_bits):
    rng = random.Random(4)
    pool = ["ab", "ba", "é", "x\x1fy", "word", "Word", "a"]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(rng.choice(pool) for _ in range(rng.randint(0, 60)))) for i in range(150)]
    shared = " ".join(f"s{i}" for i in range(30))
    rows += [(200 + i, f"own{i} {shared} more{i}") for i in range(60)] + [(300, None), (301, ""), (302, "z " * 30_000), (5000, rows[7][1]), (-3, shared)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, places int").repartition(5)
    found = passages.drop_repeated_passages(docs, 4, sketch_bits).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == cleaned(rows, 4)
    assert len(found) == len(rows)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.drop_repeated_passages(docs, 13, 10).collect())
    assert found == [(0, 0), (1, 20), (1, 20)]
    assert passages.drop_repeated_passages(docs.limit(0), 13, 10).count() == 0


def test_hashes_do_not_depend_on_neighbours():
    text = b"one two three four five"
    alone = passages.window_hashes([text], 3)
    among = passages.window_hashes([b"x", b"", text, b"one two"], 3)
    assert [list(map(int, a)) for a in alone[:2]] == [list(map(int, a)) for a in among[:2]]
    assert list(among[2]) == [2, 2, 2] and list(among[3]) == [0, 1, 2]
