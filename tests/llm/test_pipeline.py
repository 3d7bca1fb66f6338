import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    clean = [" ".join(f"w{i}x{k}" for i in range(80)) for k in range(6)]
    rows = [(k, t, "en", f"s{k % 2}", len(t)) for k, t in enumerate(clean)]
    rows += [(50, clean[0].upper(), "en", "s0", 1), (51, clean[1] + " end", "en", "s1", 1), (52, "too short", None, None, None), (53, None, "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert made.schema.names == docs.schema.names
        docs = made
        left.append({r["doc_id"] for r in docs.collect()})
    assert left[0] == {0, 1, 2, 3, 4, 5, 50, 51}
    assert left[1] == {50, 1, 2, 3, 4, 5, 51}
    assert left[3] <= left[2] and {2, 3, 4, 5, 50} <= left[2]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in final.collect()} == left[4]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rejected_rows_take_no_others_with_their_id(spark, doc_id):
    good = [" ".join(f"w{i}x{k}" for i in range(80)) for k in range(4)]
    texts = [*good, good[0], good[1].upper(), good[2] + " end", "too short", None]
    docs = spark.createDataFrame([(doc_id, t, "s") for t in texts], "doc_id long, text string, source string")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        left.append(sorted(r["text"].lower().removesuffix(" end") for r in docs.collect()))
    assert left == [sorted([*good, *good[:3]]), sorted([*good, good[2]]), sorted(good)]
