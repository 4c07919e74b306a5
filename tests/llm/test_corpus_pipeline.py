"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(30)) for x in "abcd")
    rows = [(5, a), (5, a), (5, a), (7, b), (7, c), (3, b), (None, d), (None, d), (None, a), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    kept = [(5, a), (7, c), (3, b), (None, d), (9, None), (9, "")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(kept, key=repr)


def test_a_column_named_row_number_stays_as_it_is(spark):
    text = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text, "x"), (2, text, "y"), (3, "other words", "z")],
                                 "doc_id long, text string, row_number string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.row_number) for r in got) == [(1, "x"), (3, "z")]
