"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline


def test_near_copies_are_dropped_by_row(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in ("a", "b", "c"))
    docs = [(5, one), (5, one), (3, one + " end"),  # a repeated row, and a near copy with a smaller id
            (7, two), (7, one + " more"),           # two texts under one id, one of them a near copy
            (None, three), (None, three), (None, two), (9, None), (9, None), (8, "")]
    got = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert got.columns == ["doc_id", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(3, one + " end"), (7, two), (None, three), (9, None), (9, None), (8, "")], key=str)


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    # Made-up texts and credential.
    docs = spark.createDataFrame([(k, f"{'vile' if k % 2 else 'kind'} text{k} password=abcdefgh12", 0, "own", "own", "own") for k in range(40)] + [(99, None, None, "own", "own", "own")],
                                 "doc_id long, text string, n_chars long, toxic string, severity string, row_number string")
    spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in clean.collect()) == [*range(0, 40, 2), 99]
    clean = corpus_pipeline.hide_secrets(spark, clean, str(tmp_path))
    assert clean.columns == docs.columns and {tuple(r[3:]) for r in clean.collect()} == {("own",) * 3}
    assert not clean.where("text like '%abcdefgh12%' or n_chars <> length(text)").count()
