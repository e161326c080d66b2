"""Stages of the corpus pipeline on small rows."""

import corpus_pipeline


def test_near_duplicates_are_dropped_by_id_and_text(spark):
    text, other = " ".join(f"w{k}" for k in range(200)), " ".join(f"x{k}" for k in range(200))
    near = text.replace("w100 ", "y ")
    rows = [(1, text), (1, text), (2, other), (2, near), (3, text), (4, None), (4, None), (None, near), (None, "no id"), (None, "no id")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, text), (2, other), (4, None), (None, "no id")], key=repr)
