from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import identify_language


def test_unlabelled_texts_stay_if_they_have_letters(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string")).union(spark.createDataFrame([(11, "12 34 !", None)], "doc_id long, text string, lang string"))
    kept = identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 5, 5, 7, 8, 9, 10]
