"""Comparison of sentiment classifiers."""

import os

from pyspark.ml.linalg import SparseVector

from basketflow.operators import modelling, text
from basketflow.plans import sentiment


def test_scores_of_predictions(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, prediction double")
    assert [round(x, 6) for x in modelling.binary_scores(df).first()] == [10, 0.7, 0.6, 0.75, 0.666667]
    assert tuple(modelling.binary_scores(df.filter("label + prediction = 0")).first()) == (4, 1.0, 0.0, 0.0, 0.0)
    assert tuple(modelling.binary_scores(df.limit(0)).first()) == (0, 0.0, 0.0, 0.0, 0.0)


def test_best_classifier_is_saved(spark, small_dir, tmp_path):
    rows = sentiment.sentiment_model_comparison_job(spark, small_dir, model_root=str(tmp_path)).collect()
    assert {r.algorithm for r in rows} == set(sentiment.COMPARED) and len({r.support for r in rows}) == 1 and rows[0].support > 0
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].f1 == max(r.f1 for r in rows)
    version = modelling.latest_version(spark, str(tmp_path))
    assert os.listdir(tmp_path / version / "models") == [best[0].algorithm]
    assert spark.read.parquet(str(tmp_path / version / "tables" / "vocabulary")).count() > 0


def test_text_vectors_are_sparse_and_hold_the_weights_of_the_terms(spark):
    # Made-up texts: three words are frequent enough for the vocabulary, one text has none of them.
    texts = [("a", "good coffee good"), ("b", "good coffee"), ("c", "coffee cake good"), ("d", "cake"), ("e", "cake"), ("f", None), ("g", "of")]
    docs = spark.createDataFrame(texts, "review_key string, text string")
    vocab = text.tfidf_fit(docs, "review_key", ["of"], 1, 2).cache()
    terms = sorted(r.term for r in vocab.collect())
    assert {r.term: r.df for r in vocab.collect()} == {"cake": 3, "coffee": 3, "good": 3}
    weights = {(r.review_key, r.term): round(r.weight, 9) for r in text.tfidf_transform(docs, "review_key", vocab, ["of"], 1, 2).collect()}
    rows = text.tfidf_vectors(docs, vocab, ["of"], 1, 2).collect()
    assert all(isinstance(r.tfidf, SparseVector) for r in rows) and len(rows) == len(texts)
    assert {(r.review_key, terms[i]): round(float(v), 9) for r in rows for i, v in zip(r.tfidf.indices, r.tfidf.values)} == weights
