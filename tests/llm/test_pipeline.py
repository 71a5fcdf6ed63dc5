"""Stages of the corpus pipeline on tables with repeated and missing ids."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def words(seed, n=80):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


A, B, C, PASSAGE = words(1), words(2), words(3), words(4, 60)


@pytest.fixture()
def after(spark, data_dir):
    """Rows (doc_id, text) that a stage makes of such rows, with their number."""

    def run(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
        # columns named like those that stages might use themselves
        docs = docs.withColumns({c: F.lit("own") for c in ("key", "new_text", "times", "doc_key", "copy", "of_source", "score", "component_id")})
        out = stage(spark, docs, f"{data_dir}/sf0.001")
        assert out.columns == docs.columns
        return Counter((r.doc_id, r.text) for r in out.collect())

    return run


# ids below zero have no labels, so that the classifier accepts every text
ROWS = [(-1, A), (-1, A), (-1, B), (None, A), (None, C), (None, C)]


def test_classifier_keeps_every_accepted_row(after):
    assert after(corpus_pipeline.good_quality, ROWS) == Counter(ROWS)


def test_near_dedup_keeps_one_row_of_every_text(after):
    assert after(corpus_pipeline.distinct_documents, ROWS) == Counter([(-1, A), (-1, B), (None, C)])


def test_repeated_passages_go_from_every_row_once(after):
    rows = [(-3, PASSAGE), *[(-1, f"{A} {PASSAGE}")] * 2, (-1, B), (None, f"{C} {PASSAGE}")]
    assert after(corpus_pipeline.without_repeated_passages, rows) == Counter([(-3, PASSAGE), (-1, A), (-1, A), (-1, B), (None, C)])


def test_mixture_of_one_source_takes_every_row_once(after):
    assert after(corpus_pipeline.mixture, ROWS) == Counter(ROWS)


def test_every_row_is_encoded(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert Counter(r.doc_id for r in corpus_pipeline.token_ids(spark, docs, "").collect()) == Counter(i for i, _ in ROWS)
