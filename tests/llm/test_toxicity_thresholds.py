"""Thresholds chosen from counts equal those of a search through all scores."""

from __future__ import annotations

import numpy as np

from shoplake.llm import toxicity


def best_f1(scores, toxic, cut):
    hit = scores >= cut
    return 2 * (hit & toxic).sum() / max(1, hit.sum() + toxic.sum())


def test_thresholds_follow_the_true_share_of_toxic_texts(spark):
    rng = np.random.default_rng(4)
    rows = []
    for language, share in (("en", 0.5), ("de", 0.02), ("fr", 0.001), (None, 0.1)):
        toxic = rng.random(3000) < share
        score = np.clip(rng.normal(np.where(toxic, 0.62, 0.42), 0.08), 0, 1)
        rows += [(language, float(s), int(t)) for s, t in zip(score, toxic)]
    cuts = toxicity.thresholds(spark.createDataFrame(rows, "lang string, score double, toxic int"))
    assert set(cuts) == {None, "en", "de"}
    for language, cut in cuts.items():
        own = [r for r in rows if language in (None, r[0])]
        scores, toxic = np.array([r[1] for r in own]), np.array([r[2] for r in own], bool)
        best = max(best_f1(scores, toxic, c) for c in np.arange(0.35, 0.7, 0.001))
        assert best_f1(scores, toxic, cut) >= best - 0.01
    assert cuts["de"] > cuts["en"]


def test_no_toxic_rows_give_the_middle(spark):
    assert toxicity.thresholds(spark.createDataFrame([("en", 1.0, 0)], "lang string, score double, toxic int")) == {None: 0.5}


def test_repeated_documents_and_labels_count_once(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "b", "en"), (2, None, None)] * 3, "doc_id long, text string, lang string")
    known = toxicity.known_labels(spark.createDataFrame([(1, 0), (1, 1), (2, 0), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int"))
    sample, sizes = toxicity.labelled_sample(docs, known)
    assert sizes == {0: 1, 1: 1}
    assert sorted(map(tuple, sample.select("doc_id", "toxic", "text").collect())) == [(1, 1, "b"), (2, 0, None)]
