"""Language identification and language-model scores on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import corpus_pipeline
import numpy as np
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from salesboard.llm import attention, attention_lm, jobs
from salesboard.llm.attention_lm import score_texts
from salesboard.llm.language_id import fit_language_model, identify_languages


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = jobs.documents(spark, folder).select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 0


def test_odd_languages(odd_docs, no_docs):
    got = {r.doc_id: r for r in identify_languages(odd_docs, fit_language_model(odd_docs)).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und" and r.score == 0} == {3, 4, 5, 6}
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing_learned = identify_languages(odd_docs, fit_language_model(no_docs)).collect()
    assert {r.lang_pred for r in nothing_learned} == {"und"}


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "Ünï", None), (3, "12 + 3", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_word_counts_and_base_scores(odd_docs, vocabularies, spark):
    texts = dict(ODD_TEXTS)
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = score_texts(docs, F.col("doc_id") < 8, f"{vocabularies}/byte_bpe_50k.tiktoken").collect()
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if i < 8 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_rare_words_are_scored_like_frequent_ones(odd_docs, vocabularies, monkeypatch):
    def scores():
        found = score_texts(odd_docs.dropDuplicates(["doc_id"]), F.col("doc_id") < 8, f"{vocabularies}/byte_bpe_50k.tiktoken")
        return [r.score for r in found.orderBy("doc_id").collect()]

    expected = scores()
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", 2)
    assert np.allclose(scores(), expected, rtol=1e-4)


def test_long_texts_are_learned_whole(vocabularies, spark):
    docs = spark.createDataFrame([(1, "one two three four five " * 20_000)], "doc_id long, text string")
    row = score_texts(docs, F.lit(True), f"{vocabularies}/byte_bpe_50k.tiktoken").first()
    assert row.score / row.n_tokens > math.log10(0.7)


def _model():
    vocabulary = attention.Vocabulary(np.array([50.0, 40, 30, 20, 10, 0] + [0] * 1600))
    return vocabulary, attention.initial(vocabulary)


def test_probabilities_add_up_to_one():
    vocabulary, model = _model()
    texts = [np.array([1, 2, 3, following]) for following in range(1606)]
    last = attention.Scorer(model, vocabulary).log_probabilities(texts)[2::3]
    assert math.isclose(np.exp(last).sum(), 1, rel_tol=1e-4)


def test_later_ids_and_other_texts_change_nothing():
    vocabulary, model = _model()
    text = np.random.default_rng(1).integers(0, 6, 100)
    whole = attention.Scorer(model, vocabulary).log_probabilities([text[:7], text])[6:]
    part = attention.Scorer(model, vocabulary).log_probabilities([text[:60]])
    assert len(whole) == 99 and np.allclose(whole[:59], part, atol=1e-4)


def test_gradients_match_differences():
    vocabulary, model = _model()
    model = {name: a.astype(np.float64) for name, a in model.items()}
    rows, targets, scored = attention.windows([np.arange(40) % 6], vocabulary)
    seen, empty = attention._windows_of(rows, scored)
    kinds = np.where(targets[scored] >= 0, vocabulary.kind[np.maximum(targets[scored], 0)], -1)

    def loss():
        return -attention.Scorer(model, vocabulary).log_probabilities([np.arange(40) % 6]).mean()

    slopes = attention._gradients(model, seen, empty, kinds)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = model[name][at]
        values = []
        for step in (1e-4, -1e-4):
            model[name][at] = before + step
            values.append(loss())
        model[name][at] = before
        assert math.isclose((values[0] - values[1]) / 2e-4, slope[at], rel_tol=1e-2), name


def test_training_learns_a_pattern():
    vocabulary, model = _model()
    texts = [np.arange(start, start + 50) % 5 for start in range(5)] * 200
    attention.train(model, vocabulary, texts)
    assert attention.Scorer(model, vocabulary).log_probabilities(texts[:5]).mean() > math.log(0.9)
