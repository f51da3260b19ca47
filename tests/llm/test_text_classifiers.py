"""Held-out accuracy of the text classifiers on small made-up corpora, and their defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np

from kinetiq.llm.char_grams import CharGrams, Distinct, document_frequencies, temperature, train_ftrl
from kinetiq.llm.language_id import fit_languages, language
from kinetiq.llm.toxicity import fit_toxicity, toxicity

SYLLABLES = {"aa": "ba lo mi ta re".split(), "bb": "sch ung ver keit zu".split(), "cc": "ção lhe que não éu".split()}


def prose(rng, lang, n=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(table):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "aa"), (901, "12 .,", "bb"), (902, "", None), (903, prose(rng, "cc", 30_000), None), (None, prose(rng, "bb"), None)]
    schema = "doc_id long, text string, lang string"
    model = fit_languages(table(rows[:200], schema))
    got = {r.doc_id: r for r in language(table(rows, schema), model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows[200:300]]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "cc", "bb"]
    nothing = fit_languages(table([], schema))
    assert {r.lang_pred for r in language(table(rows[:5], schema), nothing).collect()} == {"und"}
    assert language(table([], schema), model).collect() == []


def test_toxicity_of_unseen_texts(table):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = prose(rng, "aa").split()
        if bad := i % 6 == 0:
            words[rng.randrange(40)] = "villain"  # made-up stand-in for abusive words
        rows.append((i, " ".join(words), int(bad)))
    docs = [(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "villain x")]
    labels = [(i, y) for i, _, y in rows[:400]] + [(901, None), (None, 1), (5000, 1), (0, 1)]
    documents, marks = table(docs, "doc_id long, text string"), table(labels, "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity(documents, fit_toxicity(documents, marks)).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in rows[400:]]) > 0.97
    assert got[900] == got[901] < 0.5 <= got[None]
    clashing = toxicity(documents.selectExpr("*", "9 as score"), fit_toxicity(documents, marks), keep=("doc_id", "score"))
    assert {r.doc_id: r.score for r in clashing.collect()} == got
    unmarked = fit_toxicity(documents, marks.limit(0))
    assert {r.score for r in toxicity(documents, unmarked).collect()} == {0.0}


def test_grams_do_not_depend_on_neighbours():
    grams = CharGrams((1, 3), 12)
    texts = ["Ab, c", None, "", "x", "ab  C"]
    together, letters = grams.of(texts)
    for text, features in zip(texts, together, strict=True):
        assert features.tolist() == grams.of([text])[0][0].tolist()
    assert letters.tolist() == [True, False, False, True, True]
    assert together[0].tolist() == together[4].tolist() and len(together[1]) == len(together[2]) == 0


def test_document_frequencies_count_texts(table):
    grams, rng = CharGrams((2,), 10), random.Random(3)
    rows = [(prose(rng, "aa", 5), i % 2) for i in range(50)]
    want = np.zeros((2, 1025), dtype=int)
    for text, y in rows:
        want[y, np.unique(grams.of([text])[0][0])] += 1
        want[y, -1] += 1
    assert (document_frequencies(table(rows, "text string, y int"), grams, 2) == want).all()


def test_sparse_training_and_temperature():
    rng = np.random.default_rng(0)
    examples = [(np.array([y, 2 + i % 50, 60]), np.ones(3), y) for i, y in enumerate(rng.integers(0, 2, 400))]
    weights = train_ftrl(examples, 2, 61, l1=2.0)
    assert weights[0, 0] > 0.3 > abs(weights[2:52]).max() and (weights[2:52] == 0).mean() > 0.5
    scores = rng.normal(size=(4000, 1)) * [1, -1]
    y = (rng.random(4000) > 1 / (1 + np.exp(-2 * scores[:, 0]))).astype(int)
    assert 2.2 < temperature(scores * 3, y) < 4
    assert sorted(Distinct(4)(np.array([3, 5, 3, 3, 1]))) == [1, 3, 5]
