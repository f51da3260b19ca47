"""Language of texts by sparse multinomial logistic regression on TF-IDF character n-grams.

Inverse document frequencies come from all labelled texts. The regression is
trained on a bounded sample of each language by follow the regularised leader
with an elastic-net penalty; texts set aside then choose a temperature that
makes its probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.char_grams import CharGrams, document_frequencies, fit_on_sample, scored_texts, softmax

GRAMS = CharGrams((1, 2, 3), 16)
#: Texts of each language that the regression sees; document frequencies come from all.
SAMPLE_PER_LANGUAGE = 1_500
#: Term frequencies are shares of a text's n-grams times this, which suits the learning rate.
SCALE = 20.0
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``points`` per n-gram and language; a text's logits are the mean over its n-grams plus ``base``."""

    languages: list[str]
    points: np.ndarray
    base: np.ndarray


def fit_languages(documents: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of all rows that have both."""
    texts = documents.select("text", "lang").where("text is not null and lang is not null")
    totals = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAMS.bits, 0), np.float32), np.zeros(0))
    index = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    texts = texts.select("text", index[F.col("lang")].alias("y"))
    counts = document_frequencies(texts.withColumn("y", F.lit(0)), GRAMS, 1)[0]
    idf = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32) * np.float32(SCALE)

    chance = F.array(*[F.lit(min(1.0, sample_per_language / totals[lang])) for lang in languages])
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(chance, F.col("y") + 1) * (1 << 20))

    def prepare():
        def examples(values: list) -> list:
            out = []
            for features in GRAMS.of(values)[0]:
                at, n = np.unique(features, return_counts=True)
                share = n / max(1, len(features)) * idf[at]
                out.append((np.append(at.astype(np.int64), len(idf)), np.append(share, 1.0)))
            return out

        return examples

    weights, heat = fit_on_sample(sample, prepare, len(languages), len(idf) + 1, calibrate=True, l1=1e-4, l2=1e-4)
    weights = weights / np.float32(heat)
    return LanguageModel(languages, weights[:-1] * idf[:, None], weights[-1])


def language(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and its probability ``score`` for every whole text.

    A text that is null or has no letter is ``und`` with a score of 0, as is
    every text when the model has no language.
    """
    languages = [*model.languages, UNKNOWN]
    shared = documents.sparkSession.sparkContext.broadcast((np.ascontiguousarray(model.points.T), model.base))

    def scorer():
        points, base = shared.value

        def score(values: list) -> tuple:
            grams, has_letter = GRAMS.of(values)
            names, scores = [], []
            for features, known in zip(grams, has_letter, strict=True):
                if not known or not len(base):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = softmax(np.array([row[features].mean(dtype=np.float64) for row in points]) + base)
                names.append(languages[int(p.argmax())])
                scores.append(float(p.max()))
            return names, scores

        return score

    return scored_texts(documents, text, list(keep), scorer, "lang_pred string, score double")
