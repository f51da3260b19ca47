"""Toxicity of texts from a linear classifier on character n-grams.

Every n-gram's value is its naive Bayes log-count ratio: how much more often
toxic texts have it than others, counted over all labelled texts. Only n-grams
that tell the classes apart enter; logistic regression, trained on a bounded
sample, weighs them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.char_grams import CharGrams, Distinct, document_frequencies, fit_on_sample, scored_texts
from kinetiq.llm.tables import rows_with_keys, stored

GRAMS = CharGrams((3, 4, 5), 18)
#: Labelled texts of each class that the regression sees; the ratios come from all.
SAMPLE_PER_CLASS = 5_000
#: Least absolute log-count ratio of an n-gram that enters.
LEAST_RATIO = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """``points`` that a text's distinct n-grams add to the log-odds; ``base`` is those of a text without any."""

    points: np.ndarray
    base: float


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Null ids and labels are left out; an id with several labels is toxic if one
    says so. Without texts of both classes every text gets a score of 0.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max((F.col("toxic") == 1).cast("int")).alias("y")
    )
    # Both joins below read them; of a written table Spark knows the size and can tell whether to broadcast it.
    marked = stored(marked, "toxicity-labels")
    texts = documents.select("doc_id", "text")
    counts = document_frequencies(rows_with_keys(texts, marked, "doc_id"), GRAMS, 2)
    have, total = counts[:, :-1], counts[:, -1]
    if not total.all():
        return ToxicityModel(np.zeros(1 << GRAMS.bits, dtype=np.float32), -np.inf)
    share = np.log((have + 1) / (total[:, None] + 2))
    ratio = (share[1] - share[0]).astype(np.float32)
    ratio[np.abs(ratio) < LEAST_RATIO] = 0

    chance = F.when(F.col("y") == 1, min(1.0, sample_per_class / total[1])).otherwise(min(1.0, sample_per_class / total[0]))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20))

    def prepare():
        distinct = Distinct(GRAMS.bits)

        def examples(values: list) -> list:
            out = []
            for features in GRAMS.of(values)[0]:
                at = distinct(features)
                at = np.sort(at[ratio[at] != 0]).astype(np.int64)
                out.append((np.append(at, len(ratio)), np.append(ratio[at], 1.0)))
            return out

        return examples

    weights, _ = fit_on_sample(rows_with_keys(texts, drawn, "doc_id"), prepare, 2, len(ratio) + 1, epochs=3, rate=0.1)
    odds = weights[:, 1] - weights[:, 0]
    # The sample holds toxic texts more often than the corpus does.
    drawn_odds = np.log(min(total[1], sample_per_class) / min(total[0], sample_per_class))
    return ToxicityModel(odds[:-1] * ratio, float(odds[-1] + np.log(total[1] / total[0]) - drawn_odds))


def toxicity(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1, of every whole text; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast((model.points, model.base))

    def scorer():
        points, base = shared.value
        distinct = Distinct(GRAMS.bits)

        def score(values: list) -> tuple:
            odds = [base + float(points[distinct(f)].sum(dtype=np.float64)) for f in GRAMS.of(values)[0]]
            return (1 / (1 + np.exp(-np.clip(odds, -700, 700))) * np.isfinite(odds),)

        return score

    return scored_texts(documents, text, list(keep), scorer, "score double")
