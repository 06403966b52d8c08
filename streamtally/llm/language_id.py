"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.source_mix import uniform

UNKNOWN = "und"
FEATURES = 1 << 16
#: The model's size is languages x features, so their number is checked.
MAX_LANGUAGES = 200
#: Labelled documents of each language that a model learns from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 10_000
SMOOTHING = 0.5
_PLACES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_PIECE = 1 << 16


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Hashed 1- to 3-grams of the lower-cased text, in pieces of bounded size."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for low in range(0, len(points), _PIECE):
        part = points[max(0, low - 2) : low + _PIECE]  # a gram may begin in the piece before
        total = np.zeros(len(part), np.uint32)
        for order, place in enumerate(_PLACES, 1):
            total = total[: len(part) - order + 1] + part[order - 1 :] * place
            new = total[max(0, min(low, 2) - order + 1) :]  # without grams that lie in the piece before
            mixed = (new ^ (new >> np.uint32(15))) * np.uint32(0x27D4EB2F + 2 * order)
            yield (mixed >> np.uint32(16)).astype(np.intp)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Languages, their log prior, and the log-probability of each feature (row) in each language (column)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability; ``und`` and 0 without a letter or a language learned."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        score = self.prior.copy()
        for features in ngram_features(text):
            score += self.weights[features].sum(axis=0, dtype=np.float64)
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` (``doc_id`` only chooses the sample); rows where either is null teach nothing.

    At most about ``SAMPLE_DOCUMENTS`` documents of each language are read, all
    if there are fewer. Executors count features; the driver receives one row
    for each language and feature.
    """
    rows = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    counts = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count("*").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((FEATURES, 0), np.float32))
    number = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                for features in ngram_features(text):
                    found[number[language]] += np.bincount(features, minlength=FEATURES)
        language, feature = np.nonzero(found)
        yield pd.DataFrame({"language": language, "feature": feature, "n": found[language, feature]})

    shares = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, SAMPLE_DOCUMENTS / counts[k]))])
    sums = (
        rows.where(uniform("doc_id") < shares[F.col("lang")])
        .mapInPandas(count, "language int, feature int, n long")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    totals = np.full((FEATURES, len(languages)), SMOOTHING)
    totals[sums["feature"], sums["language"]] += sums["n"]
    documents = np.array([counts[language] for language in languages], float)
    weights = np.log(totals / totals.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, np.log(documents / documents.sum()), weights)


def predicted(docs: DataFrame, model: LanguageModel) -> Column:
    """A column with ``lang_pred`` and ``score`` for the ``text`` of ``docs``; executors share one copy of the model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.predict, texts), columns=["lang_pred", "score"])

    return predict.asNondeterministic()("text")  # else a filter on the result would predict a second time
