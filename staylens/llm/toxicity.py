"""Severity of toxic language by cumulative-link (ordinal logistic) regression on words.

One weight per word serves all grades; ordered thresholds separate them. The model is fitted on a
bounded sample of labelled documents and scores every document whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.storage import table
from staylens.llm.word_arrays import LOWERED, PUNCTUATION, slices, split_words, word_hashes

#: labelled documents that the model is fitted on, the smallest by a hash of their id
SAMPLE = 10_000
GRADES = 4
#: a word gets a weight if it stands in so many texts of the sample, and so many standard deviations more often in toxic
#: or in other texts than by chance; how far few texts can move a weight is left to the penalty of the fit
LEAST_TEXTS = 3
LEAST_DEVIATION = 3


@dataclass
class SeverityModel:
    """Sorted word hashes, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_chances(self, score: np.ndarray) -> np.ndarray:
        """Chance of each grade (columns) for each score."""
        below = 1 / (1 + np.exp(np.clip(score[:, None] - self.thresholds, -50, 50)))
        return np.diff(np.c_[np.zeros(len(score)), below, np.ones(len(score))], axis=1)


def _word_counts(batches):
    """Distinct word hashes of each text and how often each occurs."""
    for batch, texts in slices(batches):
        words = split_words(texts, PUNCTUATION)
        hashes, bounds = word_hashes(words, LOWERED), words.bounds()
        found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        ends = np.cumsum([0, *(len(w) for w, _ in found)]).astype(np.int32)
        join = lambda k, kind: np.concatenate([np.zeros(0, kind), *(f[k].astype(kind) for f in found)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.ListArray.from_arrays(ends, join(0, np.uint64).view(np.int64)), pa.ListArray.from_arrays(ends, join(1, np.int32))],
            ["toxic", "words", "counts"])


def _telling_words(word: np.ndarray, toxic: np.ndarray, row_toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words whose share of documents differs clearly between toxic and other texts, and the ratio of the shares."""
    values, where = np.unique(word, return_inverse=True)
    n = np.bincount(row_toxic, minlength=2)
    held = [np.bincount(where[toxic == k], minlength=len(values)) for k in (0, 1)]
    both = held[0] + held[1]
    # signed root of the likelihood ratio, which holds for rare words too
    share = both / n.sum()
    gain = sum(part * np.log(np.maximum(part, 1) / np.maximum(size * rate, 1e-12))
               for h, size in zip(held, n) for part, rate in ((h, share), (size - h, 1 - share)))
    ratio = (held[1] + 0.5) / (n[1] + 1) / ((held[0] + 0.5) / (n[0] + 1))
    telling = (np.sqrt(2 * np.maximum(gain, 0)) > LEAST_DEVIATION) & (both >= LEAST_TEXTS)
    return values[telling], ratio[telling]


def fit_severity(rows: pa.Table) -> SeverityModel:
    """Fit weights and thresholds to rows of ``toxic`` (0 or 1), ``words`` and ``counts``.

    The labels only tell toxic from other texts. A toxic text's grade, 1 to 3, is the third of toxic
    texts it falls into by how often it uses words that are ten times as common in toxic texts.
    """
    toxic = np.array(rows.column("toxic").to_pylist(), np.int64)
    lengths = np.array([len(x) for x in rows.column("words")], np.int64)
    flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    row, word, count = np.repeat(np.arange(len(toxic)), lengths), flat("words").view(np.uint64), flat("counts")
    if len(set(toxic.tolist())) < 2 or not len(word):
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.array([50.0, 51.0, 52.0]))
    words, ratio = _telling_words(word, toxic[row], toxic)
    if not len(words):
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.array([50.0, 51.0, 52.0]))
    at = np.minimum(np.searchsorted(words, word), len(words) - 1)
    known = words[at] == word
    # only the words that occur are held, not a table of all texts by all words
    row, at, count = row[known], at[known], count[known]
    x = np.log1p(count)
    used = np.bincount(row, count * (ratio > 10)[at], len(toxic))
    cuts = np.quantile(used[toxic == 1], [1 / 3, 2 / 3])
    grade = toxic * (1 + (used > cuts[0]) + (used > cuts[1]))

    # gradient ascent with momentum on the penalised likelihood; gaps keep the thresholds in order
    share = np.array([np.mean(grade < k) for k in range(1, GRADES)]).clip(1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    state = np.r_[np.zeros(len(words)), start[0], np.log(np.maximum(np.diff(start), 0.1))]
    speed, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, 1501):
        weights, gaps = state[:len(words)], np.exp(state[len(words) + 1:])
        edges = np.r_[-np.inf, state[len(words)] + np.r_[0, np.cumsum(gaps)], np.inf]
        z = np.bincount(row, x * weights[at], len(toxic))
        upper, lower = (1 / (1 + np.exp(-np.clip(edges[g] - z, -50, 50))) for g in (grade + 1, grade))
        chance = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_edge = np.bincount(grade, slope_up, GRADES)[:GRADES - 1] - np.bincount(grade, slope_low, GRADES)[1:]
        gradient = np.r_[np.bincount(at, x * (slope_low - slope_up)[row], len(words)) - 0.5 * weights, by_edge.sum(), np.cumsum(by_edge[::-1])[::-1][1:] * gaps] / len(toxic)
        speed, square = 0.9 * speed + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        state = state + 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    edges = state[len(words)] + np.r_[0, np.cumsum(np.exp(state[len(words) + 1:]))]
    return SeverityModel(words, state[:len(words)], edges)


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents with distinct texts. Rows without a label are left out."""
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy(F.xxhash64("text").alias("same")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")))
    return fit_severity(texts.select("toxic", "text").mapInArrow(_word_counts, "toxic int, words array<long>, counts array<int>").toArrow())


def _grade_chances(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    words = split_words(texts, PUNCTUATION)
    hashes = word_hashes(words, LOWERED)
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    known = model.words[at] == hashes
    used, count = np.unique(words.text[known] * len(model.words) + at[known], return_counts=True)
    score = np.bincount(used // len(model.words), np.log1p(count) * model.weights[used % len(model.words)], len(texts))
    return model.grade_chances(score)


def _severity(model: SeverityModel):
    def score(batches):
        for batch, texts in slices(batches):
            chances = _grade_chances(model, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances @ np.arange(GRADES)), pa.array(1 - chances[:, 0]),
                 pa.array(chances.argmax(1).astype(np.int32)), pa.array(chances[:, 0] < 0.5)],
                ["doc_id", "expected_severity", "toxic_chance", "grade", "toxic"])
    return score


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, expected_severity, toxic_chance, grade, toxic`` for every document.

    ``expected_severity`` runs from 0 to 3. ``toxic`` is true where grade 0 has a chance below one half.
    Null and empty texts have no words and score as such.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _severity(model), f"doc_id {kind}, expected_severity double, toxic_chance double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    model = train_severity(docs, labels)

    def keep(batches):
        for batch, texts in slices(batches):
            yield batch.filter(pa.array(_grade_chances(model, texts)[:, 0] >= 0.5))
    return docs.mapInArrow(keep, docs.schema)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = table(spark, folder, "documents")
    return severity(docs, train_severity(docs, table(spark, folder, "labels")))
