"""Toxic passages by maximum-scoring segment search.

Words score the log-odds of occurring in toxic rather than clean documents, with a Dirichlet prior
that a word takes from the words sharing its beginning. Against a steady drop for ordinary words, a
linear scan finds every segment that cannot be made better by extending or shortening it. How
surprising a segment is in a clean text of that length follows an extreme-value law fitted on clean
documents; the surprise of all segments together gives the document's probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.labelled import bounded_sample, with_labels
from sparkbars.llm.shared import id_fold, read_documents, stored, text_steps, texts_of

WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = 5
#: Labelled documents of each class that the model is fitted on, about.
SAMPLE_PER_CLASS = 20_000
#: Weight of the priors, in words: of a word's beginning for the word, of all words for the beginning.
WORD_PRIOR, STEM_PRIOR = 4.0, 20.0
#: What every word loses, so that ordinary text scores below zero.
DROP = 1.0
#: Word scores that a task remembers; beyond them it starts afresh.
REMEMBERED = 500_000


class WordScores(dict):
    """Score of each word, worked out when it is first met."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        super().__init__(words)
        self.words, self.stems = words, stems

    def __missing__(self, word: str) -> float:
        if len(self) > len(self.words) + REMEMBERED:
            self.clear()
            self.update(self.words)
        score = self[word] = self.words.get(word, self.stems.get(word[:STEM_LETTERS], -DROP))
        return score


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (begin, end, score), in one pass.

    Each candidate keeps the running total before and after it, and which earlier one last began lower. A new
    one either stands by itself or swallows the candidates back to the last one that began lower. Candidates
    that the links pass over are never looked at again, so the time grows with the number of scores.
    """
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, total before, total after, last that began lower
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        begin, lower = at, len(found) - 1
        while lower >= 0 and found[lower][2] >= before:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < total:
            begin, _, before, _, below = found[lower]
            del found[lower:]
            lower = below
        found.append((begin, at + 1, before, total, lower))
    return [(begin, end, after - before) for begin, end, before, after, _ in found]


def positive_runs(scores: list[float]) -> tuple[list[float], list[int]]:
    """The scores with each stretch of words below zero summed into one, and where each entry begins."""
    values, begins, last = [], [], -1
    for at in (at for at, score in enumerate(scores) if score > 0):
        if at > last + 1:
            values.append(sum(scores[last + 1:at]))
            begins.append(last + 1)
        values.append(scores[at])
        begins.append(at)
        last = at
    begins.append(last + 1)
    return values, begins


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value law (``decay``, ``rate``) and the final logistic curve."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def segments(self, scores: list[float]) -> list[tuple[int, int, float]]:
        values, begins = positive_runs(scores)
        return [(begins[begin], begins[end], score) for begin, end, score in maximal_segments(values)]

    def surprise(self, score: float, words: int) -> float:
        """Minus the logarithm of the chance that a clean text of so many words has such a segment."""
        expected = math.log(self.rate * max(words, 1)) - self.decay * score
        if expected < -20:
            return -expected
        return -math.log(-math.expm1(-math.exp(expected))) if expected < 6 else 0.0

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(surprise), -30, 30)))


def word_model(counts: list[tuple[str, int, int]]) -> ToxicityModel:
    """Scores from (word, uses in toxic documents, uses in clean ones), and the decay of chance segments."""
    toxic, clean, stem_toxic, stem_clean = sum(c[1] for c in counts), sum(c[2] for c in counts), Counter(), Counter()
    for word, bad, good in counts:
        stem_toxic[word[:STEM_LETTERS]] += bad
        stem_clean[word[:STEM_LETTERS]] += good
    base = (toxic + 1) / (toxic + clean + 2)
    odds = lambda share: math.log(share / (1 - share)) - math.log(base / (1 - base)) - DROP
    stem_share = {stem: (stem_toxic[stem] + STEM_PRIOR * base) / (stem_toxic[stem] + stem_clean[stem] + STEM_PRIOR)
                  for stem in stem_toxic}
    scored = [(word, bad, good, odds((bad + WORD_PRIOR * stem_share[word[:STEM_LETTERS]]) / (bad + good + WORD_PRIOR)))
              for word, bad, good in counts]
    # Words below zero all count as ordinary ones, and a beginning speaks only for words not seen.
    words = {word: max(score, -DROP) for word, _, _, score in scored if score > 0 or stem_share[word[:STEM_LETTERS]] > base}
    stems = {stem: score for stem, share in stem_share.items() if (score := odds(share)) > 0}
    uses = Counter()
    for word, _, good, _ in scored:
        uses[round(words.get(word, -DROP), 3)] += good
    values, weights = np.array(list(uses)), np.array(list(uses.values()), float)
    low, high = 1e-3, 20.0
    if not len(values) or values.max() <= 0:
        return ToxicityModel(words, stems, 1.0)
    for _ in range(60):  # the decay makes the mean of exp(decay * score) one in clean text
        middle = (low + high) / 2
        mean = np.exp(np.clip(middle * values, -700, 700)) @ weights / max(weights.sum(), 1)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return ToxicityModel(words, stems, low)


def fit_curve(surprise: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one input, by Newton's method."""
    x = np.stack([np.ones_like(surprise), np.log1p(surprise)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 1e-2 * weights
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def segment_scores(texts: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Number of words, best segment score and summed surprise of every text, with its toxic passages."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.words, model.stems)
        for batch in text_steps(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                lower = text.lower()
                found = [scores[word] for word in WORD.findall(lower)]
                segments = model.segments(found)
                surprises = [model.surprise(score, len(found)) for _, _, score in segments]
                passages = []
                if any(surprise > 3 for surprise in surprises):
                    at = [match.span() for match in WORD.finditer(lower)]
                    passages = [{"begin": at[begin][0], "end": at[end - 1][1], "surprise": surprise}
                                for (begin, end, _), surprise in zip(segments, surprises) if surprise > 3]
                rows.append((len(found), max((s for _, _, s in segments), default=0.0), sum(surprises), passages))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.float64()),
                 pa.array(columns[3], pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64(), "surprise": pa.float64()})))],
                [*keep, "words", "best", "surprise", "passages"])

    kept = ", ".join(f"{name} {texts.schema[name].dataType.simpleString()}" for name in keep)
    return texts.mapInArrow(scan, f"{kept}, words long, best double, surprise double, "
                                  "passages array<struct<begin:long,end:long,surprise:double>>")


def learn_toxicity(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Model from ``doc_id``, ``text`` and ``toxic`` (0 or 1), on about ``per_class`` rows of each class.

    Without labels of both classes the model knows no toxic word and scores every text alike.
    """
    sample = stored(bounded_sample(labelled, "toxic", per_class).select("doc_id", "text", "toxic"), "toxicity_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            uses = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                uses[int(toxic > 0)].update(WORD.findall(text.lower()))
            words = list(uses[0] | uses[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([uses[1][word] for word in words], pa.int64()),
                 pa.array([uses[0][word] for word in words], pa.int64())], ["word", "bad", "good"])

    counts = sample.mapInArrow(count, "word string, bad long, good long").groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    # Words met once say little; their beginnings are counted with the rest of the sample.
    model = word_model([tuple(row) for row in counts.where("bad + good > 1").collect()])
    seen = segment_scores(sample, model, ["toxic"]).select("toxic", "words", "best").toPandas()
    toxic, words, best = (seen[name].to_numpy(float) for name in ("toxic", "words", "best"))
    clean = (toxic == 0) & (words > 0)
    if not clean.any() or not (toxic > 0).any():
        return ToxicityModel({}, {}, 1.0, intercept=-3.0 if not (toxic > 0).any() else 0.0)
    model.rate = float(clean.sum() / max((words * np.exp(-model.decay * best))[clean].sum(), 1e-9))
    again = segment_scores(sample, model, ["toxic"]).select("toxic", "surprise").toPandas()
    model.intercept, model.slope = fit_curve(again["surprise"].to_numpy(float), (again["toxic"] > 0).to_numpy(float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``passages`` found, as code points of the lower-case text.

    Whole texts are scanned; a null or empty text has no passage and the lowest score.
    """
    found = segment_scores(texts_of(documents), model, ["doc_id"])
    curve = F.lit(model.intercept) + F.lit(model.slope) * F.log1p("surprise")
    return found.select("doc_id", (1 / (1 + F.exp(-curve))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of learning."""
    documents = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(id_fold("doc_id", 5) != 0)
    model = learn_toxicity(with_labels(documents, labels, "toxic", SAMPLE_PER_CLASS))
    found = score_toxicity(documents, model)
    return found.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
