"""Quality classifier: a small convolutional network over the bytes of a document, in numpy.

Bytes become learnt vectors, learnt filters slide over them, and every overlapping chunk keeps the
strongest answer of each filter. The highest, mean and lowest answers over all chunks describe the
whole document, and a hidden layer combines them into one probability. A chunk in which a filter
never answers (no full stop, say) is seen through the lowest answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.labelled import bounded_sample, label_counts, with_labels
from sparkbars.llm.shared import byte_view, filtered, id_fold, read_documents, text_steps, texts_of

#: Bytes of half a chunk; chunks are two halves long and begin at every half.
HALF = 128
WIDTH, STRIDE = 8, 2
VECTOR, FILTERS, HIDDEN = 8, 32, 24
#: Labelled documents of each class that the network is trained on, about, and their bytes in one training step.
SAMPLE_PER_CLASS = 1_000
TRAINING_BYTES = 32 << 10
EPOCHS = 6
SCORING_BYTES = 16 << 10
#: Documents below this probability are rejected.
LEAST_SCORE = 0.3


def halves(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all documents in rows of half a chunk, each with the bytes that follow it, and where documents begin.

    A document fills up its last row with byte 0 and sees nothing of the next document.
    """
    sizes = np.diff(begins)
    rows = np.maximum(1, -(-sizes // HALF))
    first = np.concatenate([[0], np.cumsum(rows)])
    flat = np.zeros((first[-1], HALF), np.uint8).reshape(-1)
    flat[np.repeat(first[:-1] * HALF - begins[:-1], sizes) + np.arange(len(data))] = data
    flat = flat.reshape(-1, HALF)
    after = np.zeros((len(flat), WIDTH - STRIDE), np.uint8)
    after[:-1] = flat[1:, :WIDTH - STRIDE]
    after[first[1:] - 1] = 0
    return np.concatenate([flat, after], axis=1), first


class ByteNetwork:
    """The network's weights, its answers and its training."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        shape = lambda *size: random.normal(0, 1 / np.sqrt(size[0]), size).astype(np.float32)
        self.weights = {
            "vectors": random.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
            "filters": shape(WIDTH * VECTOR, FILTERS), "offsets": np.zeros(FILTERS, np.float32),
            "hidden": shape(3 * FILTERS, HIDDEN), "hidden_offsets": np.zeros(HIDDEN, np.float32),
            "output": shape(HIDDEN, 1), "output_offset": np.zeros(1, np.float32),
        }
        self.places = (np.arange(0, HALF, STRIDE)[:, None] + np.arange(WIDTH)).astype(np.int64)

    def filter_answers(self, rows: np.ndarray) -> np.ndarray:
        """Answer of every filter at every place of every row."""
        seen = self.weights["vectors"][rows].reshape(len(rows), -1)
        windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * VECTOR, axis=1)[:, ::STRIDE * VECTOR]
        answers = windows.reshape(-1, WIDTH * VECTOR) @ self.weights["filters"] + self.weights["offsets"]
        return answers.reshape(len(rows), -1, FILTERS)

    def describe(self, strongest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Highest, mean and lowest answer over a document's chunks, with what training needs of them."""
        upper = np.arange(1, len(strongest) + 1)
        upper[first[1:] - 1] = first[1:] - 1  # the last chunk of a document is its last half
        partner = strongest[np.minimum(upper, len(strongest) - 1)]
        chunk = np.maximum(np.maximum(strongest, partner), 0)
        counts = np.diff(first)[:, None]
        starts = first[:-1]
        highest, lowest = np.maximum.reduceat(chunk, starts), np.minimum.reduceat(chunk, starts)
        mean = np.add.reduceat(chunk, starts) / counts
        return np.concatenate([highest, mean, lowest], axis=1), (chunk, partner > strongest, upper, counts)

    def combine(self, described: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(described @ self.weights["hidden"] + self.weights["hidden_offsets"], 0)
        value = (hidden @ self.weights["output"])[:, 0] + self.weights["output_offset"]
        return hidden, 1 / (1 + np.exp(-np.clip(value, -30, 30)))

    def score(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probability of each document. Rows go through the filters a bounded number at a time."""
        rows, first = halves(data, begins)
        step = SCORING_BYTES // HALF
        strongest = np.concatenate([self.filter_answers(rows[at:at + step]).max(axis=1) for at in range(0, len(rows), step)])
        return self.combine(self.describe(strongest, first)[0])[1]

    def gradients(self, data: np.ndarray, begins: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss. Only the strongest place of each filter passes it on."""
        w = self.weights
        rows, first = halves(data, begins)
        answers = self.filter_answers(rows)
        place, strongest = answers.argmax(axis=1), answers.max(axis=1)
        described, (chunk, from_partner, upper, counts) = self.describe(strongest, first)
        hidden, probability = self.combine(described)
        error = ((probability - good) / len(good)).astype(np.float32)[:, None]
        back_hidden = error @ w["output"].T * (hidden > 0)
        high, mean, low = np.split(back_hidden @ w["hidden"].T, 3, axis=1)
        row = np.repeat(np.arange(len(counts)), counts[:, 0])
        ends = described[row]
        back_chunk = (mean / counts)[row] + high[row] * (chunk == ends[:, :FILTERS]) + low[row] * (chunk == ends[:, 2 * FILTERS:])
        back_chunk *= chunk > 0
        back = np.where(from_partner, 0, back_chunk)
        np.add.at(back, np.minimum(upper, len(back) - 1), np.where(from_partner, back_chunk, 0))
        window = rows[np.arange(len(rows))[:, None, None], self.places[place]]  # row, filter, byte of its strongest place
        seen = w["vectors"][window].reshape(len(rows), FILTERS, -1)
        filters = np.einsum("rfw,rf->fw", seen, back)
        passed = w["filters"].T.reshape(FILTERS, WIDTH, VECTOR) * back[:, :, None, None]
        vectors = np.stack([np.bincount(window.ravel(), passed[..., at].ravel(), 256) for at in range(VECTOR)], axis=1)
        return {"vectors": vectors, "filters": filters.T, "offsets": back.sum(axis=0), "hidden": described.T @ back_hidden,
                "hidden_offsets": back_hidden.sum(axis=0), "output": hidden.T @ error, "output_offset": error.sum(axis=0)}

    def train(self, texts: list[bytes], good: np.ndarray, epochs: int = EPOCHS, rate: float = 5e-3) -> None:
        """Adam over steps of bounded size, in the same random order in every run."""
        random, step = np.random.default_rng(11), 0
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        spread = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for epoch in range(epochs):
            order = random.permutation(len(texts))
            group = np.cumsum([len(texts[at]) for at in order]) // TRAINING_BYTES
            for part in np.split(order, np.flatnonzero(np.diff(group)) + 1):
                begins = np.cumsum([0, *(len(texts[at]) for at in part)])
                data = np.frombuffer(b"".join(texts[at] for at in part), np.uint8)
                step += 1
                now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for name, gradient in self.gradients(data, begins, good[part]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * gradient
                    spread[name] = 0.999 * spread[name] + 0.001 * gradient ** 2
                    self.weights[name] -= (now * mean[name] / (np.sqrt(spread[name]) + 1e-8)).astype(np.float32)


def learn_quality(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS, epochs: int = EPOCHS,
                  counts: dict[int, int] | None = None) -> ByteNetwork:
    """A network trained on ``doc_id``, ``text`` and ``quality`` (0 or 1), about ``per_class`` rows of each class.

    The output is shifted to the share of good documents among all labelled ones, which the bounded
    sample does not keep: ``counts`` of both classes, or those of ``labelled`` if it holds them all. Without labels the network is untrained and says one half for every text.
    """
    counts = counts or label_counts(labelled, "quality")
    sample = bounded_sample(labelled, "quality", per_class).select("doc_id", "text", "quality").toPandas().sort_values("doc_id")
    network = ByteNetwork()
    good = (sample["quality"].to_numpy(float) > 0).astype(np.float32)
    if not len(good):
        network.weights["output"][:] = 0
        return network
    network.train([text.encode("utf-8") for text in sample["text"]], good, epochs)
    if len(counts) == 2 and 0 < good.mean() < 1:
        network.weights["output_offset"] += np.float32(np.log(counts[1] / counts[0]) - np.log(good.mean() / (1 - good.mean())))
    return network


def learned_from(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network trained on a bounded sample of the documents that ``labels`` name."""
    return learn_quality(with_labels(documents, labels, "quality", SAMPLE_PER_CLASS), counts=label_counts(labels, "quality"))


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good. Whole texts are read; a null text counts as empty."""
    texts = texts_of(documents)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            found = network.score(*byte_view(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, network: ByteNetwork, least_score: float = LEAST_SCORE) -> DataFrame:
    """``documents`` without those that are probably not good."""
    return filtered(documents, lambda texts: network.score(*byte_view(texts)) >= least_score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of learning."""
    documents = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(id_fold("doc_id", 5) != 0)
    found = score_quality(documents, learned_from(documents, labels))
    return found.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
