"""Similarity fingerprints from improbable byte windows in chained Bloom filters.

Windows of 64 bytes are ranked by how rare their entropy is in the whole corpus. A window that is the
rarest one in many neighbourhoods becomes a feature; a text without such a window has the one that is
the rarest most often. Features fill Bloom filters, one after the other, and two fingerprints are
alike as far as their filters share more bits than chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.shared import mix, read_documents, text_steps, texts_of

WINDOW = 64
#: Neighbouring windows among which the rarest is chosen, and how often a feature must be chosen.
AROUND, CHOSEN = 64, 16
ENTROPY_BINS = 1000
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
STEP_BYTES = 1 << 20
#: Documents of one range of ids, and the most ranges.
RANGE_ROWS, MOST_RANGES = 4_096, 10_000

# What one more occurrence of a byte adds to the sum of n * log2(n), in whole units so that sums are exact.
_sums = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
GROWTH = np.round(np.diff(_sums) * (1 << 20)).astype(np.int64)


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with a window of zeros after each, the first window of each, and its number of windows.

    A text shorter than a window has one window, filled up with zeros; an empty one has none.
    """
    data = np.frombuffer((b"\0" * WINDOW).join([*texts, b""]) + b"\0" * WINDOW, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    return data, first, np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """Entropy bin of the window at every place, from what each byte's arrival and departure changes."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    start = sum(int(GROWTH[:count].sum()) for count in np.bincount(data[:WINDOW]))
    change = GROWTH[before[WINDOW:]] - GROWTH[after[:-WINDOW]]
    sums = np.concatenate([[start], start + np.cumsum(change)])
    return (sums * ENTROPY_BINS // (int(GROWTH.sum()) + 1)).astype(np.int16)


def window_places(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``first`` to ``first + count`` of every text, end to end."""
    ends = np.cumsum(counts)
    return np.repeat(first - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def features(texts: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen windows of all texts, and the row of each, in order of place."""
    data, first, counts = lay_out(texts)
    bins = entropy_bins(data)
    best = np.full(len(data) + AROUND, np.iinfo(np.int64).max)
    places = window_places(first, counts)
    best[places] = (rarity[bins[places]].astype(np.int64) << 40) | places
    reach = 1
    while reach < AROUND:  # the rarest of twice as many neighbours each time, the leftmost of equals
        best[:-reach] = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    rounds = np.where(counts > 0, np.maximum(counts - AROUND + 1, 1), 0)
    times = np.bincount(best[window_places(first, rounds)] & ((1 << 40) - 1), minlength=len(data))[places]
    row = np.repeat(np.arange(len(texts)), counts)
    chosen = times >= np.minimum(rounds, CHOSEN)[row]
    begins = np.cumsum(counts) - counts
    for at in np.flatnonzero((counts > 0) & (np.bincount(row[chosen], minlength=len(texts)) == 0)):
        chosen[begins[at] + np.argmax(times[begins[at]:begins[at] + counts[at]])] = True
    words = data[places[chosen][:, None] + np.arange(WINDOW)].view(np.uint64)
    hashed = np.zeros(len(words), np.uint64)
    for word in words.T:
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + word)
    return hashed, row[chosen]


def fingerprints(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Bloom filters of every text, as rows of bits."""
    hashed, row = features(texts, rarity)
    begins = np.searchsorted(row, np.arange(len(texts) + 1))
    filters = -(-np.diff(begins) // FILTER_FEATURES)
    base = np.concatenate([[0], np.cumsum(filters)])
    bits = np.zeros((base[-1], FILTER_BITS), bool)
    chain = base[row] + (np.arange(len(row)) - begins[row]) // FILTER_FEATURES
    for way in range(BITS_PER_FEATURE):
        bits[chain, (hashed >> np.uint64(11 * way)) & np.uint64(FILTER_BITS - 1)] = True
    return [bits[one:two] for one, two in pairwise(base)]


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Mean over the shorter chain of the best normalised overlap with a filter of the other; two empty chains are alike."""
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    one, two = (one, two) if len(one) <= len(two) else (two, one)
    own, other = one.sum(axis=1), two.sum(axis=1)
    total = 0.0
    for bits, count in zip(one, own):
        chance = count * other / FILTER_BITS
        total += float(np.clip(((two & bits).sum(axis=1) - chance) / (np.minimum(count, other) - chance), 0, 1).max())
    return total / len(one)


def entropy_rarity(documents: DataFrame) -> np.ndarray:
    """Rank of every entropy bin, the rarest first, counted over all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPY_BINS, np.int64)
        for batch in text_steps(batches, STEP_BYTES):
            data, first, counts = lay_out([text.encode("utf-8") for text in batch.column("text").to_pylist()])
            total += np.bincount(entropy_bins(data)[window_places(first, counts)], minlength=ENTROPY_BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENTROPY_BINS)), pa.array(total)], ["bin", "windows"])

    counted = texts_of(documents).select("text").mapInArrow(count, "bin long, windows long")
    windows = np.zeros(ENTROPY_BINS, np.int64)
    for row in counted.groupBy("bin").agg(F.sum("windows").alias("windows")).collect():
        windows[row["bin"]] = row["windows"]
    rank = np.empty(ENTROPY_BINS, np.int16)
    rank[np.argsort(windows, kind="stable")] = np.arange(ENTROPY_BINS)
    return rank


def with_next(documents: DataFrame) -> DataFrame:
    """Texts by ranges of ``doc_id``, in order, and after each range the first text of the following one (``guest``).

    The first text of all follows the last one. Only the first id of each range is brought to the driver.
    """
    texts = texts_of(documents)
    ranges = min(MOST_RANGES, -(-texts.count() // RANGE_ROWS))
    shares = [at / ranges for at in range(ranges)] or [0.0]
    found = texts.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * max(ranges, 100))).first()
    firsts = np.array(sorted({found[0], *found[1]}) if found[1] else [], np.int64)

    @F.arrow_udf("array<long>")
    def ranges_of(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        own = np.searchsorted(firsts, ids, side="right") - 1
        return pa.array([[at, (at - 1) % len(firsts)] if firsts[at] == doc_id else [at] for at, doc_id in zip(own.tolist(), ids)], pa.list_(pa.int64()))

    spread = texts.select("doc_id", "text", F.posexplode(ranges_of("doc_id")).alias("guest", "range"))
    return spread.repartition("range").sortWithinPartitions("range", "guest", "doc_id")


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint of every text and of its edited text, and how alike they and the next document's are.

    The next document has the next higher ``doc_id``; after the last comes the first. A null text
    counts as empty, and only empty texts have an empty fingerprint. ``doc_id`` must be unique.
    """
    rarity = entropy_rarity(documents)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # the last text of the step before, whose next one is still to come
        for batch in text_steps(batches, STEP_BYTES):
            texts = batch.column("text").to_pylist()
            prints = fingerprints([text.encode("utf-8") for text in texts], rarity)
            rows = waiting + list(zip(batch.column("doc_id").to_pylist(), batch.column("range").to_pylist(),
                                      batch.column("guest").to_pylist(), texts, prints))
            pairs = [(one, two) for one, two in pairwise(rows) if one[1] == two[1]]
            waiting = rows[-1:]
            if not pairs:
                continue
            changed = [edited(one[3], two[3]).encode("utf-8") for one, two in pairs]
            found = [
                (one[0], len(one[3]), hashlib.sha256(text).hexdigest(), written(one[4]), written(other), likeness(one[4], other), likeness(one[4], two[4]))
                for (one, two), text, other in zip(pairs, changed, fingerprints(changed, rarity))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next(documents).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def written(filters: np.ndarray) -> str:
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode("ascii")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return fingerprint_documents(read_documents(spark, tables_dir))
