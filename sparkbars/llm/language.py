"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter holds one bit for each language, so a single look-up of an n-gram answers
for all languages at once. A text's language is the one that contains most of its n-grams, after
taking away the matches that the filter's fill would give by chance.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.labelled import bounded_sample
from sparkbars.llm.shared import filtered, id_fold, mix, read_documents, text_steps, texts_of

GRAM = 4
UNKNOWN = "und"
#: Labelled documents of each language that the filters are learnt from, about.
SAMPLE_PER_LANGUAGE = 5_000
#: Most frequent n-grams of each language in its filter.
GRAMS_PER_LANGUAGE = 20_000
#: A language has an n-gram if it uses it at least this often, relative to the language that uses it most.
RELATIVE_USE = 0.3
SLOT_BITS = 20
#: Texts with a smaller share of n-grams in every language are in none of them.
LEAST_SHARE = 0.25


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in lower case, and the row of each.

    Everything between two words counts as one space, and a text starts with two spaces and ends
    with one, so that a single letter already has an n-gram. Texts without letters have none.
    """
    padded = [f"  {text.lower()} " for text in texts]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    begins = np.cumsum(sizes) - sizes
    keep[begins] = keep[begins + 1] = True
    row = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[keep]
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    count = max(0, len(codes) - GRAM + 1)
    hashed = np.zeros(count, np.uint64)
    for place in range(GRAM):
        hashed = hashed * np.uint64(0x110003) + codes[place:place + count]
    whole = row[:count] == row[GRAM - 1:] if count else np.zeros(0, bool)
    return mix(hashed[whole]), row[:count][whole]


@dataclass
class LanguageFilters:
    """``slots`` has a row per slot and 64 languages in each column; ``chance`` is each one's rate of false matches."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def containing(self, hashed: np.ndarray) -> np.ndarray:
        """Bit mask of the languages that contain each n-gram."""
        return self.slots[slot(hashed, 0)] & self.slots[slot(hashed, 1)]

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each text's n-grams in each language, and how many n-grams it has."""
        hashed, row = grams(texts)
        total = np.bincount(row, minlength=len(texts))
        if not self.languages:
            return np.zeros((len(texts), 1)), total
        masks = self.containing(hashed)
        found = np.stack([
            np.bincount(row, (masks[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1), len(texts))
            for at in range(len(self.languages))], axis=1) / np.maximum(total, 1)[:, None]
        return np.clip((found - self.chance) / (1 - self.chance), 0, 1), total


def slot(hashed: np.ndarray, way: int) -> np.ndarray:
    return (hashed >> np.uint64(32 * way)) & np.uint64((1 << SLOT_BITS) - 1)


def build_filters(found: list[tuple[str, int]]) -> LanguageFilters:
    """Filters from pairs of a language and the hash of an n-gram that it contains."""
    languages = sorted({language for language, _ in found})
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    chance = np.zeros(len(languages))
    for at, language in enumerate(languages):
        hashed = np.array([gram for name, gram in found if name == language], np.int64).view(np.uint64)
        bit = np.uint64(1 << (at % 64))
        for way in range(2):
            slots[slot(hashed, way), at // 64] |= bit
        chance[at] = ((slots[:, at // 64] & bit) > 0).mean() ** 2
    return LanguageFilters(languages, slots, chance)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters from documents with ``text`` and ``lang``; rows that lack either are left out.

    Fitted on a bounded sample, about ``per_language`` documents of each language.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            names = np.array(batch.column("lang").to_pylist())
            hashed, row = grams(batch.column("text").to_pylist())
            for name in np.unique(names):
                values, uses = np.unique(hashed[(names == name)[row]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(uses, pa.int64())],
                    ["lang", "gram", "uses"])

    uses = bounded_sample(known, "lang", per_language).mapInArrow(count, "lang string, gram long, uses long")
    uses = uses.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    # The sample bounds these groups.
    most = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    share = (F.col("uses") / F.sum("uses").over(Window.partitionBy("lang"))).alias("share")
    ranked = uses.select("lang", "gram", share, F.row_number().over(most).alias("place"))
    contained = ranked.withColumn("top", F.max("share").over(Window.partitionBy("gram"))).where(
        (F.col("place") <= GRAMS_PER_LANGUAGE) & (F.col("share") >= RELATIVE_USE * F.col("top")))
    return build_filters([tuple(row) for row in contained.select("lang", "gram").collect()])


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``: the corrected share of n-grams that the language contains.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0; of equal
    languages the first in alphabetical order is taken. Without any learnt language all are ``und``.
    """
    texts = texts_of(documents)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNKNOWN], object)
        for batch in text_steps(batches):
            shares, total = filters.shares(batch.column("text").to_pylist())
            best, score = shares.argmax(axis=1), shares.max(axis=1)
            best[total == 0] = len(names) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return texts.mapInArrow(identify, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(documents: DataFrame, filters: LanguageFilters, least_share: float = LEAST_SHARE) -> DataFrame:
    """``documents`` without those whose text has no letter or is in none of the learnt languages.

    If no language was learnt, nothing can be told apart and all documents stay.
    """
    if not filters.languages:
        return documents
    return filtered(documents, lambda texts: filters.shares(texts.to_pylist())[0].max(axis=1, initial=0) >= least_share)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of learning."""
    documents = read_documents(spark, tables_dir)
    filters = learn_languages(documents.where(id_fold("doc_id", 4) != 2))
    found = identify_languages(documents, filters)
    return found.select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
