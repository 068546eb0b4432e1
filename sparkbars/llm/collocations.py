"""Phrases whose words occur together more often than apart, by two passes over the texts.

The first pass finds every phrase that may be frequent, in Misra-Gries summaries of each hash
partition that are large enough to lose none. The second pass counts exactly the phrases that survive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.frequent_hashes import SUMMARY_COLUMNS, marked, partition_bits, summaries, surviving
from sparkbars.llm.shared import byte_view, mix, read_documents, steps, stored, text_steps
from sparkbars.llm.words import byte_set, divided, words_in

LEAST_COUNT, MOST_WORDS = 10, 3
#: A phrase goes if one that contains it has at least this percentage of its occurrences.
CONTAINED_PERCENT = 50
#: Phrases end at these bytes, words also at spaces and tabs.
PIECE_END = byte_set(*((ord(end), ord(end)) for end in ".,;:!?"), (0x0A, 0x0D))
WORD = ~(PIECE_END | byte_set((0x20, 0x20), (0x09, 0x09)))
#: Bytes of text for each word, about.
WORD_BYTES = 6
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def phrase_steps(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    """Words of a step of texts, language of every word, and place and hash of every phrase of each length."""
    for batch in text_steps(batches):
        data, begins = byte_view(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        seeds = pd.util.hash_array(np.array(langs.dictionary.to_pylist(), object), categorize=False)
        parts, owner = divided(data, begins, PIECE_END)
        for first, last in steps(parts):
            text = data[parts[first]:parts[last]]
            rows = parts[first:last + 1] - parts[first]
            pieces = np.sort(np.concatenate([rows, np.flatnonzero(PIECE_END[text])]), kind="stable")
            words, before = words_in(text, pieces, WORD)
            if not len(words):
                continue
            encoded = words.dictionary_encode()
            hashes = pd.util.hash_array(np.array(encoded.dictionary.to_pylist(), object), categorize=False)[encoded.indices.to_numpy()]
            of_row = np.searchsorted(rows[1:], pieces[:-1], side="right")
            lang = np.repeat(langs.indices.to_numpy()[owner[first:last]][np.minimum(of_row, last - first - 1)], np.diff(before))
            left = np.repeat(before[1:], np.diff(before)) - np.arange(len(words))  # words from here to the end of the piece
            found, hashed = [], seeds[lang]
            for length in range(1, longest + 1):
                at = np.flatnonzero(left >= length)
                hashed[at] = hashed[at] * FACTOR + hashes[at + length - 1]
                found.append((at, mix(hashed[at])))
            yield words, langs.dictionary, lang, found


def exact_counts(texts: DataFrame, longest: int, least: int, likely: np.ndarray) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``a``, its occurrences, of every frequent phrase; the phrase of no words counts all words."""
    bits = texts.sparkSession.sparkContext.broadcast(likely)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "words", "phrase", "a"]
        for words, langs, lang, found in phrase_steps(batches, longest):
            total = np.bincount(lang, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.array(np.zeros(len(langs), np.int64)), pa.array([""] * len(langs)), pa.array(total)], names)
            for length, (at, hashed) in enumerate(found, 1):
                kept = marked(bits.value, hashed)
                _, first, times = np.unique(hashed[kept], return_index=True, return_counts=True)
                at = at[kept][first]
                phrase = pc.binary_join_element_wise(*(words.take(pa.array(at + step)) for step in range(length)), b" ").cast(pa.string())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang[at])), pa.array(np.full(len(at), length)), phrase, pa.array(times)], names)

    counted = texts.mapInArrow(count, "lang string, words long, phrase string, a long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def frequent_phrases(documents: DataFrame, longest: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``a`` of all phrases of up to ``longest`` words that occur at least ``least`` times."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // WORD_BYTES
    part_bits = partition_bits(words * longest)
    summed = texts.mapInArrow(lambda batches: summaries(
        (hashed for *_, found in phrase_steps(batches, longest) for _, hashed in found), part_bits), SUMMARY_COLUMNS)
    likely = surviving(summed, least, words * longest)
    return stored(exact_counts(texts, longest, least, likely), "frequent_phrases")


def collocations(documents: DataFrame, k: int = 2000, longest: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """The ``k`` phrases of every language whose words belong together most.

    Words are lower-cased (A to Z) and end at spaces and tabs; no phrase reaches over punctuation or a line end. A
    phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r`` occurrences, stick together least: its
    ``score`` is a million times ``a * a / (l * r)`` there, rounded down. Phrases that a longer frequent one mostly
    accounts for are left out. ``n`` counts all words of the language.

    A null ``lang`` reads as ``und`` and a null text as an empty one. Repeated rows count as often as they occur;
    other columns are ignored. Texts of any length are read whole. Without frequent phrases there are no rows.
    """
    counts = frequent_phrases(documents, longest, least)
    candidates = counts.where("words > 1")
    first, rest = "substring_index(phrase, ' ', k)", "substring_index(phrase, ' ', k - words)"
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1L, words - 1)"))).selectExpr("*", f"{first} AS first", f"{rest} AS rest")
    part = lambda text, count: counts.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    million = "1000000 * CAST(a AS DECIMAL(20, 0)) * a div (CAST(l AS DECIMAL(20, 0)) * r)"
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr(million).alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2L, words - 1), size ->
        transform(sequence(1L, words - size + 1), at -> array_join(slice(split(phrase, ' '), int(at), int(size)), ' '))))""")
    holders = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = scored.join(holders, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {CONTAINED_PERCENT} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the corpus."""
    return collocations(read_documents(spark, tables_dir))
