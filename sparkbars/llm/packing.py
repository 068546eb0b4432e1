"""Packing of token sequences: shortest pack first over the length histogram.

Documents become token ids, cut into pieces no longer than a sequence. Only the histogram of piece
lengths, at most one row for each length, reaches the driver. There the lengths are placed longest
first into the emptiest packs that still take them, whole counts at a time, and every placement
says which ranks of a length go to which run of sequences. Pieces find their sequence by a join on
length and rank.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.shared import byte_view, read_documents, stored, text_steps, texts_of
from sparkbars.llm.tokens import SAFE_CUT, PieceMemory, json_tokenizer

SEQUENCE_TOKENS = 2048
#: Marks that often follow a word.
MARKS = ".,;:!?"
PLACEMENT_SCHEMA = "length int, first_rank long, last_rank long, first_sequence long, offset long"


class WordIds(PieceMemory):
    """Token ids of words as bytes.

    If the tokenizer has no token for a space, nothing reaches across one. Texts are then cut at every
    space, and new words are encoded many in one text, whose tokens find their word by position. If it also
    parts letters from the marks after them, a space put between them changes no token, and words repeat more.
    """

    def __init__(self, definition: str):
        super().__init__(definition, lambda found: np.array(found.ids, "<u4").tobytes())
        self.by_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        parted = lambda text: [bounds for _, bounds in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        self.by_mark = self.by_space and self.tokenizer.pre_tokenizer is not None and all((0, 1) in parted(f"a{mark}b") and (0, 1) in parted(f"a{mark}") for mark in MARKS)

    def encoded(self, words: list[str]) -> Iterable[bytes]:
        if not self.by_space:
            return super().encoded(words)
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        ids = np.array(found.ids, "<u4").tobytes()
        bounds = (4 * np.searchsorted(starts, begins)).tolist()
        return [ids[first:last] for first, last in itertools.pairwise(bounds)]

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """Token ids of every text; each distinct word of them is looked up once."""
        if self.by_mark:
            texts = pc.replace_substring_regex(texts, f"([A-Za-z])([{MARKS}])", r"\1 \2")
        if self.by_space:
            words = pc.split_pattern(texts.cast(pa.large_string()), " ")
        else:
            words = pa.array(map(SAFE_CUT.split, texts.to_pylist()), pa.large_list(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        known = pa.array(self.values(coded.dictionary.to_pylist()), pa.large_binary())
        ids, begins = byte_view(known.take(coded.indices))
        ends = begins[np.cumsum([0, *pc.list_value_length(words).to_pylist()])].tolist()
        return (ids[first:last].tobytes() for first, last in itertools.pairwise(ends))


@functools.lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """Ids of words, kept for all tasks of a Python worker."""
    return WordIds(definition)


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every text and ``end_id`` after them, in pieces of at most ``capacity`` ids.

    ``ids`` holds little-endian unsigned ids, of 16 bits if all ids of the tokenizer fit and of 32 otherwise.
    ``task`` and ``rank_in_task`` number the pieces of one length within the task that made them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    narrow = json_tokenizer(definition).get_vocab_size() <= 1 << 16
    end = int(end_id).to_bytes(4, "little")
    width = 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_ids(definition)
        task, met = TaskContext.get().partitionId(), Counter()
        for batch in text_steps(batches):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), memory.of_texts(batch.column("text"))):
                ids = found + end
                for start in range(0, len(ids), width):
                    piece = ids[start:start + width]
                    length = len(piece) // 4
                    rows.append((doc_id, start // 4, length, len(ids) // 4, zlib.crc32(piece), np.frombuffer(piece, "<u4").astype("<u2").tobytes() if narrow else piece, task, met[length]))
                    met[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), types, strict=True)], names)

    texts = texts_of(documents)
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids", "task", "rank_in_task"]
    return texts.mapInArrow(
        encode, "doc_id long, start long, length int, doc_tokens long, ids_crc32 long, ids binary, task int, "
                "rank_in_task long")


def place_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Placements (length, first rank, last rank, first sequence, offset) of all counted pieces.

    Packs with equal contents are one run of sequences with a count, so the work depends on the
    lengths that occur and not on how many pieces there are.
    """
    packs: list[tuple[int, int, int]] = []  # tokens so far, first sequence, number of sequences
    placements, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, first, many = heapq.heappop(packs)
                taken = min(left, many)
                if taken < many:
                    heapq.heappush(packs, (used, first + taken, many - taken))
            else:
                used, first, taken = 0, sequences, left
                sequences += left
            placements.append((length, rank, rank + taken - 1, first, used))
            heapq.heappush(packs, (used + length, first, taken))
            rank, left = rank + taken, left - taken
    return placements


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, with its ids.

    A null or empty text still has its end id. Every id lies in exactly one piece, and the pieces
    of a sequence lie end to end from offset 0. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, tokenizer_file, end_id, capacity), "token_pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {row["length"]: row["pieces"] for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    placements = spark.createDataFrame(place_lengths(histogram, capacity), PLACEMENT_SCHEMA)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # One row for each task, small enough to go to the pieces instead of moving them.
    by_length = F.map_from_entries(F.collect_list(F.struct("length", "before")))
    before = before.groupBy("task").agg(by_length.alias("before")).select("task", F.transform(
        F.sequence(F.lit(0), F.lit(capacity)), lambda length: F.try_element_at("before", length)).alias("before"))
    ranked = pieces.join(before, "task").withColumn("rank", F.get("before", F.col("length")) + F.col("rank_in_task"))
    # Placements are bounded by the sequence length, not by the data.
    placed = ranked.join(F.broadcast(placements.withColumnRenamed("length", "placed_length")), on=(
        (F.col("length") == F.col("placed_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))))
    return placed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset", "ids")


def packed_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, tables_dir), tokenizer).drop("ids")
