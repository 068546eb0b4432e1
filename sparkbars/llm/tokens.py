"""Token counts: texts are encoded in Arrow batches and only the lengths come back.

Texts are cut at safe boundaries, before a single space between two other characters, where no
pre-token of the supported tokenizers can reach across. The pieces repeat a lot, so each batch
encodes only pieces that its task has not met yet, in calls balanced by bytes.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.shared import read_documents, text_steps, texts_of

SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Bytes of text in one call of the tokenizer.
CALL_BYTES = 256 << 10
#: Pieces in each generation that a Python worker remembers, and the characters from which it takes no more
#: texts, as a text without spaces is one piece; fewer cost time but change no result.
REMEMBERED, REMEMBERED_CHARACTERS = 500_000, 16 << 20


@functools.lru_cache(maxsize=4)
def json_tokenizer(definition: str):
    """The tokenizer of a ``.json`` definition, built once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@functools.lru_cache(maxsize=4)
def model_tokenizer(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def calls(pieces: Iterable[str], limit: int = CALL_BYTES) -> Iterator[list[str]]:
    """Lists of pieces with about ``limit`` characters each."""
    call, size = [], 0
    for piece in pieces:
        call.append(piece)
        size += len(piece)
        if size >= limit:
            yield call
            call, size = [], 0
    if call:
        yield call


class PieceMemory:
    """What ``value`` makes of the encoding of each piece, encoding pieces that are not remembered.

    Two generations bound the memory: when the newer is full it becomes the older, and pieces that
    are met again move over, so frequent ones stay known.
    """

    def __init__(self, definition: str, value: Callable):
        self.tokenizer, self.value = json_tokenizer(definition), value
        self.newer, self.older = {}, {}
        self.characters = 0  # of the newer generation

    def encoded(self, pieces: list[str]) -> Iterable:
        """The value of each piece, from one call of the tokenizer."""
        return map(self.value, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))

    def learn(self, pieces: Iterable[str]) -> dict:
        """Values of at least these pieces."""
        if len(self.newer) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.newer, self.older = {}, self.newer
            self.characters = 0
        newer, older = self.newer, self.older
        missing = {piece for piece in pieces if piece not in newer}
        self.characters += sum(map(len, missing))
        again = missing & older.keys()
        newer.update((piece, older[piece]) for piece in again)
        for call in calls(missing - again):
            newer.update(zip(call, self.encoded(call), strict=True))
        return newer

    def values(self, pieces: list[str]) -> list:
        known = self.learn(pieces)
        return [known[piece] for piece in pieces]

    def __call__(self, texts: list[str]) -> list[list]:
        cut = [SAFE_CUT.split(text) for text in texts]
        known = self.learn(itertools.chain.from_iterable(cut))
        return [[known[piece] for piece in pieces] for pieces in cut]


@functools.lru_cache(maxsize=2)
def piece_lengths(definition: str) -> PieceMemory:
    """Token counts of pieces, kept for all tasks of a Python worker."""
    return PieceMemory(definition, len)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every whole text, without added special tokens.

    ``tokenizer_file`` is a ``.json`` definition for the tokenizers library (its strings of special
    tokens inside a text count as one token, the library's default) or a ``.model`` for
    sentencepiece, whose texts are encoded whole. A null or empty text has no bytes and no tokens.
    Other columns are ignored; an empty table gives an empty result.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    pieces = tokenizer_file.endswith(".json")
    definition = content.decode("utf-8") if pieces else content

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = piece_lengths(definition) if pieces else None
        for batch in text_steps(batches):
            texts = batch.column("text").to_pylist()
            if pieces:
                counts = [sum(found) for found in memory(texts)]
            else:
                counts = [len(ids) for ids in model_tokenizer(definition).encode(texts, num_threads=1)]
            sizes = [len(text.encode("utf-8")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = texts_of(documents)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(lengths, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
