"""Byte-level BPE encoding and decoding by a shuffle of distinct words.

Each text is split into pre-tokens. Blocks of documents keep their distinct pre-tokens with a
number, and the numbers of all pre-tokens in order of position, stored as a table. Only the distinct
pre-tokens are shuffled, dealt by their hash, so that equal ones of all blocks meet and are encoded
once. Their ids come back to the blocks, where documents are put together again by position and
joined with the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.shared import read_documents, stored, text_steps, texts_of

#: Pre-tokens of a byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text of one block of documents, whose distinct pre-tokens meet in one task again. The larger it is,
#: the fewer words travel more than once.
BLOCK_BYTES = 32 << 20
#: Text whose words share one encoding of each distinct word. A common word occurs in every block, so
#: larger inputs are cut into several regions, which bounds what meets in one task.
REGION_BYTES = 2 << 30
#: Text of a region for each of the buckets among which its words are dealt.
BUCKET_BYTES = 16 << 20
#: Between the words of a share; no UTF-8 text holds this byte.
WORD_END = b"\xff"
BLOCK_SCHEMA = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("numbers", pa.binary()), ("dealt", pa.binary()),
    ("shares", pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())])))])


def read_ranks(ranks_file: str) -> list[tuple[int, bytes]]:
    """(id, bytes) of each token of a ``.tiktoken`` file."""
    with open(ranks_file, "rb") as lines:
        return [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))]


@functools.lru_cache(maxsize=2)
def encoding(tokens: tuple[tuple[int, bytes], ...], pattern: str):
    """The encoder of these ranks, built once in each Python worker."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={token: rank for rank, token in tokens}, special_tokens={})


def packed(numbers: np.ndarray | list[int]) -> bytes:
    """Whole numbers below 2**32, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(blob: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def numbered_words(texts: DataFrame, pattern: str, buckets: int) -> DataFrame:
    """Blocks of documents with their pre-tokens as numbers.

    ``numbers`` holds the packed numbers of all pre-tokens in order, and ``counts`` how many belong to
    each document. Distinct pre-tokens are numbered from the most frequent on, as small numbers compress
    well. ``shares`` has those of each bucket that has any, in that order, and ``dealt`` the packed buckets
    of all of them, so that no number needs to travel with a share.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(pattern).findall
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(text_steps(batches, BLOCK_BYTES), first):
            known: dict[str, int] = {}
            rows = [np.array([known.setdefault(word, len(known)) for word in find(text.as_py())], "<u4") for text in batch.column("text")]
            found = np.concatenate(rows)
            order = np.argsort(-np.bincount(found, minlength=len(known)), kind="stable")
            number_of = np.zeros(len(known), "<u4")
            number_of[order] = np.arange(len(known))
            words = [word.encode() for word in known]
            dealt = np.array([zlib.crc32(word) % buckets for word in words], "<u4")[order]
            shares: dict[int, list[bytes]] = defaultdict(list)
            for bucket, at in zip(dealt.tolist(), order.tolist()):
                shares[bucket].append(words[at])
            yield pa.RecordBatch.from_pylist([{
                "block": block, "doc_ids": batch.column("doc_id").to_pylist(), "counts": [len(row) for row in rows],
                "numbers": packed(number_of[found]), "dealt": packed(dealt),
                "shares": [{"bucket": bucket, "words": zstandard.compress(WORD_END.join(words))} for bucket, words in shares.items()],
            }], BLOCK_SCHEMA)

    return texts.mapInArrow(
        number, "block long, doc_ids array<long>, counts array<long>, numbers binary, dealt binary, "
               "shares array<struct<bucket:int,words:binary>>")


def encode_words(shares: DataFrame, tokens: list[tuple[int, bytes]], pattern: str) -> DataFrame:
    """Packed ``ids`` of the words of every share end to end, and their ``sizes``; equal words of a bucket are encoded once."""
    table = tuple(tokens)

    def encode(rows: pa.Table) -> pa.Table:
        encode_word = encoding(table, pattern).encode_ordinary
        ids_of: dict[bytes, list[int]] = {}
        sizes, ids = [], []
        for share in rows["words"]:
            words = zstandard.decompress(share.as_py()).split(WORD_END)
            for word in words:
                if word not in ids_of:
                    ids_of[word] = encode_word(word.decode())
            found = [ids_of[word] for word in words]
            sizes.append(packed(list(map(len, found))))
            ids.append(packed(list(itertools.chain.from_iterable(found))))
        return pa.table({"home": rows["block"], "bucket": rows["bucket"], "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    return shares.groupBy("region", "bucket").applyInArrow(encode, "home long, bucket int, sizes binary, ids binary")


def spread(flat: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """The values of ``rows`` of a flat list column, end to end, and how many they are."""
    sizes = begins[rows + 1] - begins[rows]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(begins[rows] - ends + sizes, sizes) + np.arange(total)], total


def assemble(blocks: DataFrame, encoded: DataFrame, tokens: list[tuple[int, bytes]]) -> DataFrame:
    """Documents of every block from the ids of its words, by position, joined with the bytes of their tokens."""
    token_bytes = np.frombuffer(b"".join(token for _, token in tokens), np.uint8)
    ends = np.cumsum([0, *(len(token) for _, token in tokens)])
    row_of = np.zeros(max(rank for rank, _ in tokens) + 1, np.int64)
    row_of[[rank for rank, _ in tokens]] = np.arange(len(tokens))

    def put_together(block: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        sizes, ids = (np.concatenate([np.zeros(0, np.uint32), *map(unpacked, words[name].to_pylist())]) for name in ("sizes", "ids"))
        begins = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        place_of = np.zeros(len(sizes), np.int64)
        place_of[np.argsort(unpacked(block["dealt"][0].as_py()), kind="stable")] = np.arange(len(sizes))
        found, texts = [np.zeros(0, np.uint32)], []
        for numbers in np.split(unpacked(block["numbers"][0].as_py()), np.cumsum(block["counts"][0].as_py())[:-1]):
            found.append(spread(ids, begins, place_of[numbers])[0])
            texts.append(spread(token_bytes, ends, row_of[found[-1]])[0].tobytes())
        lengths = np.cumsum([len(values) for values in found])
        return pa.table({
            "doc_id": pa.array(block["doc_ids"][0].as_py(), pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(found), pa.int32())),
            "decoded": pa.array(texts, pa.binary()),
        })

    return blocks.groupBy("block").cogroup(encoded.groupBy("home")).applyInArrow(
        put_together, "doc_id long, ids array<int>, decoded binary")


def encode_documents(documents: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, token ``ids`` and ``decoded`` bytes of every whole text.

    Every match of ``pattern`` is encoded by itself and no string is special. A null or empty text
    has no ids. Other columns are ignored.
    """
    tokens = read_ranks(ranks_file)
    texts = texts_of(documents)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    regions = max(1, -(-total // REGION_BYTES))
    buckets = max(1, -(-total // (regions * BUCKET_BYTES)))
    blocks = stored(numbered_words(texts, pattern, buckets), "numbered_words")
    region = F.pmod(F.xxhash64("block"), F.lit(regions)).alias("region")
    shares = blocks.select("block", region, F.inline("shares"))
    return assemble(blocks.drop("shares"), encode_words(shares, tokens, pattern), tokens)


def encoded_document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of the token ids of every document and of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_documents(spark, tables_dir), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
