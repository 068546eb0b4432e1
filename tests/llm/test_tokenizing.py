"""Token counts, byte BPE and packing against the tokenizer libraries on whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from sparkbars.llm import byte_bpe, tokens
from sparkbars.llm.byte_bpe import SPLIT_PATTERN, encode_documents, read_ranks
from sparkbars.llm.packing import WordIds, pack_documents, place_lengths
from sparkbars.llm.tokens import count_tokens
from sparkbars.llm.shared import stored


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_those_of_whole_texts(documents, nothing, texts):
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = {key: (len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids)) for key, text in texts.items()}
    found = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert found == expected
    assert count_tokens(nothing, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_long_pieces_are_forgotten(monkeypatch):
    """Made-up texts without a space, each a piece of its own."""
    monkeypatch.setattr(tokens, "REMEMBERED_CHARACTERS", 30_000)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        memory = tokens.PieceMemory(file.read(), len)
    for at in range(10, 60):
        text = f"{at}-" * 3000
        assert memory([text]) == [[len(memory.tokenizer.encode(text, add_special_tokens=False).ids)]]
        assert sum(map(len, [*memory.newer, *memory.older])) <= 2 * (30_000 + len(text))


def test_sentencepiece_models_count_too(documents):
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = {row["doc_id"]: row["n_tokens"] for row in count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert found[24] == len(plain.encode("same text here"))


@pytest.mark.parametrize("bucket_bytes", [byte_bpe.BUCKET_BYTES, 1000])
def test_byte_bpe_round_trip(documents, nothing, texts, monkeypatch, bucket_bytes):
    monkeypatch.setattr(byte_bpe, "BUCKET_BYTES", bucket_bytes)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={token: rank for rank, token in read_ranks(ranks)}, special_tokens={})
    found = {row["doc_id"]: row for row in encode_documents(stored(documents, "documents"), ranks).collect()}
    assert set(found) == set(texts)
    for key, text in texts.items():
        assert found[key]["ids"] == plain.encode_ordinary(text)
        assert bytes(found[key]["decoded"]) == text.encode()
    assert encode_documents(nothing, ranks).count() == 0


def test_packing_places_every_id_once(documents, nothing, texts):
    plain, capacity = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 256
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in pack_documents(documents, tokenizer_file("word_bpe_49k.json"), capacity=capacity).collect():
        pieces[row["doc_id"]][row["start"]] = np.frombuffer(row["ids"], "<u2").tolist()
        assert row["ids_crc32"] == zlib.crc32(np.frombuffer(row["ids"], "<u2").astype("<u4").tobytes()) and len(row["ids"]) == 2 * row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for key, text in texts.items():
        assert sum((ids for _, ids in sorted(pieces[key].items())), []) == plain.encode(text, add_special_tokens=False).ids + [1]
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert pack_documents(nothing, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_placements_waste_little():
    histogram = {length: 1_000_000 + length for length in range(1, 101)}
    placements = place_lengths(histogram, 100)
    packed = sum(length * (last - first + 1) for length, first, last, _, _ in placements)
    sequences = max(first + last_rank - first_rank for _, first_rank, last_rank, first, _ in placements) + 1
    assert packed == sum(length * count for length, count in histogram.items())
    assert packed > 0.99 * 100 * sequences and len(placements) < 5_000


def test_word_ids_of_chance_texts():
    draw, definition = random.Random(7), open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    parts = ["the", "River", "İ", "é", "e\u0301", "ß", "don't", "'s", ".", ",", "!?", ":", ";", " ", "  ", "\n", "7", "12", "<|endoftext|>", "<|", "|>", "漢", "_", "-", "Σ"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(5000)]
    plain, memory = Tokenizer.from_str(definition), WordIds(definition)
    assert memory.by_mark
    for text, found in zip(texts, memory.of_texts(pa.array(texts))):
        assert np.frombuffer(found, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
