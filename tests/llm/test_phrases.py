"""Ranked search, collocations and the n-gram join against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np

from sparkbars.llm import frequent_hashes, text_sql, words
from sparkbars.llm.collocations import collocations, corpus_collocations
from sparkbars.llm.ngram_join import class_keys, ngram_components, product_links
from sparkbars.llm.ranked_search import benchmark_matches, rank_documents
from tests.compare import duckdb_rows

CAPITALS = {at: at + 32 for at in range(65, 91)}


def lowered(text):
    return (text or "").translate(CAPITALS)


def plain_ranking(queries, documents, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    counts = [(key, Counter(terms(text))) for key, text in documents]
    total, length = sum(bool(count) for _, count in counts), sum(sum(count.values()) for _, count in counts)
    holding = Counter(term for _, count in counts for term in count)
    found = set()
    for item, text in queries:
        scores = []
        for key, count in counts:
            level = 75 + 25 * sum(count.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1))) * (10**9 * count[term] // (1000 * count[term] + 12 * level))
                        for term in terms(text) if term in count)
            scores += [(-score, key)] if score > 0 else []
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_ranking_equals_all_scores(spark, documents, nothing, texts):
    draw = random.Random(3)
    made_up = [(1000 + at, " ".join(draw.choices(["ash", "Birch", "cédre", "oak7", "elm", "fir"], [9, 7, 5, 3, 2, 1], k=draw.randrange(40)))) for at in range(300)]
    corpus = documents.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id long, text string"))
    asked = [(1, "oak7 ash, ASH fir"), (2, None), (3, "the quick  漢字!"), (4, "never seen"), (5, "cédre birch elm elm elm"), (6, "")]
    queries = spark.createDataFrame([(*row, "x") for row in asked], "item_id long, text string, score string")
    found = rank_documents(queries, corpus, 7)
    assert {tuple(row) for row in found.collect()} == plain_ranking(asked, [*texts.items(), *made_up], 7)
    assert rank_documents(queries, nothing).count() == rank_documents(queries.limit(0), corpus).count() == 0


def plain_collocations(rows, k):
    counts, totals = {}, Counter()
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            count.update(tuple(found[at:at + size]) for size in (1, 2, 3) for at in range(len(found) - size + 1))
    result = set()
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= 10}
        best = []
        for phrase, a in frequent.items():
            if any(100 * longer >= 50 * a and phrase in (other[:2], other[1:]) for other, longer in frequent.items() if len(other) > len(phrase)):
                continue
            score, cut = min((10**6 * a * a // (count[phrase[:cut]] * count[phrase[cut:]]), cut) for cut in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        result |= {(lang, rank, phrase.decode(), -a, one, two, totals[lang], -score) for rank, (score, a, phrase, one, two) in enumerate(sorted(best)[:k], 1)}
    return result


def test_collocations_equal_plain_counts(spark, documents, nothing, texts):
    draw = random.Random(8)
    made_up = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(["New", "york", "is", "not", "très", "loin.", "a,b", "so\tfar"], k=60))) for _ in range(60)]
    corpus = documents.select("lang", "text").union(spark.createDataFrame(made_up, "lang string, text string"))
    expected = plain_collocations([*(("en", text) for text in texts.values()), *made_up], 30)
    assert len(expected) > 60 and {tuple(row) for row in collocations(corpus, 30).collect()} == expected
    assert collocations(nothing).count() == 0


def test_no_frequent_hash_is_lost(monkeypatch):
    monkeypatch.setattr(frequent_hashes, "CAPACITY", 1)
    draw = np.random.default_rng(1)
    for _ in range(20):
        parts = [np.unique(draw.zipf(1.3, 400).astype(np.uint32), return_counts=True) for _ in range(15)]
        total = Counter()
        for keys, counts in parts:
            total.update(dict(zip(keys.tolist(), counts.tolist())))
        kept = frequent_hashes.frequent_keys(parts, 30)
        assert {key for key, count in total.items() if count >= 30} <= set(kept.tolist()) and len(kept) <= 6000 // 30 + 1


def test_long_texts_are_divided_between_words():
    text = b"one two  three" * 50 + b" " + b"x" * 90 + b" end"
    data, begins = np.frombuffer(b"ab cd" + text, np.uint8), np.array([0, 5, 5, 5 + len(text)])
    space = words.byte_set((32, 32))
    parts, row = words.divided(data, begins, space, 20)
    found = [word for one, two in zip(parts, parts[1:]) for word in bytes(data[one:two]).split()]
    assert found == [b"ab", b"cd", *text.split()] and np.diff(parts).max() <= 120
    assert set(row[np.diff(parts) > 0][1:]) == {2} and row[0] == 0
    assert words.words_in(data, begins, ~space)[1].tolist() == [0, 2, 2, 2 + len(text.split())]


def ngrams(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(found[at:at + size]) for at in range(max(1, len(found) - size + 1))} if found else set()


def test_ngram_join_equals_all_pairs(spark, documents, nothing, texts):
    draw = random.Random(9)
    base = [[f"w{draw.randrange(9000)}" for _ in range(size)] for size in (9, 12, 40, 200)]
    made_up = []
    for at in range(240):  # copies with a few changes, next to pages that share only their first half
        text = list(base[at % 4])
        if at % 5 == 0:
            text[len(text) // 2:] = [f"v{draw.randrange(9000)}" for _ in text[len(text) // 2:]]
        for _ in range(draw.choice([0, 1, 1, 2, 4])):
            text[draw.randrange(len(text))] = f"u{draw.randrange(9000)}"
        made_up.append((1000 + at, " ".join(text[:len(text) - draw.randrange(3)])))
    corpus = documents.select("doc_id", "text", "kind").union(spark.createDataFrame([(*row, "") for row in made_up], "doc_id long, text string, kind string"))
    sets = {key: ngrams(text, 3) for key, text in [*texts.items(), *made_up]}
    near = {(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])}
    smallest, before = {key: key for key in sets}, None
    while before != smallest:
        before = dict(smallest)
        for a, b in near:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in ngram_components(corpus).collect()}
    assert found == {key: (len(value), smallest[key]) for key, value in sets.items()}
    assert ngram_components(nothing).count() == 0


def test_linked_sets_agree_in_a_class():
    draw = np.random.default_rng(4)
    for size in [*range(1, 60), 500, 3000]:
        one = draw.integers(1, 1 << 63, size, np.uint64)
        changed = max((size * 5) // 100, 0)
        two = np.concatenate([one[changed:], draw.integers(1, 1 << 63, changed, np.uint64)])
        keys, begins = class_keys(np.concatenate([one, two]), np.array([0, size, 2 * size]), 90)
        assert changed == 0 or set(keys[:begins[1]]) & set(keys[begins[1]:])


def test_a_block_joins_all_that_are_linked():
    sets = np.arange(30, dtype=np.uint64)
    rows = (np.concatenate([sets[:10], sets[10:20], sets[:9]]), np.array([0, 10, 20, 29]))
    links = product_links(np.array([1, 2, 3]), rows, np.array([1, 2, 3]), rows, 90)
    assert {link for link in links if link[0] != link[1]} <= {(1, 3), (3, 1)} and (1, 3) in links or (3, 1) in links


def test_text_jobs_equal_sql(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for job, sql in ((benchmark_matches, text_sql.BENCHMARK_MATCHES_SQL), (corpus_collocations, text_sql.CORPUS_COLLOCATIONS_SQL)):
        expected = duckdb_rows(sql, tables, ["documents", "benchmark"])
        assert {tuple(row) for row in job(spark, tables).collect()} == set(expected.itertuples(index=False, name=None))
