"""Near-duplicates, fingerprints, personal data and vector search against plain versions."""

import random
import re

import numpy as np

from corpus_pipeline import one_of_each
from sparkbars.llm.fingerprints import ENTROPY_BINS, fingerprint_documents, fingerprints, likeness
from sparkbars.llm.near_duplicates import near_duplicates, tile_sides
from sparkbars.llm.personal_data import find_personal_data, redact
from sparkbars.llm.vector_search import top_inner_products


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(found[at:at + words]) for at in range(max(1, len(found) - words + 1))} if found else set()


def test_near_duplicates_equal_all_pairs(spark, documents, nothing, texts):
    draw = random.Random(4)
    base = [f"w{draw.randrange(10_000)}" for _ in range(120)]
    rows = []
    for at in range(150):  # a group of copies, each with other changes, and some texts apart
        words = list(base) if at < 100 else [f"v{draw.randrange(10_000)}" for _ in range(50)]
        for _ in range(draw.randrange(14)):
            words[draw.randrange(len(words))] = f"u{draw.randrange(10_000)}"
        rows.append((at + 1000, " ".join(words)))
    corpus = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {key: shingles(text, 2) for key, text in [*texts.items(), *rows]}
    expected = {key: key for key in sets}
    for _ in sets:
        last = dict(expected)
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    expected[a] = min(expected[a], expected[b])
        if last == expected:
            break
    found = near_duplicates(corpus, words=2).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == expected
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {key: len(value) for key, value in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_unlike_documents_are_compared_within_their_buckets(spark):
    # Each bucket shares a member with the next one, which connects all documents though none are linked.
    rows = [(first + at, first, 3, first) for first in range(0, 6000, 2) for at in range(3)]
    members = spark.createDataFrame(rows, "doc_id long, key long, members long, centre long")
    outside, inside = tile_sides(members, spark.createDataFrame([], "doc_id long, component_id long"))
    assert (outside.count(), inside.count()) == (6000, 9000)
    linked = spark.createDataFrame([(at, 0) for at in range(6001)], "doc_id long, component_id long")
    assert [side.count() for side in tile_sides(members, linked)] == [0, 0]


def test_fingerprints(documents, nothing, texts):
    found = {row["doc_id"]: row for row in fingerprint_documents(documents).collect()}
    assert {key: row["n_chars"] for key, row in found.items()} == {key: len(text) for key, text in texts.items()}
    assert found[24]["fingerprint"] == found[27]["fingerprint"] and found[24]["near_next"] == 1
    assert found[0]["fingerprint"] == "" and found[36]["near_edited"] > 0.5 and found[33]["near_next"] < 0.2
    assert {key for key, row in found.items() if row["fingerprint"]} == {key for key, text in texts.items() if text}
    assert fingerprint_documents(nothing).count() == 0


def test_every_text_has_a_feature():
    draw = random.Random(6)
    made_up = ["".join(draw.choices("abcdefgh ", k=size)).encode() for size in range(1, 400)] + [b"abc" * size for size in range(1, 200)]
    rarity = np.arange(ENTROPY_BINS, dtype=np.int16)
    assert [len(bits) > 0 for bits in fingerprints(made_up, rarity)] == [True] * len(made_up)
    assert [len(bits) for bits in fingerprints([b"", b"a" * 500, b""], rarity)] == [0, 1, 0]
    one, longer, other = fingerprints([b"a" * 500, b"a" * 520, b"b" * 500], rarity)
    assert likeness(one, longer) == 1 and likeness(one, other) < 0.5


def test_personal_data(spark, documents, nothing):
    # All addresses and numbers here are made up.
    text = "Ü mail jo.x@mail.example.org, 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111, call +44 (20) 7946-0958 now"
    corpus = spark.createDataFrame([(1, text), (2, None), (3, "7" * 20_000), (4, "a" * 100_000)], "doc_id long, text string")
    spans = find_personal_data(corpus)
    assert {(row["kind"], text[row["start"]:row["end"]]) for row in spans.collect()} == {
        ("email", "jo.x@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958")}
    clean = {row["doc_id"]: row["text"] for row in redact(corpus).collect()}
    assert clean[1] == "Ü mail [EMAIL], 10.0.0.256 or [IP]; card [CARD], call [PHONE] now" and clean[2] is None and len(clean[3]) == 20_000
    assert find_personal_data(documents).where("doc_id = 39").count() == 301
    assert find_personal_data(nothing).count() == 0


def test_personal_data_of_repeated_rows(spark):
    # The addresses are made up.
    rows = [(1, "first mail jo.x@mail.example.org and then 10.0.0.1 too")] * 2 + [(2, "nothing here")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    spans = find_personal_data(corpus)
    assert spans.count() == 2
    assert sorted(row["text"] for row in redact(corpus).collect()) == ["first mail [EMAIL] and then [IP] too"] * 2 + ["nothing here"]
    assert sorted(row["doc_id"] for row in one_of_each(spark, corpus, "").collect()) == [1, 2]


def test_written_out_addresses_and_prose(spark):
    # All addresses and numbers are made up.
    usual = [f"Please mail to jo{at}.x@mail{at}.example.org today, or ask around." for at in range(60)]
    odd = ["You can mail jo.x [at] mail.example [dot] org today", "Please take a look (at) this. Then go home.", "mail me (at) noon.  Bye. x (at) y"]
    rows = [(at, text, "k") for at, text in enumerate(usual + odd)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, _cuts string")
    clean = {row["doc_id"]: row["text"] for row in redact(corpus).collect()}
    assert [clean[at] for at in (0, 60, 61, 62)] == ["Please mail to [EMAIL] today, or ask around.", "You can mail [EMAIL] today", *odd[1:]]
    assert redact(corpus).columns == corpus.columns
    assert {(row["doc_id"], row["start"], row["usual"]) for row in find_personal_data(corpus).where("doc_id >= 60").collect()} == {(60, 13, False)}


def plain_spans(text):
    """Spans by the four usual patterns, left to right without overlap, kept if their digits are right."""
    digits = lambda found: re.sub("[^0-9]", "", found)

    def luhn(number):
        doubled = [int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(number))]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 13 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15)}
    return {(kind, *match.span()) for kind, (pattern, right) in rules.items() for match in re.finditer(pattern, text, re.ASCII) if right(match.group())}


def test_usual_spans_of_chance_texts(spark):
    draw = random.Random(12)
    parts = ["@", ".", "-", " ", "+", "4111111111111111", "10.0.0.1", "255", "256", "a", "b.c", "é", "(", ")", "7", "00", "+44 20 7946 0958", "x@y.zz", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 14))) for _ in range(4000)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("usual").collect()
    expected = {(at, *span) for at, text in enumerate(texts) for span in plain_spans(text)}
    assert {(row["doc_id"], row["kind"], row["start"], row["end"]) for row in found} == expected and len(expected) > 1000


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-9, 9, (300, 8))
    table = spark.createDataFrame([(at, row.tolist()) for at, row in enumerate(vectors)], "vec_id long, values array<long>")
    expected = set()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        order = [at for at in np.lexsort((np.arange(300), -scores)) if at != query][:7]
        expected |= {(query, rank + 1, int(at), int(scores[at])) for rank, at in enumerate(order)}
    assert {tuple(row) for row in top_inner_products(table.where("vec_id % 20 = 0"), table, 7).collect()} == expected
    assert top_inner_products(table.limit(0), table, 7).count() == 0
