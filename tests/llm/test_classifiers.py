"""Language, toxicity and quality: held-out accuracy on small made-up corpora, and odd texts."""

import random
import time

from sparkbars.llm.language import identify_languages, keep_identified, learn_languages
from sparkbars.llm.quality import keep_good, learn_quality, score_quality
from sparkbars.llm.toxicity import learn_toxicity, maximal_segments, score_toxicity

EN = "the and of to in is that for it with as was on are by this be at from have".split()
DE = "der die und das ist nicht ein zu von mit sich auf für dem eine auch als wird im".split()


def made_up(words, random_, count=60):
    return " ".join(random_.choice(words) for _ in range(count)) + "."


def test_languages(spark, documents, nothing):
    draw = random.Random(1)
    rows = [(at, made_up(DE if at % 2 else EN, draw), "de" if at % 2 else "en") for at in range(200)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(corpus.where("doc_id < 100"))
    found = identify_languages(corpus, filters).join(corpus, "doc_id")
    assert found.where("lang = lang_pred and score between 0 and 1").count() == 200
    odd = {row["doc_id"]: row["lang_pred"] for row in identify_languages(documents, filters).collect()}
    assert [odd[key] for key in (0, 3, 6, 9, 15)] == ["und"] * 5 and odd[36] == "en"
    assert keep_identified(documents, filters).columns == documents.columns
    untaught = learn_languages(nothing)
    assert {row["lang_pred"] for row in identify_languages(documents, untaught).collect()} == {"und"}
    assert keep_identified(documents, untaught).count() == documents.count()


def test_maximal_segments_on_a_worked_example():
    scores = [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]
    assert maximal_segments(scores) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def best_of_all(scores):
    """The segment with the highest score, then those left and right of it, by trying every segment."""
    best = max(((sum(scores[a:b]), -b, a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    score, end, begin = best[0], -best[1], best[2]
    if score <= 0:
        return []
    after = [(end + a, end + b, value) for a, b, value in best_of_all(scores[end:])]
    return [*best_of_all(scores[:begin]), (begin, end, score), *after]


def test_maximal_segments_equal_a_search_of_all():
    draw = random.Random(4)
    for size in range(40):
        scores = [draw.uniform(-3, 2) for _ in range(size)]
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == [(a, b) for a, b, _ in best_of_all(scores)]


def test_the_search_takes_linear_time():
    seconds = []
    for size in (40_000, 160_000):  # separate positive scores, none of which swallows another
        start = time.perf_counter()
        assert len(maximal_segments([1.0, -1.5] * size)) == size
        assert len(maximal_segments([1.5, -1.0, -1.0, 1.0] * size)) >= 1
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 10 * seconds[0]


def test_toxicity(spark, documents, nothing):
    draw, bad = random.Random(2), ["grumblefoo", "snarkbar", "grumblebaz"]  # stand-ins for insults, made up
    rows = []
    for at in range(400):
        words = made_up(EN, draw, 80).split()
        for _ in range(4 if at % 4 == 0 else 0):
            words.insert(draw.randrange(30, 40), draw.choice(bad))
        rows.append((at, " ".join(words), int(at % 4 == 0)))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(corpus.where("doc_id < 200"))
    found = score_toxicity(corpus, model).join(corpus.select("doc_id", "toxic"), "doc_id")
    assert found.where("(score >= 0.5) = (toxic = 1)").count() == 400
    passages = found.where("toxic = 1").first()
    assert passages["passages"]
    assert score_toxicity(documents, model).where("score between 0 and 0.5").count() == documents.count()
    assert score_toxicity(documents, learn_toxicity(nothing.selectExpr("doc_id", "text", "task AS toxic"))).count() == documents.count()


def test_quality(spark, documents, nothing):
    draw = random.Random(3)
    rows = [(at, made_up(EN, draw) if at % 2 else made_up(EN, draw).upper().replace(" ", "!! "), at % 2) for at in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = learn_quality(corpus.where("doc_id < 400"))
    found = score_quality(corpus, network).join(corpus, "doc_id")
    assert found.where("doc_id >= 400 and (score >= 0.5) = (quality = 1)").count() >= 195
    assert score_quality(documents, network).where("score between 0 and 1").count() == documents.count()
    assert keep_good(nothing, network).count() == 0
    untaught = learn_quality(nothing.selectExpr("doc_id", "text", "task AS quality"))
    assert score_quality(documents, untaught).where("score = 0.5").count() == documents.count()
