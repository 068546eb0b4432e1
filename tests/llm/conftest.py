import pytest

SCHEMA = "doc_id long, text string, lang string, ids string, kind string, task int"
WORDS = "the quick brown fox jumps over a lazy dog while seven bright owls watch from old trees near this quiet river bank".split()

#: Made up for the tests: null, empty and blank texts, equal rows, odd characters, a long text, one long word.
ODD_TEXTS = [
    None, "", " ", "\n\n \t", "a", "7", "Ünïcode ß 漢字 🙂 é", "don't  stop <|endoftext|> now", "same text here", "same text here",
    " leading and  double  spaces \n\n new line ", "x" * 5000, " ".join(WORDS * 3000), "1.2.3.4 " * 300 + "+1 (499) 555-6503",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd texts with further columns whose names the operators use themselves."""
    rows = [(at * 3, text, "en", "x", "y", 1) for at, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts():
    return {at * 3: text or "" for at, text in enumerate(ODD_TEXTS)}
