import os

import pytest

from civicgrid.llm.shipping import ship


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship(spark)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


@pytest.fixture(scope="session")
def texts():
    """Made-up rows ``(doc_id, text)``: nulls, empty and long texts, copies, near copies and shared passages."""
    long = " ".join(f"word{i % 997}x{i}" for i in range(30_000))
    return [(0, None), (1, ""), (2, " \t\n "), (3, PASSAGE), (4, "Intro. " + PASSAGE + " and an end."), (5, PASSAGE),
            (6, long), (7, "Grüße aus Köln,\nça va  bien?   　日本語 ²½ don't they're"), (8, long + " more"), (9, "word"),
            (9, "word"), (10, "a b c \x1cd"), (12, "The END the end THE end"), (None, PASSAGE), (40, "x " * 40)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns, some named like columns that operators add."""
    rows = [(i, t, "en", 1, 2.0, b"x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, score double, ids binary").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
