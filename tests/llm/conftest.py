"""Made-up documents for the corpus operators; the Spark session comes from the tests above this folder."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Texts with copies, edited copies, a shared passage, repetition, odd white space, nulls and empty texts."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice((3, 30, 60, 200))) for _ in range(40)]
    texts += [texts[1], texts[1], texts[2] + " end", texts[3].upper(), "x " + texts[4], "A\u00e9\U0001f600\tb\x0bc\n\nd"]
    passage = sentence(rng, 25)
    texts += [f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 20)}" for _ in range(5)]
    texts += ["spam " * 3000, None, "", " \n ", "word"]
    return [(n, text, "en", ("b", "a", None)[n % 3], 0, "clash") for n, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
