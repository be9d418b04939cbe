import random

import pytest

WORDS = "the of river stone light market winter garden silver yellow window letter morning paper forest engine".split()
LANGUAGES = {
    "en": "the and of to in that was with for this have from they which their would there about other people",
    "de": "der und die das nicht mit sich auf für ist dem eine auch nach wird werden haben über schon unter",
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, score double, size int"


def text_of(seed, words=80, vocabulary=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) + (str(draw.randrange(90)) if draw.random() < 0.4 else "") for _ in range(words))


def made_texts():
    """Made-up texts: odd ones, exact and near copies, ties and one long text."""
    near = text_of(5, 200).split()
    changed = [" ".join([*near[:k], "other", *near[k + 1 :]]) for k in (3, 90, 150)]
    plain = [text_of(k) for k in range(30)]
    spaced = plain[0].replace(" ", " \n\t")
    return [None, None, "", " \t\n", "one", "One", "two words", *plain, *plain[:6], spaced, " ".join(near), *changed, text_of(9, 9000), "é" * 3000, "x" * 9000]


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with nulls, repeated rows, and extra columns whose names the operators use themselves."""
    languages, sources = ["en", "de", None], ["a", "a", "a", "b", "c", None]
    rows = [(k, t, languages[k % 3], sources[k % 6], None, None, None, 7) for k, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, rows[0], rows[9]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.filter("doc_id < 0")
