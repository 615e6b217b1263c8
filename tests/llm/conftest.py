"""A small invented corpus with every odd row the document jobs must bear."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, block string, rest int, version int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("ka lo mi té su Ra pe no vi dö".split()) + str(rng.randrange(60)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    passage, notice = sentence(rng, 40), "  This LINE is shared by many pages \t"
    base = [sentence(rng, rng.choice([3, 30, 120, 200])) for _ in range(30)]
    rows = list(enumerate(base))
    rows += [(100 + i, f"{sentence(rng, 20)} {passage} {sentence(rng, 9)}\n{notice}\n{sentence(rng, 5)}") for i in range(8)]
    long = sentence(rng, 150).split()
    rows += [(200 + i, " ".join(long[:i] + ["changed"] + long[i + 1 :])) for i in range(0, 60, 10)]
    rows += [(300, base[3]), (301, base[3].upper()), (302, None), (303, ""), (304, " \n\t\n"), (305, "one"), (306, "one")]
    rows += [(307, sentence(rng, 20_000)), (308, "x" * 70_000), (309, "again and again " * 50)]
    rows += [(400, base[5]), (400, base[5]), (None, base[6]), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i}", None if t is None else len(t), "b", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
