"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from payrisk.llm.spelling import one_edit_apart, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


@pytest.fixture(scope="module")
def vocabulary():
    """Invented words, dense with neighbours, some of them very long."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abéÿ") for _ in range(rng.randrange(6, 9))) for _ in range(1500)}
    words |= {"a" * n for n in (6, 7, 8, 20, 21, 500)}
    long = "".join(rng.choice("abcdef") for _ in range(30_000))
    return sorted(words | {long, long[:-1], long[1:], long[:9] + "z" + long[10:], long + long})


def test_pairs_are_those_of_a_full_comparison(spark, vocabulary):
    words = spark.createDataFrame([(w, i) for i, w in enumerate(vocabulary)], "word string, n long")
    found = [(r.word, r.near) for r in one_edit_apart(words).collect()]
    expected = {p for a, b in combinations(vocabulary, 2) if one_edit(a, b) for p in ((a, b), (b, a))}
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 500


def test_forms_follow_the_more_usual_word(spark):
    counts = {"colours": 150, "colour": 30, "colors": 6, "colouur": 5, "colourz": 30, "lonely": 9, "rarely": 4}
    # ties: both are one letter from "matter" and equally frequent
    counts |= {"mutter": 25, "maTTEr": 5, "batter": 25, "ÉCOLES": 5, "école": 50}
    text = " ".join(f"{w}-{w}," * (n // 2) + f" {w}1" * (n % 2) for w, n in counts.items())
    docs = spark.createDataFrame([(1, text, 7), (None, None, 7), (3, "", 7)], "doc_id long, text string, word int")
    found = {r.word: r for r in spelling_variants(docs).collect()}
    assert set(found) == set("colours colour colors colouur colourz lonely mutter matter batter Écoles".split())
    assert (found["colouur"].form, found["colouur"].root) == ("colour", "colours")
    assert (found["colour"].form, found["colour"].form_n, found["colour"].n_near) == ("colours", 150, 3)
    assert (found["matter"].form, found["matter"].root) == ("batter", "batter")
    assert (found["lonely"].form, found["lonely"].root, found["lonely"].n_near) == (None, "lonely", 0)


def test_counts_repeated_rows_and_bears_odd_texts(spark, docs, texts, no_docs):
    counts = Counter(w.lower() for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    found = {r.word: r.n for r in spelling_variants(docs, least=1).collect()}
    assert found == counts and "x" * 70_000 in found
    assert spelling_variants(no_docs).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)
