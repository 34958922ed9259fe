"""Spelling variants against a brute-force comparison of all words."""

import random
import re
import zlib
from collections import Counter

import pytest

from sparkfit.llm import spelling

CAPITALS = {c: c + 32 for c in range(65, 91)}


def counted(docs, least_length=6):
    found = Counter()
    for key, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(CAPITALS)
            slip = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if slip % 199 == 0:
                word = word[:slip % len(word)] + word[slip % len(word) + 1:]
            found[word] += 1
    return {word: n for word, n in found.items() if len(word) >= least_length}


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def variants(n, ratio=5):
    near = {word: [other for other in n if one_edit_apart(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None
    found = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return found


def test_word_counts(spark):
    rng = random.Random(5)
    words = ["Straßen", "ÉCOLEs", "école×s", "letters", "short", "naïveté", "x" * 3_000]
    docs = [(i, " ".join(rng.choices(words, k=50))) for i in range(300)] + [(None, "letters letters"), (1, None), (2, ""), (2, "Āletters1letters")]
    rows = spark.createDataFrame([(key, text, 1) for key, text in docs], "doc_id long, text string, n int")
    assert {r["word"]: r["n"] for r in spelling.word_counts(rows).collect()} == counted(docs)
    assert spelling.word_counts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("letters", ["ab", "abcdefghé"])
def test_variants_equal_a_comparison_of_all_words(spark, letters):
    rng = random.Random(len(letters))
    n = {"".join(rng.choices(letters, k=rng.randint(6, 8))): rng.choice([1, 2, 2, 5, 10, 25, 60, 300, 1_500]) for _ in range(400)}
    found = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(n) and set(rows) == variants(n)


def test_forms_are_followed_to_the_end(spark):
    chain = [("a" * (6 + i), 5 ** i) for i in range(12)]
    found = spelling.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r["root"] for r in found} == {"a" * 17} and sum(r["form"] is None for r in found) == 1
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
