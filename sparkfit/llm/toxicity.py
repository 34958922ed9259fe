"""Toxicity scores from a weighted lexicon, matched by an automaton in texts with disguises undone."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import stored

#: Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
LOOKALIKES = str.maketrans("абвгеіјкмнорстухѕԁɡαβεικνορτυχ", "abbreijkmhopctyxsdgabeiknoptux")
#: Digits and signs written for letters inside a word.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "sore loser clause", "idiot proof")
#: A lexicon term needs this many different neighbours in toxic documents, however many there are, and this weight.
LEAST_NEIGHBOURS, LEAST_WEIGHT = 4, 1.0
#: Evidence is the lexicon weight in a hundred words, less what clean texts may reach by chance. Texts are taken to be
#: this many words longer than they are, so that one weak term in a short text is not enough.
CHANCE, EXTRA_WORDS = 3.0, 50
STEM = 5
_DISGUISED = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """Words of a text in lower case, one space around each, without accents, look-alikes and digits for letters."""
    text = (text or "").lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text.translate(LOOKALIKES)) if not unicodedata.combining(c))
    text = _DISGUISED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return f" {' '.join(_WORD.findall(text))} "


class Lexicon(NamedTuple):
    """Weights of whole words (`` word ``) and word beginnings (`` begi``), and how a sum of them is read."""
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    prior: float


def terms(folded: str) -> dict[str, tuple[str, int]]:
    """A folded text's words and word beginnings: a word that each follows, and how often it occurs.

    The empty term stands for all words of the text.
    """
    words = folded.split()
    before = {word: last for last, word in zip(["", *words], words)}
    found = {"": ("", len(words))}
    for word, n in Counter(words).items():
        if len(word) > 2:
            found[f" {word} "] = before[word], n
        if len(word) >= STEM:
            found[f" {word[:STEM]}"] = before[word], n + found.get(f" {word[:STEM]}", ("", 0))[1]
    return found


def learn_lexicon(docs: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learns which terms mark toxic documents from ``docs(text, label)``, a sample with label 1 for toxic ones.

    A term's weight says how much more frequent it is among the words of toxic documents than of clean ones:
    the logarithm of that ratio, less its standard error, so rare terms count little. A term must follow
    several different words in toxic documents: what only copies of one text have in common does not count
    as toxic. Rows without a text, or with another label than 0 or 1, are passed over. The lexicon's size and
    the work grow with the sample, which is read once; tasks add up their terms before they are shuffled.
    Without documents of both kinds the lexicon is empty.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch[at:at + 200]
                texts = [terms(fold(text)) for text in part["text"]]
                before, n = zip(*(x for text in texts for x in text.values()))
                yield pd.DataFrame({"label": np.repeat(part["label"].to_numpy(), [len(text) for text in texts]),
                                    "term": [term for text in texts for term in text], "before": before, "n": n})

    known = docs.where("label in (0, 1) and text is not null").select("text", F.col("label").cast("int").alias("label"))
    counts = (known.mapInPandas(found, "label int, term string, before string, n long").groupBy("term")
              .agg(F.sum(F.col("n") * F.col("label")).alias("bad"), F.sum(F.col("n") * (1 - F.col("label"))).alias("good"),
                   F.sum("label").alias("toxic"), F.count("*").alias("all"),
                   F.approx_count_distinct(F.when(F.col("label") == 1, F.col("before"))).alias("neighbours")))
    counts = stored(counts.where((F.col("term") == "") | (F.col("neighbours") >= LEAST_NEIGHBOURS)), "toxic-terms")
    words = counts.where("term = ''").first()  # the empty term occurs once in every document
    toxic, clean = (words["toxic"], words["all"] - words["toxic"]) if words else (0, 0)
    if not toxic or not clean:
        return Lexicon({}, tuple(exceptions), math.log((toxic + 0.5) / (clean + 0.5)))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / (words["bad"] + 1)) - F.log(good / (words["good"] + 1)) - F.sqrt(1 / bad + 1 / good)
    best = counts.where("term != ''").select("term", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT).toPandas()
    return Lexicon(dict(zip(best["term"], best["weight"].astype(float))), tuple(exceptions), math.log(toxic / clean))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """A text's toxicity from 0 to 1: the lexicon weight in it, divided by its length.

    Of a word and its own beginning the heavier one counts. Long texts meet weak terms by chance, so it is
    the weight in a hundred words that tells; the class prior is added and the sum read as log-odds. Words
    inside an exception phrase do not count.
    A null or empty text gets the score of a text without any match.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        automaton = ahocorasick.Automaton()
        for phrase in lexicon.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, None, 0.0))
        for term, weight in lexicon.weights.items():
            automaton.add_word(term, (len(term), term, weight))
        if len(automaton):
            automaton.make_automaton()

        def score(text: str | None) -> float:
            folded, best, spared = fold(text), {}, []
            for end, (length, term, weight) in automaton.iter(folded) if len(automaton) else ():
                if term is None:
                    spared.append((end + 1 - length, end))
                else:
                    start = end + 1 - length
                    best[start] = max(weight, best.get(start, 0.0))
            free = sum(weight for start, weight in best.items() if not any(a <= start < b for a, b in spared))
            odds = lexicon.prior - CHANCE + free * 100 / (folded.count(" ") + EXTRA_WORDS)
            return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))

        return texts.map(score).astype(float)

    return scored(F.coalesce(text, F.lit("")))
