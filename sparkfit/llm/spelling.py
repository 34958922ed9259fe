"""Groups of spelling variants: words one edit apart, each led to the far more frequent form it seems to stand for."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import stored

#: Letters of the words: a to z, and the accented letters and signs from U+00C0 to U+00FF.
LETTERS = "".join(map(chr, (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))))
#: Letters are hashed to this many symbols. More symbols make fewer false candidates and larger neighbourhoods.
SYMBOLS = "abcdefgh"
#: Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 400_000


def word_counts(docs: DataFrame, least_length: int = 6, one_typo_in: int = 199, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word of at least ``least_length`` letters occurs in all texts.

    Words are runs of letters with A to Z in lower case. One word and document in ``one_typo_in``, chosen by the hash
    of ``id:word``, loses the letter that the hash points to, as a typing slip would. A null text has no words; a
    null id counts as an empty one. Each task adds up its own words before they are shuffled.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, runs = Counter(), re.compile(f"[{LETTERS}]{{{least_length},}}")

        def handed_on() -> pd.DataFrame:
            words = pd.DataFrame([(word, n) for word, n in found.items() if len(word) >= least_length], columns=["word", "n"])
            found.clear()
            return words

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                start = zlib.crc32(f"{key}:".encode())
                lowered = text.encode().lower().decode()  # of bytes only A to Z are lowered
                for word, n in Counter(runs.findall(lowered)).items():
                    slip = zlib.crc32(word.encode(), start)
                    if slip % one_typo_in == 0:
                        at = slip % len(word)
                        word = word[:at] + word[at + 1:]
                    found[word] += n
                if len(found) > COUNTED_AT_ONCE:
                    yield handed_on()
        yield handed_on()

    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column) -> Column:
    """A word with each letter replaced by one of a few symbols, by a hash of the letter."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[zlib.crc32(letter.encode()) % len(SYMBOLS)] for letter in LETTERS))


def one_edit_neighbourhood(word: Column) -> Column:
    """The word itself and all that deleting a symbol, or replacing it by a later one, makes of it, each once.

    These are the neighbours that are shorter or later in order. The longer and the earlier ones find the word in
    their own neighbourhoods, so between them every two words one edit apart meet, and do so only once.
    """
    cuts = F.sequence(F.lit(0), F.length(word) - 1)
    before, after = (lambda i: F.substring(word, F.lit(1), i)), (lambda i: F.substring(word, i + 2, F.length(word)))
    later = lambda i: F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s > F.substring(word, i + 1, F.lit(1)))
    deleted = F.transform(cuts, lambda i: F.concat(before(i), after(i)))
    replaced = F.flatten(F.transform(cuts, lambda i: F.transform(later(i), lambda s: F.concat(before(i), s, after(i)))))
    return F.array_distinct(F.concat(F.array(word), deleted, replaced))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for any two words of ``vocabulary(word, n)`` that differ by exactly one edit, both ways.

    Words one edit apart are at most one edit apart in the reduced alphabet too. So neighbourhoods are made of
    the reduced words only, and only words whose reduced forms meet are compared letter by letter.
    """
    words = vocabulary.where("word != ''").select("word", "n", reduced(F.col("word")).alias("code"))
    codes = words.select("code").distinct()
    meeting = (codes.select("code", F.explode(one_edit_neighbourhood(F.col("code"))).alias("near_code"))
               .join(codes.withColumnRenamed("code", "near_code"), "near_code"))
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    pairs = (words.join(meeting, "code").join(others, "near_code")
             .where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)))
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.when(F.col("code") == F.col("near_code"), F.array(there)).otherwise(F.array(there, back))))


def spelling_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """The likely form of every word of ``vocabulary(word, n)``, which holds each word once and ``n`` of at least 1.

    A word's ``form`` is the most frequent word one edit away (of equals the first in code-point order) if it is at
    least ``ratio`` times as frequent, else null. ``root`` is where following forms ends, the word itself if it has none.
    Adds ``n_near``, the number of words one edit away, and ``form_n``, how often the form occurs.
    """
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("bigint").alias("n")), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    judged = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    # A form is ``ratio`` times as frequent as its word, so chains are short, and each turn doubles the stretch covered.
    roots = stored(judged.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        roots, moved = longer.select("word", "root"), not longer.where("further is not null").isEmpty()
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
