"""Language identification: text likelihoods fused with declared languages, address parts and host priors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import stored

#: Hashed three-byte sequences of a text model.
BUCKETS = 1 << 14
#: What stands for texts in no known language.
UNKNOWN = "und"
#: How often a declared language, and one named in an address, is right.
DECLARED_RIGHT, ADDRESS_RIGHT = 0.95, 0.85
#: Neighbouring sequences overlap and are no independent evidence; their sum is divided by this.
OVERLAP = 3.0
#: Pages' worth of belief that a host takes over from its domain, and a domain from the whole table.
SMOOTHING = 5.0
#: Country endings of addresses and the language most pages there are written in. Countries with several
#: main languages, and endings mostly sold for other uses, say nothing and are left out.
COUNTRY_LANGUAGES = {
    "ar": "es", "at": "de", "au": "en", "bg": "bg", "br": "pt", "cl": "es", "cn": "zh", "cz": "cs", "de": "de", "dk": "da",
    "ee": "et", "es": "es", "fi": "fi", "fr": "fr", "gr": "el", "hr": "hr", "hu": "hu", "id": "id", "ie": "en", "il": "he",
    "ir": "fa", "is": "is", "it": "it", "jp": "ja", "kr": "ko", "lt": "lt", "lv": "lv", "mx": "es", "nl": "nl", "no": "no",
    "nz": "en", "pe": "es", "pl": "pl", "pt": "pt", "ro": "ro", "rs": "sr", "ru": "ru", "se": "sv", "si": "sl", "sk": "sk",
    "th": "th", "tr": "tr", "tw": "zh", "ua": "uk", "uk": "en", "us": "en", "uy": "es", "vn": "vi",
}
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


class TextModel(NamedTuple):
    """Log-probabilities of hashed sequences, one row per language; the last row is :data:`UNKNOWN`."""
    languages: list[str]
    logs: np.ndarray


def sequences(text: str | None) -> np.ndarray:
    """Hashed three-byte sequences of a text's lower-cased letters; runs of other characters are spaces."""
    raw = np.frombuffer(b" " + " ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).decode("utf-8", "replace").split()).encode() + b" ", np.uint8)
    if len(raw) < 4:
        return np.empty(0, np.int64)
    wide = raw.astype(np.uint32)
    return (((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


def learn_text_model(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> TextModel:
    """Counts sequences of all texts with a two- or three-letter language code; a region after it, as in ``en-US``, is cut off.

    Tasks send one count per language and bucket, so the model's size does not depend on the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                if language not in total:
                    total[language] = np.zeros(BUCKETS, np.int64)
                np.add.at(total[language], sequences(text), 1)
        for language, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"language": language, "bucket": at, "n": n[at]})

    known = docs.select(language_code(F.col(language_col)).alias("language"), F.col(text_col).alias("text")).dropna()
    cells = known.mapInPandas(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(cells["language"]) - {UNKNOWN})
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    for i, language in enumerate(languages):
        part = cells[cells["language"] == language]
        counts[i, part["bucket"]] += part["n"]
    counts[-1] = 1.0
    return TextModel([*languages, UNKNOWN], np.log(counts / counts.sum(axis=1, keepdims=True)))


def language_code(tag: Column) -> Column:
    """The lower-cased code before any region of a language tag such as ``en-US``; null where it isn't a tag."""
    return F.nullif(F.lower(F.regexp_extract(tag, "^([A-Za-z]{2,3})(?:[-_]|$)", 1)), F.lit(""))


def host_prior(own: int, whole: np.ndarray, *narrower: np.ndarray) -> np.ndarray:
    """Share of each language among the other pages of a host.

    ``whole`` counts the pages of the table by language and ``narrower`` those of the domain, then of the
    host; each is smoothed by the one before it. The page itself, counted as language ``own``, is taken out.
    """
    share = np.full(len(whole), 1 / len(whole))
    for counts, belief in ((whole, len(whole)), *((n, SMOOTHING) for n in narrower)):
        others = np.array(counts, float)
        others[own] = max(0.0, others[own] - 1)
        share = (others + belief * share) / (others.sum() + belief)
    return share


def _posterior(model: TextModel, text: Column, declared: Column, address: Column, whole: np.ndarray | None = None,
               domain: Column | None = None, host: Column | None = None) -> Column:
    """``(language, probability)`` of each row; ``domain`` and ``host`` count pages by language."""
    place = {language: i for i, language in enumerate(model.languages)}
    known = len(place) - 1

    @F.pandas_udf("language string, probability double")
    def fuse(text: pd.Series, declared: pd.Series, address: pd.Series, domain: pd.Series, host: pd.Series) -> pd.DataFrame:
        rows = []
        for words, said, found, near, nearest in zip(text, declared, address, domain, host):
            at = sequences(words)
            if not len(at):
                rows.append((UNKNOWN, 1.0))
                continue
            odds = model.logs[:, at].sum(axis=1) / OVERLAP
            for hint, right in ((said, DECLARED_RIGHT), (found, ADDRESS_RIGHT)):
                if hint in place and hint != UNKNOWN:
                    belief = np.full(len(place), (1 - right) / max(1, known - 1))
                    belief[place[hint]], belief[-1] = right, 1 / max(1, known)
                    odds += np.log(np.maximum(belief, 1e-6))
            if whole is not None:
                odds += np.log(host_prior(int(odds.argmax()), whole, near, nearest))
            chance = np.exp(odds - odds.max())
            best = int(chance.argmax())
            rows.append((model.languages[best], float(chance[best] / chance.sum())))
        return pd.DataFrame(rows, columns=["language", "probability"])

    none = F.lit(None).cast("array<long>")
    return fuse(text, language_code(declared), F.lower(address), none if domain is None else domain, none if host is None else host)


def identify_languages(rows: DataFrame, model: TextModel, text: Column, declared: Column | None = None,
                       address: Column | None = None, host: Column | None = None) -> DataFrame:
    """Adds ``language`` and ``probability`` to every row, with all evidence there is.

    Bayes' rule joins four kinds of evidence: the likelihood of the text; the language that the markup or
    table declares; the language named by the ``address``; and what the other pages of the ``host`` are
    written in. That prior is a count per host, smoothed by its domain (the last two labels) and that by the
    whole table; a page's own first guess is taken out of all three. A text without letters, or more like random bytes than any language, is ``und``.

    Missing or null evidence, and languages the model doesn't know, change nothing. Repeated rows get equal
    results. Columns of ``rows`` named like an added one are replaced. A host's counts are partial sums,
    so one host may hold any share of the rows.
    """
    nothing = F.lit(None).cast("string")
    declared, address = (nothing if x is None else x for x in (declared, address))
    rows = rows.drop("language", "probability")
    if host is None:
        return rows.withColumn("_found", _posterior(model, text, declared, address)).select(*(F.col(f"`{c}`") for c in rows.columns), "_found.*")

    placed = rows.withColumn("_host", F.coalesce(F.lower(host), F.lit("")))
    first = placed.select("_host", _posterior(model, text, declared, address)["language"].alias("language"))
    hosts = stored(first.groupBy("_host").pivot("language", model.languages).count().na.fill(0)
                   .withColumn("_domain", F.substring_index("_host", ".", -2)), "host-languages")
    counts = [f"`{x}`" for x in model.languages]
    sums = F.array(*(F.coalesce(F.sum(x), F.lit(0)) for x in counts))
    whole = np.array(hosts.agg(sums).first()[0], float)
    domains = hosts.groupBy("_domain").agg(sums.alias("_near"))
    # Written first, so that Spark sees how small it is or can split a host with very many rows.
    priors = stored(hosts.join(domains, "_domain").select("_host", "_near", F.array(*counts).alias("_nearest")), "host-priors")
    found = placed.join(priors, "_host", "left").withColumn(
        "_found", _posterior(model, text, declared, address, whole, F.col("_near"), F.col("_nearest")))
    return found.select(*(F.col(f"`{c}`") for c in rows.columns), "_found.*")


def visible_text(html: str) -> Column:
    """A page's text without scripts, styles, comments, tags and character references."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(F.regexp_replace(bare, r"<[^>]*+>", " "), r"&[#A-Za-z0-9]{1,10};", " ")


def declared_language(html: str) -> Column:
    """The ``lang`` attribute of a page's ``html`` tag, else null."""
    return F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})(?![a-z])""", 1), F.lit(""))


def address_language(url: str) -> Column:
    """The language that an address names, else null.

    That is a two-letter first folder, else the main language of the country in the host's ending.
    """
    folder = F.regexp_extract(url, r"(?i)://[^/?#]*+/([a-z]{2})(?:[/?#]|$)", 1)
    country = F.lower(F.regexp_extract(url, r"(?i)://[^/?#:]*\.([a-z]{2})(?:[:/?#]|$)", 1))
    spoken = F.create_map(*(F.lit(x) for pair in COUNTRY_LANGUAGES.items() for x in pair))
    return F.coalesce(F.nullif(folder, F.lit("")), F.try_element_at(spoken, country))
