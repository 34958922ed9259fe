"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A span counts from this score on.
ACCEPTED = 0.5
#: Characters before a span in which context words are looked for.
NEARBY = 40


class Kind(NamedTuple):
    """What one kind of personal data looks like.

    Quantifiers are possessive where nothing that follows could use what they give back, and a
    match may not start inside a run that a match at its start would have covered. Both leave the
    matches as they are and keep the time in proportion to the text.
    """
    name: str
    pattern: str
    needs: str
    valid: object
    score: float
    context: str


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of 10."""
    digits = F.reverse(_digits(hit))
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(digits, "(?!^|$)"), lambda c, i: doubled(c.cast("int"), i))
    return F.length(digits).between(12, 19) & (F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0)


def _mod97(hit: Column) -> Column:
    """An account number (IBAN) whose letters and digits leave 1 modulo 97."""
    plain = F.regexp_replace(hit, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "(?!^|$)")
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(turned, F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_ALWAYS = lambda hit: F.lit(True)
#: Countries by the length of their account numbers (IBANs), those outside the official register included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "AX DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())

#: The kinds every scan reports, in the order that breaks ties.
BASE = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", _ALWAYS, 0.9, "mail"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda hit: hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.8, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda hit: F.length(_digits(hit)).between(9, 15), 0.8, "phone|call|tel|mobile|fax"),
]
#: Kinds found besides; a national phone number counts only with a context word.
MORE = [
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b", "", _mod97, 0.8, "iban|account|konto"),
    Kind("secret", r"(?i)\b(?:token|secret|password|api[_-]?key)\x20{0,3}[=:]\x20{0,3}[\"'][^\"'\s]{12,}+[\"']", "", _ALWAYS, 0.8, "login|auth"),
    Kind("national_phone", r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "", _ALWAYS, 0.3, "phone|call|tel|mobile|fax"),
]


def _parts(text: Column, kind: Kind) -> Column:
    """The text as ``(gap, hit)`` pairs in order; the last hit is null."""
    whole = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit"))
    return F.when(F.contains(text, F.lit(kind.needs)), whole) if kind.needs else F.when(text.rlike("[0-9=:]"), whole)


def _score(part: Column, kind: Kind) -> Column:
    near = F.lower(F.right(part["gap"], F.lit(NEARBY))).rlike(rf"\b(?:{kind.context})")
    return F.when(part["hit"].isNotNull() & kind.valid(part["hit"]), F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)))


_RUN = 256


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Accepted spans as ``(start, kind number, end, name, score)``.

    Starts are running sums of lengths. They are taken within runs of 256 parts and then over the
    runs, as a list that grows by one is copied each time.
    """
    sized = F.transform(_parts(text, kind), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["hit"]), F.lit(0)).alias("hit"), _score(p, kind).alias("score")))
    add = lambda state, p: F.struct(
        (state["at"] + p["gap"] + p["hit"]).alias("at"),
        F.when(p["score"] >= ACCEPTED, F.concat(state["found"], F.array(F.struct(
            (state["at"] + p["gap"]).alias("start"), F.lit(order).alias("order"), (state["at"] + p["gap"] + p["hit"]).alias("end"),
            F.lit(kind.name).alias("kind"), p["score"].alias("score"))))).otherwise(state["found"]).alias("found"))
    none = F.lit([]).cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    runs = lambda parts: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _RUN).cast("int")),
        lambda i: F.aggregate(F.slice(parts, i * _RUN + 1, F.lit(_RUN)), F.struct(F.lit(0).alias("at"), none.alias("found")), add))
    join = lambda state, run: F.struct(
        (state["at"] + run["at"]).alias("at"),
        F.when(F.size(run["found"]) == 0, state["found"]).otherwise(F.concat(state["found"], F.transform(
            run["found"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), s["order"].alias("order"), (s["end"] + state["at"]).alias("end"),
                                             s["kind"].alias("kind"), s["score"].alias("score"))))).alias("found"))
    return F.coalesce(F.aggregate(runs(sized), F.struct(F.lit(0).alias("at"), none.alias("found")), join)["found"], none)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``base_spans`` and ``spans`` to every row: arrays of ``(start, order, end, kind, score)`` by start.

    Positions are code points, ends exclusive. ``base_spans`` holds e-mail addresses, IP addresses,
    payment cards (Luhn) and international phone numbers; within a kind, matches run from the left and
    never overlap, and one that fails its check is dropped without another try. ``spans`` adds IBANs
    (mod 97), quoted secrets and national phone numbers wherever they touch no base span.

    A null or empty text has no spans. Texts are searched whole. Repeated rows get equal results. Columns
    named like an added one are replaced. Everything is a column expression.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(*(_spans(text, i, kind) for i, kind in enumerate(BASE))))
    more = F.concat(*(_spans(text, i, kind) for i, kind in enumerate(MORE, len(BASE))))
    found = docs.withColumn("base_spans", base).withColumn("spans", more)
    apart = F.filter("spans", lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", apart)))


def span_list(column: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces personal data of every kind by its kind's name in angle brackets; all else stays as it is.

    Null texts stay null. Kinds are masked one after another, so overlapping spans are masked once.
    """
    by_name = {kind.name: kind for kind in BASE + MORE}
    for name in ("email", "secret", "iban", "phone", "national_phone", "card", "ip"):
        kind = by_name[name]
        shown = lambda p: F.concat(p["gap"], F.when(_score(p, kind) >= ACCEPTED, f"<{name}>").otherwise(F.coalesce(p["hit"], F.lit(""))))
        masked = F.array_join(F.transform(_parts(F.col(text_col), kind), shown), "")
        docs = docs.withColumn(text_col, F.coalesce(masked, F.col(text_col)))
    return docs
