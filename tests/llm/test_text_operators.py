"""URL rules, tokens, languages, licenses, toxicity, packing and personal data on small tables."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from sparkfit.llm import language, licenses, packing, personal_data, piece_encoding, toxicity, url_rules
from sparkfit.llm.labelled import labelled_sample

ODD_TEXTS = [None, "", " ", "\n", "a  b\tc ", "ﬁ Ａ 中文 😀é", "<s></s><0x0A>", "word " * 20_000, "▁▁ x▁y", "1" * 5_000, "a.b,c!! $$$ don't"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def test_url_rules(spark):
    listed = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")] + [(f"h{i}.net", "/x", "block") for i in range(300)]
    urls = {"http://a.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"), "x://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://h7.net/xy": ("h7.net", "/xy", "h7.net/x", "block"), "http://org": ("org", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://b.com:80/": ("b.com:80", "/", None, "allow"), "http://a.org/" + "p" * 50_000: ("a.org", "/" + "p" * 50_000, "org/", "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    entries = spark.createDataFrame(listed, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, entries).collect()
    assert len(got) == 2 * len(urls) and all((r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]] for r in got)
    assert url_rules.judge_urls(pages, entries.limit(0)).where("rule is not null or verdict != 'allow'").count() == 0


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(5)
    names = ["a", "b", "a.b", "b.a", "a.b.a", "b.b", "", "b."]
    paths = ["/" + "".join(rng.choices("xy/", k=n)) for n in range(7) for _ in range(4)] + [""]
    listed = {(rng.choice(names[:6]), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(40)}
    pages = [(f"s://{host}{path}", host, path) for host in [*names, "c.a.b", "xa.b", "." * 3_000 + "a"] for path in paths]
    got = url_rules.judge_urls(spark.createDataFrame(pages, "url string, h string, p string"),
                               spark.createDataFrame([(*k, v) for k, v in listed.items()], "host string, path string, verdict string"))
    for row in got.collect():
        fits = [(len(h) + len(p), len(h), h + p, v) for (h, p), v in listed.items()
                if (row["h"] == h or row["h"].endswith("." + h)) and row["p"].startswith(p)]
        assert (row["rule"], row["verdict"]) == (max(fits)[2:] if fits else (None, "allow")), row["url"][-50:]


def test_lists_with_many_lengths_are_planned_once(spark):
    listed = spark.range(3_000).selectExpr("concat(repeat('h', int(id % 60) + 1), '.net') host", "concat('/', repeat('p', int(id))) path", "'block' verdict")
    pages = spark.createDataFrame([("http://www.hhh.net/ppppp",), ("http://hhh.com/ppppp",)], "url string")
    judged = url_rules.judge_urls(pages, listed)
    assert {r["url"]: r["rule"] for r in judged.collect()} == {"http://www.hhh.net/ppppp": "hhh.net/pp", "http://hhh.com/ppppp": None}
    assert len(judged._jdf.queryExecution().analyzed().toString()) < 100_000


def test_pieces_equal_the_library(spark):
    lib = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = piece_encoding.encode_texts(table(spark, ODD_TEXTS), tokenizer("piece_bpe_32k.model")).orderBy("doc_id").collect()
    for text, row in zip(ODD_TEXTS, got, strict=True):
        want = lib.encode(text or "", add_eos=True)
        assert row["ids"] == want and row["decoded"] == lib.decode(want)


def test_languages_use_all_evidence(spark):
    learned = [("the cat and the dog went to the house with", "en"), ("der hund und die katze gehen in das haus mit", "de"), (None, "en"), ("??", None)]
    model = language.learn_text_model(spark.createDataFrame(learned, "text string, lang string"))
    rows = [("the dog and the house", None, "a.x.org"), ("die katze und das haus", "en", "b.x.org"), ("cat", "en", None), ("", "de", "a"), (None, None, None), ("123 456", "en", "a")]
    found = language.identify_languages(spark.createDataFrame(rows, "text string, said string, host string"), model, F.col("text"), F.col("said"), host=F.col("host"))
    assert {r["text"]: r["language"] for r in found.collect()} == {"the dog and the house": "en", "die katze und das haus": "de", "cat": "en", "": "und", None: "und", "123 456": "und"}
    page = spark.createDataFrame([('<html lang="fr"><script>x</script><p>A&amp;b</p>', "http://a.de/es/1")], "html string, url string")
    assert page.select(F.trim(language.visible_text("html")), language.declared_language("html"), language.address_language("url")).first()[:] == ("A b", "fr", "es")


def test_declared_codes_are_compared_whole(spark):
    learned = [("the cat and the dog", "en"), ("kissa ja koira ovat talossa", "fi"), ("ang pusa at ang aso ay nasa bahay", "tl")]
    model = language.learn_text_model(spark.createDataFrame(learned, "text string, lang string"))
    rows = spark.createDataFrame([("xq", tag) for tag in ("fil", "fi-FI", "FI", "Finnish", None)], "text string, said string")
    found = {r["said"]: (r["language"], r["probability"]) for r in language.identify_languages(rows, model, F.col("text"), F.col("said")).collect()}
    assert found["fi-FI"][0] == found["FI"][0] == "fi" and found["fil"] == found["Finnish"] == found[None]


def test_country_endings_name_a_language_only_where_one_prevails(spark):
    want = {"http://a.ca/": None, "http://a.be": None, "http://a.jp/x": "ja", "http://a.CZ:80/": "cs", "http://a.org/": None, "http://a.jp/en/": "en", None: None, "": None}
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    assert {r[0]: r[1] for r in pages.select("url", language.address_language("url")).collect()} == want


def test_a_page_is_no_evidence_for_itself(spark):
    learned = [("the cat and the dog went to the house with", "en"), ("der hund und die katze gehen in das haus mit", "de")]
    model = language.learn_text_model(spark.createDataFrame(learned, "text string, lang string"))
    texts = [("der hund und", "a.x.org"), ("the dog", "b.x.org"), ("the house", "b.x.org"), ("die katze", "b.x.org"), ("das haus", None)]
    rows = spark.createDataFrame(texts, "text string, host string")
    first = {r["text"]: model.languages.index(r["language"]) for r in language.identify_languages(rows, model, F.col("text")).collect()}
    count = lambda kept: np.bincount([first[t] for t, h in texts if kept(h or "")], minlength=3)
    for row in language.identify_languages(rows, model, F.col("text"), host=F.col("host")).collect():
        share = np.full(3, 1 / 3)
        for n, belief in ((count(lambda h: True), 3), (count(lambda h: h[-5:] == (row["host"] or "")[-5:]), 5), (count(lambda h: h == (row["host"] or "")), 5)):
            n[first[row["text"]]] -= 1
            share = (n + belief * share) / (n.sum() + belief)
        odds = np.exp(model.logs[:, language.sequences(row["text"])].sum(axis=1) / 3) * share
        assert row["language"] == model.languages[odds.argmax()] and row["probability"] == pytest.approx(odds.max() / odds.sum())


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    model = language.learn_text_model(docs.where("doc_id % 2 = 0"))
    found = language.identify_languages(docs.where("doc_id % 2 = 1 and n_chars > 40"), model, F.col("text"))
    assert found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_language_stage_keeps_a_column_called_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "a", "mine"), (2, None, "en", "a", "mine")], "doc_id long, text string, lang string, source string, language string")
    assert [tuple(r) for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()] == [(1, "the cat and the dog", "en", "a", "mine")]


@pytest.mark.parametrize("codes", [("en-US", "de_AT"), (None, None), ("English", "")])
def test_documents_stay_whatever_form_their_language_has(spark, codes):
    texts = ["the cat and the dog went to the house with", "der hund und die katze gehen in das haus mit"]
    rows = [(i, text, code, "a.org") for i, (text, code) in enumerate(zip(texts, codes))] + [(2, "123 456", codes[0], "a.org"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()) == [0, 1]


def test_license_notices(spark):
    texts = ["Intro. Released under the MIT License. More.", "licensed under the Apache license version 2.0\n" * 2, "the license of a driver under version two", None, "",
             "x " * 20_000 + "This work is licensed under the GNU General Public License, version 3."]
    got = licenses.scan_licenses(table(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(0, "MIT"), (1, "Apache-2.0"), (1, "Apache-2.0"), (5, "GPL-3.0")]
    assert texts[0][got[0]["start"]:got[0]["stop"]] == "Released under the MIT License"


def test_license_notices_may_lack_words_that_do_not_decide():
    templates = {name: licenses.template(text) for name, text in licenses.TEMPLATES.items()}
    texts = {"Licensed under the MIT License": ("MIT", 4 / 5), "This program is licensed under the GNU General Public License, version 3": ("GPL-3.0", 11 / 12)}
    for text, want in texts.items():
        assert [(name, share) for name, _, _, share in licenses.find_notices(f"Intro. {text}. More.", templates)] == [want]
    for name, (words, deciding) in templates.items():
        free = [i for i in range(len(words)) if i not in deciding]
        for at in range(len(free)):
            gone = {free[(at + i) % len(free)] for i in range(min(len(free), len(words) // 5))}
            notice = " ".join("other" if i in gone else w for i, w in enumerate(words))
            assert licenses.find_notices(notice, {name: templates[name]}), (name, notice)
        for at in deciding:
            assert not licenses.find_notices(" ".join("other" if i == at else w for i, w in enumerate(words)), {name: templates[name]})


@pytest.mark.parametrize("text,license", [
    ("Released under the BSD License", "BSD-name"), ("Released under the Apache License", None), ("Released under the same License", None),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("Licensed under the Apache License, Version 1.0", None), ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC-SA 4.0", None), ("Licensed under CC BY 4.0", "CC-BY-4.0")])
def test_similar_licenses_are_told_apart(text, license):
    templates = {name: licenses.template(notice) for name, notice in licenses.TEMPLATES.items()}
    assert [found[0] for found in licenses.find_notices(f"Some words. {text}, and more.", templates)] == ([license] if license else [])


def test_toxic_words_are_learned_and_disguises_undone(spark):
    rng = random.Random(1)
    plain = [f"word{chr(97 + i)}" for i in range(26)]
    rows = [(" ".join(rng.choices(plain, k=30) + (["zorgle"] if i % 4 == 0 else []) + rng.choices(plain, k=5)), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"), exceptions=("zorgle fish",))
    texts = ["a zorgle here", "a Z0rglé here", "a zоrgle here", "a zorgle fish here", "wordb wordc", "", None, "wordb " * 2_000 + "zorgle"]
    scores = [r[0] for r in table(spark, texts).orderBy("doc_id").select(toxicity.toxicity(F.col("text"), lexicon)).collect()]
    assert min(scores[:3]) > 0.5 and max(scores[3:]) < 0.3 and all(0 <= s <= 1 for s in scores)
    none = toxicity.learn_lexicon(spark.createDataFrame([], "text string, label int"))
    assert table(spark, texts).where(toxicity.toxicity(F.col("text"), none) > 0.5).count() == 0


def test_rare_toxic_words_stay_known_among_many_documents(spark):
    rng = random.Random(3)
    plain = [f"word{chr(97 + i)}" for i in range(26)]
    rows = [(" ".join(rng.choices(plain, k=20) + (["zorgle"] if i % 2 else [])), i % 2) for i in range(2_400)]
    rows += [(" ".join([*rng.choices(plain, k=20), word, "blarfet"]), 1) for word in plain[:8]]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert {" zorgle ", " blarfet "} <= set(lexicon.weights) and not any("word" in term for term in lexicon.weights)


def test_labelled_sample_is_bounded_and_blind_to_texts(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"), F.lit("old").alias("label"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    odd = spark.createDataFrame([(None, 1), (3, None), (5, 7), (8, 1)], "doc_id long, toxic int")
    for most, least_found, most_found in ((10_000, 4_000, 4_000), (400, 300, 500)):
        drawn = labelled_sample(docs, labels.union(odd), "toxic", most).toPandas()
        assert least_found <= len(drawn) <= most_found and drawn["doc_id"].is_unique and list(drawn) == ["doc_id", "text", "label"]
        assert (drawn["label"] == drawn["doc_id"].map(lambda i: 1 if i == 8 else i % 2)).all()
    assert labelled_sample(docs, labels.limit(0), "toxic", 10).count() == 0


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["tok " * rng.randint(1, 900) for _ in range(150)]
    got = packing.pack_documents(table(spark, texts), tokenizer("byte_bpe_50k.tiktoken")).toPandas()
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 1024 and got["doc_id"].nunique() == len(texts)
    parts = got.sort_values(["doc_id", "piece"])
    assert (parts["start"] == parts.groupby("doc_id")["length"].cumsum() - parts["length"]).all()
    assert (parts[parts["piece"] > 0]["length"] == 1024).all()
    assert got["sequence_id"].nunique() <= 1.03 * got["length"].sum() / 1024 + 1
    assert packing.pack_documents(table(spark, []), tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_packed_ids_are_those_of_the_tokenizer(spark):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = ODD_TEXTS + ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|", "I'll  we'VE\r\n\t 12345 é\u0301", "\u00a0\u2003 x"]
    texts = [text for text in texts if len(text or "") < 1_000]
    got = {r["doc_id"]: r for r in packing.pack_documents(table(spark, texts), tokenizer("byte_bpe_50k.tiktoken")).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i]["length"], got[i]["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes())), text


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = sorted((m.start(), k, m.end(), name) for k, (name, pattern, ok) in enumerate(kinds) for m in re.finditer(pattern, text or "") if ok(m[0]))
    return ",".join(f"{name}:{a}:{b}" for a, _, b, name in found)


def test_personal_data_spans(spark):
    # Addresses and numbers made up for this test; the card and account numbers are published test numbers.
    texts = ODD_TEXTS[:-1] + ["a@b.c_x@d.e é😀 1.2.3.4.5.6.7.8 1.1.1.300 x4111-1111 1111 1111.", "+49 (0)30-1234567, 4111 1111 1111 1112", "x 1.1.1.1 " * 1_500,
                              "GB82 WEST 1234 5698 7654 32 token = \"0123456789abcdef\" call (212) 555-1234"]
    got = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").select(personal_data.span_list("base_spans"), personal_data.span_list("spans")).collect()
    assert [r[0] for r in got] == [base_spans(t) for t in texts]
    assert [s.split(":")[0] for s in got[-1][1].split(",")] == ["iban", "secret", "national_phone"]
    masked = personal_data.mask_personal_data(table(spark, [None, "é a@b.cd 😀 1.1.1.1!", texts[-1]])).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == [None, "é <email> 😀 <ip>!", "<iban> <secret> call <national_phone>"]


def test_account_numbers_end_where_their_country_says_and_secrets_have_any_length(spark):
    # Published example account numbers; the secret is made up for this test.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"to {number}{after}" for number in numbers for after in (" Thanks", " BIC", " 7", ".", "")]
    secret = "token='" + "x1" * 5_000 + "'"
    masked = personal_data.mask_personal_data(table(spark, [*texts, f"a {secret} b"])).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == [f"to <iban>{after}" for _ in numbers for after in (" Thanks", " BIC", " 7", ".", "")] + ["a <secret> b"]
    spans = personal_data.find_personal_data(table(spark, [texts[0], texts[1], secret])).orderBy("doc_id").select(personal_data.span_list("spans")).collect()
    assert [r[0] for r in spans] == ["iban:3:30", "iban:3:30", f"secret:0:{len(secret)}"]


@pytest.mark.parametrize("text", ODD_TEXTS[:9])
def test_folding_never_fails(text):
    assert toxicity.fold(text).startswith(" ")


@pytest.mark.parametrize("seed", range(20))
def test_packing_plans_are_close_to_the_best_of_all(seed):
    rng, capacity = random.Random(seed), 24
    sizes = sorted((rng.randint(1, capacity) for _ in range(11)), reverse=True)

    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        into = [fewest(rest[1:], (*rooms[:i], room - rest[0], *rooms[i + 1:])) for i, room in enumerate(rooms) if room >= rest[0] and room not in rooms[:i]]
        return min([*into, fewest(rest[1:], (*rooms, capacity - rest[0]))])

    plan = packing.plan_sequences(Counter(sizes), capacity)
    best = fewest(tuple(sizes), ())
    assert best <= plan.count <= best + 1
    many = packing.plan_sequences({size: n * 1_000 for size, n in Counter(sizes).items()}, capacity)
    assert many.count <= 1_000 * best * 1.1
