"""Near-duplicate documents and embeddings, and top products, against brute force on small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.llm import near_text
from sparkfit.llm.links import build_bloom, connected_components, maybe_listed
from sparkfit.llm.near_text import near_duplicates
from sparkfit.llm.near_vectors import near_duplicate_vectors
from sparkfit.llm.top_products import top_inner_products


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    got = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_bloom_filter_loses_no_key(spark):
    keys = spark.range(500)
    assert maybe_listed(keys, F.col("id"), build_bloom(keys, "id", 16), 16).count() == 500
    assert maybe_listed(spark.range(10_000, 12_000), F.col("id"), build_bloom(keys, "id")).count() < 50


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    return {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def edited_copies(rng, length, bases, edits, footer=""):
    words = [f"w{i}" for i in range(300)]
    for _ in range(bases):
        base = list(rng.choice(words, length))
        for n in edits:
            copy = list(base)
            for at in rng.integers(0, length, n):
                copy[at] = "new"
            yield " \n".join(copy) + footer


def test_documents_match_brute_force(spark):
    texts = [*edited_copies(np.random.default_rng(3), 120, 12, (0, 0, 1, 3, 6, 12)),
             None, "", " \t ", "One two", "one TWO", "one two three", "x " * 30_000]
    rows = [(i + 5, t, "other") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == expected_groups(rows)


def test_documents_with_a_common_footer_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_text, "REGION_ROWS", 6)
    footer = " " + " ".join(f"f{i}" for i in range(80))
    rows = [(i, t, "") for i, t in enumerate(edited_copies(np.random.default_rng(4), 40, 40, (0, 1, 2, 4), footer))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == expected_groups(rows)


def test_links_are_found_by_rare_shingles_alone(spark, monkeypatch):
    monkeypatch.setattr(near_text, "REGION_ROWS", 3)
    rows = [(i, t, "") for i, t in enumerate(edited_copies(np.random.default_rng(6), 60, 15, (0, 1, 1, 3, 5), " a b c d e f g h" * 3))]
    texts = spark.createDataFrame([(i, t) for i, t, _ in rows], "id long, text string")
    signed = texts.mapInPandas(near_text._sign, "id long, n_shingles long, mark1 long, mark2 long, minima binary, brief binary")
    links = near_text._by_rare_shingles(signed.withColumn("component", F.col("id")), texts, 75).collect()
    found = {tuple(sorted(x)) for x in links}
    sets = [shingles(t) for _, t, _ in rows]
    assert found == {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}


def test_documents_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    got = near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got if r["doc_id"]) == [(1, 1), (1, 1)] and len(got) == 3


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((20, 16))
    rows = [(10 * i + k, (v + 0.12 * k * rng.standard_normal(16)).tolist(), i % 3) for i, v in enumerate(base) for k in range(5)]
    rows += [(900, base[0].tolist(), 0), (901, base[0].tolist(), None), (902, None, 0), (903, [0.0] * 16, 0),
             (904, [float("nan")] * 16, 0), (905, [1.0, None] * 8, 0), (906, [1.0, 2.0], 0), (907, [], 0), (908, [float("inf")] * 16, 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def good(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_vectors_match_brute_force(vectors):
    rows, table = vectors
    use = {i: (np.array(v) / np.linalg.norm(v), c) for i, v, c in rows if good(v) and any(v) and c is not None}
    links = [(a, b) for a in use for b in use if a < b and use[a][1] == use[b][1] and len(use[a][0]) == len(use[b][0]) and use[a][0] @ use[b][0] >= 0.93]
    want = roots([r[0] for r in rows], links)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (sum(i in x for x in links), want[i]) for i, _, _ in rows}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_top_products_match_brute_force(vectors):
    rows, table = vectors
    use = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows if good(v)}
    want = []
    for q in (i for i in use if i % 50 == 0):
        scores = sorted((-int(use[q] @ v), i) for i, v in use.items() if i != q and len(v) == len(use[q]))[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    got = top_inner_products(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
