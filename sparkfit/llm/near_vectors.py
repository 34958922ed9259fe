"""Near-duplicate embeddings: collisions counted over many one-dimensional projections, then exact cosines."""

from __future__ import annotations

from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import connected_components, stored

PROJECTIONS = 48
#: Half the width of a query-centred window, in units of a projection of two vectors at the threshold.
WINDOW = 2.0
#: Steps per unit of projected length; projections are compared as bytes.
STEPS = 16
#: Chance that a pair exactly at the threshold collides less often than the count asked for.
MISSED = 1e-6
BLOCK_ROWS = 1500


def usable_vector(column: str) -> F.Column:
    """True for a vector that is not null or empty and holds only finite numbers."""
    fine = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(column).isNotNull() & (F.size(column) > 0) & fine, F.lit(False))


def needed_collisions(missed: float = MISSED) -> int:
    """The largest count that a pair at the threshold reaches with probability 1 - ``missed``."""
    p, total = erf(WINDOW / sqrt(2)), 0.0
    for count in range(PROJECTIONS + 1):
        total += comb(PROJECTIONS, count) * p**count * (1 - p) ** (PROJECTIONS - count)
        if total > missed:
            return count
    return PROJECTIONS


@lru_cache(maxsize=4)
def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((size, PROJECTIONS))


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that links ``a[i] - b[i]`` lead to."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two blocks of a pair, as a count per vector and one link to each group's first member."""
    rows = rows.sort_values("id", ignore_index=True)
    unit = np.stack(rows["vector"]).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    one = rows["i"].iat[0] == rows["j"].iat[0]
    left = np.arange(len(rows)) if one else np.flatnonzero(rows["own"] == rows["i"])
    right = left if one else np.flatnonzero(rows["own"] == rows["j"])
    marks = np.clip(np.rint(unit @ _directions(unit.shape[1]) * STEPS), -63, 63).astype(np.int8)
    reach = int(np.ceil(WINDOW * sqrt(2 - 2 * threshold) * STEPS)) + 1
    need, found = needed_collisions(), [np.empty((2, 0), np.int64)]
    columns = np.ascontiguousarray(marks[right].T)
    for at in range(0, len(left), 256):
        part = left[at:at + 256]
        hits = np.zeros((len(part), len(right)), np.uint8)
        for k, column in enumerate(columns):
            hits += (marks[part, k][:, None] - column + np.int8(reach)).view(np.uint8) <= 2 * reach
        a, b = np.nonzero(hits >= need)
        if one:
            a, b = a[part[a] < right[b]], b[part[a] < right[b]]
        for cut in range(0, len(a), 1 << 16):
            x, y = part[a[cut:cut + (1 << 16)]], right[b[cut:cut + (1 << 16)]]
            near = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            found.append(np.stack([x[near], y[near]]))
    a, b = np.concatenate(found, axis=1)
    copies, key = rows["copies"].to_numpy(), rows["id"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    out = pd.DataFrame({"id": key, "links": links.astype(np.int64), "first": key[_joined(len(rows), a, b)]})
    return out[links > 0]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Links vectors of equal label whose cosine, in double precision, is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``.

    Exact copies are one class with a count. Classes of a label are dealt into blocks of bounded
    size, and each pair of blocks is one task's work: it counts over 48 random projections how often
    two vectors lie in each other's window, and takes the cosine of those that collide as often as a
    pair at the threshold does with probability 1 - 1e-6. Only counts and one link per vector leave
    a task, never the pairs. The work grows with the square of a label's distinct vectors.

    Vectors that are null, empty, zero or hold nulls or non-finite numbers, and vectors without a
    label, link with nothing and stand alone. Vectors of unequal length are never compared. Rows with
    a null id get a null component. Repeated rows of one id count once.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(usable_vector("vector") & F.exists("vector", lambda x: x != 0)
                      & F.col("label").isNotNull() & F.col("id").isNotNull())
    marked = good.dropDuplicates(["id", "label", "vector"]).withColumn("size", F.size("vector"))
    classes = stored(marked.groupBy("label", "size", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (classes.join(blocks, ["label", "size"])
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    found = stored(dealt.groupBy("label", "size", "i", "j")
                   .applyInPandas(lambda part: _compare(part, threshold), "id long, links long, first long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("src"), F.col("first").alias("dst"))).withColumnRenamed("node", "id")
    placed = (classes.join(counts, "id", "left").join(parts, "id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(placed, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
