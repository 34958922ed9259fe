"""Exact top-k search by inner product over vectors in descending length, pruned by Cauchy-Schwarz bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.llm.links import stored
from sparkfit.llm.near_vectors import usable_vector

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
#: The longest vectors, scored first: they give every query a floor that blocks can prune with.
LONGEST = 512


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, part in batch.groupby("size")["vector"]:
            x = np.stack(part).astype(np.float64)
            total[size] = total.get(size, 0) + x.T @ x
    for size, m in total.items():
        yield pd.DataFrame({"size": size, "cell": np.arange(size * size), "value": m.ravel()})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The right singular vectors of all ``vectors``, most important first, for each vector length."""
    cells = (vectors.select("size", "vector").mapInPandas(_moments, "size int, cell int, value double")
             .groupBy("size", "cell").agg(F.sum("value").alias("value")).toPandas())
    axes = {}
    for size, part in cells.groupby("size"):
        moment = part.sort_values("cell")["value"].to_numpy().reshape(size, size)
        axes[int(size)] = np.linalg.eigh(moment)[1][:, ::-1]
    return axes


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller key."""
    order = np.lexsort((key, -score, query))
    sorted_query = query[order]
    start = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - start < k]


def search_block(query_ids, queries, ids, vectors, axes, floor, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of each query within one block of integer vectors.

    Vectors come by descending length. A query is done with the block once its length times the
    next vector's is below its k-th score; before that, products of the leading rotated components
    plus the lengths of what is left bound each score from above, and only pairs that may still
    reach the k-th score get the exact integer product.
    """
    order = np.argsort(-np.linalg.norm(vectors.astype(np.float64), axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    turned_q, turned_x = queries @ axes, vectors @ axes
    length_q, length_x = np.linalg.norm(turned_q, axis=1), np.linalg.norm(turned_x, axis=1)
    slack = 1e-9 * length_q * (length_x[0] if len(ids) else 0) + 1e-6
    floor = floor.astype(np.float64).copy()
    best = [np.empty(0, np.int64)] * 3
    lead = max(1, axes.shape[0] // 2)
    for at in range(0, len(ids), 1024):
        live = np.flatnonzero(length_q * length_x[at] + slack >= floor)
        if not len(live):
            break
        part = slice(at, at + 1024)
        rest_q = np.linalg.norm(turned_q[live, lead:], axis=1)
        rest_x = np.linalg.norm(turned_x[part, lead:], axis=1)
        bound = turned_q[live, :lead] @ turned_x[part, :lead].T
        a, b = np.nonzero(bound + np.outer(rest_q, rest_x) + slack[live, None] >= floor[live, None])
        whole = bound[a, b]
        whole += np.einsum("ij,ij->i", turned_q[live[a], lead:], turned_x[at + b, lead:])
        may = (whole + slack[live[a]] >= floor[live[a]]) & (query_ids[live[a]] != ids[at + b])
        a, b = live[a[may]], at + b[may]
        best = [np.concatenate(x) for x in zip(best, (a, ids[b], np.einsum("ij,ij->i", queries[a], vectors[b])))]
        keep = _best(*best, k)
        best = [x[keep] for x in best]
        count = np.bincount(best[0], minlength=len(floor))
        low = np.full(len(floor), np.inf)
        np.minimum.at(low, best[0], best[2].astype(np.float64))
        floor = np.where(count >= k, np.maximum(floor, low), floor)
    return pd.DataFrame({"query_id": query_ids[best[0]], "id": best[1], "score": best[2]})


def top_inner_products(vectors: DataFrame, is_query: F.Column, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 256, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows, as ``query_id, rank, <id>, score``.

    Components become ``floor(scale * x)``, so scores are exact integers. Queries are the rows for
    which ``is_query`` holds; they meet all rows in blocks of bounded size. Ties go to the smaller id.

    Vectors that are null, empty or hold nulls or non-finite numbers, and rows with a null id, take no
    part. Repeated rows count once. Vectors are compared with those of equal length only. With fewer
    than ``k`` candidates a query returns all of them; a query without any has no row.
    """
    good = vectors.withColumn("vector", F.col(vector_col).cast("array<double>")).where(usable_vector("vector") & F.col(id_col).isNotNull())
    rows = stored(good.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), F.size("vector").alias("size"),
        F.transform("vector", lambda x: F.floor(F.lit(scale) * x)).cast("array<long>").alias("vector"))
        .dropDuplicates(["id", "vector"]), "integer-vectors")
    axes = principal_axes(rows)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = {int(size): (part["id"].to_numpy(), np.stack(part["vector"]).astype(np.int64))
               for size, part in rows.select("id", "size", "vector", length.alias("length"))
               .orderBy(F.desc("length"), "id").limit(LONGEST).toPandas().groupby("size")}

    counts = rows.groupBy("size").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
                                      F.ceil(F.count_if("query") / QUERY_ROWS).cast("int").alias("query_blocks")).where("query_blocks > 0")
    dealt = rows.join(F.broadcast(counts), "size")
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["size", "i", "j", "id", "vector"]
    asked = dealt.where("query").withColumn("i", own("query_blocks")).withColumn("j", every("blocks")).select(columns)
    held = dealt.withColumn("i", every("query_blocks")).withColumn("j", own("blocks")).select(columns).toDF(*columns)

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        size = int(queries["size"].iat[0])
        q_ids, q = queries["id"].to_numpy(), np.stack(queries["vector"]).astype(np.int64)
        floor = np.full(len(q), -np.inf)
        if size in longest:
            ids, long_vectors = longest[size]
            score = np.where(q_ids[:, None] != ids, (q @ long_vectors.T).astype(np.float64), -np.inf)
            if len(ids) > k:
                floor = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k]
        return search_block(q_ids, q, block["id"].to_numpy(), np.stack(block["vector"]).astype(np.int64), axes[size], floor, k)

    found = asked.groupBy("size", "i", "j").cogroup(held.groupBy("size", "i", "j")).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
