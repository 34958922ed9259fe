"""Kernel model scoring, kernel pair tables and Gram matrices.

A kernel model is a set of prototypes with weights; its score for a row x is
sum_j weight_j * k(prototype_j, x). Prototype sets are bounded (a model keeps at most one
prototype per training step), so when their total size is under a checked limit they are
shipped to every task and each Arrow batch of rows is scored with one matrix product per
model, with no shuffle. Above the limit, rows and prototypes are cut into blocks, joined on
the block pair and the partial sums added up by row, so no task holds all prototypes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from sparkfit.functions.hashing import hash_bucket
from sparkfit.functions.kernels import Kernel
from sparkfit.schema import KERNEL_FEATURES

# Largest number of prototype rows (all models together) shipped to every task.
MAX_BROADCAST_PROTOTYPES = 200_000
# Kernel values computed per NumPy block; bounds task memory whatever the batch size.
BLOCK_VALUES = 2_000_000


@dataclass
class PrototypeSet:
    model_id: int
    kernel: Kernel
    ids: np.ndarray
    W: np.ndarray
    weights: np.ndarray

    def compact(self) -> "PrototypeSet":
        """Drop zero weights (they add nothing); collapse a linear model to one vector."""
        keep = self.weights != 0
        ids, W, w = self.ids[keep], self.W[keep], self.weights[keep]
        if self.kernel.name == "linear" and self.kernel.block_fn is None and len(w) > 0:
            return PrototypeSet(self.model_id, self.kernel, np.array([-1]), (w @ W)[None, :], np.ones(1))
        return PrototypeSet(self.model_id, self.kernel, ids, W, w)


def prototype_count(prototypes: DataFrame, model_ids: list[int]) -> int:
    return prototypes.where(F.col("model_id").isin(model_ids)).count()


def load_prototype_sets(prototypes: DataFrame, kernels: dict[int, Kernel],
                        features: list[str] = KERNEL_FEATURES) -> list[PrototypeSet]:
    """Bring the prototypes of the given models to the driver, after checking their size."""
    ids = list(kernels)
    sel = prototypes.where(F.col("model_id").isin(ids))
    n = sel.count()
    if n > MAX_BROADCAST_PROTOTYPES:
        raise ValueError(f"{n} prototypes exceed the broadcast limit {MAX_BROADCAST_PROTOTYPES}")
    pdf = sel.select("model_id", "proto_id", "weight", *features).toPandas()
    out = []
    for m in ids:
        part = pdf[pdf["model_id"] == m].sort_values("proto_id")
        out.append(PrototypeSet(m, kernels[m], part["proto_id"].to_numpy(np.int64),
                                part[features].to_numpy(np.float64), part["weight"].to_numpy(np.float64)))
    return out


def _chunks(n_rows: int, per_row: int):
    step = max(1, BLOCK_VALUES // max(1, per_row))
    for start in range(0, n_rows, step):
        yield start, min(n_rows, start + step)


def _scores(X: np.ndarray, s: PrototypeSet) -> np.ndarray:
    out = np.zeros(len(X))
    if len(s.weights) == 0:
        return out
    for a, b in _chunks(len(X), len(s.weights) * s.kernel.block_cells):
        out[a:b] = s.kernel.block(X[a:b], s.W) @ s.weights
    return out


def _spark_type(df: DataFrame, name: str):
    return df.schema[name].dataType


def kernel_scores(rows: DataFrame, prototypes: DataFrame, kernels: dict[int, Kernel],
                  id_cols: list[str], carry: list[str] | None = None,
                  features: list[str] = KERNEL_FEATURES) -> DataFrame:
    """(model_id, *id_cols, *carry, score) for every row and every model in ``kernels``."""
    carry = list(carry or [])
    if prototype_count(prototypes, list(kernels)) > MAX_BROADCAST_PROTOTYPES:
        return blockwise_kernel_scores(rows, prototypes, kernels, id_cols, carry, features)
    sets = [s.compact() for s in load_prototype_sets(prototypes, kernels, features)]
    keep = id_cols + carry
    schema = StructType([StructField("model_id", IntegerType())] +
                        [StructField(c, _spark_type(rows, c)) for c in keep] +
                        [StructField("score", DoubleType())])

    def score_batches(batches):
        for pdf in batches:
            X = pdf[features].to_numpy(np.float64)
            for s in sets:
                out = pdf[keep].copy()
                out.insert(0, "model_id", np.int32(s.model_id))
                out["score"] = _scores(X, s)
                yield out

    return rows.select(*keep, *[F.col(c).cast("double") for c in features]).mapInPandas(score_batches, schema)


def pair_value(kernel: Kernel, a: list[Column], b: list[Column]) -> Column:
    """The kernel of two sides of a join; a caller's kernel that only has a block form is called pair by pair."""
    if kernel.block_fn is None or kernel.column_fn is not None:
        return kernel.column(a, b)

    @F.pandas_udf("double")
    def value(x: pd.Series, w: pd.Series) -> pd.Series:
        return pd.Series([float(kernel.block(np.array([p]), np.array([q]))[0, 0]) for p, q in zip(x, w)], dtype=float)

    return value(F.array(*a), F.array(*b))


def blockwise_kernel_scores(rows: DataFrame, prototypes: DataFrame, kernels: dict[int, Kernel],
                            id_cols: list[str], carry: list[str] | None = None,
                            features: list[str] = KERNEL_FEATURES, row_blocks: int | None = None,
                            prototypes_per_block: int = MAX_BROADCAST_PROTOTYPES // 4, by: list[str] | None = None) -> DataFrame:
    """Kernel scores without shipping all prototypes to every task.

    Rows fall into ``row_blocks`` hash blocks and each model's prototypes into blocks of about
    ``prototypes_per_block``; every (row block, prototype block) pair is one join group, so a
    task holds a bounded slice of both sides. Partial sums are then added up per row. A row meets
    only prototypes that are equal in the ``by`` columns, which both sides have.
    """
    carry, by = list(carry or []), list(by or [])
    rb = row_blocks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    protos = prototypes.where(F.col("model_id").isin(list(kernels))).where(F.col("weight") != 0)
    counts = {r["model_id"]: r["count"] for r in protos.groupBy("model_id").count().collect()}
    keep = by + id_cols + carry
    base = rows.select(*keep, *[F.col(c).cast("double").alias(c) for c in features])
    own = [*by, *id_cols, *features]
    once = base.select(own).dropDuplicates()  # copies of a row share one sum
    out = None
    for m, kernel in kernels.items():
        pb = max(1, -(-counts.get(m, 0) // prototypes_per_block))
        p = (protos.where(F.col("model_id") == m)
             .select(*by, "proto_id", "weight", *[F.col(c).cast("double").alias(f"p_{c}") for c in features])
             .withColumn("_pb", F.pmod(F.xxhash64("proto_id"), F.lit(pb)))
             .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(rb - 1)))))
        r = (once.withColumn("_rb", F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), F.lit(rb)))
             .withColumn("_pb", F.explode(F.sequence(F.lit(0), F.lit(pb - 1)))))
        pairs = r.join(p, [*by, "_rb", "_pb"])
        k = pair_value(kernel, [F.col(c) for c in features], [F.col(f"p_{c}") for c in features])
        partial = pairs.groupBy(*own).agg(F.sum(F.col("weight") * k).alias("score"))
        scored = (base.join(partial, own, "left")
                  .select(F.lit(m).cast("int").alias("model_id"), *keep,
                          F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))
        out = scored if out is None else out.unionByName(scored)
    return out


def kernel_pairs(rows: DataFrame, id_col: str, prototypes: PrototypeSet, value_name: str = "k",
                 features: list[str] = KERNEL_FEATURES, upper_triangle: bool = False,
                 right_name: str = "proto_id") -> DataFrame:
    """Long table (id_col, right_name, value) of the kernel between every row and every prototype.

    With ``upper_triangle`` only pairs with id <= proto_id are kept (rows are prototypes too).
    """
    s = prototypes
    schema = StructType([StructField(id_col, LongType()), StructField(right_name, LongType()),
                         StructField(value_name, DoubleType())])

    def pair_batches(batches):
        r = len(s.ids)
        for pdf in batches:
            X = pdf[features].to_numpy(np.float64)
            ids = pdf[id_col].to_numpy(np.int64)
            for a, b in _chunks(len(X), r * s.kernel.block_cells):
                K = s.kernel.block(X[a:b], s.W)
                left = np.repeat(ids[a:b], r)
                right = np.tile(s.ids, b - a)
                vals = K.reshape(-1)
                if upper_triangle:
                    keep = left <= right
                    left, right, vals = left[keep], right[keep], vals[keep]
                yield pd.DataFrame({id_col: left, right_name: right, value_name: vals})

    return rows.select(F.col(id_col).cast("bigint"), *[F.col(c).cast("double") for c in features]) \
        .mapInPandas(pair_batches, schema)


def model_kernel_pairs(rows: DataFrame, id_col: str, prototypes: DataFrame, model_id: int, kernel: Kernel,
                       value_name: str = "k", features: list[str] = KERNEL_FEATURES, upper_triangle: bool = False,
                       right_name: str = "proto_id") -> DataFrame:
    """``kernel_pairs`` with the stored prototypes of one model, however many there are.

    Up to ``MAX_BROADCAST_PROTOTYPES`` they are shipped to every task. Beyond that, rows and prototypes
    meet in hash blocks, so no task and not the driver holds them all.
    """
    if prototype_count(prototypes, [model_id]) <= MAX_BROADCAST_PROTOTYPES:
        held = load_prototype_sets(prototypes, {model_id: kernel}, features)[0]
        return kernel_pairs(rows, id_col, held, value_name, features, upper_triangle, right_name)
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = (rows.select(F.col(id_col).cast("bigint").alias("_left"), *[F.col(c).cast("double").alias(c) for c in features])
            .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (prototypes.where(F.col("model_id") == model_id)
             .select(F.col("proto_id").cast("bigint").alias("_right"), *[F.col(c).cast("double").alias(f"p_{c}") for c in features])
             .withColumn("_block", F.pmod(F.xxhash64("_right"), F.lit(blocks)).cast("int")))
    pairs = left.join(right, "_block")
    if upper_triangle:
        pairs = pairs.where("_left <= _right")
    value = pair_value(kernel, [F.col(c) for c in features], [F.col(f"p_{c}") for c in features])
    return pairs.select(F.col("_left").alias(id_col), F.col("_right").alias(right_name), value.alias(value_name))


def kernel_scores_by_fold(rows: DataFrame, weights: DataFrame, kernels: dict[int, Kernel],
                          features: list[str] = KERNEL_FEATURES, folds: int = 5) -> DataFrame:
    """Score each row with the models trained without its fold.

    ``weights`` holds (model_id, fold, row_id, features..., weight) from fold-wise training;
    a row's fold is h('fold', row_id) mod folds. Returns (model_id, fold, row_id, y, score).
    Above ``MAX_BROADCAST_PROTOTYPES``, rows and prototypes of a fold meet in blocks.
    """
    staged = rows.select(F.col("row_id").cast("bigint"), F.col("y").cast("int"),
                         *[F.col(c).cast("double") for c in features],
                         hash_bucket("fold", F.col("row_id"), folds).cast("int").alias("fold"))
    if weights.count() > MAX_BROADCAST_PROTOTYPES:
        return (blockwise_kernel_scores(staged, weights.withColumnRenamed("row_id", "proto_id"), kernels, ["row_id"], ["y"], features, by=["fold"])
                .select("model_id", "fold", "row_id", "y", "score"))
    pdf = weights.toPandas()
    sets = []
    for (m, k), part in pdf.groupby(["model_id", "fold"]):
        sets.append((int(k), PrototypeSet(int(m), kernels[int(m)], part["row_id"].to_numpy(np.int64),
                                          part[features].to_numpy(np.float64),
                                          part["weight"].to_numpy(np.float64)).compact()))
    for m in kernels:
        for k in range(folds):
            if not any(s.model_id == m and fk == k for fk, s in sets):
                sets.append((k, PrototypeSet(m, kernels[m], np.zeros(0, np.int64),
                                             np.zeros((0, len(features))), np.zeros(0))))
    schema = StructType([StructField("model_id", IntegerType()), StructField("fold", IntegerType()),
                         StructField("row_id", LongType()), StructField("y", IntegerType()),
                         StructField("score", DoubleType())])

    def score_batches(batches):
        for pdf_rows in batches:
            for k, s in sets:
                part = pdf_rows[pdf_rows["fold"] == k]
                if len(part) == 0:
                    continue
                X = part[features].to_numpy(np.float64)
                yield pd.DataFrame({"model_id": np.int32(s.model_id), "fold": np.int32(k),
                                    "row_id": part["row_id"].to_numpy(np.int64),
                                    "y": part["y"].to_numpy(np.int32), "score": _scores(X, s)})

    return staged.mapInPandas(score_batches, schema)
