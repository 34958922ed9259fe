"""Connected components over link tables, and fixed-size Bloom filters kept as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.session import checkpoint_dir, fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs only the tasks that were running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; component = smallest node reachable.

    Alternates two contractions until nothing moves: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. Each is a minimum per node and a join, so no
    component or hub is gathered anywhere; rounds grow with the logarithm of the longest chain.
    Links that hold a null, or a node and itself, are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.where("src != dst")
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        outward = (both.join(lowest, "node").where("near > node")
                   .select(F.col("near").alias("node"), F.least("low", "node").alias("near")).distinct())
        lowest = outward.groupBy("node").agg(F.min("near").alias("low"))
        inward = (outward.join(lowest, "node").where("near != low")
                  .select(F.col("near").alias("node"), F.col("low").alias("near")))
        edges = (inward.unionByName(lowest.withColumnRenamed("low", "near"))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return edges.withColumnRenamed("near", "component").unionByName(roots)


WORDS = 4


def _place(key: F.Column, blocks: int) -> tuple[F.Column, list[F.Column]]:
    """A key's block and the one bit it has in each word of the block."""
    spread = F.xxhash64(key, F.lit("bits"))
    return (F.pmod(F.xxhash64(key), F.lit(blocks)),
            [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)])


def build_bloom(keys: DataFrame, column: str, blocks: int = 1 << 14) -> DataFrame:
    """A blocked Bloom filter of ``keys[column]``: at most ``blocks`` rows, each a block of 256 bits.

    The size is fixed by ``blocks`` whatever the number of keys, so the table can always be
    broadcast. With more keys it lets more false positives through and never loses a key.
    """
    block, bits = _place(F.col(column), blocks)
    one = F.lit(1).cast("bigint")
    return (keys.where(F.col(column).isNotNull()).groupBy(block.alias("_block"))
            .agg(*(F.bit_or(F.call_function("shiftleft", one, b)).alias(f"_word{i}") for i, b in enumerate(bits))))


def maybe_listed(df: DataFrame, key: F.Column, bloom: DataFrame, blocks: int = 1 << 14) -> DataFrame:
    """The rows of ``df`` whose key the filter may hold: all that were added and a few others."""
    block, bits = _place(key, blocks)
    hit = F.lit(True)
    for i, b in enumerate(bits):
        hit = hit & (F.getbit(F.col(f"_word{i}"), b) == 1)
    return (df.withColumn("_block", block).join(F.broadcast(bloom), "_block").where(hit)
            .drop("_block", *(f"_word{i}" for i in range(WORDS))))
