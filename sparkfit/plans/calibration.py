"""Incident probabilities from raw model scores, by the best fit that never falls as the score rises."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators.running import BIN, order_bin
from sparkfit.plans.evaluation import stored_evaluation_rows
from sparkfit.session import fresh_dir

#: Bins per factor e of the score; each is a group in Python, so they are coarser than those of running totals.
POOL_BINS = 64
_LEVEL = "model string, min_score double, max_score double, rows long, incidents long"


def pooled(levels: pd.DataFrame) -> pd.DataFrame:
    """Joins neighbouring levels of one model until the share of incidents strictly rises with the score."""
    done: list[list] = []
    for low, high, rows, incidents in sorted(zip(levels["min_score"], levels["max_score"], levels["rows"].tolist(), levels["incidents"].tolist())):
        while done and done[-1][3] * rows >= incidents * done[-1][2]:
            before = done.pop()
            low, rows, incidents = before[0], rows + before[2], incidents + before[3]
        done.append([low, high, rows, incidents])
    found = pd.DataFrame(done, columns=["min_score", "max_score", "rows", "incidents"])
    found.insert(0, "model", levels["model"].iloc[0])
    return found


def calibration_levels(rows: DataFrame) -> DataFrame:
    """The levels of the least-squares fit of ``label`` that never falls with ``score``, per ``model``.

    Returns model, level (from 1), min_score, max_score, rows, incidents and probability. Null and NaN scores
    take no part. Levels may be pooled in any order, so rows are counted per score, each bin of scores is
    pooled on its own, and only what is left of a model's bins meets in one task. Shares of n rows that all differ
    number at most about n to the power of 2/3, so that stays small.
    """
    scores = (rows.where("score IS NOT NULL AND NOT isnan(score)").groupBy("model", "score")
              .agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("incidents")))
    levels = scores.select("model", F.col("score").alias("min_score"), F.col("score").alias("max_score"), "rows", "incidents",
                           order_bin(F.col("score"), POOL_BINS).alias(BIN))
    levels = levels.groupBy("model", BIN).applyInPandas(pooled, _LEVEL).groupBy("model").applyInPandas(pooled, _LEVEL)
    return levels.select("model", F.row_number().over(Window.partitionBy("model").orderBy("min_score")).alias("level"),
                         "min_score", "max_score", "rows", "incidents", (F.col("incidents") / F.col("rows")).alias("probability"))


def with_probability(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """The rows whose score lies in one of their model's levels, with its probability."""
    at = lambda score: order_bin(F.col(score), POOL_BINS)
    spread = levels.select("model", "min_score", "max_score", "probability", F.explode(F.sequence(at("min_score"), at("max_score"))).alias(BIN))
    return (rows.withColumn(BIN, at("score")).join(spread, ["model", BIN])
            .where("score BETWEEN min_score AND max_score").select(*rows.columns, "probability"))


def calibrate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability levels of every stored model's scores; writes levels and all rows with their probability."""
    out_dir = out_dir or fresh_dir(spark, "calibrate_scores")
    rows = stored_evaluation_rows(spark, data_dir).where("NOT isnan(score)").drop("y")
    calibration_levels(rows).write.parquet(f"{out_dir}/levels")
    levels = spark.read.parquet(f"{out_dir}/levels")
    with_probability(rows, levels).write.parquet(f"{out_dir}/rows")
    return levels
