"""Distributed running totals and prefixes against direct computations on small made-up tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfit.operators.curves import exact_areas
from sparkfit.operators.running import first_rows, rows_at, running_totals


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("scale", [1e-9, 0.01, 1e12])
def test_running_totals_match_pandas_cumsum(spark, scale, descending):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"k": rng.integers(0, 3, 5000), "o": (rng.permutation(5000) - 2000) * scale, "v": rng.integers(0, 9, 5000)})
    pdf.loc[:1, "o"] = [np.inf, -np.inf]
    df = spark.createDataFrame(pdf).repartition(7)
    got = running_totals(df, "o", {"v": F.col("v")}, keys=["k"], descending=descending).toPandas()
    want = pdf.sort_values(["k", "o"], ascending=not descending).assign(cum_v=lambda d: d.groupby("k")["v"].cumsum())
    merged = got.merge(want, on=["k", "o"])
    assert len(merged) == 5000
    assert (merged["cum_v_x"] == merged["cum_v_y"]).all() and (got["all_v"] == got.groupby("k")["v"].transform("sum")).all()


def test_running_totals_take_one_shuffle_of_the_rows(spark, tmp_path):
    spark.range(10_000).selectExpr("cast(id as double) x", "id % 2 y").write.parquet(f"{tmp_path}/rows")
    plan = running_totals(spark.read.parquet(f"{tmp_path}/rows"), "x", {"y": F.col("y")})._jdf.queryExecution().executedPlan().toString()
    rows_moved = [line for line in plan.split("\n") if "Exchange hashpartitioning(_bin" in line]
    assert "RDD" not in plan and "rangepartitioning" not in plan
    assert len(rows_moved) == 2  # the rows, and the sums of their bins


def test_first_rows_and_rows_at_positions(spark):
    df = spark.range(0, 3000).select((F.col("id") * 13 % 3001).alias("x"), (F.col("id") % 2).alias("k")).repartition(5)
    rows = df.toPandas().sort_values("x")
    assert [tuple(r) for r in first_rows(df, "x", 700).orderBy("position").select("position", "x").collect()] == list(enumerate(rows["x"][:700]))
    wanted = [(k, p, draw) for draw, p in enumerate([0, 0, 5, 1499, 700, 1500]) for k in (0, 1)]
    got = rows_at(df, "x", spark.createDataFrame(wanted, "k long, position long, draw int"), ["k"]).collect()
    by_key = {k: list(part["x"]) for k, part in rows.groupby("k")}
    assert {(r["k"], r["position"], r["draw"], r["x"]) for r in got} == {(k, p, draw, by_key[k][p]) for k, p, draw in wanted if p < 1500}
    assert len(got) == 10 and rows_at(df.limit(0), "x", spark.range(3).withColumnRenamed("id", "position")).isEmpty()


def test_tied_scores_form_one_point(spark):
    # Hand-worked pairs: ROC area 0.666667, PR area 0.572222.
    df = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0)], "score double, label int")
    r = exact_areas(df, []).first()
    assert abs(r["areaUnderROC"] - 2 / 3) < 1e-6
    assert abs(r["areaUnderPR"] - 0.572222) < 1e-6


def test_one_class_areas(spark):
    pos = spark.createDataFrame([(0.3, 1), (0.2, 1)], "score double, label int")
    neg = spark.createDataFrame([(0.3, 0), (0.2, 0)], "score double, label int")
    assert exact_areas(pos, []).first()["areaUnderROC"] == 1.0
    assert exact_areas(neg, []).first()["areaUnderPR"] == 0.0
