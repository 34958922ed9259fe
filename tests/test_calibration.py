"""Calibrated probabilities against the closed form of the monotone least-squares fit."""

import random

import pytest

from sparkfit.plans import calibration
from tests.conftest import data_root


def test_levels_equal_the_closed_form(spark):
    rng = random.Random(2)
    rows = [(model, round(rng.gauss(0, spread), 1), 0) for model, spread in (("a", 1), ("b", 30)) for _ in range(150)]
    rows = [(m, s, int(rng.random() < 0.5 + s / 100 + (s > 0) / 4)) for m, s, _ in rows] + [("c", 1.0, 1), ("a", float("nan"), 1), ("a", None, 0)]
    table = spark.createDataFrame(rows, "model string, score double, label int")
    levels = calibration.calibration_levels(table)
    got = {(r["model"], r["score"]): r["probability"] for r in calibration.with_probability(table, levels).collect()}
    for model in "abc":
        kept = [(s, y) for m, s, y in rows if m == model and s is not None and s == s]
        scores = sorted({s for s, _ in kept})
        labels = [[y for s, y in kept if s == score] for score in scores]
        def mean(i, j):
            part = sum(labels[i:j + 1], [])
            return sum(part) / len(part)
        means = {(i, j): mean(i, j) for i in range(len(scores)) for j in range(i, len(scores))}
        for k, score in enumerate(scores):
            assert got.pop((model, score)) == pytest.approx(max(min(means[i, j] for j in range(k, len(scores))) for i in range(k + 1)))
    assert not got and calibration.calibration_levels(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_scores_are_calibrated(spark, folder, tmp_path):
    levels = calibration.calibrate_scores(spark, f"{data_root()}/{folder}", str(tmp_path / "out")).orderBy("model", "level").collect()
    rows = spark.read.parquet(str(tmp_path / "out" / "rows"))
    assert rows.count() == sum(r["rows"] for r in levels) and rows.where("label = 1").count() == sum(r["incidents"] for r in levels)
    for a, b in zip(levels, levels[1:]):
        assert a["model"] != b["model"] or (a["probability"] < b["probability"] and a["max_score"] < b["min_score"] and b["level"] == a["level"] + 1)
