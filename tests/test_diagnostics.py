"""Model diagnostics against one-machine versions on small tables."""

import datetime
import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sparkfit.operators.curves import area_differences
from sparkfit.plans import classifiers as C
from sparkfit.plans import diagnostics as D
from sparkfit.sources.tables import read_table
from tests.conftest import data_root


def roc_area(score, label):
    gap = score[label == 1][:, None] - score[label == 0]
    return ((gap > 0) + 0.5 * (gap == 0)).mean()


def test_area_differences_with_ties_and_few_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(m, i, float(rng.integers(0, 4)), i % 3 % 2) for m in "abc" for i in range(30) if m != "b" or i > 5]
    rows += [("like a", i, 2 * score - 7, label) for m, i, score, label in rows if m == "a"]
    rows += [("one", i, float(i), i % 2) for i in (3, 4)] + [("no positive", i, 1.0, 0) for i in (0, 2, 3)]
    rows = [(m, i, s, i % 3 % 2) for m, i, s, _ in rows]
    got = {(r["model_a"], r["model_b"]): r for r in area_differences(spark.createDataFrame(rows, "model string, obs_id long, score double, label int")).collect()}
    wide = pd.DataFrame(rows, columns=["model", "id", "score", "label"]).pivot(index=["id", "label"], columns="model", values="score").reset_index()
    checked = 0
    for a in wide.columns[2:]:
        for b in wide.columns[2:]:
            both = wide[["label", a, b]].dropna() if a < b else wide[:0]
            pos, neg = both[both["label"] == 1], both[both["label"] == 0]
            if not len(pos) or not len(neg):
                assert (a, b) not in got
                continue
            wins = [(pos[m].to_numpy()[:, None] > neg[m].to_numpy()) + 0.5 * (pos[m].to_numpy()[:, None] == neg[m].to_numpy()) for m in (a, b)]
            gap, row = wins[0] - wins[1], got[a, b]
            assert (row["rows"], row["area_a"], row["area_b"]) == (len(both), pytest.approx(wins[0].mean()), pytest.approx(wins[1].mean()))
            if len(pos) < 2 or len(neg) < 2:
                assert row["std_error"] is None and row["z"] is None
            else:
                error = np.sqrt(gap.mean(axis=1).var(ddof=1) / len(pos) + gap.mean(axis=0).var(ddof=1) / len(neg))
                assert row["std_error"] == pytest.approx(error) and (row["z"] is None if error == 0 else row["z"] == pytest.approx(gap.mean() / error))
            checked += 1
    assert checked >= 6 and got["a", "like a"]["std_error"] == 0


def test_importance_equals_scoring_shuffled_rows(spark):
    data_dir = f"{data_root()}/sf0.001"
    got = D.permutation_importance(spark, data_dir).toPandas().set_index(["model", "feature"])
    assert len(got) == 30
    train, test = (C.prepared(read_table(spark, data_dir, name)) for name in ("crime_train", "crime_test"))
    model = C.fit_pipeline(train, "logistic_regression")
    rows = test.toPandas()
    order = sorted(range(len(rows)), key=lambda i: (int(hashlib.md5(f"shuffle:{rows['obs_id'][i]}".encode()).hexdigest()[:8], 16), rows["obs_id"][i]))
    for feature in ("prior_30d", "hour"):
        changed = rows.copy()
        changed.loc[order, feature] = rows[feature].to_numpy()[order[1:] + order[:1]]
        for table, column in ((rows, "roc_area"), (changed, "shuffled_area")):
            scored = C.scored_test(model, spark.createDataFrame(table), "logistic_regression").toPandas()
            want = roc_area(scored["score"].to_numpy(), scored["Crime"].to_numpy())
            assert got[column]["logistic_regression", feature] == pytest.approx(want, abs=1e-4)


def test_backtest_learns_only_from_what_was_known(spark):
    data_dir = f"{data_root()}/sf0.001"
    rows = read_table(spark, data_dir, "crime_train")
    got = D.backtest(rows).toPandas().set_index("month_start").sort_index()
    usable = C.prepared(rows, carry=["window_start", "recorded_at"]).toPandas()
    assert list(got["test_rows"]) == list(usable.groupby(usable["window_start"].dt.to_period("M")).size())
    assert got["train_rows"].iloc[0] == 0 and np.isnan(got["roc_area"].iloc[0])
    late = 0
    for start in got.index:
        known = (usable["window_start"] < pd.Timestamp(start)) & (usable["recorded_at"] < pd.Timestamp(start))
        assert got["train_rows"][start] == known.sum()
        late += int((usable["window_start"] < pd.Timestamp(start)).sum() - known.sum())
    assert late > 0

    start = datetime.date(2025, 3, 1)
    before = rows.where((F.col("window_start") < F.lit(start)) & (F.col("recorded_at") < F.lit(start)))
    month = rows.where(F.trunc(F.col("window_start").cast("date"), "month") == F.lit(start))
    scored = C.scored_test(C.fit_pipeline(C.prepared(before), "logistic_regression"), C.prepared(month), "logistic_regression").toPandas()
    assert got["roc_area"][start] == pytest.approx(roc_area(scored["score"].to_numpy(), scored["Crime"].to_numpy()), abs=1e-4)

    changed = D.backtest(rows.withColumn("Crime", F.when(F.col("window_start") >= F.lit(start), 1 - F.col("Crime")).otherwise(F.col("Crime"))))
    earlier = changed.toPandas().set_index("month_start").sort_index()["roc_area"]
    assert np.allclose(earlier[earlier.index < start], got["roc_area"][got.index < start], atol=1e-6, equal_nan=True)


def test_backtest_without_both_classes(spark):
    rows = read_table(spark, f"{data_root()}/sf0.001", "crime_train").withColumn("Crime", F.lit(0))
    assert D.backtest(rows).where("roc_area is not null or pr_area is not null").isEmpty()
    assert D.backtest(rows.limit(0)).isEmpty()


def test_expected_incidents_add_up(spark):
    data_dir = f"{data_root()}/sf0.001"
    got = D.station_expected_incidents(spark, data_dir).toPandas()
    test = C.prepared(read_table(spark, data_dir, "crime_test"), carry=["station_id"]).toPandas()
    by_station = test.groupby("station_id")["Crime"].agg(["size", "sum"])
    got = got.set_index("station_id").sort_index()
    assert (got["rows"] == by_station["size"]).all() and (got["incidents"] == by_station["sum"]).all()
    assert (got["expected_incidents"] > 0).all() and np.allclose(got["ratio"] * got["expected_incidents"], got["incidents"])
    assert 0.5 < got["incidents"].sum() / got["expected_incidents"].sum() < 2


def test_backtest_fits_all_months_together(spark, monkeypatch):
    fitted = []
    fit = D.fit_logistic_models
    monkeypatch.setattr(D, "fit_logistic_models", lambda *given: fitted.append(len(given[3])) or fit(*given))
    months = D.backtest(read_table(spark, f"{data_root()}/sf0.001", "crime_train")).where("roc_area is not null").count()
    assert months > 10 and fitted == [months]
