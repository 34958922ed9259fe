"""Kernel values, stored-model scores and kernel SVM training."""

import numpy as np
import pandas as pd
import pytest

from sparkfit.functions.kernels import Kernel, kernel_by_name
from sparkfit.operators.kernel_scoring import blockwise_kernel_scores, kernel_scores
from sparkfit.plans import kernels as K
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    (K.linear_kernel, K.LINEAR_KERNEL_SQL, ["row_id", "proto_id"]),
    (K.polynomial_kernel, K.POLYNOMIAL_KERNEL_SQL, ["row_id", "proto_id"]),
    (K.squared_distance, K.SQUARED_DISTANCE_SQL, ["row_id", "proto_id"]),
    (K.rbf_kernel, K.RBF_KERNEL_SQL, ["row_id", "proto_id"]),
    (K.cross_kernel, K.CROSS_KERNEL_SQL, ["row_id", "proto_id"]),
    (K.kernel_by_name_table, K.KERNEL_BY_NAME_SQL, ["model_id"]),
    (K.prototype_gram_matrix, K.PROTOTYPE_GRAM_MATRIX_SQL, ["model_id", "left_id", "right_id"]),
    (K.kernel_decision_scores, K.KERNEL_DECISION_SCORES_SQL, ["model_id", "row_id"]),
    (K.custom_kernel, K.CUSTOM_KERNEL_SQL, ["row_id"]),
    (K.linear_model_weights, K.LINEAR_MODEL_WEIGHTS_SQL, ["model_id", "feature"]),
    (K.margin_violators, K.MARGIN_VIOLATORS_SQL, ["row_id"]),
    (K.kernel_prefix_report, K.KERNEL_PREFIX_REPORT_SQL, ["model_id", "prefix_size"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, which, job, sql, key):
    data_dir = f"{data_root()}/{which}"
    assert_same(job(spark, data_dir), duck(data_dir).sql(sql).df(), key, rel=1e-7, abs_=1e-9)


def test_hand_worked_kernels():
    w, x = np.array([[1.0, 2.0]]), np.array([[3.0, 4.0]])
    assert Kernel("linear").block(x, w)[0, 0] == 11
    assert kernel_by_name("polynomial", degree=2, offset=1).block(x, w)[0, 0] == 144
    assert kernel_by_name("RBF", sigma=1).block(x, w)[0, 0] == pytest.approx(0.018316, abs=1e-6)
    assert kernel_by_name("RBF", sigma=2).block(x, w)[0, 0] == pytest.approx(0.367879, abs=1e-6)
    with pytest.raises(ValueError):
        kernel_by_name("Linear")


def test_polynomial_kernel_is_elementwise_on_a_non_square_block():
    X, W = np.arange(6.0).reshape(2, 3), np.ones((3, 3))
    got = kernel_by_name("polynomial", degree=2, offset=1).block(X, W)
    assert got.shape == (2, 3)
    assert np.allclose(got, (1 + X @ W.T) ** 2)


def test_blockwise_scores_equal_broadcast_scores(spark, sf001):
    from sparkfit.sources.tables import read_table
    protos = read_table(spark, sf001, "svm_prototypes")
    rows = K.usable_test_rows(spark, sf001)
    kernels = {1: kernel_by_name("RBF", sigma=1.0), 3: kernel_by_name("polynomial", degree=2, offset=1.0)}
    a = kernel_scores(rows, protos, kernels, ["row_id"]).toPandas().sort_values(["model_id", "row_id"])
    b = (blockwise_kernel_scores(rows, protos, kernels, ["row_id"], row_blocks=3, prototypes_per_block=100)
         .toPandas().sort_values(["model_id", "row_id"]))
    assert len(a) == len(b)
    assert np.allclose(a["score"].to_numpy(), b["score"].to_numpy(), rtol=1e-9, atol=1e-12)


def test_results_do_not_depend_on_the_number_of_prototypes(spark, monkeypatch):
    import sparkfit.operators.kernel_scoring as scoring

    rng = np.random.default_rng(0)
    features = ["a", "b"]
    rows = pd.DataFrame(rng.normal(size=(12, 2)), columns=features).assign(row_id=range(12))
    rows = spark.createDataFrame(pd.concat([rows, rows[:4]]))
    protos = spark.createDataFrame(pd.DataFrame(rng.normal(size=(30, 2)), columns=features).assign(
        model_id=1, proto_id=range(30), weight=rng.normal(size=30)))
    own = Kernel("own", block_fn=lambda x, w: np.tanh(x @ w.T))
    for kernel in (kernel_by_name("RBF", sigma=0.7), own):
        found = []
        for limit in (1000, 5):
            monkeypatch.setattr(scoring, "MAX_BROADCAST_PROTOTYPES", limit)
            scores = kernel_scores(rows, protos, {1: kernel}, ["row_id"], features=features)
            pairs = scoring.model_kernel_pairs(rows, "row_id", protos, 1, kernel, features=features)
            found.append((scores.orderBy("row_id").toPandas()["score"], pairs.orderBy("row_id", "proto_id").toPandas()["k"]))
        for few, many in zip(*found):
            assert len(few) == len(many) and np.allclose(few, many, rtol=1e-10)


def made_up_rows(spark, n=60):
    """Rows made up for the tests: two features, of which the first tells the label most of the time."""
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(size=(n, 2)), columns=["a", "b"])
    return spark.createDataFrame(rows.assign(row_id=range(n), Crime=(rows["a"] + 0.3 * rows["b"] > 0).astype(int)))


def test_fold_scores_do_not_depend_on_the_number_of_prototypes(spark, monkeypatch):
    import sparkfit.operators.kernel_scoring as scoring

    found = []
    for limit in (200_000, 5):
        monkeypatch.setattr(scoring, "MAX_BROADCAST_PROTOTYPES", limit)
        found.append(K.kernel_cv_fold_areas(spark, f"{data_root()}/sf0.001").orderBy("model_id", "fold").toPandas())
    assert len(found[0]) and found[0].drop(columns="roc_area").equals(found[1].drop(columns="roc_area"))
    assert np.allclose(found[0]["roc_area"], found[1]["roc_area"], atol=1e-9)


def test_kernel_estimator_reports_every_stored_setting(spark):
    data_dir = f"{data_root()}/sf0.001"
    got = K.kernel_svm_estimator(spark, data_dir).toPandas().set_index("model_id").sort_index()
    models = K.stored_models(spark, data_dir)
    assert list(got.index) == sorted(models.index)
    known = got[models["kernel"].sort_index().isin(["linear", "RBF", "polynomial"])]
    assert (known["status"] == "ok").all() and (got.drop(known.index)["status"] == "unknown_kernel").all()
    assert got.drop(known.index)["rows"].isna().all()
    weights = K.kernel_svm_minibatch_fit(spark, data_dir).toPandas()
    assert known["n_prototypes"].astype(int).to_dict() == weights.groupby("model_id").size().to_dict()


def nested_column():
    from pyspark.sql import functions as F
    return F.struct(F.lit(1).alias("x"))


def test_fold_areas_average_to_the_cross_validated_area(spark):
    areas = K.kernel_cv_fold_areas(spark, f"{data_root()}/sf0.001").toPandas()
    whole = K.cross_validate_kernel_svm(spark, f"{data_root()}/sf0.001").toPandas().set_index("model_id")
    assert (areas.groupby("model_id")["fold"].nunique() == 5).all() and areas["roc_area"].between(0, 1).all()
    assert (areas["train_rows"] + areas["validation_rows"]).nunique() == 1
    assert np.allclose(areas.groupby("model_id")["roc_area"].mean(), whole["avg_roc"].sort_index())
    assert whole["best"].sum() == 1 and whole["avg_roc"].idxmax() == whole.index[whole["best"]][0]
