"""MLlib pipelines, grid-search helpers and model persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.plans import classifiers as C
from sparkfit.plans import preparation as prep
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def test_chained_stages_equal_stages_by_hand(spark, small):
    chained = {r["obs_id"]: r["scaled"] for r in C.fit_chained_stages(spark, small).collect()}
    by_hand = {r["obs_id"]: r["scaled"] for r in
               prep.standard_scale_features(spark, small).where(F.col("part") == "test").collect()}
    assert chained.keys() == by_hand.keys()
    for k, v in chained.items():
        assert np.allclose(v, by_hand[k], rtol=1e-12, atol=0)


def test_logistic_probability_is_the_sigmoid_of_the_margin(spark, small):
    train, test = C._train_test(spark, small)
    model = C.fit_pipeline(train, "logistic_regression")
    from pyspark.ml.functions import vector_to_array
    rows = model.transform(test).select(vector_to_array("rawPrediction")[1].alias("m"),
                                        vector_to_array("probability")[1].alias("p")).collect()
    for r in rows:
        assert r["p"] == pytest.approx(1 / (1 + np.exp(-r["m"])), rel=1e-9)


def test_coefficients_have_one_row_per_feature_and_an_intercept(spark, small):
    for job in (C.logistic_regression_fit, C.linear_svc_fit):
        terms = [r["term"] for r in job(spark, small).collect()]
        assert terms == [*C.CRIME_FEATURES, "intercept"]


def test_forest_is_reproducible_and_probabilities_are_valid(spark, small):
    a = {r["obs_id"]: r["probability"] for r in C.random_forest_fit(spark, small).collect()}
    b = {r["obs_id"]: r["probability"] for r in C.random_forest_fit(spark, small).collect()}
    assert a == b
    assert all(0.0 <= p <= 1.0 for p in a.values())


def test_holdout_areas_lie_in_the_unit_interval(spark, small):
    rows = C.holdout_logistic_regression(spark, small).collect()
    assert sorted(r["metric"] for r in rows) == ["areaUnderPR", "areaUnderROC"]
    assert all(0.0 <= r["value"] <= 1.0 for r in rows)


def test_forest_does_not_depend_on_partitions(spark, sf001):
    from sparkfit.plans.classifiers import class1_score, fit_pipeline, prepared
    from sparkfit.sources.tables import read_table

    train = prepared(read_table(spark, sf001, "crime_train")).where("obs_id % 4 = 0").cache()
    found = []
    for n in (5, 8):
        model = fit_pipeline(train.repartition(n), "random_forest", numTrees=5, maxDepth=3)
        found.append(model.transform(train).select("obs_id", class1_score("random_forest").alias("p")).orderBy("obs_id").toPandas())
    assert found[0].equals(found[1])


def test_csv_times_do_not_depend_on_the_session_zone(spark, tmp_path):
    from sparkfit.sources.tables import read_csv

    (tmp_path / "rows.csv").write_text("id,at\n1,2024-03-10T02:30:00\n2,2024-11-03T01:30:00\n")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = read_csv(spark, f"file://{tmp_path}/rows.csv").selectExpr("cast(at as string) at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["at"] for r in rows] == ["2024-03-10 02:30:00", "2024-11-03 01:30:00"]
