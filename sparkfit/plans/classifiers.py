"""MLlib classifiers on the crime tables: assemble, scale by training deviation, classify.

Features are the ten crime columns matched by name (booleans as 1.0/0.0); usable rows have a
0/1 label and complete features, one per obs_id. The scaler divides by the sample deviation
of the training rows without centring, so a constant feature becomes 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.curves import exact_areas
from sparkfit.operators.features import as_double
from sparkfit.operators.linear_fits import LinearModel
from sparkfit.operators.validation import usable_rows
from sparkfit.schema import CRIME_FEATURES, CRIME_ID, LABEL
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table

RAW = "raw_features"
FEATURES = "features"


def prepared(df: DataFrame, checked: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Usable rows as (obs_id, ten double features, label double, Crime), and the columns to ``carry``.

    Rows that are ``checked`` already hold one usable row per id and are not deduplicated again.
    """
    u = df if checked else usable_rows(df)
    return u.select(CRIME_ID, *[as_double(u, c).alias(c) for c in CRIME_FEATURES],
                    F.col(LABEL).cast("double").alias("label"), F.col(LABEL).cast("int").alias(LABEL), *(carry or []))


def feature_stages() -> list:
    return [VectorAssembler(inputCols=list(CRIME_FEATURES), outputCol=RAW, handleInvalid="error"),
            StandardScaler(inputCol=RAW, outputCol=FEATURES, withMean=False, withStd=True)]


def logistic_regression(**params) -> LogisticRegression:
    """Binomial logistic regression with intercept; defaults are the fixed settings (0.1, 0.1)."""
    return LogisticRegression(featuresCol=FEATURES, labelCol="label", family="binomial",
                              **{"regParam": 0.1, "elasticNetParam": 0.1, **params})


def linear_svc(**params) -> LinearSVC:
    """Linear SVM (hinge loss, ridge penalty, intercept); defaults regParam 0.01, 100 iterations."""
    return LinearSVC(featuresCol=FEATURES, labelCol="label", **{"regParam": 0.01, "maxIter": 100, **params})


def random_forest(**params) -> RandomForestClassifier:
    """Random forest (Gini); defaults 80 trees of depth 2, seed 42."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol="label", impurity="gini",
                                  **{"numTrees": 80, "maxDepth": 2, "seed": 42, **params})


CLASSIFIERS = {"logistic_regression": logistic_regression, "linear_svc": linear_svc,
               "random_forest": random_forest}


def pipeline(classifier) -> Pipeline:
    return Pipeline(stages=[*feature_stages(), classifier])


def class1_score(model_name: str) -> Column:
    """The class-1 score used for ranking: probability for the forest, the margin otherwise."""
    if model_name == "random_forest":
        return vector_to_array("probability")[1]
    return vector_to_array("rawPrediction")[1]


def raw_weights(model: PipelineModel) -> LinearModel:
    """A fitted linear pipeline's weights of the features as they are, before scaling."""
    deviations, linear = model.stages[1].std.toArray(), model.stages[-1]
    scaled = linear.coefficients.toArray()
    return LinearModel(np.divide(scaled, deviations, out=np.zeros_like(scaled), where=deviations > 0), float(linear.intercept))


def coefficient_table(spark: SparkSession, model) -> DataFrame:
    """(term, coefficient) for a fitted linear model: one row per feature and the intercept."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    rows = list(zip(CRIME_FEATURES, coefs)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return prepared(read_table(spark, data_dir, "crime_train")), prepared(read_table(spark, data_dir, "crime_test"))


# Rows of a forest's training table that one task holds.
FOREST_TASK_ROWS = 50_000


def in_fixed_order(train: DataFrame) -> DataFrame:
    """The rows dealt out and sorted by id, into a number of partitions that depends on their count alone.

    A forest draws its bootstrap samples by partition and position, so only a fixed layout gives the
    same forest for the same seed and rows.
    """
    partitions = max(8, -(-train.count() // FOREST_TASK_ROWS))
    return train.repartition(partitions, CRIME_ID).sortWithinPartitions(CRIME_ID)


def fit_pipeline(train: DataFrame, model_name: str, **params) -> PipelineModel:
    if model_name == "random_forest":
        train = in_fixed_order(train)
    return pipeline(CLASSIFIERS[model_name](**params)).fit(train)


def _fit_and_save(spark, data_dir, model_name, out_dir, **params) -> PipelineModel:
    train = prepared(read_table(spark, data_dir, "crime_train"))
    model = fit_pipeline(train, model_name, **params)
    model.save(out_dir or fresh_dir(spark, model_name))
    return model


def logistic_regression_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients (on scaled features) and intercept of the fixed logistic regression; model saved."""
    model = _fit_and_save(spark, data_dir, "logistic_regression", out_dir)
    return coefficient_table(spark, model.stages[-1])


def linear_svc_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients (on scaled features) and intercept of the fixed linear SVM; model saved."""
    model = _fit_and_save(spark, data_dir, "linear_svc", out_dir)
    return coefficient_table(spark, model.stages[-1])


def random_forest_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold-out class-1 probability and class of the fixed random forest; model saved."""
    model = _fit_and_save(spark, data_dir, "random_forest", out_dir)
    test = prepared(read_table(spark, data_dir, "crime_test"))
    p = vector_to_array("probability")[1]
    return model.transform(test).select(CRIME_ID, p.alias("probability"),
                                        (p > 0.5).cast("int").alias("prediction"), LABEL)


def fit_chained_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble, scale and logistic regression fitted as one model on train, applied to test."""
    train, test = _train_test(spark, data_dir)
    model = fit_pipeline(train, "logistic_regression")
    p = vector_to_array("probability")[1]
    return model.transform(test).select(CRIME_ID, vector_to_array(FEATURES).alias("scaled"),
                                        p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def area_rows(scored: DataFrame, model_name: str) -> DataFrame:
    """(model, metric, value) rows of exact ROC and PR areas of a scored test table."""
    areas = exact_areas(scored.select("score", F.col(LABEL).alias("label")), [])
    return areas.select(F.lit(model_name).alias("model"), F.explode(F.array(
        F.struct(F.lit("areaUnderROC").alias("metric"), F.col("areaUnderROC").alias("value")),
        F.struct(F.lit("areaUnderPR").alias("metric"), F.col("areaUnderPR").alias("value")))).alias("m")) \
        .select("model", "m.metric", "m.value")


def scored_test(model: PipelineModel, test: DataFrame, model_name: str) -> DataFrame:
    return model.transform(test).select(CRIME_ID, class1_score(model_name).alias("score"), LABEL)


def holdout_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test ROC and PR areas of the fixed logistic regression fitted on all usable train rows."""
    train, test = _train_test(spark, data_dir)
    model = fit_pipeline(train, "logistic_regression")
    return area_rows(scored_test(model, test, "logistic_regression"), "logistic_regression")


def compare_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test ROC and PR areas of the three fixed-setting classifiers, side by side; writes the table."""
    out_dir = out_dir or fresh_dir(spark, "compare_classifiers")
    train, test = _train_test(spark, data_dir)
    train = train.cache()
    out = None
    for name in CLASSIFIERS:
        part = area_rows(scored_test(fit_pipeline(train, name), test, name), name)
        out = part if out is None else out.unionByName(part)
    out.write.parquet(out_dir)
    train.unpersist()
    return spark.read.parquet(out_dir)


def score_with_saved_model(spark: SparkSession, model_path: str, test: DataFrame, out_path: str) -> DataFrame:
    """Load a saved pipeline, score the usable test rows and write (obs_id, probability, prediction, Crime)."""
    model = PipelineModel.load(model_path)
    p = vector_to_array("probability")[1]
    model.transform(test).select(CRIME_ID, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"),
                                 LABEL).write.parquet(out_path)
    return spark.read.parquet(out_path)


def score_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the hold-out logistic pipeline, then load it from its path and score crime_test."""
    out_dir = out_dir or fresh_dir(spark, "score_saved_model")
    train, test = _train_test(spark, data_dir)
    fit_pipeline(train, "logistic_regression").save(f"{out_dir}/model")
    return score_with_saved_model(spark, f"{out_dir}/model", test, f"{out_dir}/scores")
