"""How far the crime models can be trusted: what they rely on, how they forecast, and where they are off."""

from __future__ import annotations

import datetime
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.curves import exact_areas
from sparkfit.operators.linear_fits import LinearModel, LogisticFit, fit_logistic_models, linear_roc_areas
from sparkfit.operators.running import stable_checkpoint
from sparkfit.operators.sampling import with_next_row
from sparkfit.plans.classifiers import CLASSIFIERS, class1_score, fit_pipeline, prepared
from sparkfit.plans.tuning import FIT_TASK_ROWS
from sparkfit.schema import CRIME_FEATURES, CRIME_ID, LABEL
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table


def feature_importance(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """The ROC area on prepared ``test`` rows that each model loses when one feature's values are shuffled.

    Each row takes the feature's value from the next row in a hash order, so the shuffle is the same on every
    run. All features are shuffled in one pass, and every model scores the rows once per feature.
    """
    def variant(shuffled: str | None) -> F.Column:
        return F.struct(*(F.col(f"next.{c}" if c == shuffled else c).alias(c) for c in CRIME_FEATURES))

    shuffled = stable_checkpoint(with_next_row(test, CRIME_ID, CRIME_FEATURES))
    ranked = [(name, feature) for name in models for feature in (None, *CRIME_FEATURES)]

    def scored(rows: DataFrame) -> DataFrame:
        """(ranking, score, label) of every row, model and shuffled feature; ``ranking`` is a place in ``ranked``."""
        variants = rows.select("label", F.posexplode(F.array(variant(None), *map(variant, CRIME_FEATURES)))).select("label", "pos", "col.*")
        parts = [model.transform(variants).select((F.col("pos") + ranked.index((name, None))).alias("ranking"), class1_score(name).alias("score"), "label")
                 for name, model in models.items()]
        return reduce(DataFrame.unionByName, parts)

    count, own_score = shuffled.count(), LinearModel(np.ones(1), 0.0)
    some = scored(shuffled.sample(min(1.0, 20_000 / max(1, count)), seed=1))
    areas = dict(zip(ranked, linear_roc_areas(scored(shuffled), "ranking", ["score"], [(i, own_score) for i in range(len(ranked))], some=some)))
    return test.sparkSession.createDataFrame(
        [(name, feature, areas[name, None], area, areas[name, None] - area) for (name, feature), area in areas.items() if feature and count],
        "model string, feature string, roc_area double, shuffled_area double, importance double")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each classifier relies on each feature: hold-out ROC area with and without that feature's order."""
    train = prepared(read_table(spark, data_dir, "crime_train")).cache()
    # A linear SVM takes hundreds of passes, each with one task per partition.
    partitions = max(2 * spark.sparkContext.defaultParallelism, -(-train.count() // FIT_TASK_ROWS))
    models = {name: fit_pipeline(train.coalesce(partitions), name) for name in CLASSIFIERS}
    train.unpersist()
    return feature_importance(models, prepared(read_table(spark, data_dir, "crime_test")))


def backtest(rows: DataFrame) -> DataFrame:
    """Scores each calendar month of ``rows`` with a logistic regression trained on what was known before it began.

    A row is known in a month if it happened and was recorded before, so late records never help an earlier
    forecast. Rows are written once, and the regressions of all months are fitted together over them.
    Months whose training or own rows lack a class have counts, but no areas.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "backtest")
    month = lambda time: F.trunc(time.cast("date"), "month")
    known = month(F.greatest("window_start", "recorded_at"))  # never before the month it happened in
    rows = (prepared(rows, carry=["window_start", "recorded_at"]).withColumn("month_start", month(F.col("window_start")))
            .withColumn("known", known).drop("window_start", "recorded_at"))
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    # One row for each two months, so this stays small whatever the number of rows.
    counts = rows.groupBy("month_start", "known").agg(F.count("*").alias("rows"), F.sum(LABEL).alias("positives")).toPandas()

    def sides(start: datetime.date) -> list[tuple[int, int]]:
        return [(int(part["rows"].sum()), int(part["positives"].sum())) for part in (counts[counts["known"] < start], counts[counts["month_start"] == start])]

    months = {start: sides(start) for start in sorted(set(counts["month_start"]))}
    complete = [start for start, both in months.items() if all(0 < positives < n for n, positives in both)]

    table = spark.createDataFrame([(start, train[0], own[0]) for start, (train, own) in months.items()],
                                  "month_start date, train_rows long, test_rows long")
    if not complete:
        return table.withColumns({"roc_area": F.lit(None).cast("double"), "pr_area": F.lit(None).cast("double")})
    number = lambda day: day.year * 12 + day.month
    known_months = frozenset(map(number, counts["known"]))
    fits = [LogisticFit(frozenset(m for m in known_months if m < number(start)), 0.1, 0.1) for start in complete]
    models = fit_logistic_models(rows.withColumn("known", F.year("known") * 12 + F.month("known")), "known", CRIME_FEATURES, fits)
    weights = spark.createDataFrame([(start, model.coefficients.tolist(), model.intercept) for start, model in zip(complete, models)],
                                    "month_start date, weights array<double>, intercept double")
    score = sum((F.col(name) * F.col("weights")[j] for j, name in enumerate(CRIME_FEATURES)), F.col("intercept"))
    scored = rows.join(F.broadcast(weights), "month_start").select("month_start", score.alias("score"), F.col(LABEL).alias("label"))
    areas = exact_areas(scored, ["month_start"]).select("month_start", F.col("areaUnderROC").alias("roc_area"), F.col("areaUnderPR").alias("pr_area"))
    return table.join(areas, "month_start", "left")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the crime model would have forecast each month of crime_train."""
    return backtest(read_table(spark, data_dir, "crime_train"))


def station_expected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported incidents of every hold-out station beside those that the logistic regression expects."""
    model = fit_pipeline(prepared(read_table(spark, data_dir, "crime_train")), "logistic_regression")
    scored = model.transform(prepared(read_table(spark, data_dir, "crime_test"), carry=["station_id"]))
    return (scored.groupBy("station_id").agg(F.count("*").alias("rows"), F.sum(LABEL).alias("incidents"),
                                             F.sum(vector_to_array("probability")[1]).alias("expected_incidents"))
            .withColumn("ratio", F.col("incidents") / F.col("expected_incidents")))
