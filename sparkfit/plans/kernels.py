"""Jobs over the stored kernel models (svm_models, svm_prototypes) and the kernel tables.

Kernel values, scores and Gram matrices for stored models, and training of kernel SVMs on
kernel_train by hashed stochastic steps. The settings table is small by nature (one row per
model), so it is read to the driver to bind kernels; the prototype sets are shipped to tasks
only after their size is checked.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.hashing import hash_bucket
from sparkfit.functions.kernels import LAPLACIAN, SQUARED_DISTANCE, Kernel, kernel_by_name
from sparkfit.operators.curves import exact_areas, residual_metrics, signed
from sparkfit.operators.kernel_model import KernelSVM, KernelSVMModel
from sparkfit.operators.kernel_scoring import kernel_scores, kernel_scores_by_fold, model_kernel_pairs
from sparkfit.operators.kernel_svm import SvmSettings, fit_fold_weights, fit_weights
from sparkfit.operators.sampling import PREFIX_SIZES, nested_prefixes
from sparkfit.operators.validation import complete_kernel_rows, dedupe
from sparkfit.plans.preparation import KERNEL_COMPLETE_SQL, label_coding, signed_label_column
from sparkfit.schema import KERNEL_FEATURES, KERNEL_ID, KNOWN_KERNELS, LABEL
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table, table_path


# ---------------------------------------------------------------- stored models

def stored_models(spark: SparkSession, data_dir: str) -> pd.DataFrame:
    """The model settings table (one row per model) on the driver."""
    return read_table(spark, data_dir, "svm_models").toPandas().set_index("model_id", drop=False)


def _num(v):
    return None if v is None or pd.isna(v) else v


def bind_kernel(row) -> Kernel:
    """Kernel of a stored model row; unknown names raise ValueError naming the model."""
    try:
        return kernel_by_name(row["kernel"], _num(row["sigma"]), _num(row["degree"]), _num(row["offset"]))
    except ValueError as err:
        raise ValueError(f"model {int(row['model_id'])}: {err}") from None


def known_kernels(models: pd.DataFrame) -> dict[int, Kernel]:
    return {int(m): bind_kernel(r) for m, r in models.iterrows() if r["kernel"] in KNOWN_KERNELS}


def known_settings(models: pd.DataFrame) -> dict[int, SvmSettings]:
    return {int(m): SvmSettings(bind_kernel(r), int(r["T"]), float(r["l2reg"]), int(r["batch_size"]))
            for m, r in models.iterrows() if r["kernel"] in KNOWN_KERNELS}


def usable_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_kernel_rows(read_table(spark, data_dir, "kernel_test"))


def _prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "svm_prototypes")


def _pairs_for_model(spark, data_dir, model_id: int, kernel: Kernel, value: str = "k") -> DataFrame:
    return model_kernel_pairs(usable_test_rows(spark, data_dir), KERNEL_ID, _prototypes(spark, data_dir), model_id, kernel, value)


# ---------------------------------------------------------------- kernel values

def linear_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """<w, x> between every usable kernel_test row and every prototype of stored model 2."""
    return _pairs_for_model(spark, data_dir, 2, kernel_by_name("linear"))


def polynomial_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """(offset + <w, x>)^degree with model 3's parameters, against model 3's prototypes."""
    row = stored_models(spark, data_dir).loc[3]
    return _pairs_for_model(spark, data_dir, 3, kernel_by_name("polynomial", degree=row["degree"],
                                                                offset=row["offset"]))


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """||w - x||^2 between usable kernel_test rows and model 1's prototypes."""
    return _pairs_for_model(spark, data_dir, 1, SQUARED_DISTANCE, "d2")


def rbf_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """exp(-||w - x||^2 / (2 sigma^2)) with model 1's sigma, against model 1's prototypes."""
    row = stored_models(spark, data_dir).loc[1]
    return _pairs_for_model(spark, data_dir, 1, kernel_by_name("RBF", sigma=row["sigma"]))


def cross_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full kernel matrix of model 4 (kernel as named in svm_models) as a long table."""
    row = stored_models(spark, data_dir).loc[4]
    return _pairs_for_model(spark, data_dir, 4, bind_kernel(row))


_DOT = " + ".join(f"t.{c} * p.{c}" for c in KERNEL_FEATURES)
_D2 = " + ".join(f"(p.{c} - t.{c}) * (p.{c} - t.{c})" for c in KERNEL_FEATURES)
_ABS = " + ".join(f"abs(p.{c} - t.{c})" for c in KERNEL_FEATURES)
_T_COMPLETE = " AND ".join(f"t.{c} IS NOT NULL AND NOT isnan(t.{c})" for c in KERNEL_FEATURES)


def _pairs_sql(expr: str, model_id: int, value: str = "k") -> str:
    return (f"SELECT t.row_id, p.proto_id, {expr} AS {value} FROM kernel_test t "
            f"JOIN svm_prototypes p ON p.model_id = {model_id} WHERE {_T_COMPLETE}")


LINEAR_KERNEL_SQL = _pairs_sql(f"({_DOT})", 2)
POLYNOMIAL_KERNEL_SQL = _pairs_sql(
    f"pow((SELECT \"offset\" FROM svm_models WHERE model_id = 3) + ({_DOT}), "
    f"(SELECT degree FROM svm_models WHERE model_id = 3))", 3)
SQUARED_DISTANCE_SQL = _pairs_sql(f"({_D2})", 1, "d2")
RBF_KERNEL_SQL = _pairs_sql(f"exp(-({_D2}) / (2 * pow((SELECT sigma FROM svm_models WHERE model_id = 1), 2)))", 1)
CROSS_KERNEL_SQL = _pairs_sql(f"exp(-({_D2}) / (2 * pow((SELECT sigma FROM svm_models WHERE model_id = 4), 2)))", 4)


def kernel_by_name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's kernel name resolved: status and the parameters the kernel binds."""
    m = read_table(spark, data_dir, "svm_models")
    k = F.col("kernel")
    known = k.isin(*KNOWN_KERNELS)
    return m.select(
        "model_id", "kernel", F.when(known, "ok").otherwise("unknown_kernel").alias("status"),
        F.when(k == "RBF", F.col("sigma")).cast("double").alias("sigma"),
        F.when(k == "polynomial", F.col("degree")).cast("int").alias("degree"),
        F.when(k == "polynomial", F.col("offset")).cast("double").alias("offset"))


KERNEL_BY_NAME_SQL = """
SELECT model_id, kernel, CASE WHEN kernel IN ('linear', 'RBF', 'polynomial') THEN 'ok' ELSE 'unknown_kernel' END AS status,
  CASE WHEN kernel = 'RBF' THEN sigma END::DOUBLE AS sigma, CASE WHEN kernel = 'polynomial' THEN degree END::INTEGER AS degree,
  CASE WHEN kernel = 'polynomial' THEN "offset" END::DOUBLE AS "offset" FROM svm_models
"""


def prototype_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper triangle (with diagonal) of each known model's kernel matrix over its own prototypes."""
    protos = _prototypes(spark, data_dir)
    kernels = known_kernels(stored_models(spark, data_dir))
    out = None
    for model_id, kernel in kernels.items():
        own = protos.where(F.col("model_id") == model_id).withColumnRenamed("proto_id", "left_id")
        part = (model_kernel_pairs(own, "left_id", protos, model_id, kernel, upper_triangle=True, right_name="right_id")
                .select(F.lit(model_id).cast("int").alias("model_id"), "left_id", "right_id", "k"))
        out = part if out is None else out.unionByName(part)
    return out


_A_DOT = " + ".join(f"a.{c} * b.{c}" for c in KERNEL_FEATURES)
_A_D2 = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in KERNEL_FEATURES)
PROTOTYPE_GRAM_MATRIX_SQL = f"""
SELECT a.model_id, a.proto_id AS left_id, b.proto_id AS right_id,
  CASE m.kernel WHEN 'linear' THEN ({_A_DOT}) WHEN 'polynomial' THEN pow(m."offset" + ({_A_DOT}), m.degree)
    ELSE exp(-({_A_D2}) / (2 * m.sigma * m.sigma)) END AS k
FROM svm_prototypes a JOIN svm_prototypes b ON a.model_id = b.model_id AND a.proto_id <= b.proto_id
JOIN svm_models m ON m.model_id = a.model_id WHERE m.kernel IN ('linear', 'RBF', 'polynomial')
"""


# ---------------------------------------------------------------- scores of stored models

def decision_scores(spark: SparkSession, data_dir: str, model_ids: list[int] | None = None) -> DataFrame:
    """(model_id, row_id, score, prediction, Crime) for usable kernel_test rows and known models."""
    kernels = known_kernels(stored_models(spark, data_dir))
    if model_ids is not None:
        kernels = {m: kernels[m] for m in model_ids}
    scored = kernel_scores(usable_test_rows(spark, data_dir), _prototypes(spark, data_dir), kernels,
                           [KERNEL_ID], carry=[LABEL])
    return scored.select("model_id", KERNEL_ID, "score", (F.col("score") > 0).cast("int").alias("prediction"), LABEL)


def kernel_decision_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score usable kernel_test rows with every known stored model; writes the scores table."""
    out_dir = out_dir or fresh_dir(spark, "kernel_decision_scores")
    decision_scores(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


_KERNEL_VALUE_SQL = f"""CASE m.kernel WHEN 'linear' THEN ({_DOT}) WHEN 'polynomial' THEN pow(m."offset" + ({_DOT}), m.degree)
    ELSE exp(-({_D2}) / (2 * m.sigma * m.sigma)) END"""
KERNEL_DECISION_SCORES_SQL = f"""
SELECT m.model_id, t.row_id, sum(p.weight * {_KERNEL_VALUE_SQL}) AS score,
  (sum(p.weight * {_KERNEL_VALUE_SQL}) > 0)::INTEGER AS prediction, any_value(t.Crime) AS Crime
FROM kernel_test t JOIN svm_prototypes p ON TRUE JOIN svm_models m ON m.model_id = p.model_id
WHERE m.kernel IN ('linear', 'RBF', 'polynomial') AND {_T_COMPLETE}
GROUP BY m.model_id, t.row_id
"""


def custom_kernel(spark: SparkSession, data_dir: str, kernel: Kernel = LAPLACIAN) -> DataFrame:
    """Score usable kernel_test rows with model 2's prototypes and weights under a supplied kernel."""
    scored = kernel_scores(usable_test_rows(spark, data_dir), _prototypes(spark, data_dir), {2: kernel}, [KERNEL_ID])
    return scored.select(KERNEL_ID, "score", (F.col("score") > 0).cast("int").alias("prediction"))


CUSTOM_KERNEL_SQL = f"""
SELECT t.row_id, sum(p.weight * exp(-({_ABS}))) AS score, (sum(p.weight * exp(-({_ABS}))) > 0)::INTEGER AS prediction
FROM kernel_test t JOIN svm_prototypes p ON p.model_id = 2 WHERE {_T_COMPLETE} GROUP BY t.row_id
"""


def linear_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One explicit coefficient per feature for each stored linear-kernel model."""
    models = read_table(spark, data_dir, "svm_models").where(F.col("kernel") == "linear").select("model_id")
    protos = _prototypes(spark, data_dir).join(F.broadcast(models), "model_id", "left_semi")
    wide = protos.groupBy("model_id").agg(*[F.sum(F.col("weight") * F.col(c)).alias(c) for c in KERNEL_FEATURES])
    return wide.select("model_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("coefficient")) for c in KERNEL_FEATURES])).alias("w")) \
        .select("model_id", "w.feature", "w.coefficient")


LINEAR_MODEL_WEIGHTS_SQL = """
WITH l AS (UNPIVOT (SELECT p.* FROM svm_prototypes p JOIN svm_models m USING (model_id) WHERE m.kernel = 'linear')
  ON ridership_z, exits_z, temp_z, precip_z, officers_z, prior_z, hour_sin, hour_cos INTO NAME feature VALUE v)
SELECT model_id, feature, sum(weight * v) AS coefficient FROM l GROUP BY model_id, feature
"""


def margin_violators(spark: SparkSession, data_dir: str) -> DataFrame:
    """kernel_train rows (one per row_id) that stored model 1 scores with y * f(x) < 1."""
    train = read_table(spark, data_dir, "kernel_train")
    coding = label_coding(train, "kernel_train")
    rows = dedupe(complete_kernel_rows(train), KERNEL_ID).withColumn("y", signed_label_column(coding))
    kernels = {1: known_kernels(stored_models(spark, data_dir))[1]}
    scored = kernel_scores(rows, _prototypes(spark, data_dir), kernels, [KERNEL_ID], carry=["y"])
    return (scored.select(KERNEL_ID, "y", "score", (F.col("y") * F.col("score")).alias("margin"))
            .where(F.col("margin") < 1))


MARGIN_VIOLATORS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (row_id) * FROM kernel_train t WHERE {_T_COMPLETE}),
s AS (SELECT t.row_id, any_value(t.Crime) AS y,
        sum(p.weight * exp(-({_D2}) / (2 * pow((SELECT sigma FROM svm_models WHERE model_id = 1), 2)))) AS score
      FROM t JOIN svm_prototypes p ON p.model_id = 1 GROUP BY t.row_id)
SELECT row_id, y, score, y * score AS margin FROM s WHERE y * score < 1
"""


def prefix_metrics(scored: DataFrame, sizes: list[int] = PREFIX_SIZES) -> DataFrame:
    """Residual metrics per (model_id, prefix_size) from scored rows carrying prefix_size and y."""
    return residual_metrics(scored, ["model_id", "prefix_size"], "score", "y").select(
        "model_id", F.col("prefix_size").cast("int"), "rows", "mean_residual", "sum_residual",
        "mean_squared_error", "zero_one_loss")


def kernel_prefix_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Residual, squared-error and zero-one metrics of every known model on nested test prefixes."""
    out_dir = out_dir or fresh_dir(spark, "kernel_prefix_report")
    test = usable_test_rows(spark, data_dir)
    coding = label_coding(read_table(spark, data_dir, "kernel_test"), "kernel_test")
    prefixed = nested_prefixes(test.withColumn("y", signed_label_column(coding)), KERNEL_ID)
    # Score each row once (in the largest prefix), then fan out to the prefixes holding it.
    largest = prefixed.groupBy(KERNEL_ID).agg(F.collect_list("prefix_size").alias("sizes"),
                                             *[F.first(c).alias(c) for c in [*KERNEL_FEATURES, "y"]])
    kernels = known_kernels(stored_models(spark, data_dir))
    scored = kernel_scores(largest, _prototypes(spark, data_dir), kernels, [KERNEL_ID], carry=["y", "sizes"])
    report = prefix_metrics(scored.withColumn("prefix_size", F.explode("sizes")))
    report.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


KERNEL_PREFIX_REPORT_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (ORDER BY row_id) AS rn FROM kernel_test WHERE {KERNEL_COMPLETE_SQL}),
s AS (SELECT m.model_id, t.row_id, any_value(t.rn) AS rn, any_value(2 * t.Crime - 1) AS y,
        sum(p.weight * {_KERNEL_VALUE_SQL}) AS score
      FROM t JOIN svm_prototypes p ON TRUE JOIN svm_models m ON m.model_id = p.model_id
      WHERE m.kernel IN ('linear', 'RBF', 'polynomial') GROUP BY m.model_id, t.row_id),
z AS (SELECT unnest([{', '.join(map(str, PREFIX_SIZES))}]) AS prefix_size)
SELECT s.model_id, z.prefix_size::INTEGER AS prefix_size, count(*) AS rows, avg(score - y) AS mean_residual,
  sum(score - y) AS sum_residual, avg((score - y) * (score - y)) AS mean_squared_error,
  avg((y * score <= 0)::INTEGER) AS zero_one_loss
FROM s JOIN z ON s.rn <= z.prefix_size GROUP BY s.model_id, z.prefix_size
"""


# ---------------------------------------------------------------- training

def _train_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    train = read_table(spark, data_dir, "kernel_train")
    return complete_kernel_rows(train), label_coding(train, "kernel_train")


def svm_parameters(row, own_kernels: dict[str, Callable] | None = None) -> dict[str, object]:
    """The ``KernelSVM`` parameters of a stored model row; ``own_kernels`` says which functions stand for which names."""
    own = (own_kernels or {}).get(row["kernel"])
    if own is None:
        bind_kernel(row)  # an unknown name or a missing parameter is an error here
    given = {"sigma": row["sigma"], "degree": row["degree"], "offset": row["offset"], "T": row["T"], "l2reg": row["l2reg"], "batchSize": row["batch_size"]}
    return {"kernel": own or row["kernel"]} | {name: float(value) for name, value in given.items() if _num(value) is not None}


def kernel_svm_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train stored model 1's settings on kernel_train; store and return (row_id, weight)."""
    out_dir = out_dir or fresh_dir(spark, "kernel_svm_fit")
    rows, _ = _train_rows(spark, data_dir)
    KernelSVM(**svm_parameters(stored_models(spark, data_dir).loc[1])).fit(rows).save(out_dir)
    return KernelSVMModel.load(out_dir).prototype_table(spark).select(KERNEL_ID, "weight")


def kernel_svm_minibatch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every known stored model (T, l2reg, batch_size) on kernel_train: (model_id, row_id, weight)."""
    rows, coding = _train_rows(spark, data_dir)
    settings = known_settings(stored_models(spark, data_dir))
    return fit_weights(rows, settings, signed_label_column(coding)).select("model_id", KERNEL_ID, "weight")


def kernel_svm_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, predict and score one kernel SVM per stored setting; unknown kernels get a status only."""
    stored = stored_models(spark, data_dir)
    known = [int(m) for m, row in stored.iterrows() if row["kernel"] in KNOWN_KERNELS]
    rows, _ = _train_rows(spark, data_dir)
    svm = KernelSVM()
    points = [{svm.getParam(name): value for name, value in svm_parameters(stored.loc[m]).items()} for m in known]
    models = {known[i]: model for i, model in svm.fitMultiple(rows, points)} if known else {}
    state = spark.createDataFrame([(int(m), "ok" if m in models else "unknown_kernel", models[m].n_prototypes if m in models else None)
                                   for m in stored.index], "model_id int, status string, n_prototypes long")

    test_coding = label_coding(read_table(spark, data_dir, "kernel_test"), "kernel_test")
    test = usable_test_rows(spark, data_dir).withColumn("y", signed_label_column(test_coding))
    scored = test.select("y", *[model.score().alias(f"score_{m}") for m, model in models.items()])
    each = F.array(*[F.struct(F.lit(m).alias("model_id"), F.col(f"score_{m}").alias("score")) for m in models]) if models else \
        F.array().cast("array<struct<model_id: int, score: double>>")
    metrics = residual_metrics(scored.select("y", F.inline(each)), ["model_id"])
    return (state.join(metrics, "model_id", "left")
            .select("model_id", "status", F.when(F.col("status") == "ok", F.coalesce("rows", F.lit(0))).alias("rows"),
                    "mean_residual", "mean_squared_error", "zero_one_loss", "n_prototypes"))


def fold_areas(rows: DataFrame, settings: dict[int, SvmSettings], y: Column) -> DataFrame:
    """Validation ROC area of every setting in each of five folds of complete ``rows``, with both sides' row counts."""
    weights = fit_fold_weights(rows, settings, y).cache()
    labelled = rows.select(KERNEL_ID, *KERNEL_FEATURES, y.alias("y"))
    # Score each fold's rows with the models trained without that fold.
    scored = kernel_scores_by_fold(labelled, weights, {m: s.kernel for m, s in settings.items()})
    areas = exact_areas(scored.withColumn("label", (F.col("y") > 0).cast("int")), ["model_id", "fold"])
    sizes = labelled.groupBy(hash_bucket("fold", F.col(KERNEL_ID), 5).cast("int").alias("fold")).agg(F.count("*").alias("validation_rows"))
    total = labelled.agg(F.count("*").alias("total"))
    return (areas.join(sizes, "fold").join(F.broadcast(total))
            .select(F.col("model_id").cast("int"), F.col("fold").cast("int"), (F.col("total") - F.col("validation_rows")).alias("train_rows"),
                    "validation_rows", F.col("areaUnderROC").alias("roc_area")))


def mean_areas(areas: DataFrame) -> DataFrame:
    """``(model_id, avg_roc, best)`` from fold areas: the highest mean is best, on ties that of the lowest model_id."""
    in_order = F.array_sort(F.collect_list(F.struct("fold", "roc_area")))  # equal areas then have equal means
    mean = F.aggregate(in_order, F.lit(0.0), lambda total, x: total + x["roc_area"]) / F.count("*")
    avg = areas.groupBy("model_id").agg(mean.alias("avg_roc"))
    best = avg.orderBy(F.desc("avg_roc"), "model_id").limit(1).select("model_id", F.lit(True).alias("best"))
    return (avg.join(best, "model_id", "left")
            .select(F.col("model_id").cast("int"), "avg_roc", F.coalesce(F.col("best"), F.lit(False)).alias("best")))


def kernel_cv_fold_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC area of every known stored setting in each of five folds, with both sides' row counts."""
    rows, coding = _train_rows(spark, data_dir)
    return fold_areas(rows, known_settings(stored_models(spark, data_dir)), signed_label_column(coding))


def cross_validate_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold validation ROC area of every known stored setting; the best one flagged."""
    return mean_areas(kernel_cv_fold_areas(spark, data_dir))


def tuned_kernel_workflow(spark: SparkSession, train_path: str, test_path: str, models_path: str, out_dir: str,
                          own_kernels: dict[str, Callable] | None = None) -> DataFrame:
    """Choose among stored settings by cross-validation, refit the winner on all complete rows, save it and report.

    ``models_path`` holds one row per setting. ``own_kernels`` maps kernel names found there to functions
    (X, W) that return the kernel matrix, in place of a known kernel or for a name that is not known; other settings
    with unknown names are passed over. The winner is saved as a pipeline under ``out_dir/model``, and what that
    pipeline scores after it is loaded again gives the metrics of the test table, written to ``out_dir/metrics``.
    Test labels play no part in the choice.
    """
    own_kernels = own_kernels or {}
    train, test = spark.read.parquet(train_path), spark.read.parquet(test_path)
    stored = spark.read.parquet(models_path).toPandas().set_index("model_id", drop=False)
    svms = {int(m): KernelSVM(**svm_parameters(row, own_kernels)) for m, row in stored.iterrows()
            if row["kernel"] in own_kernels or row["kernel"] in KNOWN_KERNELS}
    if not svms:
        raise ValueError("no stored setting has a known kernel")
    rows = complete_kernel_rows(train)
    areas = fold_areas(rows, {m: svm.settings() for m, svm in svms.items()}, signed_label_column(label_coding(train, "training table")))
    winner = mean_areas(areas).where("best").first()["model_id"]
    Pipeline(stages=[svms[winner]]).fit(rows).save(f"{out_dir}/model")

    usable = complete_kernel_rows(test).withColumn("y", signed_label_column(label_coding(test, "test table")))
    scored = PipelineModel.load(f"{out_dir}/model").transform(usable).select("score", "y", (F.col("y") > 0).cast("int").alias("label"))
    both = exact_areas(scored, []).join(F.broadcast(residual_metrics(scored, [])))
    metrics = both.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"))
        for name in ("areaUnderROC", "areaUnderPR", "mean_squared_error", "zero_one_loss")])).alias("m")).select("m.*")
    metrics.select(F.lit(winner).cast("int").alias("model_id"), F.lit(stored.loc[winner, "kernel"]).alias("kernel"), "metric", "value") \
        .write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def tuned_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best stored setting by cross-validation on kernel_train, with its metrics on kernel_test."""
    return tuned_kernel_workflow(spark, table_path(data_dir, "kernel_train"), table_path(data_dir, "kernel_test"),
                                 table_path(data_dir, "svm_models"), fresh_dir(spark, "tuned_kernel_svm"))
