"""Binary-classification evaluation over scored rows: curves, exact and binned areas, counts, residuals.

Every metric is keyed (by model, fold, grid point...) so one pass evaluates many models.
Tied scores form one curve point. Curves are built by aggregating rows to one row per
(key, distinct score) with map-side partial aggregation, then taking running totals
in descending score order without gathering a key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.operators.running import running_totals, stable_checkpoint
from sparkfit.operators.validation import dedupe, valid_label
from sparkfit.schema import CRIME_ID, DECISION_POINTS, LABEL

ALL = "_all"


def signed(label: Column) -> Column:
    """0/1 label to -1/+1."""
    return (label * 2 - 1).cast("int")


def evaluation_rows(scored: DataFrame, test: DataFrame, also: list[str] | None = None) -> DataFrame:
    """One row per distinct (model, obs_id) with a non-null score and a 0/1 test label.

    Columns: model, obs_id, score, label (0/1), y (-1/+1), and those of ``test`` named in ``also``. Copies of a score row collapse within
    each task before they are shuffled, so a row repeated very often never reaches the join.
    """
    labels = dedupe(test.where(valid_label()).select(CRIME_ID, F.col(LABEL).alias("label"), *(also or [])), CRIME_ID)
    scores = dedupe(scored.where(F.col("score").isNotNull()).select("model", CRIME_ID, "score"), ["model", CRIME_ID])
    rows = scores.join(labels, CRIME_ID, "inner")
    return rows.select("model", CRIME_ID, "score", "label", signed(F.col("label")).alias("y"), *(also or []))


def _keys_or_all(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def curve_points(rows: DataFrame, keys: list[str], score: str = "score", label: str = "label", weight: Column | int = 1) -> DataFrame:
    """One row per key and distinct score, in descending-score cumulative form. A row stands for ``weight`` equal ones.

    Columns: keys, threshold, pos, neg (rows at that score), tp, fp (rows scoring at or
    above it), rank (1-based position of the score), P, N (key totals), D (distinct scores).
    """
    rows, keys = _keys_or_all(rows, keys)
    counts = (rows.groupBy(*keys, F.col(score).alias("threshold"))
              .agg(F.sum(F.col(label) * weight).cast("bigint").alias("pos"),
                   F.sum((1 - F.col(label)) * weight).cast("bigint").alias("neg")))
    totals = running_totals(counts, "threshold", {"tp": F.col("pos"), "fp": F.col("neg"), "rank": F.lit(1).cast("bigint")},
                            keys=keys, descending=True, prefix="")
    return totals.withColumnsRenamed({"all_tp": "P", "all_fp": "N", "all_rank": "D"})


def _roc_piece(tp: Column, pos: Column, neg: Column) -> Column:
    """Trapezoid between the previous curve point (tp - pos, fp - neg) and this one, times 2 * P * N.

    A whole number: pieces add up exactly in any order, so equal rankings have equal areas.
    """
    return neg.cast("decimal(19,0)") * (tp * 2 - pos).cast("decimal(19,0)")


def _pr_piece(tp: Column, fp: Column, pos: Column, neg: Column, P: Column, first: Column) -> Column:
    precision = F.try_divide(tp.cast("double"), tp + fp)
    prev_tp, prev_fp = tp - pos, fp - neg
    prev_precision = F.when(first, precision).otherwise(F.try_divide(prev_tp.cast("double"), prev_tp + prev_fp))
    return F.try_divide(pos.cast("double"), P) * (precision + prev_precision) / 2


def _areas(points: DataFrame, keys: list[str], first: Column) -> DataFrame:
    tp, fp, pos, neg, P, N = (F.col(c) for c in ("tp", "fp", "pos", "neg", "P", "N"))
    pieces = points.select(*keys, "P", "N",
                           _roc_piece(tp, pos, neg).alias("roc"),
                           _pr_piece(tp, fp, pos, neg, P, first).alias("pr"))
    summed = pieces.groupBy(*keys).agg(F.first("P").alias("P"), F.first("N").alias("N"),
                                       F.sum("roc").cast("double").alias("twice_roc"), F.sum("pr").alias("pr"))
    roc = F.try_divide(F.col("twice_roc"), F.col("P").cast("double") * F.col("N").cast("double") * 2)
    return summed.select(
        *keys,
        F.when(F.col("P") == 0, 0.0).when(F.col("N") == 0, 1.0).otherwise(roc).alias("areaUnderROC"),
        F.when(F.col("P") == 0, 0.0).when(F.col("N") == 0, 1.0).otherwise(F.col("pr")).alias("areaUnderPR"))


def exact_areas(rows: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC and PR areas per key (ties one point, trapezoids; PR starts at the first precision).

    No negatives gives 1.0 for both, no positives 0.0.
    """
    points = curve_points(rows, keys, score, label)
    out_keys = keys or [ALL]
    out = _areas(points, out_keys, F.col("rank") == 1)
    return out if keys else out.drop(ALL)


def binned_areas(rows: DataFrame, keys: list[str], num_bins: int = 1000,
                 score: str = "score", label: str = "label") -> DataFrame:
    """ROC and PR areas from a curve cut down to at most ``num_bins`` points per key.

    Consecutive distinct scores (descending) are merged into bins of ``D / num_bins`` scores,
    rounded up; with up to ``num_bins`` distinct scores the curve is exact.
    """
    points = curve_points(rows, keys, score, label)
    out_keys = keys or [ALL]
    binned = points.withColumn("bin", F.floor((F.col("rank") - 1) / F.ceil(F.col("D") / num_bins)))
    # The cumulative counts at a bin's end are the largest in the bin, and the bin's own counts
    # give the previous point.
    bins = binned.groupBy(*out_keys, "bin").agg(
        F.max("tp").alias("tp"), F.max("fp").alias("fp"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    out = _areas(bins, out_keys, F.col("bin") == 0)
    return out if keys else out.drop(ALL)


def area_differences(rows: DataFrame, id_col: str = CRIME_ID) -> DataFrame:
    """ROC areas of every two models on the rows that both score, their difference and its standard error.

    ``rows(model, id, score, label)`` holds one row per model and id. The placement of a positive is the share of
    negatives below it, that of a negative the share of positives above it, ties counting half; how the two models'
    placements differ from row to row gives the standard error (DeLong's method). Placements are kept as whole numbers of
    half rows, so models that rank alike differ by exactly 0. The error is null with fewer than two rows of a class.
    """
    scores = F.array_sort(F.collect_list(F.struct("model", "score")))
    pairs = F.flatten(F.transform("scores", lambda a: F.transform(
        F.filter("scores", lambda b: b["model"] > a["model"]),
        lambda b: F.struct(a["model"].alias("model_a"), b["model"].alias("model_b"), a["score"].alias("score_a"), b["score"].alias("score_b")))))
    pair = ["model_a", "model_b"]
    alike = [*pair, "label", "score_a", "score_b"]  # rows equal in these are counted, not kept
    cells = stable_checkpoint(rows.groupBy(id_col).agg(F.first("label").alias("label"), scores.alias("scores"))
                              .select("label", F.inline(pairs)).groupBy(*alike).agg(F.count("*").alias("n")))

    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("score")) for side in "ab"))
    points = curve_points(cells.select(*pair, "label", "n", F.inline(sides)), [*pair, "side"], weight=F.col("n"))
    placed = cells
    for side in "ab":
        placed = placed.join(points.where(F.col("side") == side).select(
            *pair, F.col("threshold").alias(f"score_{side}"), ((F.col("N") - F.col("fp")) * 2 + F.col("neg")).alias(f"below_{side}"),
            (F.col("tp") * 2 - F.col("pos")).alias(f"above_{side}")), [*pair, f"score_{side}"])

    whole = "decimal(19,0)"
    positive, n = F.col("label") == 1, F.col("n").cast(whole)
    gap = F.when(positive, F.col("below_a") - F.col("below_b")).otherwise(F.col("above_a") - F.col("above_b"))
    by_class = placed.withColumn("gap", gap.cast(whole)).groupBy(*pair, "label").agg(
        F.sum("n").alias("rows"), F.min("gap").alias("least"), F.sum(n * F.col("gap")).alias("sum"), F.sum(n * (F.col("gap") * F.col("gap"))).alias("squares"),
        F.sum(n * F.col("below_a")).alias("a"), F.sum(n * F.col("below_b")).alias("b"))
    # Sums of gaps above the least one: exactly 0 if all gaps are equal.
    above, above_squares = (x.cast("double") for x in (
        F.col("sum") - F.col("rows") * F.col("least"),
        F.col("squares") - F.col("least") * F.col("sum") * 2 + F.col("rows") * (F.col("least") * F.col("least"))))
    spread = by_class.withColumn("variance", F.when(F.col("rows") > 1, (above_squares - above * above / F.col("rows")) / (F.col("rows") - 1)))
    both = spread.groupBy(*pair).agg(*(F.max(F.when(F.col("label") == label, F.col(c))).alias(f"{c}_{label}")
                                       for label in (0, 1) for c in ("rows", "variance", "a", "b"))).where("rows_0 > 0 and rows_1 > 0")
    neg, pos = F.col("rows_0").cast("double"), F.col("rows_1").cast("double")
    halves = neg * pos * 2
    error = F.sqrt(F.col("variance_1") / (neg * neg * pos * 4) + F.col("variance_0") / (pos * pos * neg * 4))
    return both.select(
        *pair, (F.col("rows_0") + F.col("rows_1")).alias("rows"), (F.col("a_1").cast("double") / halves).alias("area_a"),
        (F.col("b_1").cast("double") / halves).alias("area_b"), ((F.col("a_1") - F.col("b_1")).cast("double") / halves).alias("difference"),
        error.alias("std_error")).withColumn("z", F.try_divide("difference", "std_error"))


def roc_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    p = curve_points(rows, keys)
    return p.select(*keys, "threshold", "tp", "fp",
                    F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                    F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))


def pr_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    p = curve_points(rows, keys)
    return p.select(*keys, "threshold", "tp", "fp",
                    F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
                    F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"))


def decision_point(model: Column) -> Column:
    """Score above which a stored model predicts class 1 (margins 0, vote shares 0.5)."""
    expr = None
    for name, point in DECISION_POINTS.items():
        expr = (F.when(model == name, F.lit(point)) if expr is None
                else expr.when(model == name, F.lit(point)))
    return expr.otherwise(F.lit(0.0))


def confusion_counts(rows: DataFrame, keys: list[str], predicted: Column, label: str = "label") -> DataFrame:
    lab = F.col(label)
    return rows.groupBy(*keys).agg(
        F.sum((predicted & (lab == 1)).cast("bigint")).alias("tp"),
        F.sum((predicted & (lab == 0)).cast("bigint")).alias("fp"),
        F.sum((~predicted & (lab == 0)).cast("bigint")).alias("tn"),
        F.sum((~predicted & (lab == 1)).cast("bigint")).alias("fn"))


def residual_metrics(rows: DataFrame, keys: list[str], score: str = "score", y: str = "y") -> DataFrame:
    """rows, mean and sum of score - y, mean squared error and zero-one loss (y * score <= 0)."""
    resid = F.col(score) - F.col(y)
    err = (F.col(y) * F.col(score) <= 0).cast("bigint")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(resid).alias("mean_residual"),
        F.sum(resid).alias("sum_residual"),
        F.avg(resid * resid).alias("mean_squared_error"),
        F.sum(err).alias("errors"),
        F.avg(err.cast("double")).alias("zero_one_loss"),
        F.sum((F.col(y) == 1).cast("bigint")).alias("positives"))
