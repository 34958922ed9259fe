"""Feature preparation: folds, vectors, the scaler's statistics and scaling by training deviation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sparkfit.functions.hashing import hash_bucket
from sparkfit.schema import CRIME_FEATURES, CRIME_ID, NUM_FOLDS


def as_double(df: DataFrame, name: str) -> Column:
    """Feature value as a double; booleans become 1.0 / 0.0."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, BooleanType):
        return F.when(col, 1.0).when(~col, 0.0)
    return col.cast("double")


def feature_array(df: DataFrame, features: list[str] = CRIME_FEATURES) -> Column:
    """The features as one array<double>, in the given order."""
    return F.array(*[as_double(df, n) for n in features])


def with_fold(df: DataFrame, key: str = CRIME_ID, folds: int = NUM_FOLDS, name: str = "fold") -> DataFrame:
    """fold = h('fold', key) mod folds, independent of partitioning, order and engine."""
    return df.withColumn(name, hash_bucket("fold", F.col(key), folds).cast("int"))


def feature_moments(df: DataFrame, features: list[str] = CRIME_FEATURES, keys: list[str] | None = None) -> DataFrame:
    """Long table of (keys..., feature, n, mean, m2) where m2 is the sum of squared deviations.

    One pass with partial aggregation; the result has one row per key and feature.
    """
    keys = list(keys or [])
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in features:
        v = as_double(df, name)
        aggs += [F.avg(v).alias(f"mean__{name}"), F.var_samp(v).alias(f"var__{name}")]
    wide = df.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"mean__{name}").alias("mean"),
                 F.col(f"var__{name}").alias("var")) for name in features])).alias("s"))
    return long.select(*keys, "s.feature", "n", "s.mean",
                       (F.coalesce(F.col("s.var"), F.lit(0.0)) * (F.col("n") - 1)).alias("m2"))


def feature_stddev(df: DataFrame, features: list[str] = CRIME_FEATURES) -> DataFrame:
    """(feature, n, mean, stddev): sample deviation (n - 1); 0 for a constant feature, null when n < 2."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in features:
        v = as_double(df, name)
        aggs += [F.avg(v).alias(f"mean__{name}"), F.stddev_samp(v).alias(f"sd__{name}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col("n"), F.col(f"mean__{name}").alias("mean"),
                 F.col(f"sd__{name}").alias("stddev")) for name in features])).alias("s")).select("s.*")


def complement_stddev(df: DataFrame, features: list[str] = CRIME_FEATURES, fold: str = "fold",
                      folds: int = NUM_FOLDS) -> DataFrame:
    """Per fold k and feature: n and sample deviation over the rows outside fold k.

    Each fold is summarised once (count, mean, squared deviations) and the summaries of
    the other folds are pooled exactly, so the data is read once rather than once per fold.
    """
    per_fold = feature_moments(df, features, keys=[fold])
    spread = per_fold.select(
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda k: k != F.col(fold))).alias("target"),
        "feature", "n", "mean", "m2")
    pooled_mean = spread.groupBy("target", "feature").agg(
        F.sum("n").alias("n_all"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean_all"))
    pooled = (spread.join(pooled_mean, ["target", "feature"])
              .groupBy("target", "feature")
              .agg(F.first("n_all").alias("n"),
                   F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("mean_all")) ** 2).alias("m2")))
    return pooled.select(
        F.col("target").cast("int").alias("fold"), "feature", F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1))).alias("stddev"))


def fitted_stddev(df: DataFrame, features: list[str] = CRIME_FEATURES) -> dict[str, float]:
    """Training deviations of the features, as plain numbers (the fitted half of the scaler)."""
    row = df.agg(*[F.stddev_samp(as_double(df, n)).alias(n) for n in features]).first()
    return {n: (row[n] if row[n] is not None else 0.0) for n in features}


def scaled_array(df: DataFrame, stddev: dict[str, float], features: list[str] = CRIME_FEATURES) -> Column:
    """value / s for each feature, 0.0 where s is 0 (no centring)."""
    return F.array(*[(as_double(df, n) / F.lit(stddev[n])) if stddev[n] != 0 else F.lit(0.0)
                     for n in features])
