"""Row validation: usable rows, quarantine with a reason, and removal of repeated exports.

Copies of an id are identical rows, so validity is a property of the id; filters run
before deduplication so the shuffle only carries rows that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sparkfit.schema import CRIME_FEATURES, CRIME_ID, KERNEL_FEATURES, LABEL


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def any_missing(df: DataFrame, features: list[str]) -> Column:
    cond = F.lit(False)
    for name in features:
        cond = cond | _is_missing(df, name)
    return cond


def first_missing(df: DataFrame, features: list[str]) -> Column:
    """Name of the first feature, in the given order, that is null or NaN; null if none."""
    return F.coalesce(*[F.when(_is_missing(df, n), F.lit(n)) for n in features], F.lit(None).cast("string"))


def valid_label(label: str = LABEL) -> Column:
    return F.col(label).isin(0, 1)


def usable_condition(df: DataFrame, features: list[str] = CRIME_FEATURES, label: str = LABEL) -> Column:
    """Label 0 or 1 and no null or NaN feature."""
    return valid_label(label) & ~any_missing(df, features)


def quarantine_reason(df: DataFrame, features: list[str] = CRIME_FEATURES, label: str = LABEL) -> Column:
    """First reason that applies: label_null, label_invalid, feature_null; null for a usable row."""
    lab = F.col(label)
    return (F.when(lab.isNull(), F.lit("label_null"))
            .when(~lab.isin(0, 1), F.lit("label_invalid"))
            .when(any_missing(df, features), F.lit("feature_null")))


def dedupe(df: DataFrame, keys: list[str] | str = CRIME_ID) -> DataFrame:
    """One row per key. Copies of a key are identical, so which copy survives does not matter.

    Map-side partial aggregation collapses copies before the shuffle, so a hot key
    costs one row per input partition, not one per copy.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def usable_rows(df: DataFrame, features: list[str] = CRIME_FEATURES, label: str = LABEL,
                key: str = CRIME_ID) -> DataFrame:
    """Rows with a 0/1 label and complete features, one per id."""
    return dedupe(df.where(usable_condition(df, features, label)), key)


def quarantine_rows(df: DataFrame, table_name: str, features: list[str] = CRIME_FEATURES,
                    label: str = LABEL, key: str = CRIME_ID) -> DataFrame:
    """Unusable ids with one reason each and, for feature_null, the first bad feature."""
    reason = quarantine_reason(df, features, label)
    bad = (df.select(F.col(key), reason.alias("reason"),
                     F.when(reason == "feature_null", first_missing(df, features)).alias("bad_column"))
           .where(F.col("reason").isNotNull()))
    return dedupe(bad, key).select(F.lit(table_name).alias("table_name"), key, "reason", "bad_column")


def complete_kernel_rows(df: DataFrame, features: list[str] = KERNEL_FEATURES) -> DataFrame:
    """Kernel-table rows with no null or NaN feature (copies kept)."""
    return df.where(~any_missing(df, features))
