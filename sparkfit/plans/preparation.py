"""Jobs that read, validate, deduplicate, fold, sample and scale the labelled tables.

Each job takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, IntegerType, BooleanType

from sparkfit.functions.hashing import portable_hash
from sparkfit.operators.curves import signed
from sparkfit.operators.features import (as_double, complement_stddev, feature_array, feature_stddev,
                                         fitted_stddev, scaled_array, with_fold)
from sparkfit.operators.running import rows_at
from sparkfit.operators.sampling import PREFIX_SIZES, draw_table, nested_prefixes
from sparkfit.operators.validation import (any_missing, complete_kernel_rows, dedupe, quarantine_rows,
                                           usable_rows)
from sparkfit.schema import CRIME_FEATURES, CRIME_ID, KERNEL_FEATURES, KERNEL_ID, LABEL, NUM_FOLDS
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table

# ---------------------------------------------------------------- SQL building blocks

_DOUBLE_FEATURES = ["ridership", "exits", "temp_f", "precip_in"]
USABLE_CRIME_SQL = "Crime IN (0, 1) AND " + " AND ".join(
    [f"{c} IS NOT NULL" for c in CRIME_FEATURES] + [f"NOT isnan({c})" for c in _DOUBLE_FEATURES])
FOLD_SQL = "(('0x' || substr(md5('fold:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT % 5)::INTEGER"
USABLE_TRAIN_SQL = f"(SELECT DISTINCT ON (obs_id) * FROM crime_train WHERE {USABLE_CRIME_SQL})"
KERNEL_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in KERNEL_FEATURES)


def _usable_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(read_table(spark, data_dir, "crime_train"))


def _usable_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(read_table(spark, data_dir, "crime_test"))


# ---------------------------------------------------------------- validation and deduplication

def validate_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write, per table, its usable rows (one per obs_id) and one quarantine table with reasons."""
    paths = {"quarantine": f"{out_dir}/quarantine"}
    bad = None
    for name, df in tables.items():
        usable_rows(df).write.parquet(f"{out_dir}/usable/{name}")
        paths[name] = f"{out_dir}/usable/{name}"
        q = quarantine_rows(df, name)
        bad = q if bad is None else bad.unionByName(q)
    bad.write.parquet(paths["quarantine"])
    return paths


def validate_crime_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of unusable crime rows: (table_name, obs_id, reason, bad_column).

    Writes the usable rows of each table and the quarantine table, and returns the latter.
    """
    out_dir = out_dir or fresh_dir(spark, "validate_crime_rows")
    paths = validate_tables(spark, {n: read_table(spark, data_dir, n) for n in ("crime_train", "crime_test")},
                            out_dir)
    return spark.read.parquet(paths["quarantine"])


VALIDATE_CRIME_ROWS_SQL = f"""
WITH t AS (
  SELECT 'crime_train' AS table_name, * FROM (SELECT DISTINCT ON (obs_id) * FROM crime_train)
  UNION ALL BY NAME
  SELECT 'crime_test' AS table_name, * FROM (SELECT DISTINCT ON (obs_id) * FROM crime_test)
)
SELECT table_name, obs_id,
  CASE WHEN Crime IS NULL THEN 'label_null' WHEN Crime NOT IN (0, 1) THEN 'label_invalid' ELSE 'feature_null' END AS reason,
  CASE WHEN Crime IS NULL OR Crime NOT IN (0, 1) THEN NULL ELSE
    CASE WHEN hour IS NULL THEN 'hour' WHEN dow IS NULL THEN 'dow' WHEN month IS NULL THEN 'month'
         WHEN ridership IS NULL OR isnan(ridership) THEN 'ridership' WHEN exits IS NULL OR isnan(exits) THEN 'exits'
         WHEN temp_f IS NULL OR isnan(temp_f) THEN 'temp_f' WHEN precip_in IS NULL OR isnan(precip_in) THEN 'precip_in'
         WHEN officers IS NULL THEN 'officers' WHEN prior_30d IS NULL THEN 'prior_30d'
         WHEN is_holiday IS NULL THEN 'is_holiday' END END AS bad_column
FROM t
WHERE NOT coalesce({USABLE_CRIME_SQL}, FALSE)
"""


def dedupe_crime_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """crime_train with repeated exports removed: one row per obs_id, all columns unchanged."""
    out_dir = out_dir or fresh_dir(spark, "dedupe_crime_rows")
    dedupe(read_table(spark, data_dir, "crime_train"), CRIME_ID).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


DEDUPE_CRIME_ROWS_SQL = "SELECT DISTINCT ON (obs_id) * FROM crime_train"


# ---------------------------------------------------------------- folds

def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(obs_id, fold) for every usable crime_train row, fold = h('fold', obs_id) mod 5."""
    return with_fold(_usable_train(spark, data_dir).select(CRIME_ID)).select(CRIME_ID, "fold")


KFOLD_ASSIGNMENT_SQL = f"SELECT obs_id, {FOLD_SQL} AS fold FROM {USABLE_TRAIN_SQL}"


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives on the training and validation side of each fold, flagging one-class sides."""
    usable = with_fold(_usable_train(spark, data_dir).select(CRIME_ID, LABEL))
    per_fold = usable.groupBy("fold").agg(F.count(F.lit(1)).alias("v_rows"),
                                          F.sum(F.col(LABEL)).cast("bigint").alias("v_pos"))
    folds = spark.range(NUM_FOLDS).select(F.col("id").cast("int").alias("fold"))
    # Five rows; the window over them is tiny.
    full = folds.join(per_fold, "fold", "left").na.fill(0, ["v_rows", "v_pos"])
    everything = Window.partitionBy()
    sides = full.select(
        "fold", "v_rows", "v_pos",
        F.sum("v_rows").over(everything).alias("all_rows"), F.sum("v_pos").over(everything).alias("all_pos")).select(
        "fold", F.explode(F.array(
            F.struct(F.lit("train").alias("side"), (F.col("all_rows") - F.col("v_rows")).alias("rows"),
                     (F.col("all_pos") - F.col("v_pos")).alias("positives")),
            F.struct(F.lit("validation").alias("side"), F.col("v_rows").alias("rows"),
                     F.col("v_pos").alias("positives")))).alias("s"))
    return sides.select("fold", "s.side", F.col("s.rows").cast("bigint").alias("rows"),
                        F.col("s.positives").cast("bigint").alias("positives"),
                        ((F.col("s.positives") == 0) | (F.col("s.positives") == F.col("s.rows"))).alias("one_class"))


FOLD_CLASS_COUNTS_SQL = f"""
WITH u AS (SELECT {FOLD_SQL} AS fold, Crime FROM {USABLE_TRAIN_SQL}),
f AS (SELECT range::INTEGER AS fold FROM range(5)),
s AS (
  SELECT f.fold, 'train' AS side, count(u.Crime) AS rows, coalesce(sum(u.Crime), 0) AS positives
  FROM f LEFT JOIN u ON u.fold <> f.fold GROUP BY f.fold
  UNION ALL
  SELECT f.fold, 'validation', count(u.Crime), coalesce(sum(u.Crime), 0)
  FROM f LEFT JOIN u ON u.fold = f.fold GROUP BY f.fold)
SELECT fold, side, rows::BIGINT AS rows, positives::BIGINT AS positives,
       (positives = 0 OR positives = rows) AS one_class FROM s
"""


def fold_feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and feature: rows outside the fold and the feature's sample deviation over them."""
    return complement_stddev(with_fold(_usable_train(spark, data_dir)))


FOLD_FEATURE_STDDEV_SQL = f"""
WITH u AS (SELECT {FOLD_SQL} AS fold, * FROM {USABLE_TRAIN_SQL}),
l AS (UNPIVOT (SELECT fold, hour::DOUBLE AS hour, dow::DOUBLE AS dow, month::DOUBLE AS month, ridership, exits,
        temp_f, precip_in, officers::DOUBLE AS officers, prior_30d::DOUBLE AS prior_30d,
        CASE WHEN is_holiday THEN 1.0 ELSE 0.0 END AS is_holiday FROM u)
      ON hour, dow, month, ridership, exits, temp_f, precip_in, officers, prior_30d, is_holiday
      INTO NAME feature VALUE v),
f AS (SELECT range::INTEGER AS k FROM range(5))
SELECT f.k AS fold, l.feature, count(*)::BIGINT AS n, stddev_samp(l.v) AS stddev
FROM f JOIN l ON l.fold <> f.k GROUP BY f.k, l.feature
"""


# ---------------------------------------------------------------- prefixes and draws

def head_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested prefixes of kernel_test in row_id order: (prefix_size, row_id, Crime)."""
    test = read_table(spark, data_dir, "kernel_test").select(KERNEL_ID, LABEL)
    return nested_prefixes(test, KERNEL_ID).select(F.col("prefix_size").cast("int"), KERNEL_ID, LABEL)


HEAD_SUBSETS_SQL = f"""
WITH r AS (SELECT row_id, Crime, row_number() OVER (ORDER BY row_id) AS rn FROM kernel_test),
s AS (SELECT unnest([{', '.join(map(str, PREFIX_SIZES))}]) AS prefix_size)
SELECT s.prefix_size::INTEGER AS prefix_size, r.row_id, r.Crime FROM s JOIN r ON r.rn <= s.prefix_size
"""

SAMPLE_DRAWS = 1000


def sample_with_replacement(spark: SparkSession, data_dir: str, draws: int = SAMPLE_DRAWS) -> DataFrame:
    """Draws d = 1..D of complete training rows, copies kept: position h('draw', d) mod n, with the row_id and label there."""
    rows = complete_kernel_rows(read_table(spark, data_dir, "kernel_train")).select(KERNEL_ID, LABEL)
    return rows_at(rows, KERNEL_ID, draw_table(spark, draws, rows.count())).select("draw", "position", KERNEL_ID, LABEL)


SAMPLE_WITH_REPLACEMENT_SQL = f"""
WITH r AS (SELECT row_id, Crime, row_number() OVER (ORDER BY row_id) - 1 AS position
           FROM kernel_train WHERE {KERNEL_COMPLETE_SQL}),
n AS (SELECT count(*) AS n FROM r),
d AS (SELECT range::INTEGER AS draw FROM range(1, {SAMPLE_DRAWS} + 1)),
p AS (SELECT draw, (('0x' || substr(md5('draw:' || CAST(draw AS VARCHAR)), 1, 8))::BIGINT % n.n) AS position FROM d, n)
SELECT p.draw, p.position, r.row_id, r.Crime FROM p JOIN r USING (position)
"""


# ---------------------------------------------------------------- table profiles

def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per table and label value, null labels included."""
    parts = []
    for name, key in (("crime_train", CRIME_ID), ("crime_test", CRIME_ID),
                      ("kernel_train", KERNEL_ID), ("kernel_test", KERNEL_ID)):
        df = read_table(spark, data_dir, name)
        parts.append(df.groupBy(F.col(LABEL).cast("int").alias("label"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_ids"))
                     .select(F.lit(name).alias("table_name"), "label", "rows", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LABEL_COUNTS_SQL = """
SELECT 'crime_train' AS table_name, Crime AS label, count(*) AS rows, count(DISTINCT obs_id) AS distinct_ids FROM crime_train GROUP BY Crime
UNION ALL SELECT 'crime_test', Crime, count(*), count(DISTINCT obs_id) FROM crime_test GROUP BY Crime
UNION ALL SELECT 'kernel_train', Crime, count(*), count(DISTINCT row_id) FROM kernel_train GROUP BY Crime
UNION ALL SELECT 'kernel_test', Crime, count(*), count(DISTINCT row_id) FROM kernel_test GROUP BY Crime
"""


def kernel_feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KERNEL_ID, LABEL)]


def read_kernel_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, label coding and incomplete rows of kernel_train and kernel_test."""
    tables = {n: read_table(spark, data_dir, n) for n in ("kernel_train", "kernel_test")}
    names = {n: sorted(kernel_feature_names(df)) for n, df in tables.items()}
    if names["kernel_train"] != names["kernel_test"]:
        raise ValueError(f"kernel tables disagree on feature names: {names}")
    parts = []
    for name, df in tables.items():
        feats = kernel_feature_names(df)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(KERNEL_ID).alias("distinct_ids"),
            F.array_join(F.transform(F.array_sort(F.collect_set(F.col(LABEL))), lambda v: v.cast("string")),
                         ",").alias("label_values"),
            F.sum(any_missing(df, feats).cast("bigint")).alias("bad_rows"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_ids",
                    F.lit(len(feats)).cast("int").alias("n_features"), "label_values",
                    F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")))
    return parts[0].unionByName(parts[1])


READ_KERNEL_PARQUET_SQL = f"""
SELECT 'kernel_train' AS table_name, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, 8 AS n_features,
  array_to_string(list_sort(list_distinct(list(Crime))), ',') AS label_values,
  count(*) FILTER (WHERE NOT coalesce({KERNEL_COMPLETE_SQL}, FALSE)) AS bad_rows FROM kernel_train
UNION ALL
SELECT 'kernel_test', count(*), count(DISTINCT row_id), 8,
  array_to_string(list_sort(list_distinct(list(Crime))), ','),
  count(*) FILTER (WHERE NOT coalesce({KERNEL_COMPLETE_SQL}, FALSE)) FROM kernel_test
"""

SCHEMA_CHECK_SCHEMA = StructType([
    StructField("pair", StringType()), StructField("column_name", StringType()),
    StructField("train_type", StringType()), StructField("test_type", StringType()),
    StructField("train_pos", IntegerType()), StructField("test_pos", IntegerType()),
    StructField("same_type", BooleanType()),
])


def schema_comparison(pair: str, train: DataFrame, test: DataFrame) -> list[tuple]:
    """Per column name in either schema: types, 1-based positions, and whether the types agree."""
    tr = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(train.schema.fields)}
    te = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(test.schema.fields)}
    rows = []
    for col in list(tr) + [c for c in te if c not in tr]:
        a, b = tr.get(col), te.get(col)
        rows.append((pair, col, a[1] if a else None, b[1] if b else None, a[0] if a else None,
                     b[0] if b else None, bool(a and b and a[1] == b[1])))
    return rows


def train_test_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test schemas by column name, for the crime and the kernel pair."""
    rows = []
    for pair in ("crime", "kernel"):
        rows += schema_comparison(pair, read_table(spark, data_dir, f"{pair}_train"),
                                  read_table(spark, data_dir, f"{pair}_test"))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


# ---------------------------------------------------------------- features

def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """obs_id and the ten features of usable crime_train rows, chosen by name."""
    return _usable_train(spark, data_dir).select(CRIME_ID, *CRIME_FEATURES)


SELECT_FEATURE_COLUMNS_SQL = f"SELECT obs_id, {', '.join(CRIME_FEATURES)} FROM {USABLE_TRAIN_SQL}"


def split_kernel_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct row_id of kernel_train: label, number of copies and the feature array."""
    df = read_table(spark, data_dir, "kernel_train")
    return (df.groupBy(KERNEL_ID)
            .agg(F.first(LABEL).alias(LABEL), F.count(F.lit(1)).alias("copies"),
                 F.first(F.array(*[F.col(c).cast("double") for c in KERNEL_FEATURES])).alias("features")))


SPLIT_KERNEL_LABEL_SQL = f"""
SELECT row_id, any_value(Crime) AS Crime, count(*) AS copies,
       any_value([{', '.join(KERNEL_FEATURES)}]) AS features
FROM kernel_train GROUP BY row_id
"""


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable crime_train rows as (obs_id, features array of 10 doubles, label double)."""
    df = _usable_train(spark, data_dir)
    return df.select(CRIME_ID, feature_array(df).alias("features"), F.col(LABEL).cast("double").alias("label"))


_DOUBLE_ARRAY_SQL = ", ".join(
    f"CASE WHEN {c} THEN 1.0 ELSE 0.0 END" if c == "is_holiday" else f"{c}::DOUBLE" for c in CRIME_FEATURES)
ASSEMBLE_FEATURE_VECTOR_SQL = (
    f"SELECT obs_id, [{_DOUBLE_ARRAY_SQL}] AS features, Crime::DOUBLE AS label FROM {USABLE_TRAIN_SQL}")


def feature_stddev_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature over usable crime_train rows: n, mean and sample deviation."""
    return feature_stddev(_usable_train(spark, data_dir))


FEATURE_STDDEV_SQL = f"""
WITH l AS (UNPIVOT (SELECT hour::DOUBLE AS hour, dow::DOUBLE AS dow, month::DOUBLE AS month, ridership, exits,
        temp_f, precip_in, officers::DOUBLE AS officers, prior_30d::DOUBLE AS prior_30d,
        CASE WHEN is_holiday THEN 1.0 ELSE 0.0 END AS is_holiday FROM {USABLE_TRAIN_SQL})
      ON hour, dow, month, ridership, exits, temp_f, precip_in, officers, prior_30d, is_holiday
      INTO NAME feature VALUE v)
SELECT feature, count(*)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS stddev FROM l GROUP BY feature
"""


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable train and test rows with each feature divided by its training deviation."""
    train, test = _usable_train(spark, data_dir), _usable_test(spark, data_dir)
    sd = fitted_stddev(train)
    return (train.select(F.lit("train").alias("part"), CRIME_ID, scaled_array(train, sd).alias("scaled"))
            .unionByName(test.select(F.lit("test").alias("part"), CRIME_ID, scaled_array(test, sd).alias("scaled"))))


_SCALED_SQL = ", ".join(
    (f"CASE WHEN s.{c} = 0 THEN 0.0 ELSE (CASE WHEN u.{c} THEN 1.0 ELSE 0.0 END) / s.{c} END" if c == "is_holiday"
     else f"CASE WHEN s.{c} = 0 THEN 0.0 ELSE u.{c}::DOUBLE / s.{c} END") for c in CRIME_FEATURES)
STANDARD_SCALE_FEATURES_SQL = f"""
WITH s AS (SELECT {', '.join(
    f"stddev_samp(CASE WHEN is_holiday THEN 1.0 ELSE 0.0 END) AS {c}" if c == "is_holiday"
    else f"stddev_samp({c}::DOUBLE) AS {c}" for c in CRIME_FEATURES)} FROM {USABLE_TRAIN_SQL}),
u AS (SELECT 'train' AS part, * FROM {USABLE_TRAIN_SQL}
      UNION ALL BY NAME
      SELECT 'test' AS part, * FROM (SELECT DISTINCT ON (obs_id) * FROM crime_test WHERE {USABLE_CRIME_SQL}))
SELECT u.part, u.obs_id, [{_SCALED_SQL}] AS scaled FROM u, s
"""


# ---------------------------------------------------------------- label coding

def label_coding(df: DataFrame, table_name: str) -> str:
    """'01' or 'signed' from the table's labels; any other value or a null fails."""
    label = F.col(LABEL)
    found = df.agg(F.every(label.isin(0, 1) & label.isNotNull()).alias("01"), F.every(label.isin(-1, 1) & label.isNotNull()).alias("signed"),
                   F.count_if(label.isNull()).alias("nulls"), F.min(label).alias("least"), F.max(label).alias("most")).first()
    if found["nulls"]:
        raise ValueError(f"{table_name}: null label")
    for coding in ("01", "signed"):
        if found[coding] is not False:  # an empty table fits either
            return coding
    raise ValueError(f"{table_name}: labels from {found['least']} to {found['most']} are neither 0/1 nor -1/+1")


def signed_label_column(coding: str):
    return signed(F.col(LABEL)) if coding == "01" else F.col(LABEL).cast("int")


def signed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_id, y) with labels coded -1/+1, one row per distinct row_id."""
    out = None
    for name in ("kernel_train", "kernel_test"):
        df = read_table(spark, data_dir, name)
        coding = label_coding(df, name)
        part = dedupe(df.select(KERNEL_ID, signed_label_column(coding).alias("y")), KERNEL_ID)
        part = part.select(F.lit(name).alias("table_name"), KERNEL_ID, "y")
        out = part if out is None else out.unionByName(part)
    return out


SIGNED_LABELS_SQL = """
WITH t AS (
  SELECT 'kernel_train' AS table_name, row_id, Crime, bool_and(Crime IN (0, 1)) OVER () AS zero_one FROM kernel_train
  UNION ALL
  SELECT 'kernel_test', row_id, Crime, bool_and(Crime IN (0, 1)) OVER () FROM kernel_test)
SELECT DISTINCT table_name, row_id, (CASE WHEN zero_one THEN 2 * Crime - 1 ELSE Crime END)::INTEGER AS y FROM t
"""
