"""Balanced input matrices of the kernel model, made from raw observations."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.hashing import hash_bucket, portable_hash
from sparkfit.operators.features import as_double
from sparkfit.operators.running import first_rows
from sparkfit.operators.validation import usable_condition, usable_rows
from sparkfit.schema import CRIME_ID, KERNEL_FEATURES, KERNEL_ID, LABEL
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table, table_path

#: Matrix column: the measured feature that it scales.
SCALED = {"ridership_z": "ridership", "exits_z": "exits", "temp_z": "temp_f", "precip_z": "precip_in",
          "officers_z": "officers", "prior_z": "prior_30d"}
#: What a broken counter stores instead of a measurement.
SENSOR_FAULT = 9999999


def measured_rows(df: DataFrame) -> DataFrame:
    """One row per id with a 0/1 label and six real measurements: id, label, hour and the measurements as doubles."""
    names = list(SCALED.values())
    faulty = F.greatest(*((F.col(c) == SENSOR_FAULT) for c in names))
    kept = df.where(usable_condition(df, names) & ~faulty)
    return usable_rows(kept.select(CRIME_ID, F.col(LABEL).cast("int").alias(LABEL), "hour", *(as_double(df, c).alias(c) for c in names)), names)


def class_sizes(rows: DataFrame, matrix: str) -> tuple[int, int, int]:
    """The rarer label, its number of rows and that of the other label. Of equal classes, 1 counts as the rarer."""
    found = rows.agg(F.count_if(F.col(LABEL) == 0).alias("zeros"), F.count_if(F.col(LABEL) == 1).alias("ones")).first()
    if not found["zeros"] or not found["ones"]:
        raise ValueError(f"{matrix}: both classes are needed, found {found['ones']} positives and {found['zeros']} negatives")
    return (1, found["ones"], found["zeros"]) if found["ones"] <= found["zeros"] else (0, found["zeros"], found["ones"])


def oversampled(rows: DataFrame) -> DataFrame:
    """All rows with ``copies``: as many draws from the rarer class as it lacks rows, each adding one copy.

    Draw d takes the row at position h('over', d) mod p of the rarer class in id order. Draws are counted per position
    before they meet the rows, and only the rarer class is put in order.
    """
    rare, p, q = class_sizes(rows, "train")
    draws = (rows.sparkSession.range(1, q - p + 1).select(hash_bucket("over", "id", p).alias("position"))
             .groupBy("position").agg(F.count("*").alias("drawn")))
    numbered = first_rows(rows.where(F.col(LABEL) == rare), CRIME_ID, p).join(draws, "position", "left")
    return (numbered.select(*rows.columns, (F.coalesce("drawn", F.lit(0)) + 1).alias("copies"))
            .unionByName(rows.where(F.col(LABEL) != rare).withColumn("copies", F.lit(1).cast("long"))))


def undersampled(rows: DataFrame) -> DataFrame:
    """The rarer class and equally many rows of the other, those lowest in the order of h('under', id), then id."""
    rare, p, _ = class_sizes(rows, "test")
    # Hash and id in one number that orders by the hash first: ids span 64 bits.
    place = portable_hash("under", CRIME_ID).cast("decimal(10,0)") * F.lit(Decimal(2 ** 64)) + F.col(CRIME_ID).cast("decimal(20,0)")
    chosen = first_rows(rows.where(F.col(LABEL) != rare).withColumn("_place", place), "_place", p)
    return rows.where(F.col(LABEL) == rare).unionByName(chosen.select(rows.columns)).withColumn("copies", F.lit(1).cast("long"))


def scaled_features(rows: DataFrame, train: DataFrame) -> dict[str, Column]:
    """The kernel features of ``rows``: measurements centred and scaled as in ``train``, and the hour on the unit circle."""
    fitted = train.agg(*(f(c).alias(f"{f.__name__} {c}") for c in SCALED.values() for f in (F.avg, F.stddev_samp))).first()

    def scaled(name: str) -> Column:
        mean, deviation = fitted[f"avg {name}"], fitted[f"stddev_samp {name}"]
        return (F.col(name) - mean) / deviation if deviation else F.lit(0.0)

    angle = F.col("hour") * (2 * math.pi / 24)
    return {z: scaled(name) for z, name in SCALED.items()} | {"hour_sin": F.round(F.sin(angle), 6), "hour_cos": F.round(F.cos(angle), 6)}


def kernel_matrices(train: DataFrame, test: DataFrame, out_dir: str) -> DataFrame:
    """A training matrix with the rarer class oversampled and a test matrix with the commoner one undersampled.

    Returns one row per matrix and id with its ``copies``. Writes ``kernel_train`` and ``kernel_test`` under ``out_dir``,
    each row as often as its copies say, so that kernel jobs can take ``out_dir`` as their data folder. Labels are
    -1/+1 in training and 0/1 in the test. Fails if a class is missing.
    """
    spark, sides = train.sparkSession, {}
    for name, table in (("train", train), ("test", test)):  # read several times below
        measured_rows(table).write.parquet(f"{out_dir}/measured/{name}")
        sides[name] = spark.read.parquet(f"{out_dir}/measured/{name}")
    features = scaled_features(sides["test"], sides["train"])
    matrices = {"train": (oversampled(sides["train"]), F.col(LABEL) * 2 - 1), "test": (undersampled(sides["test"]), F.col(LABEL))}
    for name, (rows, label) in matrices.items():
        rows.select(CRIME_ID, "copies", *(features[c].alias(c) for c in KERNEL_FEATURES), label.alias(LABEL)).write.parquet(f"{out_dir}/matrices/matrix={name}")
        written = spark.read.parquet(f"{out_dir}/matrices/matrix={name}")
        (written.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
         .select(F.col(CRIME_ID).alias(KERNEL_ID), *KERNEL_FEATURES, LABEL).write.parquet(table_path(out_dir, f"kernel_{name}")))
    return spark.read.parquet(f"{out_dir}/matrices").select("matrix", CRIME_ID, "copies", *KERNEL_FEATURES, LABEL)


def prepare_kernel_matrices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The kernel model's training and test matrix from crime_train and crime_test."""
    return kernel_matrices(read_table(spark, data_dir, "crime_train"), read_table(spark, data_dir, "crime_test"),
                           out_dir or fresh_dir(spark, "prepare_kernel_matrices"))


_HASH_SQL = "('0x' || substr(md5('{}:' || CAST({} AS VARCHAR)), 1, 8))::BIGINT"
_REAL_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE) AND {c} <> {SENSOR_FAULT}" for c in SCALED.values())
_Z_SQL = ", ".join(f"CASE WHEN coalesce(s.{c}_s, 0) = 0 THEN 0 ELSE (m.{c} - s.{c}_m) / s.{c}_s END AS {z}" for z, c in SCALED.items())
PREPARE_KERNEL_MATRICES_SQL = f"""
WITH a AS (SELECT DISTINCT ON (obs_id) * FROM crime_train WHERE Crime IN (0, 1) AND {_REAL_SQL}),
b AS (SELECT DISTINCT ON (obs_id) * FROM crime_test WHERE Crime IN (0, 1) AND {_REAL_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_samp({c}) AS {c}_s" for c in SCALED.values())} FROM a),
n AS (SELECT least(sum(Crime), sum(1 - Crime)) AS p, greatest(sum(Crime), sum(1 - Crime)) AS q, (sum(Crime) <= sum(1 - Crime))::INTEGER AS rare FROM a),
k AS (SELECT least(sum(Crime), sum(1 - Crime)) AS p, (sum(Crime) <= sum(1 - Crime))::INTEGER AS rare FROM b),
d AS (SELECT {_HASH_SQL.format("over", "d")} % p AS position, count(*) AS drawn
  FROM (SELECT p, unnest(range(1, (q - p + 1)::BIGINT)) AS d FROM n) GROUP BY 1),
m AS (
  SELECT 'train' AS matrix, 1 + coalesce(drawn, 0) AS copies, 2 * Crime - 1 AS y, r.* FROM (
    SELECT a.*, CASE WHEN Crime = rare THEN row_number() OVER (PARTITION BY Crime ORDER BY obs_id) - 1 END AS place FROM a, n) r LEFT JOIN d ON d.position = place
  UNION ALL BY NAME
  SELECT 'test' AS matrix, 1 AS copies, Crime AS y, * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY Crime ORDER BY {_HASH_SQL.format("under", "obs_id")}, obs_id) AS place FROM b), k WHERE place <= p)
SELECT matrix, obs_id, copies, {_Z_SQL}, round(sin(2 * pi() * hour / 24), 6) AS hour_sin, round(cos(2 * pi() * hour / 24), 6) AS hour_cos, y AS Crime
FROM m, s
"""
