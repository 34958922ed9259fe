"""Jobs on what happens at the stations: incident history, feature drift and daily patrols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators.curves import evaluation_rows
from sparkfit.operators.running import running_totals
from sparkfit.operators.validation import dedupe
from sparkfit.schema import CRIME_FEATURES, CRIME_ID, LABEL
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table

#: How long an incident counts as a station's recent history.
LOOKBACK = "INTERVAL 720 HOURS"
_MOMENT = "INTERVAL '0.000001' SECOND"
_BLOCK_DAYS = 30


def _block(time: Column) -> Column:
    return F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / _BLOCK_DAYS).cast("int")


def with_prior_incidents(observations: DataFrame) -> DataFrame:
    """Adds ``known_prior`` and ``late_prior``: the station's incidents in the 30 days before ``window_start``.

    Known ones were recorded by then, late ones afterwards. An incident is known, or late, over one span of
    time. Spans are cut at 30-day blocks and their ends added up in order, so a task holds one
    block of one station and no observation is ever paired with its incidents. Both are 0 where station or
    window is null; incidents that don't say when they were recorded count for neither.
    """
    begins, recorded = (F.col(c).cast("timestamp_ntz") for c in ("window_start", "recorded_at"))
    moment, first, last = F.expr(_MOMENT), begins + F.expr(_MOMENT), begins + F.expr(LOOKBACK)
    span = lambda since, until, known: F.struct(since.alias("since"), until.alias("until"), F.lit(known).alias("known"), F.lit(1 - known).alias("late"))
    spans = (observations.where(f"{LABEL} = 1").dropna(subset=["station_id", "window_start", "recorded_at"])
             .select("station_id", F.inline(F.array(span(F.greatest(first, recorded), last, 1), span(first, F.least(last, recorded - moment), 0))))
             .where("since <= until")
             .withColumn("block", F.explode(F.sequence(_block(F.col("since")), _block(F.col("until"))))))
    opening = F.date_add(F.lit("1970-01-01").cast("date"), F.col("block") * _BLOCK_DAYS).cast("timestamp_ntz")
    change = lambda at, sign: F.struct(at.alias("at"), (F.col("known") * sign).alias("known"), (F.col("late") * sign).alias("late"))
    changes = (spans.select("station_id", "block", F.inline(F.array(change(F.greatest("since", opening), 1), change(F.col("until") + moment, -1))))
               .where(_block(F.col("at")) == F.col("block")).withColumn("asked", F.lit(False)))
    asked = (observations.select("station_id", begins.alias("at")).dropna().distinct()
             .select("station_id", _block(F.col("at")).alias("block"), "at", F.lit(0).alias("known"), F.lit(0).alias("late"), F.lit(True).alias("asked")))
    so_far = Window.partitionBy("station_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = (changes.unionByName(asked).groupBy("station_id", "block", "at")
               .agg(F.sum("known").alias("known"), F.sum("late").alias("late"), F.max("asked").alias("asked"))
               .select("station_id", F.col("at").alias("_at"), "asked", F.sum("known").over(so_far).alias("known_prior"), F.sum("late").over(so_far).alias("late_prior"))
               .where("asked").drop("asked"))
    return (observations.withColumn("_at", begins).join(history, ["station_id", "_at"], "left")
            .select(*observations.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("known_prior", "late_prior"))))


def rebuild_prior_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's incidents of the previous 30 days at its station, known by then or recorded later."""
    columns = [CRIME_ID, "station_id", "window_start", "recorded_at", LABEL]
    train, test = (dedupe(read_table(spark, data_dir, name).select(columns), CRIME_ID).withColumn("table_name", F.lit(name))
                   for name in ("crime_train", "crime_test"))
    return with_prior_incidents(train.unionByName(test)).select("table_name", CRIME_ID, "known_prior", "late_prior")


REBUILD_PRIOR_INCIDENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (obs_id) 'crime_train' AS table_name, obs_id, station_id, window_start, recorded_at, Crime FROM crime_train
  UNION ALL SELECT DISTINCT ON (obs_id) 'crime_test', obs_id, station_id, window_start, recorded_at, Crime FROM crime_test)
SELECT o.table_name, o.obs_id, count(*) FILTER (i.recorded_at <= o.window_start) AS known_prior,
  count(*) FILTER (i.recorded_at > o.window_start) AS late_prior
FROM o LEFT JOIN (SELECT * FROM o WHERE Crime = 1) i ON i.station_id = o.station_id
  AND i.window_start >= o.window_start - INTERVAL 720 HOURS AND i.window_start < o.window_start
GROUP BY o.table_name, o.obs_id
"""

DRIFT_FEATURES = [name for name in CRIME_FEATURES if name != "month"]


def drift_by_month(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per month of ``test`` and feature: shares of missing values, and how far the distributions lie apart.

    ``distance`` is the greatest gap between the two cumulative distributions. Rows are first counted per
    value, so only distinct values are put in order.
    """
    def values(table: DataFrame, side: str) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in DRIFT_FEATURES))
        counts = (table.where("month BETWEEN 1 AND 12").select("month", F.inline(cells)).groupBy("month", "feature", "value").count())
        return counts.select("month", "feature", "value", *(F.when(F.lit(side == s), F.col("count")).otherwise(0).alias(s) for s in ("train", "test")))

    counts = (values(train, "train").unionByName(values(test, "test")).groupBy("month", "feature", "value")
              .agg(F.sum("train").alias("train"), F.sum("test").alias("test")))
    share = lambda side: F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_missing")
    missing = counts.groupBy("month", "feature").agg(share("train"), share("test")).where("test_missing IS NOT NULL")
    totals = running_totals(counts.where("value IS NOT NULL"), "value", {"train": F.col("train"), "test": F.col("test")}, keys=["month", "feature"])
    gap = F.abs(F.try_divide("cum_train", "all_train") - F.try_divide("cum_test", "all_test"))
    return (missing.join(totals.groupBy("month", "feature").agg(F.max(gap).alias("distance")), ["month", "feature"], "left")
            .select(F.col("month").cast("int"), "feature", "train_missing", "test_missing", "distance"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features of each hold-out month differ from the same month in training."""
    return drift_by_month(*(dedupe(read_table(spark, data_dir, name).select(CRIME_ID, *CRIME_FEATURES), CRIME_ID) for name in ("crime_train", "crime_test")))


_CELLS_SQL = " UNION ALL ".join(
    f"SELECT side, month, '{c}' AS feature, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS value FROM o" for c in DRIFT_FEATURES)
FEATURE_DRIFT_SQL = f"""
WITH o AS (SELECT DISTINCT ON (obs_id) 'train' AS side, {", ".join(CRIME_FEATURES)} FROM crime_train
  UNION ALL SELECT DISTINCT ON (obs_id) 'test', {", ".join(CRIME_FEATURES)} FROM crime_test),
c AS ({_CELLS_SQL}),
m AS (SELECT month, feature, avg((value IS NULL)::INTEGER) FILTER (side = 'train') AS train_missing,
  avg((value IS NULL)::INTEGER) FILTER (side = 'test') AS test_missing FROM c GROUP BY month, feature),
s AS (SELECT month, feature, count(*) FILTER (side = 'train') OVER w AS a, count(*) FILTER (side = 'test') OVER w AS b,
  count(*) FILTER (side = 'train') OVER k AS all_a, count(*) FILTER (side = 'test') OVER k AS all_b FROM c WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY month, feature ORDER BY value), k AS (PARTITION BY month, feature)),
d AS (SELECT month, feature, max(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) AS distance FROM s GROUP BY month, feature)
SELECT month, feature, train_missing, test_missing, distance FROM m LEFT JOIN d USING (month, feature)
WHERE test_missing IS NOT NULL AND month BETWEEN 1 AND 12
"""


def daily_patrol_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incidents that patrols would have met at the tenth of each day's station-hours a model ranks riskiest.

    Writes every patrol to ``out_dir``. Days are ranked on their own, so a task sorts one model's
    station-hours of one day.
    """
    out_dir = out_dir or fresh_dir(spark, "daily_patrol_plan")
    test = read_table(spark, data_dir, "crime_test")
    rows = evaluation_rows(read_table(spark, data_dir, "scored_rows"), test, ["station_id", "window_start"]).where("NOT isnan(score)")
    day = Window.partitionBy("model", "day")
    ranked = (rows.withColumn("day", F.to_date("window_start"))
              .withColumn("rank", F.row_number().over(day.orderBy(F.desc("score"), CRIME_ID)))
              .withColumn("planned", F.col("rank") <= F.ceil(F.count("*").over(day) / 10)))
    ranked.where("planned").select("model", "day", "rank", "station_id", F.hour("window_start").alias("hour")).write.parquet(out_dir)
    return ranked.groupBy("model", "day").agg(
        F.count("*").alias("station_hours"), F.count_if(F.expr("planned")).alias("patrols"),
        F.count_if(F.expr("label = 1")).alias("incidents"), F.count_if(F.expr("planned AND label = 1")).alias("incidents_met"))


DAILY_PATROL_PLAN_SQL = """
WITH l AS (SELECT DISTINCT ON (obs_id) obs_id, Crime, window_start::DATE AS day FROM crime_test WHERE Crime IN (0, 1)),
s AS (SELECT DISTINCT ON (model, obs_id) model, obs_id, score FROM scored_rows WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT model, day, Crime, row_number() OVER (PARTITION BY model, day ORDER BY score DESC, obs_id) AS place,
  count(*) OVER (PARTITION BY model, day) AS n FROM s JOIN l USING (obs_id))
SELECT model, day, count(*) AS station_hours, count(*) FILTER (place <= ceil(n / 10)) AS patrols,
  count(*) FILTER (Crime = 1) AS incidents, count(*) FILTER (Crime = 1 AND place <= ceil(n / 10)) AS incidents_met
FROM r GROUP BY model, day
"""
