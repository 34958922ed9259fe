"""Structured Streaming jobs: score kernel rows as they arrive, validate crime rows as they arrive,
and keep running evaluation counts of stored model scores.

Every query keeps its progress in a checkpoint folder under its output folder, so a restart
resumes after the last committed micro-batch. ``foreachBatch`` writes overwrite a folder named
after the batch id, so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.kernels import Kernel
from sparkfit.operators.curves import signed
from sparkfit.operators.kernel_scoring import kernel_scores
from sparkfit.operators.validation import any_missing, dedupe, quarantine_reason, valid_label
from sparkfit.plans.kernels import known_kernels, stored_models
from sparkfit.schema import CRIME_FEATURES, CRIME_ID, KERNEL_ID, LABEL
from sparkfit.session import fresh_dir
from sparkfit.sources.tables import read_table


def _stream(spark: SparkSession, source: tuple[str, str], max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over the Parquet files of a folder that match a file-name pattern.

    ``source`` is (folder, pattern); new matching files are picked up as they appear. If the
    pattern names a table stored as a folder, its part files are the stream.
    """
    folder, pattern = source
    path = f"{folder.rstrip('/')}/{pattern}"
    present = spark.read.parquet(path)
    reader = spark.readStream.schema(present.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(file.rstrip("/").split("/")[-2] == pattern for file in present.inputFiles()[:1]):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(writer, checkpoint: str) -> None:
    """Processes what is there. Seen ids are kept on disk (RocksDB), not in executor memory."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- scoring kernel rows

def score_kernel_stream(spark: SparkSession, source: tuple[str, str], prototypes: DataFrame, kernel: Kernel,
                        model_id: int, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score complete rows of a kernel-table stream with one stored model into ``out_dir/scores``.

    Each batch is scored on its own, so the model may have any number of prototypes. Runs until the
    files present have been processed and returns the scores table.
    """
    rows = _stream(spark, source, max_files_per_trigger)
    usable = rows.where(~any_missing(rows, [c for c in rows.columns if c not in (KERNEL_ID, LABEL)]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = kernel_scores(batch, prototypes, {model_id: kernel}, [KERNEL_ID], carry=[LABEL])
        scored.select(KERNEL_ID, "score", (F.col("score") > 0).cast("int").alias("prediction"), LABEL) \
            .write.mode("overwrite").parquet(f"{out_dir}/scores/batch={batch_id}")

    _run(usable.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/scores").drop("batch")


def stream_score_kernel_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """kernel_test read as a stream and scored with stored model 1."""
    out_dir = out_dir or fresh_dir(spark, "stream_score_kernel_rows")
    kernel = known_kernels(stored_models(spark, data_dir))[1]
    return score_kernel_stream(spark, (data_dir, "kernel_test.parquet"), read_table(spark, data_dir, "svm_prototypes"),
                               kernel, 1, out_dir)


# ---------------------------------------------------------------- validating crime rows

def validate_crime_stream(spark: SparkSession, source: tuple[str, str], out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate a crime-row stream by obs_id and split it into clean and quarantine tables.

    Copies of an obs_id are identical, so the first copy decides; the deduplication state keeps
    every obs_id seen, so a repeat arriving much later is still dropped. Returns per-day counts
    of distinct usable and quarantined obs_id (day of window_start), read from the two tables.
    """
    rows = _stream(spark, source, max_files_per_trigger)
    first = rows.dropDuplicates([CRIME_ID])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason(batch)).persist()
        tagged.where(F.col("reason").isNull()).drop("reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/clean/batch={batch_id}")
        tagged.where(F.col("reason").isNotNull()) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        tagged.unpersist()

    _run(first.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoint")
    return daily_validation_counts(spark, out_dir)


def daily_validation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    clean = spark.read.parquet(f"{out_dir}/clean")
    bad = spark.read.parquet(f"{out_dir}/quarantine")  # every batch writes both, if only empty files
    c = clean.groupBy(F.to_date("window_start").alias("day")).agg(F.countDistinct(CRIME_ID).alias("usable"))
    q = bad.groupBy(F.to_date("window_start").alias("day")).agg(F.countDistinct(CRIME_ID).alias("quarantined"))
    return c.join(q, "day", "full").select(
        "day", F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"))


def stream_validate_crime_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """crime_train read as a stream: clean and quarantine tables, and per-day counts."""
    out_dir = out_dir or fresh_dir(spark, "stream_validate_crime_rows")
    return validate_crime_stream(spark, (data_dir, "crime_train.parquet"), out_dir)


STREAM_VALIDATE_CRIME_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM crime_train)
SELECT CAST(window_start AS DATE) AS day,
  count(*) FILTER (WHERE coalesce(Crime IN (0, 1) AND {' AND '.join(f'{c} IS NOT NULL' for c in CRIME_FEATURES)}
    AND NOT isnan(ridership) AND NOT isnan(exits) AND NOT isnan(temp_f) AND NOT isnan(precip_in), FALSE)) AS usable,
  count(*) FILTER (WHERE NOT coalesce(Crime IN (0, 1) AND {' AND '.join(f'{c} IS NOT NULL' for c in CRIME_FEATURES)}
    AND NOT isnan(ridership) AND NOT isnan(exits) AND NOT isnan(temp_f) AND NOT isnan(precip_in), FALSE)) AS quarantined
FROM d GROUP BY 1
"""


# ---------------------------------------------------------------- running model metrics

def model_metrics_stream(spark: SparkSession, source: tuple[str, str], test: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running (rows, positives, sum_residual, errors) per model over a stream of score rows.

    Labels come from a fixed test table (0/1 labels, one per obs_id). Repeated score rows count
    once, whenever they arrive. The complete result replaces ``out_dir/metrics`` on each batch.
    """
    labels = dedupe(test.where(valid_label()).select(CRIME_ID, F.col(LABEL).alias("label")), CRIME_ID)
    scores = _stream(spark, source, max_files_per_trigger)
    rows = (scores.where(F.col("score").isNotNull()).select("model", CRIME_ID, "score")
            .dropDuplicates(["model", CRIME_ID])
            .join(labels, CRIME_ID, "inner")
            .withColumn("y", signed(F.col("label"))))
    metrics = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"),
        F.sum(F.col("score") - F.col("y")).alias("sum_residual"),
        F.sum((F.col("y") * F.col("score") <= 0).cast("bigint")).alias("errors"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/metrics")

    _run(metrics.writeStream.outputMode("complete").foreachBatch(write_batch), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/metrics")


def stream_model_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """scored_rows read as a stream, evaluated against crime_test labels."""
    out_dir = out_dir or fresh_dir(spark, "stream_model_metrics")
    return model_metrics_stream(spark, (data_dir, "scored_rows.parquet"), read_table(spark, data_dir, "crime_test"),
                                out_dir)
