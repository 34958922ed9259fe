"""The quality ranking on texts made up for the test."""

import random

from pyspark.sql import functions as F

from sparkfit.llm import quality


def written(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
    return ". ".join(words) if good else " | ".join(f"{word}$$" for word in words)


def test_ranking_tells_good_texts_that_it_has_not_seen(spark):
    rng = random.Random(6)
    rows = [(i, written(rng, i % 5 > 0), int(i % 5 > 0)) for i in range(1_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    ranking = quality.learn_ranking(docs.where("doc_id < 600"))
    scored = docs.where("doc_id >= 600").select("label", quality.quality(F.col("text"), ranking).alias("score")).toPandas()
    assert ((scored["score"] >= quality.THRESHOLD_SCORE) == (scored["label"] == 1)).mean() > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("é" * 200_000,), ("\n",)], "text string").select(quality.quality(F.col("text"), ranking)).collect()
    assert all(0 <= r[0] <= 1 for r in odd) and odd[0] == odd[1]


def test_one_kind_of_label_judges_all_texts_alike(spark):
    docs = spark.createDataFrame([(1, "good text", 1), (2, None, 1)], "doc_id long, text string, label int")
    for sample, passes in ((docs, True), (docs.withColumn("label", F.lit(0)), False), (docs.limit(0), True)):
        scores = docs.select(quality.quality(F.col("text"), quality.learn_ranking(sample))).collect()
        assert len({r[0] for r in scores}) == 1 and (scores[0][0] >= quality.THRESHOLD_SCORE) == passes


def test_every_labelled_text_counts(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, written(rng, i % 10 > 0)) for i in range(2_000)], "doc_id long, text string")
    labels = docs.where("doc_id < 1900").selectExpr("doc_id", "cast(doc_id % 10 > 0 as int) as label")
    kept = {}
    monkeypatch.setattr(quality, "stored", lambda df, name: kept.setdefault(name, df.cache()))
    ranking = quality.learn_ranking(docs, labels)
    assert kept["quality-features"].count() == 1_900
    compared = kept["quality-blocks"].selectExpr("sum(size(good)) as good", "sum(size(bad)) as bad").first()
    assert compared["good"] == 1_710 and compared["bad"] >= 190
    below = docs.join(labels, "doc_id").where(quality.quality(F.col("text"), ranking) < quality.THRESHOLD_SCORE - 1e-9).count()
    assert below == 190
