"""A training corpus from raw documents: toxic texts, unknown languages and near-duplicates go, personal
data is masked, and what stays is packed into sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that the next one reads from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import language, near_text, packing, personal_data, queries, toxicity
from sparkfit.llm.links import stored
from sparkfit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the folder's labels doesn't find toxic. Null texts stay."""
    return docs.where(toxicity.toxicity(F.col("text"), queries.learned_lexicon(spark, sf_dir)) < queries.TOXIC)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus declares; texts like none of them, or without letters, go.

    If the corpus declares no language, every text with letters stays.
    """
    model = language.learn_text_model(docs)
    if model.languages == [language.UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"))  # keeps a column that is called language itself
    found = language.identify_languages(rows, model, F.col("row.text"), F.col("row.lang"), host=F.col("row.source"))
    return found.where(F.col("language") != language.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. Rows without an id stay."""
    gone = near_text.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return unique.join(gone, "doc_id", "left_anti").select(docs.columns).unionByName(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of 1,024-token sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
