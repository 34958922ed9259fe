"""The operators applied to the tables of a data folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import (conversation_trie, language, licenses, near_text, near_vectors, packing, personal_data, piece_encoding, quality,
                          spelling, top_products, toxicity, url_rules)
from sparkfit.llm.labelled import labelled_sample
from sparkfit.sources.tables import read_table

#: Allowed and blocked parts of the web; the longest entry that fits a URL decides.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Toxicity scores from here on count as toxic, quality scores from here on as good.
TOXIC, GOOD = 0.3, 0.3
#: The lexicon is learned from about this many labelled documents, or from all if there are fewer.
LABELLED_FOR_TOXICITY = 60_000


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stands for each."""
    return near_text.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_products.top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0).select(
        "query_id", "rank", "vec_id", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    found = piece_encoding.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    model = language.learn_text_model(read_table(spark, data_dir, "documents"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = language.identify_languages(pages, model, language.visible_text("html"), language.declared_language("html"),
                                        language.address_language("url"), url_rules.canonical_host("url"))
    return found.select("page_id", url_rules.canonical_host("url").alias("host"), "language", "probability")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def held_out(key: str, one_in: int, remainder: int) -> F.Column:
    """True for the share of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % one_in == remainder, F.lit(False))


def learned_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """The toxic lexicon learned from the labelled documents of a data folder that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2))
    return toxicity.learn_lexicon(labelled_sample(read_table(spark, data_dir, "documents"), labels, "toxic", LABELLED_FOR_TOXICITY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, and which of them the lexicon was not learned from."""
    score = toxicity.toxicity(F.col("text"), learned_lexicon(spark, data_dir))
    return (read_table(spark, data_dir, "documents").select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(personal_data.span_list("base_spans"), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All words that occur at least five times in all documents, with the far more frequent form each may stand for."""
    counts = spelling.word_counts(read_table(spark, data_dir, "documents"))
    return spelling.spelling_variants(counts.where("n >= 5"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, and which of them the ranking was not learned from."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0) & F.col("quality").isin(0, 1))
    ranking = quality.learn_ranking(docs, labels.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")))
    return (docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality.quality(F.col("text"), ranking).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def conversation_prefix_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct opening of the branched conversations, with its members and what storing it once saves."""
    turns = conversation_trie.ordered_turns(read_table(spark, data_dir, "conversations"))
    return conversation_trie.prefix_trie(conversation_trie.with_borrowed_openings(turns))
