"""The text operators applied to the tables of a folder, with the parameters used in production.

Each job takes (spark, folder holding the Parquet tables) and returns a DataFrame.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (centroids, divergence, html_text, language_id, mixing, packing, quality_rules, set_join, tables,
                          token_counts, token_files, url_rules, vector_dedup, vector_search)

# Hosts and paths that the crawl may use or must leave out.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
FOLDS = 5  # of documents, one is held out from learning


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge(tables.read(spark, base, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "broken_rules")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training context."""
    docs = tables.read(spark, base, "documents")
    return token_counts.with_token_counts(docs, tokenizer("word_bpe_49k.json")).select(
        "row.doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(tables.read(spark, base, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.with_main_text(tables.read(spark, base, "pages")).select("row.page_id", "row.url", "text", "n_chars")


# What a text is about, by the first pattern that it holds.
TOPICS = (("legal", r"(?i)licen[cs]e|copyright|warrant"), ("technical", r"(?i)https?://|token =|api[_ -]?key|password"),
          ("tables", r"\|[^|\n]*\|[^|\n]*\|"))


def topic_of(text):
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        topic = F.when(text.rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def mixed_sample(spark: SparkSession, base: str) -> DataFrame:
    """How often each document is drawn, on average and in fact, for a mix balanced over sources, languages and topics."""
    return mix(tables.read(spark, base, "documents")).select(
        "row.doc_id", "row.source", "row.lang", "topic", "tokens", "rate", "copies", "kept")


def mix(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return mixing.sample(docs, topic_of(text), F.size(F.array_remove(F.split(text, quality_rules.BREAKS), "")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the crawl rules allow each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(tables.read(spark, base, "pages"), rules).select(
        "row.page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are nine tenths alike."""
    return set_join.join(tables.read(spark, base, "documents"), n=3, threshold=Fraction(9, 10))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.search(tables.read(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = tables.read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    samples = language_id.learn(docs.where(~held_out).select("text", "lang"))
    return language_id.with_language(docs, samples).select(
        "row.doc_id", F.crc32(F.col("row.doc_id").cast("string")).__mod__(FOLDS).eqNullSafe(F.lit(0)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.rejected")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the documents' token ids as binary files and report each document as the files hold it."""
    folder = tables.new_folder(spark, "token-files")
    token_files.write(tables.read(spark, base, "documents"), folder, tokenizer("word_bpe_49k.json"))
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's cluster among eight, by k-means in whole numbers."""
    return centroids.cluster(tables.read(spark, base, "embeddings"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far apart the sources of each language are in their word use, and the words that each overuses."""
    return divergence.audit(tables.read(spark, base, "documents"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more, of which the smallest id is kept."""
    return vector_dedup.join(tables.read(spark, base, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
