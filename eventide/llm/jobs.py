"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, base_dir)`` and returns one row per item of its table, with digests in place
of long texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    compression_quality,
    embedding_dedup,
    language_id,
    line_dedup,
    packing,
    passage_dedup,
    quality_rules,
    simhash,
    subwords,
    url_filter,
    vector_codes,
)
from eventide.llm.common import read, saved

#: Hosts and paths that crawls may or may not take; the longest rule that fits a URL decides.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"))
    hexed = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return found.select("doc_id", hexed, "component_id")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines an earlier document already holds, and a digest of the rest."""
    out = line_dedup.dedup_lines(read(spark, base_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the offsets of passages that occurred earlier and the text without them."""
    return passage_dedup.dedup_passages(read(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance of being good text; a third of the ids never serves for training."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, base_dir, "labels").where(~held_out)
    model = compression_quality.fit_quality(docs, labels)
    scored = compression_quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, base_dir, "documents"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece"])


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text measures and whether the rules of its language and source keep it."""
    return quality_rules.apply_quality_rules(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the ids never serves for training."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL may be taken, and the listed rule that says so, if one does."""
    return url_filter.judge_urls(read(spark, base_dir, "pages"), URL_RULES)


def subword_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's subword ids, and whether they decode to its text."""
    return subwords.encode_pieces(read(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links and group; the smallest id of each group is kept."""
    found = embedding_dedup.near_duplicate_vectors(read(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_code_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code, its error, and the summed error of its label."""
    coded, books = vector_codes.compress_vectors(read(spark, base_dir, "embeddings"))
    coded = saved(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    hexed = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
