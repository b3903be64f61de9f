"""Prepare a corpus for training: drop poor text, repeated lines, near copies and repeated passages, and
pack what is left into sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, with their texts as it leaves them; the last returns the packed pieces. ``run`` writes each
stage's result to the shared checkpoint folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import compression_quality, line_dedup, packing, passage_dedup, simhash
from eventide.llm.common import read, saved


def _with_text(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """The carried documents with their cleaned texts; ``n_chars`` becomes the new length."""
    out = cleaned.select("carried.*", F.col("kept_text").alias("text"), "doc_id")
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*columns)


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below a half."""
    model = compression_quality.fit_quality(docs, read(spark, base_dir, "labels"))
    scored = compression_quality.score_quality(docs, model, carry=docs.columns)
    return scored.where("score >= 0.5").select("carried.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return _with_text(line_dedup.dedup_lines(docs, carry=_others(docs)), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Texts that share an id are judged
    one by one."""
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    groups = simhash.near_duplicates(marked, keep=("_text_hash",))
    copies = groups.where("component_id <> doc_id").select("doc_id", "_text_hash").distinct()
    return marked.join(copies, ["doc_id", "_text_hash"], "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier place of the same one, holds."""
    return _with_text(passage_dedup.dedup_passages(docs, carry=_others(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts and place them in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs), ["doc_id", "piece"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read(spark, base_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, base_dir), f"stage{k}")
    return docs
