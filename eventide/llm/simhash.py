"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_columns, saved
from eventide.llm.components import connected_components

BITS = 64
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Every run of
    ``shingle_words`` words, repeats included, is hashed with XXH64 (seed 42), and a bit is set if more
    than half of the hashes have it. A text with fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[k:] for k in range(shingle_words)] if len(words) > shingle_words else [[w] for w in words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(s, 42) for s in map(b" ".join, zip(*shifted))], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.bincount(columns[:, k], minlength=256) for k in range(8)]) @ _BITS_OF_BYTE
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints at most ``max_bits`` apart agree under at least one.

    Bit i gets a non-zero vector of ``max_bits + 1`` binary digits, and each non-zero vector v gives
    the mask of the bits whose vector has odd overlap with v. The vectors of ``max_bits`` differing
    bits cannot span the whole space, so some v has even overlap with all of them.
    """
    n = (1 << (max_bits + 1)) - 1
    vectors = [i % n + 1 for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() & 1) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes of all fingerprints at most ``max_bits`` (0 or 2) apart.

    ``prints`` holds distinct ``fp`` values with a ``node`` id each. Every covering mask buckets the
    fingerprints. Inside a bucket, two fingerprints are within two bits exactly when changing at most
    one bit outside the mask in each gives the same value, so members meet at those values, at most
    65 at each, instead of being compared pair by pair: the work is linear in the bucket's size.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    masks = covering_masks(max_bits)
    flips = [[0, *(_signed(1 << i) for i in range(BITS) if not m >> i & 1)] for m in masks]
    tables = F.array(
        *[
            F.struct(F.lit(k).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for k, m in enumerate(masks)
        ]
    )
    keyed = prints.select("fp", "node", F.inline(tables))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = keyed.join(shared, ["table", "key"]).select("fp", "node", "table")
    options = F.array(*[F.array(*[F.lit(x) for x in xs]) for xs in flips])
    meets = members.select(
        "node", "fp", F.explode(F.element_at(options, F.col("table") + 1)).alias("flip")
    ).select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("meet"))
    groups = meets.groupBy("meet").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1")
    return groups.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``(id_col, fp long, component_id long)`` and the small columns in ``keep``, one row per input row. ``component_id`` is the
    smallest id reachable over links of at most ``max_bits`` differing bits, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other; rows with a null
    id get a fingerprint and the group's smallest id, if it has one.
    """
    prints = map_columns(
        docs,
        [id_col, text_col],
        lambda ids, texts: {
            "id": ids,
            "fp": np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64),
        },
        "id long, fp long",
        keep=keep,
    )
    prints = saved(prints, "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("node"))
    groups = connected_components(linked_fingerprints(distinct, max_bits), "a", "b")
    labels = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    # A saved table is shuffled for the join like the documents, so Spark can split a very common fingerprint.
    labels = saved(labels, "labels")
    return prints.join(labels, "fp").select(F.col("id").alias(id_col), "fp", "component_id", *keep)
