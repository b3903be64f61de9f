"""Tokenised documents packed into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from eventide.llm.common import map_columns, saved

#: Slots are searched by length and rank in one number; 2**40 pieces of one length fit.
_RANK_BITS = 40


def _byte_of_symbol() -> dict[str, int]:
    """The bytes behind the symbols of a byte-level vocabulary: printable Latin-1 characters stand for
    their own byte, and the other bytes, in order, have the symbols from U+0100 on."""
    own = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}


def word_encoder(tokenizer_json: str) -> Callable[[str | None], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit numbers.

    It takes the file of a lower-casing byte-level BPE tokenizer whose last piece of a word has its own
    entries (``</w>``), and gives the ids that the tokenizers library gives, several times faster: the
    words are merged by rank with a line feed, which no word holds, as the mark of their end. Texts
    that spell out a special token go through the library itself, and so do those with characters that Python's
    Unicode tables don't know, since the tokenizer may treat them otherwise.
    """
    unassigned = lambda c: unicodedata.category(c) == "Cn"
    spec = json.loads(tokenizer_json)
    special = [t["content"] for t in spec["added_tokens"]]
    byte_of = _byte_of_symbol()
    ranks = {}
    for piece, rank in spec["model"]["vocab"].items():
        if piece not in special:
            stem = piece.removesuffix("</w>")
            ranks[bytes(byte_of[c] for c in stem) + b"\n" * (stem != piece)] = rank
    merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
    words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def encode(text: str | None) -> bytes:
        text = text or ""
        if any(s in text for s in special) or not text.isascii() and any(map(unassigned, set(text))):
            ids = Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        else:
            # A capital sigma's lower case depends on its place in Python, but not in the tokenizer.
            plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            ids = merges.encode_ordinary("".join([w + "\n" for w in words.findall(plain)]))
        return np.array(ids, dtype="<u4").tobytes()

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut what is longer than ``capacity``.

    Returns one row per piece: ``(id_col, piece, start, length, ids)`` with ``ids`` as little-endian
    unsigned 32-bit numbers. A null text counts as empty. The tokenizer file is read here and sent to
    the tasks; the default is the word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")
    encoder = []

    def cut(ids, texts):
        if not encoder:
            encoder.append(word_encoder(shared.value))
        out = {id_col: [], "piece": [], "start": [], "length": [], "ids": []}
        for i, t in zip(ids.to_pylist(), texts):
            data = encoder[0](t.as_py()) + end
            for k, at in enumerate(range(0, len(data), 4 * capacity)):
                own = data[at : at + 4 * capacity]
                for name, value in zip(out, (i, k, at // 4, len(own) // 4, own)):
                    out[name].append(value)
        return out

    return map_columns(docs, [id_col, text_col], cut, f"`{id_col}` long, piece int, start long, length long, ids binary")


class Slot(NamedTuple):
    """Places for pieces of one length: the pieces ranked ``rank`` and up go, ``each`` to a sequence,
    into the sequences from ``sequence`` on, the first of them at ``offset``."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Fill sequences with pieces, given only how many pieces each length has.

    Pieces longer than a third of the capacity go first, longest first, each with the longest such
    piece that still fits; no sequence can hold three. Shorter pieces then fill each gap, the longest
    that fits first, and what is left fills sequences of its own. A filling is repeated as long as its
    lengths last, so the plan's size depends on the capacity and not on the number of pieces.
    """
    left = Counter({k: n for k, n in counts.items() if n > 0})
    small = sorted(k for k in left if 3 * k <= capacity)
    large = sorted(k for k in left if 3 * k > capacity)
    used: Counter[int] = Counter()
    slots, sequence = [], 0
    while large or small:
        filling: Counter[int] = Counter()
        gap = capacity
        if large:
            filling[large[-1]] += 1
            gap -= large[-1]
            k = bisect_right(large, gap)
            if k and left[large[k - 1]] > filling[large[k - 1]]:
                filling[large[k - 1]] += 1
                gap -= large[k - 1]
            elif k > 1:
                filling[large[k - 2]] += 1
                gap -= large[k - 2]
        k = bisect_right(small, gap)
        while k:
            n = min(gap // small[k - 1], left[small[k - 1]])
            filling[small[k - 1]] += n
            gap -= n * small[k - 1]
            k = min(k - 1, bisect_right(small, gap))
        times = min(left[x] // n for x, n in filling.items())
        offset = 0
        for x, n in filling.items():
            slots.append(Slot(x, used[x], n, sequence, offset))
            offset += n * x
            used[x] += n * times
            left[x] -= n * times
            if not left[x]:
                (small if 3 * x <= capacity else large).remove(x)
        sequence += times
    return slots


def pack(pieces: DataFrame, keys: list[str], length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset``.

    ``keys`` identify a piece. Only the number of pieces per length reaches the driver, at most
    ``capacity`` numbers. Pieces of one length are ranked in buckets, whose number grows with the table,
    so a very common length is no single group.
    """
    pieces = saved(pieces, "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    buckets = 64 + sum(counts.values()) // 100_000
    slots = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, len(Slot._fields))
    starts = (slots[:, 0] << _RANK_BITS) + slots[:, 1]

    rows = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    group = Window.partitionBy(length_col, "_bucket")
    before = Window.partitionBy(length_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(length_col, "_bucket").agg(F.count("*").alias("_n"))
    sizes = sizes.select(length_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = rows.withColumn("_row", F.row_number().over(group.orderBy(*keys)) - 1).join(sizes, [length_col, "_bucket"])

    names = pieces.columns

    def place(*columns):
        out = dict(zip(names, columns))
        length, before, row = (np.asarray(c, dtype=np.int64) for c in (out[length_col], *columns[-2:]))
        at = np.searchsorted(starts, (length << _RANK_BITS) + before + row, side="right") - 1
        _, rank, each, sequence, offset = slots[at].T
        nth = before + row - rank
        return out | {"sequence_id": sequence + nth // each, "offset": offset + nth % each * length}

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return map_columns(ranked, [*names, "_before", "_row"], place, schema)
