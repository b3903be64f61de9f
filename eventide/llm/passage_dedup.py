"""Passages that repeat across documents, found by hashing normalised units of text."""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_columns, saved, shared_id_key, with_carried

_PUNCTUATION = string.punctuation.encode()
#: Characters of scripts without blanks between words. One of Chinese and Japanese counts as half a word, and
#: one of Thai, Lao, Tibetan, Burmese and Khmer as a quarter.
_HALF = "\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uffef\U00020000-\U0003ffff"
_QUARTER = "\u0e00-\u109f\u1780-\u17ff"
_WORD = re.compile(rf"[{_HALF}{_QUARTER}]|[^\s{_HALF}{_QUARTER}]+")
_UNSPACED = re.compile(f"[{_HALF}{_QUARTER}]")
_IS_HALF = re.compile(f"[{_HALF}]")
#: Sentence and clause marks of Latin, Greek, Armenian, Arabic, Indian, Burmese, Ethiopic, Khmer and East Asian texts.
_UNIT_ENDS = frozenset(".,;:!?…·։،؛؟۔।॥၊။።፣፤፥፧។、。，．：；！？｡､")
LONGEST_UNIT = 16


def _word_size(word: str) -> float:
    if not _UNSPACED.match(word):
        return 1.0
    return 0.5 if _IS_HALF.match(word) else 0.25


def _peaks(places: Sequence[int], ranks: list[int], at: Sequence[float], start: int, end: int, least: int) -> list[int]:
    """The places with a higher rank than all others nearer than ``least`` words; none that near to an end."""
    inside = [(at[k], k, r) for k, r in zip(places, ranks) if at[k] - at[start] >= least and at[end] - at[k] >= least]
    found = []
    for i, (x, k, rank) in enumerate(inside):
        j = i - 1
        while j >= 0 and x - inside[j][0] < least and inside[j][2] < rank:
            j -= 1
        if j >= 0 and x - inside[j][0] < least:
            continue
        j = i + 1
        while j < len(inside) and inside[j][0] - x < least and inside[j][2] < rank:
            j += 1
        if j == len(inside) or inside[j][0] - x >= least:
            found.append(k)
    return found


def units(text: str, least: int = 4) -> tuple[list[str], list[tuple[int, int, float]]]:
    """The words of a text, and the word range and length in words of each unit.

    Units follow each other without gaps and have ``least`` words or more, unless the whole text is shorter.
    They end at line feeds, after punctuation or else before capitalised words; of several such places nearer
    than ``least`` words, a hash of the words beside them chooses. Where none comes for ``LONGEST_UNIT`` words,
    the hash chooses among all words. So ends depend on nearby words only, and a passage falls into the same
    units wherever it is pasted. One word repeated without end leaves no choice and is cut into equal units.
    """
    unspaced = not text.isascii() and _UNSPACED.search(text)
    words: list[str] = []
    places: list[int] = []
    ranks: list[int] = []

    def beside(k: int) -> int:
        return zlib.crc32(f"{words[k - 1]} {words[k]}".encode("utf-8", "surrogatepass"))

    for line in text.split("\n"):
        base = len(words)
        words += _WORD.findall(line) if unspaced else line.split()
        for k in range(max(1, base), len(words)):
            if k == base or words[k - 1][-1] in _UNIT_ENDS:
                places.append(k)
                ranks.append(beside(k) + (1 << 32))
            elif words[k][0].isupper():
                places.append(k)
                ranks.append(beside(k))
    if not words:
        return words, []
    at = [0.0, *accumulate(map(_word_size, words))] if unspaced else range(len(words) + 1)
    ranges = []
    start = 0
    for end in [*_peaks(places, ranks, at, 0, len(words), least), len(words)]:
        inner = []
        if at[end] - at[start] > LONGEST_UNIT:
            every = range(start + 1, end)
            inner = _peaks(every, [beside(k) for k in every], at, start, end, least)
        for stop in [*inner, end]:
            while at[stop] - at[start] >= LONGEST_UNIT + least:
                cut = bisect_left(at, at[start] + LONGEST_UNIT, start)
                ranges.append((start, cut, at[cut] - at[start]))
                start = cut
            ranges.append((start, stop, at[stop] - at[start]))
            start = stop
    return words, ranges


def unit_digest(words: list[str]) -> bytes:
    """A digest of the words without case, spacing and ASCII punctuation."""
    plain = " ".join(words).lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION)
    return xxhash.xxh3_128_digest(b" ".join(plain.split()))


def repeated_spans(text: str, repeated: set[int], min_unit_words: int, min_words: int) -> list[tuple[int, int]]:
    """Offsets of the passages of ``min_words`` words or more that are made of repeated units."""
    runs: list[list[float]] = []
    for k, (start, end, size) in enumerate(units(text, min_unit_words)[1]):
        if k in repeated:
            if k - 1 in repeated:
                runs[-1][1] = end
                runs[-1][2] += size
            else:
                runs.append([start, end, size])
    runs = [r for r in runs if r[2] >= min_words]
    places = [m.span() for m in _WORD.finditer(text)] if runs else []
    return [(places[a][0], places[b - 1][1]) for a, b, _ in runs]


def dedup_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_unit_words: int = 4,
    min_words: int = 25,
    carry: list[str] | None = None,
) -> DataFrame:
    """Remove passages that occurred earlier, in document id and then text order.

    Each text is cut into units of ``min_unit_words`` words or more, which are hashed without case,
    punctuation and spacing. The first occurrence of each digest stays; later ones are cut out where they form a passage of
    ``min_words`` words or more.

    Returns ``(id_col, kept_text, removed)`` for every input row; ``removed`` lists the offsets
    ``(start, end)`` of the cut passages in the original text, in code points. A null text stays null,
    and rows with a null id are returned as they are. Texts that share an id are documents of their own, in the
    order of their hashes; of rows that repeat id and text, all keep the same. Columns named in ``carry`` are
    returned in a struct ``carried``.
    """
    docs = shared_id_key(docs, id_col, text_col)

    def digests(ids, keys, texts):
        out = {"id": [], "unit": [], "digest": []}
        for i, key, t in zip(ids.to_pylist(), keys.to_pylist(), texts):
            if i is None or not t.is_valid:
                continue
            words, ranges = units(t.as_py(), min_unit_words)
            out["id"] += [i] * len(ranges)
            out["unit"] += range(key << 32, (key << 32) + len(ranges))
            out["digest"] += [unit_digest(words[a:b]) for a, b, _ in ranges]
        return out

    found = saved(map_columns(docs, [id_col, "_key", text_col], digests, "id long, unit long, digest binary"), "units")
    first = (
        found.groupBy("digest")
        .agg(F.min(F.struct("id", "unit")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.id").alias("first_id"), F.col("first.unit").alias("first_unit"))
    )
    later = (
        found.join(first, "digest")
        .where("id <> first_id or unit <> first_unit")
        .groupBy("id", F.shiftright("unit", 32).alias("_key"))
        .agg(F.collect_set(F.col("unit").bitwiseAND(F.lit((1 << 32) - 1))).alias("repeated"))
    )

    def cut(ids, texts, repeated):
        kept, removed = [], []
        for t, r in zip(texts, repeated):
            text = t.as_py()
            spans = repeated_spans(text, set(r.as_py()), min_unit_words, min_words) if text and r.is_valid else []
            removed.append([{"start": s, "end": e} for s, e in spans])
            for s, e in reversed(spans):
                text = text[:s] + text[e:]
            kept.append(text)
        return {id_col: ids, "kept_text": kept, "removed": removed}

    joined = with_carried(docs, id_col, text_col, carry, ("_key",)).join(later, ["id", "_key"], "left")
    schema = f"`{id_col}` long, kept_text string, removed array<struct<start:int,end:int>>"
    return map_columns(joined, ["id", "text", "repeated"], cut, schema, keep=("carried",) if carry else ())
