"""Document fingerprints from modular prefix hashes.

The hash of a text's first i characters, kept for every i, gives the hash of any span in constant time.
Two spans are equal if their hashes are, and the longest stretch that two texts share from given places
is found by binary search. A fingerprint samples the spans of ``WINDOW`` characters, so the likeness of
two fingerprints estimates how much text their documents share.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_columns

#: Primes below 2**31, so that products of two remainders fit 64 bits, and a base for each.
MODULI = np.array([[2147483647], [2147483629]], dtype=np.uint64)
BASES = (911382323, 972663749)
#: Characters that are hashed at once; the tables of powers have this length.
CHUNK = 1 << 15
WINDOW = 8
SLOTS = 64


def _powers(bases: list[int], count: int) -> np.ndarray:
    out = np.ones((len(bases), count), dtype=np.uint64)
    for row, base, (modulus,) in zip(out, bases, MODULI.tolist()):
        for i in range(1, count):
            row[i] = int(row[i - 1]) * base % modulus
    return out


_UP = _powers(list(BASES), CHUNK + 1)
_DOWN = _powers([pow(b, -1, m) for b, (m,) in zip(BASES, MODULI.tolist())], CHUNK + 1)


class PrefixHashes:
    """The hashes of all prefixes of a text, under two moduli."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        self.size = len(codes)
        self.prefix = np.zeros((2, self.size + 1), dtype=np.uint32)
        for start in range(0, self.size, CHUNK):
            # One is added so that leading zero characters count.
            part = codes[start : start + CHUNK].astype(np.uint64) + np.uint64(1)
            n = len(part)
            sums = np.cumsum(part * _DOWN[:, 1 : n + 1] % MODULI, axis=1) % MODULI
            before = self.prefix[:, start : start + 1].astype(np.uint64)
            self.prefix[:, start + 1 : start + n + 1] = (sums + before) * _UP[:, 1 : n + 1] % MODULI

    def span(self, start: int, length: int) -> tuple[int, int]:
        """The hash of ``length`` characters from ``start``, whatever text they stand in."""
        ends = zip(self.prefix[:, start].tolist(), self.prefix[:, start + length].tolist(), BASES, MODULI[:, 0].tolist())
        return tuple((last - first * pow(base, length, modulus)) % modulus for first, last, base, modulus in ends)

    def common_extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """How many characters from ``start`` equal those of ``other`` from ``other_start``."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sketch(self) -> bytes:
        """One byte for each slot: a digest of the least hash among the windows that fall into it, or 0.

        There is a window ending at every character; those near the start are shorter."""
        least = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
        for start in range(1, self.size + 1, CHUNK):
            end = min(start + CHUNK, self.size + 1)
            first = np.maximum(np.arange(start, end) - WINDOW, 0)
            removed = self.prefix[:, first].astype(np.uint64) * _UP[:, WINDOW : WINDOW + 1] % MODULI
            found = (self.prefix[:, start:end] + MODULI - removed) % MODULI
            mixed = (found[0] << np.uint64(31) | found[1]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            np.minimum.at(least, (mixed >> np.uint64(58)).astype(np.int64), mixed << np.uint64(6) | mixed >> np.uint64(58))
        # A slot's own number stands in the last six bits, so the digest comes from the bits above.
        digest = (least >> np.uint64(6)) % np.uint64(255) + np.uint64(1)
        return np.where(least == np.iinfo(np.uint64).max, 0, digest).astype(np.uint8).tobytes()

    def fingerprint(self) -> str:
        """The whole text's hash in 16 hexadecimal digits, then those of ``sketch``."""
        whole = "".join(f"{h:08x}" for h in self.prefix[:, -1].tolist())
        return whole + self.sketch().hex()


def likeness(a: str, b: str) -> float:
    """The estimated share of two documents' windows that both hold, from 0 to 1; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), dtype=np.uint8) for f in (a, b))
    used = np.count_nonzero(x | y)
    shared = np.count_nonzero((x == y) & (x > 0)) / used if used else 0.0
    return 2 * shared / (1 + shared)


@lru_cache(maxsize=4)
def _hashed(text: str) -> tuple[PrefixHashes, str]:
    """Remembers the latest texts, since one row's version is often the next row's text."""
    hashes = PrefixHashes(text)
    return hashes, hashes.fingerprint()


def fingerprint_versions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", version_cols: tuple[str, ...] = (), carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fingerprint every document and compare it with other versions of its text in the same row.

    Returns one row per input row: ``id_col``, ``n_chars``, ``fingerprint``, for each name in
    ``version_cols`` a struct of that name, and the columns in ``carry``. A struct holds the version's
    ``fingerprint``, its ``likeness`` to the document, and ``common_start``, the number of characters before
    the first difference.

    Equal texts have equal fingerprints. A null text counts as empty, as a version too; an empty text is like
    no other. Rows are independent, so repeated rows and repeated or null ids are kept as they are. Names of
    other columns don't matter.
    """

    def compare(texts, *versions):
        out = {"n_chars": [], "fingerprint": []} | {f"v{k}": [] for k in range(len(versions))}
        for text, *others in zip(*(column.to_pylist() for column in (texts, *versions))):
            hashes, own = _hashed(text or "")
            out["n_chars"].append(hashes.size)
            out["fingerprint"].append(own)
            for k, other in enumerate(others):
                found, print_ = _hashed(other or "")
                start = hashes.common_extension(0, found, 0)
                out[f"v{k}"].append({"fingerprint": print_, "likeness": likeness(own, print_), "common_start": start})
        return out

    texts = [F.col(f"`{c}`").alias(f"t{k}") for k, c in enumerate((text_col, *version_cols))]
    kept = {f"k{k}": c for k, c in enumerate((id_col, *carry))}
    named = docs.select(*texts, *[F.col(f"`{c}`").alias(k) for k, c in kept.items()])
    version = "struct<fingerprint:string,likeness:double,common_start:long>"
    schema = ", ".join(["n_chars long, fingerprint string", *[f"v{k} {version}" for k in range(len(version_cols))]])
    found = map_columns(named, [f"t{k}" for k in range(len(texts))], compare, schema, keep=tuple(kept))
    versions = [F.col(f"v{k}").alias(c) for k, c in enumerate(version_cols)]
    id_, *carried = [F.col(k).alias(c) for k, c in kept.items()]
    return found.select(id_, "n_chars", "fingerprint", *versions, *carried)
