"""Prefix hashes against direct comparison."""

from __future__ import annotations

import random

from eventide.llm import fingerprints as P


def test_spans_and_common_stretches_equal_direct_comparison():
    r = random.Random(1)
    for _ in range(60):
        a, b = ("".join(r.choices("ab\0é", k=r.randrange(40))) for _ in range(2))
        x, y = P.PrefixHashes(a), P.PrefixHashes(b)
        i, j = r.randrange(len(a) + 1), r.randrange(len(b) + 1)
        n = min(len(a) - i, len(b) - j)
        assert all((x.span(i, k) == y.span(j, k)) == (a[i : i + k] == b[j : j + k]) for k in range(n + 1))
        assert x.common_extension(i, y, j) == next((k for k in range(n) if a[i + k] != b[j + k]), n)


def test_hashes_do_not_depend_on_where_a_long_text_is_cut():
    text = "".join(random.Random(2).choices("abcdefg ", k=2 * P.CHUNK + 100))
    whole, tail = P.PrefixHashes(text), P.PrefixHashes(text[P.CHUNK - 50 :])
    assert whole.span(P.CHUNK - 50, P.CHUNK + 100) == tail.span(0, P.CHUNK + 100)
    edited = P.PrefixHashes(text[: P.CHUNK + 7] + "!" + text[P.CHUNK + 8 :])
    assert whole.common_extension(0, edited, 0) == P.CHUNK + 7


def test_likeness_follows_the_shared_text():
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghij", k=6)) for _ in range(3000)]
    a, b = " ".join(words[:1000]), " ".join(words[1000:2000])
    half = " ".join(words[:500] + words[2000:2500])
    prints = [P.PrefixHashes(t).fingerprint() for t in (a, b, half, a)]
    assert P.likeness(prints[0], prints[3]) == 1
    assert P.likeness(prints[0], prints[1]) < 0.1 < 0.3 < P.likeness(prints[0], prints[2]) < 0.7


def test_versions_of_a_document(spark):
    long = "long words " * 9000
    rows = [(1, "abcdefgh", "abcdefxx", "a"), (1, "abcdefgh", "abcdefxx", "a"), (None, None, "", "b"), (2, "", "abc", None), (3, long, long + "!", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_chars string")
    found = P.fingerprint_versions(docs, version_cols=("fingerprint",), carry=("n_chars",)).toDF("doc_id", "n", "own", "version", "note").collect()
    assert [(x.doc_id, x.n, x.version.common_start, x.note) for x in found] == [
        (1, 8, 6, "a"), (1, 8, 6, "a"), (None, 0, 0, "b"), (2, 0, 0, None), (3, 99_000, 99_000, "c")
    ]
    for x, (_, text, version, _) in zip(found, rows):
        a, b = (P.PrefixHashes(t or "").fingerprint() for t in (text, version))
        assert (x.own, x.version.fingerprint, x.version.likeness) == (a, b, P.likeness(a, b))
    assert [round(x.version.likeness, 1) for x in found[2:]] == [1, 0, 1]
    assert P.fingerprint_versions(docs.limit(0)).count() == 0
