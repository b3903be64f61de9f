"""De-duplication operators against direct computations on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import common, components, embedding_dedup, line_dedup, passage_dedup, simhash

DOCS = "doc_id long, text string, lang string, id long, fp long"


def _groups(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)} | {200: 200, 201: 200}
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_covering_masks_catch_every_pair():
    masks = simhash.covering_masks(2)
    for i in range(64):
        for j in range(i, 64):
            assert any(not m & (1 << i | 1 << j) for m in masks)


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "One two\tTHREE four  É five one two three"
    words = "one two three four É five one two three".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(7)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One  two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_equal_all_pairs_within_two_bits(spark):
    r = random.Random(3)
    seeds = [r.getrandbits(64) for _ in range(10)]
    prints = list({s ^ sum(1 << r.randrange(64) for _ in range(r.randrange(4))) & (1 << 64) - 1 for s in seeds for _ in range(12)})
    rows = [(int(np.uint64(p).view(np.int64)), k) for k, p in enumerate(prints)]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fp long, node long"))
    got = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    want = _groups(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert [got.get(k, k) for k in range(len(prints))] == want


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(200))
    rows = [(5, text, "a", 1, 2), (3, text + " ", "b", 1, 2), (9, None, None, None, None), (8, "", "", 0, 0), (8, "", "", 0, 0), (None, text, "", 0, 0), (4, "other", "", 0, 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 3), (3, 3), (9, 8), (8, 8), (8, 8), (None, 3), (4, 4)], key=str)
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("batches", [1, 5])
def test_lines_stay_with_the_smallest_document(spark, batches):
    r = random.Random(batches)
    lines = [f"line number {k}" for k in range(12)] + ["short", "", "  Line Number 3\t", "ligne numéro ñ", "\rline number 4"]
    docs = [(k, "\n".join(r.choice(lines) for _ in range(r.randrange(9))), "x", 0, 0) for k in range(40)]
    docs += [(50, None, None, None, None), (51, "line number 1\n" * 5000, "", 0, 0)]
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    owner = {}
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                owner.setdefault(key(line), i)
    want = {}
    for i, text, *_ in docs:
        parts = (text or "").split("\n")
        kept = [p for p in parts if owner.get(key(p), i) == i]
        want[i] = ("\n".join(kept), len(parts), len(parts) - len(kept), i)
    frame = spark.createDataFrame(docs + [(None, "line number 1", "", 0, 0)], DOCS).withColumn("n_lines", F.col("doc_id"))
    got = line_dedup.dedup_lines(frame, batches=batches, carry=["id", "n_lines"]).collect()
    assert {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped, r.carried.n_lines) for r in got if r.doc_id is not None} == want
    assert [r.kept_text for r in got if r.doc_id is None] == ["line number 1"]
    assert line_dedup.dedup_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_line_runs_are_merged_and_disjoint(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for batch in ([(1, b"a"), (2, b"a"), (2, b"b")], [(3, b"a"), (3, b"c")], [(4, b"d")], [(5, b"b"), (5, b"e")]):
        runs.add(spark.createDataFrame([(bytearray(d), i) for i, d in batch], "digest binary, id long"))
    assert sum(map(len, runs.levels)) == 1
    got = sorted((bytes(r.digest), r.owner) for r in runs.owners().collect())
    assert got == [(b"a", 1), (b"b", 2), (b"c", 3), (b"d", 4), (b"e", 5)]


def test_repeated_passage_is_cut_with_its_offsets(spark):
    r = random.Random(5)
    sentence = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n)).capitalize() + "."
    passage = " ".join(sentence(9) for _ in range(6))
    own = [sentence(30) for _ in range(8)]
    docs = [
        (1, f"{own[0]} {passage} {own[1]}"),
        (2, f"{own[2]}\n{passage.replace('. ', ' ! ')}\n{own[3]}"),
        (3, f"{own[4][:-1]} {passage}\n{own[5]}"),
        (4, f"{own[6]} {passage[:40]}"),
        (5, None),
        (6, ""),
    ]
    got = {r.doc_id: r for r in passage_dedup.dedup_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1].kept_text == docs[0][1] and got[4].kept_text == docs[3][1]
    assert got[5].kept_text is None and got[6].kept_text == ""
    assert got[2].kept_text.split() == (own[2] + " " + own[3]).split()
    for i in (2, 3):
        text = docs[i - 1][1]
        assert len(got[i].removed) == 1
        cut = text[got[i].removed[0].start : got[i].removed[0].end]
        assert got[i].kept_text == text.replace(cut, "", 1) and len(cut.split()) >= 45
    assert own[5] in got[3].kept_text and own[4][:-1] in got[3].kept_text


def test_repeated_passage_is_cut_from_odd_text(spark):
    r = random.Random(6)
    words = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    # Invented texts: clauses without capitals, shouted lines, and one word over and over.
    clauses = ", ".join(words(9) for _ in range(6))
    shouted = " ".join(words(12).upper() + "!" for _ in range(5))
    docs = [(k, f"{words(20)} {p} {words(20)}") for k, p in enumerate([clauses, shouted, clauses, shouted])]
    docs.append((4, "and " * 300))
    got = {r.doc_id: r for r in passage_dedup.dedup_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0].kept_text == docs[0][1] and got[1].kept_text == docs[1][1]
    assert 40 <= len(got[2].kept_text.split()) <= 60
    assert got[3].kept_text.split()[:20] == docs[3][1].split()[:20] and len(got[3].kept_text.split()) < 100
    assert len(got[4].kept_text.split()) < 50


def _invented(kind, r, n):
    """``n`` words of invented text in the manner of ``kind``."""
    word = lambda letters, k: "".join(r.choice(letters) for _ in range(k))
    if kind == "chinese":
        return "".join(chr(r.randrange(0x4E00, 0x9FA5)) for _ in range(2 * n))
    if kind == "hindi":
        return " ".join(word("कखगघचछजझटठडढतथदध", 5) for _ in range(n))
    words = [word("abcdefgh", 6) for _ in range(n)]
    if kind == "nouns":
        return " ".join(w.capitalize() if r.random() < 0.35 else w for w in words)
    if kind == "list":
        return "".join(w + r.choice(" \n\n") for w in words).strip()
    return " ".join(words)


@pytest.mark.parametrize("kind", ["nouns", "list", "lower", "hindi", "chinese"])
def test_pasted_passages_fall_into_the_same_units(kind):
    r = random.Random(8)
    for _ in range(50):
        passage = _invented(kind, r, 60)
        gap = "" if kind == "chinese" else " "
        first, second = (gap.join([_invented(kind, r, r.randrange(5, 40)), passage, _invented(kind, r, 20)]) for _ in range(2))
        words, ranges = passage_dedup.units(first)
        assert [a for a, _, _ in ranges] + [len(words)] == [0] + [b for _, b, _ in ranges]
        assert all(4 <= size < 20.5 for *_, size in ranges)
        known = {passage_dedup.unit_digest(words[a:b]) for a, b, _ in ranges}
        words, ranges = passage_dedup.units(second)
        repeated = {k for k, (a, b, _) in enumerate(ranges) if passage_dedup.unit_digest(words[a:b]) in known}
        spans = passage_dedup.repeated_spans(second, repeated, 4, 25)
        assert len(spans) == 1 and second[slice(*spans[0])] in passage


def test_vectors_link_as_in_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] + rng.normal(scale=0.05, size=(10, 16)), base[3] + rng.normal(scale=0.02, size=(60, 16))])
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(100, x[5].tolist())]
    odd = [(200, None), (201, [0.0] * 16), (202, [None] * 16), (203, [float("nan")] * 16), (204, []), (None, x[1].tolist())]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    ids = [i for i, _ in rows]
    label = _groups(len(ids), lambda a, b: near[a, b])
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(frame, block_rows=16).collect()}
    assert {i: got[i] for i in ids} == {i: (int(near[k].sum()) - 1, ids[label[k]]) for k, i in enumerate(ids)}
    assert all(got[i] == (0, i) for i in range(200, 205)) and got[None] == (0, None)
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("threshold", [0.7, 0.9])
def test_pairs_at_the_threshold_are_found_among_many_blocks(spark, threshold):
    rng = np.random.default_rng(4)
    pairs, dims, cosine = 200, 96, threshold + 0.001
    a, b = (rng.normal(size=(pairs, dims)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    x = np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * b])
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(frame, threshold=threshold, block_rows=16)
    got = {r.vec_id: r for r in found.collect()}
    assert sum(got[k + pairs].component_id == k for k in range(pairs)) >= 0.985 * pairs
    # However many passes bring two vectors together, they are one link.
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= threshold).sum(axis=1) - 1
    assert all(got[k].n_links <= links[k] for k in range(2 * pairs))
    assert sum(got[k].n_links for k in range(2 * pairs)) >= 0.985 * links.sum()


@pytest.mark.parametrize("rows", [10**3, 10**5, 10**7, 10**9])
def test_passes_keep_the_recall_at_every_size(rows):
    passes, bits = embedding_dedup.plan_passes(rows, 512, 0.9, 0.99)
    meet = (1 - np.arccos(0.9) / np.pi) ** bits
    assert 1 - (1 - meet) ** passes >= 0.99
    with pytest.raises(ValueError):
        embedding_dedup.plan_passes(rows, 512, 0.0, 0.99)


def test_texts_under_one_id_lose_only_what_is_repeated(spark):
    r = random.Random(12)
    words = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    shared, own, other = words(80), words(90), words(70)
    rows = [(1, shared), (2, shared), (2, own), (2, own), (3, f"{other}. {shared}"), (None, shared)]
    found = passage_dedup.dedup_passages(spark.createDataFrame(rows, "doc_id long, text string"), carry=[]).collect()
    kept = sorted((x.doc_id or 0, x.kept_text) for x in found)
    assert kept[0] == (0, shared) and kept[1] == (1, shared)
    assert sorted(len(t.split()) for i, t in kept if i == 2)[1:] == [90, 90]
    assert min(len(t.split()) for i, t in kept if i == 2) < 10
    assert other.split()[:60] == kept[-1][1].split()[:60] and len(kept[-1][1]) < len(other) + 60


def test_sample_of_repeated_ids_stays_bounded(spark):
    docs = spark.createDataFrame([(i % 3, f"text {i}") for i in range(30)] + [(9, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (9, 0), (1, 0), (1, 1)], "id long, good int")
    found = common.hashed_sample(docs, labels, 5, "doc_id", "text").collect()
    assert {(x.id, x.good) for x in found} == {(0, 1), (9, 0)}


def test_sample_takes_every_kind_in_turn(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(1000)], "doc_id long, text string")
    kinds = spark.createDataFrame([(i, "rare" if i % 250 == 3 else "usual") for i in range(1000)], "id long, kind string")
    found = common.hashed_sample(docs, kinds, 20, "doc_id", "text", by="kind").collect()
    assert len(found) == 20 and sum(x.kind == "rare" for x in found) == 4
