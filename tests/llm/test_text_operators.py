"""Classifiers, rules, encoding and packing on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import compression_quality, language_id, packing, quality_rules, subwords, url_filter

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SYLLABLES = {"aa": "the er ing on at re nd", "bb": "qu eau ou é aux oi ch", "cc": "ñ ción ue os í rr ll"}


def _text(r: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randrange(1, 4))) for _ in range(n))


def test_quality_scores_on_held_out_texts(spark):
    r = random.Random(1)
    rows = [(k, _text(r, "aa", 60) if k % 2 else " | ".join(_text(r, "aa", 60).upper().split()), k % 2) for k in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = compression_quality.fit_quality(docs, labels)
    odd = spark.createDataFrame([(900, None), (901, ""), (None, "x"), (902, "long text " * 50_000)], docs.schema)
    got = {x.doc_id: x.score for x in compression_quality.score_quality(docs.union(odd), model).collect()}
    assert sum((got[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 300) >= 97
    assert len(got) == 404 and all(0 <= s <= 1 for s in got.values())
    nothing = compression_quality.fit_quality(docs.limit(0), labels.limit(0))
    assert compression_quality.score_quality(docs, nothing).select("score").distinct().collect()[0][0] == 0.5


def test_languages_of_held_out_texts(spark):
    r = random.Random(2)
    rows = [(k, _text(r, lang, r.randrange(8, 40)), lang) for k in range(150) for lang in SYLLABLES]
    rows = [(i, t, lang) for i, (_, t, lang) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 + 3 !", "aa"), (902, "", None)], docs.schema)
    got = {x.doc_id: x for x in language_id.identify_languages(docs.union(odd), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows if i >= 300) >= 145
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (900, 901, 902))
    empty = language_id.fit_languages(docs.limit(0))
    assert empty.predict(["text"]) == (["und"], [0.0])


def test_text_measures_equal_direct_counts(spark):
    r = random.Random(3)
    texts = [None, "", " \t\n", "a b c d e a b c d e", "x x x x x x x", "One\none\nOne\n\n \nOne #5 <b>", "a b c É", "w " * 30_000]
    texts += ["".join(r.choice("ab #|\n\t") for _ in range(r.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.text_measures(docs, keep=("doc_id",)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = {x for x, n in Counter(runs).items() if n > 1}
        covered = {k + j for k, x in enumerate(runs) if x in often for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, repr(text[:80])


def test_rules_adapt_to_each_source(spark):
    r = random.Random(4)
    rows = [(k, "plain", "de", _text(r, "aa", 50)) for k in range(300)]
    rows += [(300 + k, "code", "de", re.sub(" ", " | ", _text(r, "aa", 50), count=r.randrange(10, 40))) for k in range(300)]
    rows += [(600, "plain", "de", " | ".join(_text(r, "aa", 50).split())), (601, None, None, None), (602, None, None, _text(r, "aa", 50))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    kept = {x.doc_id: x.kept for x in quality_rules.apply_quality_rules(docs).collect()}
    assert len(kept) == 603 and not kept[600] and not kept[601] and kept[602]
    assert sum(kept[k] for k in range(600)) >= 590
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0


def test_url_rules_and_mined_tokens(spark):
    rules = {"com/": "allow", "x.com/en/": "block", "www.x.com/en/": "allow"}
    urls = {
        "http://A.x.COM/en/1?q=/fr/#t": ("a.x.com", "/en/1", "x.com/en/", "block"),
        "https://www.x.com/en/": ("www.x.com", "/en/", "www.x.com/en/", "allow"),
        "http://notx.com/en/": ("notx.com", "/en/", "com/", "allow"),
        "http://z.net": ("z.net", "", None, "allow"),
        "x.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(urls))
    rows += [(100 + k, f"http://x.com/en/spam/{k}") for k in range(50)] + [(300, "http://y.org/spam/1"), (301, "http://y.org/ham/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {x.page_id: tuple(x)[1:5] for x in url_filter.judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(len(urls))] == list(urls.values())
    assert got[300][3] == "block" and got[301][3] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_mined_rules_equal_a_direct_count_of_all_token_sets(spark):
    r = random.Random(9)
    rows = [("block" if r.random() < 0.6 else r.choice(["allow", None]), r.sample("abcdefg", r.randrange(1, 7))) for _ in range(300)]
    judged = spark.createDataFrame(rows, "verdict string, tokens array<string>")
    least, want = 0.02 * sum(v is not None for v, _ in rows), {}
    for n in range(1, 8):
        for tokens in map(frozenset, combinations("abcdefg", n)):
            found = [v == "block" for v, own in rows if tokens <= set(own)]
            if sum(found) >= max(least, 1) and sum(found) / len(found) >= 0.8 and not any(x <= tokens for x in want):
                want[tokens] = sum(found) / len(found)
    assert max(map(len, want)) > 2
    assert dict(url_filter.mine_rules(judged, 0.02, 0.8)) == want


def test_a_rule_may_lie_behind_many_telling_tokens(spark):
    # Twenty tokens that are blocked more often than x and y, which only together mark every URL that holds them.
    long = [f"t{k:02d}" for k in range(20)]
    rows = [("block", [*long, "x", "y"])] * 40 + [("allow", long)] * 8 + [("allow", ["x"])] * 20 + [("allow", ["y"])] * 20
    judged = spark.createDataFrame(rows, "verdict string, tokens array<string>")
    rules = dict(url_filter.mine_rules(judged))
    assert rules[frozenset("xy")] == 1.0
    assert set(rules) == {frozenset("xy"), *(frozenset([t, z]) for t in long for z in "xy")}


@needs_vocabulary
def test_word_ids_equal_the_tokenizer():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    tokenizer, encode = Tokenizer.from_str(spec), packing.word_encoder(spec)
    r = random.Random(5)
    signs = "aàÀÉéß ẞİıΣσς\x1c\x85\xa0​́e\t\n'stm' 0١½²漢字한글 🙂$.ﬁǅ"
    texts = ["".join(r.choice(signs) for _ in range(r.randrange(40))) for _ in range(3000)]
    texts += ["", "it's we'll", "a<|endoftext|>b", "ΟΔΟΣ ΟΔΟΣ.", _text(r, "bb", 20_000)]
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode(text), "<u4").tolist() == want.ids, repr(text[:60])


def test_plan_fills_sequences():
    r = random.Random(6)
    counts = Counter(r.choice([r.randrange(1, 101), r.randrange(1, 20), 50, 100]) for _ in range(5000))
    slots = packing.plan_sequences(counts, 100)
    assert packing.plan_sequences({}, 100) == []
    assert packing.plan_sequences({60: 3, 40: 2, 30: 1, 10: 1}, 100)[-1].sequence == 2
    assert {x for x in counts} == {s.length for s in slots}


@needs_vocabulary
def test_packed_sequences_have_no_gaps(spark):
    r = random.Random(7)
    rows = [(k, _text(r, "aa", r.randrange(1, 60))) for k in range(400)] + [(500, None), (501, ""), (501, ""), (502, _text(r, "cc", 900))]
    rows += [(600 + k, "the same text") for k in range(300)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), capacity=128)
    found = packing.pack(pieces, ["doc_id", "piece"], capacity=128).toPandas().sort_values(["sequence_id", "offset"])
    ends = found["offset"] + found["length"]
    assert (ends.groupby(found["sequence_id"]).shift(1).fillna(0) == found["offset"]).all()
    assert ends.max() <= 128 and found["doc_id"].nunique() == len({i for i, _ in rows})
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 128) + 1
    assert packing.pack(pieces.limit(0), ["doc_id", "piece"]).count() == 0


@needs_vocabulary
@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_subwords_round_trip_and_chunks_keep_the_score(spark, chunk):
    r = random.Random(8)
    texts = [None, "", " ", "  a  b ", "▁x ▁", "漢字🙂\x00\n\t", _text(r, "bb", 3000).replace(" ", "")]
    texts += [_text(r, r.choice(list(SYLLABLES)), 12) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        words = subwords.PieceVocabulary.load(f.read())
    by_id = {i: words.scores[p] for p, i in words.ids.items()}
    rows = subwords.encode_pieces(docs, chunk_chars=chunk).collect()
    assert len(rows) == len(texts) and all(x.round_trip for x in rows)
    for row in rows:
        text = texts[row.doc_id]
        if text and all(i in by_id for i in row.ids):
            assert sum(by_id[i] for i in row.ids) == words.encode(" " + text)[0]
        assert bool(row.ids) == bool(text)
    assert subwords.encode_pieces(docs.limit(0)).count() == 0


@needs_vocabulary
def test_chunks_and_library_give_the_ids_of_a_plain_search(spark):
    r = random.Random(9)
    texts = ["".join(r.choices("aeinrst .,é漢🙂▁\n", k=r.randrange(1, 400))) for _ in range(60)] + [_text(r, "bb", 900)]
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        words = subwords.PieceVocabulary.load(f.read())
    want = [[i for unit in subwords._UNIT.findall(" " + t) for i in words._best(unit)[1]] for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk in (37, 1 << 16):
        got = {x.doc_id: x for x in subwords.encode_pieces(docs, chunk_chars=chunk).collect()}
        scores = [sum(words.id_scores[i] for i in got[k].ids) for k in range(len(texts))]
        assert scores == [sum(words.id_scores[i] for i in ids) for ids in want]
        assert chunk == 37 or [got[k].ids for k in range(len(texts))] == want
        assert all(x.round_trip for x in got.values())


@needs_vocabulary
def test_newer_characters_get_the_ids_of_the_library():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    encode, library = packing.word_encoder(spec), Tokenizer.from_str(spec)
    for text in ["a \U0001fae9 b", "x\u1c89y", "½ \U00010d50\U00010d51", "plain é"]:
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_numbers_are_no_letters():
    model = language_id.LanguageModel(["aa"], np.zeros((1 << language_id.BUCKET_BITS, 1)), np.zeros(1), 1.0, 0.0)
    assert model.predict(["½ ² 3", "12²", "é"])[0] == ["und", "und", "aa"]
