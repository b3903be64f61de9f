"""Subword encoding with a SentencePiece vocabulary, in parallel within very long texts."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_columns, saved

#: SentencePiece writes a blank as this character. Here pieces hold a plain blank instead, so the
#: character itself is one that the vocabulary lacks.
BLANK = "▁"
_UNIT = re.compile(r" +[^ ]*|[^ ]+")
_REMEMBERED = 200_000
_TEXTS_AT_ONCE = 100
#: Scores are whole numbers of this fraction, so that sums do not depend on their order. The library adds them
#: in single precision, which is exact for words of up to ``_EXACT`` characters.
_UNITS_PER_NAT = 1 << 10
_EXACT = 500
_IMPOSSIBLE = -(1 << 62)


@dataclass
class PieceVocabulary:
    """Pieces with scores; a text's encoding is the sequence of pieces with the highest total score.

    A character outside the vocabulary becomes its UTF-8 bytes, at a cost beyond that of any piece.
    """

    ids: dict[str, int]
    scores: dict[str, int]  # of the pieces, and of their beginnings, which are impossible on their own
    byte_ids: list[int]
    longest: int
    unknown: int
    search: sentencepiece.SentencePieceProcessor
    id_scores: dict[int, int]
    _known: dict[str, tuple[int, list[int]]] = field(default_factory=dict)

    @classmethod
    def load(cls, model: bytes) -> PieceVocabulary:
        """Read a serialized SentencePiece model with byte pieces.

        A merge-based model has ranks for scores; they become log-probabilities by Zipf's law.
        """
        # Message classes can't travel to the tasks with this one, so they are imported where they are used.
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        normal = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ranked = all(sp.get_score(i) == int(sp.get_score(i)) for i in normal)
        score = (lambda s: -math.log(2 - s)) if ranked else (lambda s: s)
        ids = {sp.id_to_piece(i).replace(BLANK, " "): i for i in normal}
        if any(" " in p.lstrip(" ") for p in ids):
            raise ValueError("pieces with a blank after other characters are not supported")
        scores = {p: round(score(sp.get_score(i)) * _UNITS_PER_NAT) for p, i in ids.items()}
        byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        unknown = min(scores.values()) - 10 * _UNITS_PER_NAT
        # The beginnings of pieces are listed too, so that a search stops where no piece can follow.
        starts = {p[:k]: _IMPOSSIBLE for p in ids for k in range(1, len(p))}
        scored = ModelProto.FromString(model)
        scored.trainer_spec.model_type = TrainerSpec.UNIGRAM
        scored.normalizer_spec.add_dummy_prefix = scored.normalizer_spec.remove_extra_whitespaces = False
        for piece, i in ids.items():
            scored.pieces[i].score = scores[piece] / _UNITS_PER_NAT
        search = sentencepiece.SentencePieceProcessor(model_proto=scored.SerializeToString())
        # A character's first byte carries the cost of the character.
        by_id = {i: 0 if 0x80 <= b < 0xC0 else unknown for b, i in enumerate(byte_ids)} | {i: scores[p] for p, i in ids.items()}
        return cls(ids, starts | scores, byte_ids, max(map(len, ids)), unknown, search, by_id)

    def _best(self, unit: str) -> tuple[int, list[int]]:
        """The best score and ids of one blank-led word."""
        size, scores, reach = len(unit), self.scores, self.longest
        best, came = [0] + [_IMPOSSIBLE] * size, [0] * (size + 1)
        for start in range(size):
            base = best[start]
            if base + self.unknown > best[start + 1]:
                best[start + 1], came[start + 1] = base + self.unknown, start
            for end in range(start + 1, min(size, start + reach) + 1):
                score = scores.get(unit[start:end])
                if score is None:
                    break
                if base + score > best[end]:
                    best[end], came[end] = base + score, start
        ids: list[int] = []
        end = size
        while end:
            start = came[end]
            piece = unit[start:end]
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
            end = start
        return best[-1], ids[::-1]

    def encode_all(self, texts: list[str]) -> list[tuple[int, list[int]]]:
        """The best score and ids of each text.

        No piece has a blank after other characters, so each word is encoded on its own. The library searches
        all new words at once; they are remembered until there are too many. Very long words and those with
        the character that the library writes for a blank are searched here."""
        split = [_UNIT.findall(text) for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new = {unit for units in split for unit in units if unit not in self._known}
        own = [unit for unit in new if len(unit) > _EXACT or BLANK in unit]
        others = list(new.difference(own))
        known = self._known
        known.update((unit, self._best(unit)) for unit in own)
        score = self.id_scores.__getitem__
        known.update((unit, (sum(map(score, ids)), ids)) for unit, ids in zip(others, self.search.encode(others, num_threads=1)))
        return [(sum(known[u][0] for u in units), [i for u in units for i in known[u][1]]) for units in split]

    def encode(self, text: str) -> tuple[int, list[int]]:
        return self.encode_all([text])[0]

    def decoder(self) -> list[bytes]:
        """The bytes behind each id."""
        out = [b""] * (max([*self.ids.values(), *self.byte_ids]) + 1)
        for piece, i in self.ids.items():
            out[i] = piece.encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out

    def crossings(self, text: str, at: int) -> list[int]:
        """How far past ``at`` the pieces that may lie across it reach; 0 for a boundary at ``at``."""
        ends = {
            end - at
            for start in range(max(0, at - self.longest), at)
            for end in range(at + 1, min(len(text), start + self.longest) + 1)
            if text[start:end] in self.ids
        }
        return sorted({0} | ends)


def _join(left: dict, right: dict) -> dict:
    """The best score from each crossing at the start of ``left`` to each at the end of ``right``, and where
    that path crosses between them. This product of transfer matrices is associative."""
    from_middle, out = defaultdict(list), {}
    for (middle, end), (score, _) in right.items():
        from_middle[middle].append((end, score))
    for (start, middle), (score, _) in left.items():
        for end, more in from_middle[middle]:
            if (start, end) not in out or score + more > out[start, end][0]:
                out[start, end] = score + more, middle
    return out


def _best_path(chunks: pd.DataFrame) -> pd.DataFrame:
    """Combine the chunks' transfer matrices of one text in a tree, and find where its best path crosses each
    cut on the way back down."""
    chunks = chunks.sort_values("chunk")
    levels = [[{(a, b): (s, None) for a, b, s in zip(*m)} for m in zip(chunks["froms"], chunks["tos"], chunks["scores"])]]
    while len(last := levels[-1]) > 1:
        pairs = [_join(a, b) for a, b in zip(last[::2], last[1::2])]
        levels.append(pairs + last[len(pairs) * 2 :])
    spans = [(0, 0)]
    for level, below in zip(levels[:0:-1], levels[-2::-1]):
        down = []
        for k, (start, end) in enumerate(spans):
            if 2 * k + 1 < len(below):
                middle = level[k][start, end][1]
                down += [(start, middle), (middle, end)]
            else:
                down.append((start, end))
        spans = down
    starts, ends = zip(*spans)
    return pd.DataFrame({"row": chunks["row"], "chunk": chunks["chunk"], "start": starts, "end": ends})


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 1 << 16,
) -> DataFrame:
    """Encode and decode every whole text: ``(id_col, ids, n_tokens, round_trip)``, one row per input row.

    ``round_trip`` says that the ids decode to the text exactly. A null or empty text has no ids. Texts
    over ``chunk_chars`` characters are cut into chunks that any task may take: each yields the best
    scores between the places where a piece may cross its two ends, these combine to the best path over
    the whole text, and each chunk then encodes its own part of it. The scores equal those of encoding
    the text in one go. The model file is read here and sent to the tasks; the default is the piece
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    loaded: list = []

    def vocabulary() -> tuple[PieceVocabulary, list[bytes]]:
        if not loaded:
            words = PieceVocabulary.load(model.value)
            loaded.extend([words, words.decoder()])
        return loaded[0], loaded[1]

    def encode_all(keys, texts):
        words, pieces = vocabulary()
        ids, same = [], []
        # A few texts at a time, so that their words don't fill the memory.
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            part = [t or "" for t in texts.slice(start, _TEXTS_AT_ONCE).to_pylist()]
            # As in SentencePiece, a blank is put before the text, and decoding takes it away.
            for text, (_, own) in zip(part, words.encode_all([" " + t if t else "" for t in part])):
                ids.append(np.array(own, dtype=np.int32))
                same.append(b"".join([pieces[i] for i in own])[1:] == text.encode())
        return {"id": keys, "ids": ids, "round_trip": same}

    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = map_columns(named.where(~is_long), ["id", "text"], encode_all, "id long, ids array<int>, round_trip boolean")

    def cut(rows, keys, texts):
        reach = vocabulary()[0].longest
        out = defaultdict(list)
        for r, i, t in zip(rows.to_pylist(), keys.to_pylist(), texts):
            text = " " + t.as_py()
            for k, at in enumerate(range(0, len(text), chunk_chars)):
                before = min(at, reach)
                size = min(chunk_chars, len(text) - at)
                part = text[at - before : at + size + reach]
                for name, value in zip(("row", "id", "chunk", "before", "size", "part"), (r, i, k, before, size, part)):
                    out[name].append(value)
        return out

    def transfer(rows, numbers, befores, sizes, parts):
        words = vocabulary()[0]
        out = {"row": rows, "chunk": numbers, "froms": [], "tos": [], "scores": []}
        for before, size, part in zip(befores.to_pylist(), sizes.to_pylist(), parts.to_pylist()):
            end = before + size
            pairs = [
                (a, b, words.encode(part[before + a : end + b])[0])
                for a in words.crossings(part, before)
                for b in words.crossings(part, end)
                if before + a <= end + b
            ]
            for name, values in zip(("froms", "tos", "scores"), zip(*pairs)):
                out[name].append(values)
        return out

    def encode_part(rows, keys, numbers, befores, sizes, parts, starts, ends):
        words, pieces = vocabulary()
        ids, same = [], []
        for before, size, part, a, b in zip(*(x.to_pylist() for x in (befores, sizes, parts, starts, ends))):
            own = part[before + a : before + size + b]
            ids.append(words.encode(own)[1])
            same.append(b"".join([pieces[i] for i in ids[-1]]) == own.encode())
        return {"row": rows, "id": keys, "chunk": numbers, "ids": ids, "same": same}

    numbered = saved(named.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = map_columns(
        numbered, ["row", "id", "text"], cut, "row long, id long, chunk int, before int, size int, part string"
    )
    chunks = saved(chunks.repartition("row", "chunk"), "chunks")
    matrices = map_columns(
        chunks,
        ["row", "chunk", "before", "size", "part"],
        transfer,
        "row long, chunk int, froms array<int>, tos array<int>, scores array<long>",
    )
    spans = matrices.groupBy("row").applyInPandas(_best_path, "row long, chunk int, start int, end int")
    encoded = map_columns(
        chunks.join(spans, ["row", "chunk"]),
        ["row", "id", "chunk", "before", "size", "part", "start", "end"],
        encode_part,
        "row long, id long, chunk int, ids array<int>, same boolean",
    )
    joined = encoded.groupBy("row").agg(
        F.first("id").alias("id"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"),
        F.bool_and("same").alias("round_trip"),
    )
    both = short.union(joined.select("id", "ids", "round_trip"))
    return both.select(F.col("id").alias(id_col), "ids", F.size("ids").alias("n_tokens"), "round_trip")
