"""Event patterns over keyed, ordered rows, one output row per match.

Rows of one key are matched in event order (time, then arrival); matches never span keys and all
overlapping matches are reported. Conditions are Spark ``Column`` predicates, evaluated before any
shuffle; a null value meets no condition. Each function returns ``key, seqs, first_ts, last_ts`` where
``seqs`` lists the matched rows' ``seq`` in event order.

Shapes with a fixed number of steps use the blocked neighbour scans of ``sequence`` (``lead`` and
"next row where" that stay parallel for a heavy key). Shapes bounded by a time span (``within``) join
candidate rows on (key, time bucket), so each row only meets rows of its own and the next bucket.
``pattern_matcher.match_pattern`` runs arbitrary step sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import DEFAULT_HOT_ROWS, KeyedBlocks, keyed_blocks, neighbors, next_where, running
from eventide.operators.windows import DEFAULT_BLOCK_MS


@dataclass(frozen=True)
class Rows:
    """Distinct deliveries of one keyed table, clustered for event-order scans."""

    kb: KeyedBlocks
    key: str
    ts: str
    seq: str

    @property
    def order(self) -> list[Column]:
        return [F.col(self.ts), F.col(self.seq)]

    def only(self, cond: Column) -> KeyedBlocks:
        # A filter keeps the (key, block) clustering, so scans of a subsequence need no new shuffle.
        return self.kb.with_df(self.kb.df.where(F.coalesce(cond, F.lit(False))))


def event_rows(
    df: DataFrame, key: str = "id", ts: str = "ts", seq: str = "seq", ts_to_ms: int = 1,
    hot_rows: int | None = DEFAULT_HOT_ROWS, block_ms: int = DEFAULT_BLOCK_MS,
) -> Rows:
    """Cluster rows by key for event-order matching, dropping redelivered copies (equal ``seq``)."""
    ms = F.col(ts) * ts_to_ms
    split = F.floor(ms / F.lit(block_ms))
    return Rows(keyed_blocks(df, key, split, dedup_on=seq, hot_rows=hot_rows, order=ms), key, ts, seq)


def _matches(key: str, seqs: list[Column], first_ts: Column, last_ts: Column) -> list[Column]:
    return [F.col(key), F.array(*seqs).alias("seqs"), first_ts.alias("first_ts"), last_ts.alias("last_ts")]


def _each_match(rows: DataFrame, key: str, found: list[tuple[Column, list[Column], Column, Column]]) -> DataFrame:
    """One output row per candidate ``(condition, seqs, first_ts, last_ts)`` that holds on a row, so that
    several lengths of a pattern share one pass over the rows."""
    matches = [
        F.when(ok, F.struct(F.array(*seqs).alias("seqs"), first.alias("first_ts"), last.alias("last_ts")))
        for ok, seqs, first, last in found
    ]
    return rows.select(key, F.inline(F.filter(F.array(*matches), lambda m: m.isNotNull())))


def _is(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def single(r: Rows, cond: Column) -> DataFrame:
    """Each row meeting ``cond`` is a one-step match."""
    return r.kb.df.where(_is(cond)).select(*_matches(r.key, [F.col(r.seq)], F.col(r.ts), F.col(r.ts)))


def next_row(r: Rows, first: Column, second: Column, within: int | None = None) -> DataFrame:
    """A ``first`` row whose very next row meets ``second`` (strict contiguity), optionally less than
    ``within`` apart."""
    rows = r.kb.df.withColumn("_m2", _is(second))
    nb = neighbors(r.kb.with_df(rows), r.order, [r.seq, r.ts, "_m2"], k=1, direction="next", prefix="_n")
    ok = _is(first) & F.coalesce(F.col("_n1._m2"), F.lit(False))
    if within is not None:
        ok = ok & (F.col("_n1")[r.ts] - F.col(r.ts) < within)
    return nb.where(ok).select(*_matches(r.key, [F.col(r.seq), F.col("_n1")[r.seq]], F.col(r.ts), F.col("_n1")[r.ts]))


def not_next(r: Rows, first: Column, second: Column) -> DataFrame:
    """A ``first`` row whose next row exists and does not meet ``second``."""
    rows = r.kb.df.withColumn("_m2", _is(second))
    nb = neighbors(r.kb.with_df(rows), r.order, [r.seq, "_m2"], k=1, direction="next", prefix="_n")
    ok = _is(first) & F.col("_n1").isNotNull() & ~F.col("_n1._m2")
    return nb.where(ok).select(*_matches(r.key, [F.col(r.seq)], F.col(r.ts), F.col(r.ts)))


def followed_by(r: Rows, first: Column, second: Column) -> DataFrame:
    """Each ``first`` row with the first later row meeting ``second`` (relaxed contiguity)."""
    nxt = next_where(r.kb, r.order, _is(second), [r.seq, r.ts], name="_b")
    return nxt.where(_is(first) & F.col("_b").isNotNull()).select(
        *_matches(r.key, [F.col(r.seq), F.col("_b")[r.seq]], F.col(r.ts), F.col("_b")[r.ts])
    )


def not_followed_by(r: Rows, first: Column, blocker: Column, target: Column) -> DataFrame:
    """A ``first`` row and the first later ``target`` row, when no ``blocker`` row lies between."""
    either = _is(blocker) | _is(target)
    rows = r.kb.df.withColumn("_tgt", _is(target)).withColumn("_blk_row", _is(blocker))
    nxt = next_where(r.kb.with_df(rows), r.order, either, [r.seq, r.ts, "_tgt", "_blk_row"], name="_x")
    ok = _is(first) & F.col("_x._tgt") & ~F.col("_x._blk_row")
    return nxt.where(F.coalesce(ok, F.lit(False))).select(
        *_matches(r.key, [F.col(r.seq), F.col("_x")[r.seq]], F.col(r.ts), F.col("_x")[r.ts])
    )


def run_of(r: Rows, cond: Column, lengths: list[int], within: int | None = None) -> DataFrame:
    """Runs of consecutive rows of the ``cond``-only subsequence (rows between that fail ``cond`` are
    skipped), of each length in ``lengths`` from every start."""
    k = max(lengths) - 1
    sub = r.only(cond)
    nb = neighbors(sub, r.order, [r.seq, r.ts], k=k, direction="next", prefix="_n") if k else sub.df
    found = []
    for n in lengths:
        last = F.col(f"_n{n - 1}") if n > 1 else None
        seqs = [F.col(r.seq)] + [F.col(f"_n{i}")[r.seq] for i in range(1, n)]
        last_ts = last[r.ts] if last is not None else F.col(r.ts)
        ok = last.isNotNull() if last is not None else F.lit(True)
        if within is not None:
            ok = ok & (last_ts - F.col(r.ts) < within)
        found.append((ok, seqs, F.col(r.ts), last_ts))
    return _each_match(nb, r.key, found)


def adjacent_run(r: Rows, cond: Column, n: int = 2) -> DataFrame:
    """n rows in a row, all meeting ``cond``, adjacent in event order (strict contiguity)."""
    rows = r.kb.df.withColumn("_m", _is(cond))
    nb = neighbors(r.kb.with_df(rows), r.order, [r.seq, r.ts, "_m"], k=n - 1, direction="next", prefix="_n")
    ok = F.col("_m")
    for i in range(1, n):
        ok = ok & F.coalesce(F.col(f"_n{i}._m"), F.lit(False))
    seqs = [F.col(r.seq)] + [F.col(f"_n{i}")[r.seq] for i in range(1, n)]
    last_ts = F.col(f"_n{n - 1}")[r.ts] if n > 1 else F.col(r.ts)
    return nb.where(ok).select(*_matches(r.key, seqs, F.col(r.ts), last_ts))


def _bucket_pairs(
    r: Rows, first: DataFrame, second: DataFrame, within: int, strictly_after: bool = True
) -> DataFrame:
    """Pairs (a, b) of one key with b after a in event order and ``b.ts - a.ts < within``.

    ``a`` probes its own time bucket and the next one; ``b`` sits in its own, so each pair is found once
    and no key's rows meet more than one bucket's worth of partners.
    """
    k, ts, seq = r.key, r.ts, r.seq
    a = first.select(
        k, F.col(seq).alias("_as"), F.col(ts).alias("_at"),
        F.explode(F.array(F.floor(F.col(ts) / within), F.floor(F.col(ts) / within) + 1)).alias("_bk"),
    )
    b = second.select(k, F.col(seq).alias("_bs"), F.col(ts).alias("_bt"), F.floor(F.col(ts) / within).alias("_bk"))
    later = (F.col("_bt") > F.col("_at")) | ((F.col("_bt") == F.col("_at")) & (F.col("_bs") > F.col("_as")))
    return a.join(b, [k, "_bk"]).where(later & (F.col("_bt") - F.col("_at") < within)).drop("_bk")


def followed_by_any(r: Rows, first: Column, second: Column, within: int) -> DataFrame:
    """Each ``first`` row with every later ``second`` row less than ``within`` after it."""
    pairs = _bucket_pairs(r, r.kb.df.where(_is(first)), r.kb.df.where(_is(second)), within)
    return pairs.select(*_matches(r.key, [F.col("_as"), F.col("_bs")], F.col("_at"), F.col("_bt")))


def combinations(r: Rows, cond: Column, within: int) -> DataFrame:
    """Every ordered pair of ``cond`` rows less than ``within`` apart, with any rows between."""
    rows = r.kb.df.where(_is(cond))
    pairs = _bucket_pairs(r, rows, rows, within)
    return pairs.select(*_matches(r.key, [F.col("_as"), F.col("_bs")], F.col("_at"), F.col("_bt")))


def one_or_more(r: Rows, cond: Column, min_len: int, within: int) -> DataFrame:
    """Runs of ``min_len`` or more consecutive rows of the ``cond``-only subsequence, every start and
    length, spanning less than ``within``.

    The rows after a start within the span are exactly the next rows of the subsequence, so each start
    gathers its followers (a group bounded by the rate within one span) and emits each prefix.
    """
    rows = r.kb.df.where(_is(cond))
    pairs = _bucket_pairs(r, rows, rows, within)
    followers = pairs.groupBy(r.key, "_as", "_at").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_bt"), F.col("_bs")))).alias("_f")
    )
    lengths = followers.withColumn("_len", F.explode(F.sequence(F.lit(min_len - 1), F.size("_f"))))
    chosen = F.slice(F.col("_f"), 1, F.col("_len"))
    return lengths.select(
        F.col(r.key),
        F.concat(F.array(F.col("_as")), F.transform(chosen, lambda x: x["_bs"])).alias("seqs"),
        F.col("_at").alias("first_ts"),
        F.element_at(chosen, -1)["_bt"].alias("last_ts"),
    )


def until(r: Rows, loop: Column, stop: Column) -> DataFrame:
    """One or more consecutive ``loop`` rows of the loop-only subsequence, every start and length,
    with no ``stop`` row between the first and the last. Stop rows are never part of a match; other
    rows are skipped.

    Loop rows are split into segments by a running count of stop rows and numbered by a running count
    of loop rows. Each start pairs with the later rows of its segment, and a growing window over those
    pairs builds every prefix.
    """
    numbered = running(
        r.kb, r.order,
        [("_seg", "sum", _is(stop).cast("long")), ("_pos", "sum", (_is(loop) & ~_is(stop)).cast("long"))],
    )
    rows = numbered.where(_is(loop) & ~_is(stop)).select(r.key, "_seg", "_pos", r.seq, r.ts)
    starts = rows.select(r.key, "_seg", F.col("_pos").alias("_sp"), F.col(r.seq).alias("_ss"), F.col(r.ts).alias("_st"))
    pairs = starts.join(rows, [r.key, "_seg"]).where(F.col("_pos") >= F.col("_sp"))
    w = Window.partitionBy(r.key, "_ss").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.select(
        F.col(r.key),
        F.collect_list(F.col(r.seq)).over(w).alias("seqs"),
        F.col("_st").alias("first_ts"),
        F.col(r.ts).alias("last_ts"),
    )


def greedy_loop_then_next(r: Rows, loop: Column, end: Column, lo: int = 2, hi: int = 3) -> DataFrame:
    """``lo`` to ``hi`` rows of the ``loop``-only subsequence, greedy, then an ``end`` row directly after
    the last loop row.

    Greedy: a row meeting both the loop and the end condition joins the loop while it has room, so a
    shorter loop does not end there.
    """
    rows = r.kb.df.withColumn("_lp", _is(loop)).withColumn("_en", _is(end))
    full = neighbors(r.kb.with_df(rows), r.order, [r.seq, r.ts, "_lp", "_en"], k=1, direction="next", prefix="_f")
    sub = r.kb.with_df(full.where("_lp"))
    nb = neighbors(sub, r.order, [r.seq, r.ts, "_f1"], k=hi - 1, direction="next", prefix="_n")
    found = []
    for n in range(lo, hi + 1):
        last = F.col(f"_n{n - 1}")
        after = last["_f1"]
        ok = last.isNotNull() & F.coalesce(after["_en"], F.lit(False))
        if n < hi:
            ok = ok & ~F.coalesce(after["_lp"], F.lit(False))
        seqs = [F.col(r.seq)] + [F.col(f"_n{i}")[r.seq] for i in range(1, n)] + [after[r.seq]]
        found.append((ok, seqs, F.col(r.ts), after[r.ts]))
    return _each_match(nb, r.key, found)


def optional_pair_then_any(r: Rows, loop: Column, end: Column, within: int) -> DataFrame:
    """Either a single ``end`` row, or a ``loop`` row, the next ``loop`` row of the loop-only
    subsequence, and any later ``end`` row, spanning less than ``within``."""
    singles = single(r, end)
    pairs = neighbors(r.only(loop), r.order, [r.seq, r.ts], k=1, direction="next", prefix="_n").where(
        F.col("_n1").isNotNull()
    )
    k = r.key
    a = pairs.select(
        k, F.col(r.seq).alias("_as"), F.col(r.ts).alias("_at"), F.col("_n1")[r.seq].alias("_a2s"),
        F.col("_n1")[r.ts].alias("_a2t"),
        F.explode(F.array(F.floor(F.col(r.ts) / within), F.floor(F.col(r.ts) / within) + 1)).alias("_bk"),
    )
    b = r.kb.df.where(_is(end)).select(
        k, F.col(r.seq).alias("_bs"), F.col(r.ts).alias("_bt"), F.floor(F.col(r.ts) / within).alias("_bk")
    )
    after = (F.col("_bt") > F.col("_a2t")) | ((F.col("_bt") == F.col("_a2t")) & (F.col("_bs") > F.col("_a2s")))
    triples = a.join(b, [k, "_bk"]).where(after & (F.col("_bt") - F.col("_at") < within))
    return singles.unionByName(
        triples.select(*_matches(k, [F.col("_as"), F.col("_a2s"), F.col("_bs")], F.col("_at"), F.col("_bt")))
    )


def pair_twice(r: Rows, first: Column, second: Column) -> DataFrame:
    """The group (``first`` directly followed by ``second``) twice: a pair, then the first pair that
    starts after it (relaxed contiguity between the two groups)."""
    rows = r.kb.df.withColumn("_m2", _is(second))
    nb = neighbors(r.kb.with_df(rows), r.order, [r.seq, r.ts, "_m2"], k=1, direction="next", prefix="_n")
    nb = nb.withColumn("_ps", _is(first) & F.coalesce(F.col("_n1._m2"), F.lit(False)))
    nxt = next_where(r.kb.with_df(nb), r.order, F.col("_ps"), [r.seq, r.ts, "_n1"], name="_p2")
    ok = F.col("_ps") & F.col("_p2").isNotNull()
    return nxt.where(ok).select(
        *_matches(
            r.key,
            [F.col(r.seq), F.col("_n1")[r.seq], F.col("_p2")[r.seq], F.col("_p2")["_n1"][r.seq]],
            F.col(r.ts),
            F.col("_p2")["_n1"][r.ts],
        )
    )
