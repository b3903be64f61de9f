"""General event-pattern matching: a sequence of steps, each with a condition and a quantifier.

``match_pattern(df, pattern, key, ts, seq)`` returns one row per match. Steps follow each other with
one of three contiguities (after Agrawal et al., *Efficient Pattern Matching over Event Streams*,
SIGMOD 2008):

* ``strict``: the step's row is the very next row of the key (``next``, ``consecutive``);
* ``relaxed``: the first later row meeting the condition, others skipped (``followedBy``);
* ``any``: every later row meeting the condition (``followedByAny``, ``allowCombinations``).

A pattern must be bounded by ``within`` (last time minus first time, strictly less). That bound is what
lets the work spread: a key's rows are cut into time blocks, and rows within ``within`` of a block's
start are also given to the block before, so every match starting in a block sees all its rows. Spark
clusters the (key, block) groups and sorts their rows; tasks pass the rows through the automaton of
``automaton`` and hold only the partial matches within the time bound. Conditions are evaluated by Spark into
boolean columns before the shuffle.

On a stream the partial matches of each key live in Spark's state. Rows wait there until the watermark has
passed them, so that late rows take their place, and then go through the same automaton.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.operators.automaton import MatchBuffer, compile_pattern
from eventide.operators.sequence import BLOCK, DEFAULT_HOT_ROWS, WHOLE, keyed_blocks
from eventide.session import clustered

CONTIGUITIES = ("strict", "relaxed", "any")


@dataclass(frozen=True)
class Step:
    """One step: ``cond`` met by ``min_times`` to ``max_times`` rows (``None``: no upper bound).

    ``follows`` is the contiguity to the previous step, ``inner`` the contiguity between the loop's own
    rows. A ``greedy`` loop keeps a row that could also start the next step while it has room.
    An ``optional`` step may be left out. A row meeting ``stop`` ends the loop and is never part of it.
    """

    name: str
    cond: Column
    min_times: int = 1
    max_times: int | None = 1
    follows: str = "relaxed"
    inner: str = "relaxed"
    greedy: bool = False
    optional: bool = False
    stop: Column | None = None

    def __post_init__(self):
        _check_quantifier(self)


def _check_quantifier(part) -> None:
    if part.follows not in CONTIGUITIES or part.inner not in CONTIGUITIES:
        raise ValueError("contiguity must be one of " + ", ".join(CONTIGUITIES))
    if part.min_times < 1 or (part.max_times is not None and part.max_times < part.min_times):
        raise ValueError("a step or group needs 1 <= min_times <= max_times")


@dataclass(frozen=True)
class Group:
    """Steps that repeat together, ``min_times`` to ``max_times`` (``None``: no upper bound).

    ``inner`` is the contiguity between the last row of one repetition and the first of the next."""

    elements: tuple["Step | Group", ...]
    min_times: int = 1
    max_times: int | None = 1
    follows: str = "relaxed"
    inner: str = "relaxed"
    optional: bool = False

    def __post_init__(self):
        _check_quantifier(self)


def _leaves(elements: Iterable["Step | Group"]) -> Iterator[Step]:
    for element in elements:
        if isinstance(element, Group):
            yield from _leaves(element.elements)
        else:
            yield element


@dataclass(frozen=True)
class Pattern:
    elements: tuple[Step | Group, ...]
    within_ms: int
    steps: tuple[Step, ...] = field(init=False)
    names: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "steps", tuple(_leaves(self.elements)))
        if not self.steps:
            raise ValueError("a pattern needs at least one step")
        if self.within_ms <= 0:
            raise ValueError("a pattern needs a positive time bound")
        object.__setattr__(self, "names", tuple(s.name for s in self.steps))


def begin(name: str, cond: Column) -> "PatternBuilder":
    """Start a pattern with its first step, in the style ``begin(...).next(...).within(ms)``."""
    return PatternBuilder((Step(name, cond),))


def begin_group(steps: "PatternBuilder") -> "PatternBuilder":
    """Start a pattern with a group of steps, so that the quantifiers that follow repeat them together."""
    return PatternBuilder((Group(steps.elements),))


@dataclass(frozen=True)
class PatternBuilder:
    """Steps and groups so far. Quantifiers and conditions apply to the last one."""

    elements: tuple[Step | Group, ...]

    def _last(self, **changes) -> "PatternBuilder":
        return PatternBuilder((*self.elements[:-1], replace(self.elements[-1], **changes)))

    def where(self, cond: Column) -> "PatternBuilder":
        return self._last(cond=self.elements[-1].cond & cond)

    def or_(self, cond: Column) -> "PatternBuilder":
        return self._last(cond=self.elements[-1].cond | cond)

    def times(self, lo: int, hi: int | None = -1) -> "PatternBuilder":
        return self._last(min_times=lo, max_times=lo if hi == -1 else hi)

    def one_or_more(self) -> "PatternBuilder":
        return self._last(min_times=1, max_times=None)

    def times_or_more(self, lo: int) -> "PatternBuilder":
        return self._last(min_times=lo, max_times=None)

    def until(self, stop: Column) -> "PatternBuilder":
        return self._last(stop=stop)

    def consecutive(self) -> "PatternBuilder":
        return self._last(inner="strict")

    def allow_combinations(self) -> "PatternBuilder":
        return self._last(inner="any")

    def greedy(self) -> "PatternBuilder":
        return self._last(greedy=True)

    def optional(self) -> "PatternBuilder":
        return self._last(optional=True)

    def next(self, name: str, cond: Column) -> "PatternBuilder":
        return PatternBuilder((*self.elements, Step(name, cond, follows="strict")))

    def followed_by(self, name: str, cond: Column) -> "PatternBuilder":
        return PatternBuilder((*self.elements, Step(name, cond, follows="relaxed")))

    def followed_by_any(self, name: str, cond: Column) -> "PatternBuilder":
        return PatternBuilder((*self.elements, Step(name, cond, follows="any")))

    def then_group(self, steps: "PatternBuilder", follows: str = "relaxed") -> "PatternBuilder":
        """Add a group of steps, whose first row follows with the given contiguity."""
        return PatternBuilder((*self.elements, Group(steps.elements, follows=follows)))

    def within(self, ms: int) -> Pattern:
        return Pattern(self.elements, ms)


# ---- passing rows through the automaton ----------------------------------------------------------

#: Matched rows that a task gathers before it hands matches on.
OUTPUT_ROWS = 1 << 20


class _Found:
    """Matches in columns, in the layout of ``match_pattern``'s result."""

    def __init__(self, key: str, names: tuple[str, ...]):
        self.names, self.columns = names, {c: [] for c in (key, *_MATCH_COLUMNS)}
        self.rows = 0

    def add(self, key, match: list[tuple[int, int, int]]) -> None:
        by_step: dict[int, list[int]] = {}
        for step, seq, _ in match:
            by_step.setdefault(step, []).append(seq)
        steps = [{"step": self.names[j], "seqs": seqs} for j, seqs in sorted(by_step.items())]
        values = (key, match[0][1], [seq for _, seq, _ in match], steps, match[0][2], match[-1][2])
        for column, value in zip(self.columns.values(), values):
            column.append(value)
        self.rows += len(match)

    def take(self) -> pd.DataFrame:
        out = pd.DataFrame({c: pd.Series(v, dtype="object") for c, v in self.columns.items()})
        self.rows = 0
        for values in self.columns.values():
            values.clear()
        return out


_MATCH_COLUMNS = ("start_seq", "seqs", "steps", "first_ts", "last_ts")


def _result_schema(key: T.StructField) -> T.StructType:
    longs = T.ArrayType(T.LongType())
    steps = T.ArrayType(T.StructType([T.StructField("step", T.StringType()), T.StructField("seqs", longs)]))
    kinds = (T.LongType(), longs, steps, T.LongType(), T.LongType())
    return T.StructType([key, *(T.StructField(c, kind) for c, kind in zip(_MATCH_COLUMNS, kinds))])


def _flag_columns(pattern: Pattern) -> tuple[list[Column], list[int]]:
    """For each step whether a row meets it, then for each step with a stop condition whether a row meets
    that; and the numbers of those steps."""
    stopped = [j for j, s in enumerate(pattern.steps) if s.stop is not None]
    met = lambda cond: F.coalesce(cond, F.lit(False))
    conds = [met(s.cond) if s.stop is None else met(s.cond) & ~met(s.stop) for s in pattern.steps]
    return conds + [met(pattern.steps[j].stop) for j in stopped], stopped


def _scan(pattern: Pattern, key: str, stopped: list[int]):
    """Pass sorted rows through the automaton, with a new buffer for every key and block."""
    automaton, names, within, size = compile_pattern(pattern.elements, pattern.steps), pattern.names, pattern.within_ms, len(pattern.steps)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, buffer, found = None, None, _Found(key, names)
        for pdf in batches:
            keys, blocks = pdf[key].tolist(), pdf[BLOCK].tolist()
            rows = zip(keys, blocks, pdf["_ts"].tolist(), pdf["_seq"].tolist(), pdf["_home"].tolist(), pdf["_flags"].tolist())
            for key_value, block, ts, seq, home, flags in rows:
                if group != (key_value, block):
                    group, buffer = (key_value, block), MatchBuffer(automaton, within)
                stops = [j for j, stop in zip(stopped, flags[size:]) if stop] if stopped else ()
                for match in buffer.push(ts, seq, flags, stops, home):
                    found.add(key_value, match)
                    if found.rows >= OUTPUT_ROWS:
                        yield found.take()
            if found.rows:
                yield found.take()

    return run


def _stream_step(pattern: Pattern, key: str, stopped: list[int]):
    """Keep a key's early rows and partial matches in state; pass rows on once the watermark is past them."""
    automaton, names, within, size = compile_pattern(pattern.elements, pattern.steps), pattern.names, pattern.within_ms, len(pattern.steps)

    def step(key_values, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        early, partial = state.get if state.exists else ([], None)
        rows = {(r["ts"], r["seq"]): r["flags"] for r in early}
        if not state.hasTimedOut:
            for pdf in batches:
                rows.update(zip(zip(pdf["_ts"].tolist(), pdf["_seq"].tolist()), pdf["_flags"].tolist()))
        watermark = state.getCurrentWatermarkMs()
        buffer, found = MatchBuffer(automaton, within), _Found(key, names)
        if partial is not None:
            buffer.load(pickle.loads(partial))
        for ts, seq in sorted(r for r in rows if r[0] <= watermark):
            flags = rows.pop((ts, seq))
            stops = [j for j, stop in zip(stopped, flags[size:]) if stop]
            for match in buffer.push(ts, seq, flags, stops):
                found.add(key_values[0], match)
                if found.rows >= OUTPUT_ROWS:
                    yield found.take()
        if found.rows:
            yield found.take()
        dumped = buffer.dump(watermark)
        # The next row to pass on, or the time at which the last partial match runs out.
        due = [min(ts for ts, _ in rows)] if rows else [node[4] + within for node in dumped[0]]
        if due:
            left = [{"ts": ts, "seq": seq, "flags": [bool(f) for f in flags]} for (ts, seq), flags in rows.items()]
            state.update((left, pickle.dumps(dumped)))
            state.setTimeoutTimestamp(max(*due, watermark + 1))
        elif state.exists:
            state.remove()

    return step


_STREAM_STATE = "early array<struct<ts:long,seq:long,flags:array<boolean>>>, partial binary"


def match_pattern(
    df: DataFrame,
    pattern: Pattern,
    key: str,
    ts: str,
    seq: str,
    ts_to_ms: int = 1,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    block_ms: int | None = None,
    out_of_order_ms: int = 60_000,
) -> DataFrame:
    """One row per match of ``pattern`` per key: ``key, start_seq, seqs, steps, first_ts, last_ts``.

    ``ts`` is the event time in units of ``1 / ts_to_ms`` ms (1 for milliseconds, 1000 for seconds);
    rows are matched by (``ts``, ``seq``) and copies sharing ``seq`` count once. ``within`` is given in
    milliseconds. ``steps`` lists, per step that matched, the ``seq`` of its rows.

    On a stream (append mode) a match is emitted once the watermark, which trails the latest event by
    ``out_of_order_ms``, has passed its last row. Rows that come later than that are dropped.
    """
    within = pattern.within_ms
    t_ms = F.col(ts) * ts_to_ms
    conds, stopped = _flag_columns(pattern)
    base = df.select(F.col(key), F.col(seq).alias("_seq"), t_ms.cast("long").alias("_ts"), F.array(*conds).alias("_flags"))
    schema = _result_schema(df.schema[key])
    if df.isStreaming:
        events = base.withColumn("_t", F.timestamp_millis("_ts")).withWatermark("_t", f"{out_of_order_ms} milliseconds")
        matched = events.groupBy(key).applyInPandasWithState(
            _stream_step(pattern, key, stopped), schema, _STREAM_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
        return _in_units(matched, ts_to_ms)
    block_ms = block_ms or max(60_000, 10 * within)
    if block_ms < within:
        raise ValueError("a block must be at least as long as the pattern's time bound")
    kb = keyed_blocks(base, key, F.floor(F.col("_ts") / F.lit(block_ms)), hot_rows=hot_rows, cluster=False)
    rows = kb.df
    home = F.struct(F.col(BLOCK).alias("b"), F.lit(True).alias("h"))
    if kb.split:
        near_start = (F.col(BLOCK) != WHOLE) & (F.col("_ts") < F.col(BLOCK) * block_ms + within)
        earlier = F.struct((F.col(BLOCK) - 1).alias("b"), F.lit(False).alias("h"))
        rows = rows.withColumn("_x", F.explode(F.when(near_start, F.array(home, earlier)).otherwise(F.array(home))))
        rows = rows.withColumn(BLOCK, F.col("_x.b")).withColumn("_home", F.col("_x.h")).drop("_x")
    else:
        rows = rows.withColumn("_home", F.lit(True))
    rows = (clustered(rows, key, BLOCK) if kb.split else clustered(rows, key)).distinct().sortWithinPartitions(key, BLOCK, "_ts", "_seq")
    return _in_units(rows.mapInPandas(_scan(pattern, key, stopped), schema), ts_to_ms)


def _in_units(matched: DataFrame, ts_to_ms: int) -> DataFrame:
    """Give the times of matches in the units of the input."""
    if ts_to_ms == 1:
        return matched
    return matched.withColumns({c: (F.col(c) / ts_to_ms).cast("long") for c in ("first_ts", "last_ts")})
