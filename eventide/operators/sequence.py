"""Per-key ordered scans that stay parallel when one key holds a large share of the rows.

Many operators follow each key's rows in order: running totals, the previous or next row, the next
row that meets a condition, gaps between rows. A window partitioned by the key alone puts every row
of a key into one task, and one sensor or one account may hold a third of a table. These helpers cut
each heavy key into blocks along its order (a range of arrival offsets or of event time), scan every
(key, block) on its own, and carry a small per-block summary across blocks with a second window over
the summary table. Light keys stay whole as one block, so the summary table stays small.

Results never depend on where blocks are cut; tests run every operator with several cut sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import clustered, saved_table

BLOCK = "_blk"
# Block label of a key that is kept whole.
WHOLE = -(1 << 62)

# A key with more rows than this is cut into blocks. The cut itself is bounded by the split expression
# (for example a range of 2**20 arrival offsets, or one minute of event time).
DEFAULT_HOT_ROWS = 1 << 20
# The table of heavy keys is broadcast up to this many rows and joined by a shuffle beyond it.
BROADCAST_KEYS = 1_000_000
# A heavy key's block span follows from the range that holds this share of its rows, so that a few stray
# order values do not widen it.
INNER_SHARE = (0.01, 0.99)


@dataclass(frozen=True)
class KeyedBlocks:
    """Rows clustered by (key, block), at most one row per delivery."""

    df: DataFrame
    key: str
    split: bool

    def with_df(self, df: DataFrame) -> "KeyedBlocks":
        return KeyedBlocks(df, self.key, self.split)


def keyed_blocks(
    df: DataFrame,
    key: str,
    split: Column,
    dedup_on: str | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    cluster: bool = True,
    order: Column | None = None,
) -> KeyedBlocks:
    """Assign blocks and cluster rows by (key, block).

    ``split`` must be non-decreasing along the order the caller scans in, such as
    ``floor(seq / 2**20)`` or ``floor(ts / 60000)``. ``hot_rows=None`` keeps every key whole and
    ``hot_rows=0`` cuts every key. Otherwise one aggregate finds the keys with more rows than that, and
    only those are cut, however many they are.

    ``dedup_on`` names a column whose equal values mark identical copies of one row (such as a
    redelivered ``seq``); copies fall into the same (key, block), so they are dropped after the one
    shuffle.
    ``cluster=False`` only labels the blocks, for callers that copy rows across blocks first.

    With ``order`` (the numeric value ``split`` is derived from), each heavy key gets its own block span,
    so that its blocks hold about ``hot_rows`` rows however thinly it is spread over the table. The span
    comes from the range of the key's middle rows; stray values far outside it form small blocks.
    """
    if df.isStreaming:
        raise ValueError("ordered scans run on bounded input; eventide.streaming holds the streaming forms")
    if hot_rows is None:
        blk, cut = F.lit(WHOLE), False
    elif hot_rows <= 0:
        blk, cut = split, True
    else:
        stats = [F.count(F.lit(1)).alias("_n")]
        if order is not None:
            stats.append(F.percentile_approx(order, list(INNER_SHARE), F.lit(1000)).alias("_inner"))
        heavy = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(*stats).where(F.col("_n") > hot_rows)
        heavy = saved_table(heavy)
        found = heavy.count()
        cut = found > 0
        blk = F.lit(WHOLE)
        if cut:
            if order is None:
                own = split
            else:
                share = INNER_SHARE[1] - INNER_SHARE[0]
                width = F.coalesce((F.col("_inner")[1] - F.col("_inner")[0]) / share, F.lit(0.0)) + 1
                own = F.floor(order / F.greatest(F.lit(1.0), width * hot_rows / F.col("_n")))
            df = df.join(F.broadcast(heavy) if found <= BROADCAST_KEYS else heavy, F.col(key) == F.col("_hot"), "left")
            blk = F.when(F.col("_hot").isNotNull(), own).otherwise(blk)
    out = df.withColumn(BLOCK, blk.cast("long")).drop("_hot", "_n", "_inner")
    if not cluster:
        return KeyedBlocks(out, key, cut)
    # A constant block label is folded away by the optimizer; partitioning on the key alone then keeps
    # the later de-duplication and windows on this one shuffle.
    out = clustered(out, key, BLOCK) if cut else clustered(out, key)
    if dedup_on:
        # Copies are whole-row duplicates; dropping them is a hash aggregate within this partitioning.
        out = out.distinct()
    return KeyedBlocks(out, key, cut)


def _attach(out: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Left-join per-block summaries onto the rows with a null-safe condition.

    A plain equality would let the optimizer add a not-null filter on the key below the summary's
    side only. That would make the two sides' scans differ, so Spark could no longer reuse the one
    shuffle of the rows for both.
    """
    s = summary.withColumnRenamed(key, "_sk").withColumnRenamed(BLOCK, "_sb")
    cond = F.col(key).eqNullSafe(F.col("_sk")) & F.col(BLOCK).eqNullSafe(F.col("_sb"))
    return out.join(s, cond, "left").drop("_sk", "_sb")


def _w(kb: KeyedBlocks, order: list[Column]):
    return Window.partitionBy(kb.key, BLOCK).orderBy(*order)


def _wb(kb: KeyedBlocks):
    return Window.partitionBy(kb.key).orderBy(BLOCK)


RUN = (Window.unboundedPreceding, Window.currentRow)
BEFORE = (Window.unboundedPreceding, -1)


def running(
    kb: KeyedBlocks, order: list[Column], specs: list[tuple[str, str, Column]], frame: str = "rows"
) -> DataFrame:
    """Running aggregates per key along ``order``, one value per row, frame from the key's first row.

    ``frame`` is ``rows`` (up to and including the current row), ``before`` (rows strictly before it)
    or ``range`` (up to the current value of the single order column, so ties share a result; ties
    must fall into one block, which holds for a split on that column).

    ``specs`` holds ``(name, kind, expr)`` with kind ``sum`` (nulls skipped, null while all null),
    ``count`` (non-null values), ``max``, ``min`` (nulls skipped) or ``first`` (the value on the key's
    first row). ``max`` and ``min`` accept structs, which compare field by field, so
    ``max(struct(vc, seq))`` is a running arg-max.
    """
    if frame == "rows":
        w = _w(kb, order).rowsBetween(*RUN)
    elif frame == "before":
        w = _w(kb, order).rowsBetween(*BEFORE)
    elif frame == "range":
        w = _w(kb, order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    out = kb.df
    for name, kind, expr in specs:
        if kind == "sum":
            local = F.sum(expr).over(w)
        elif kind == "count":
            local = F.count(expr).over(w)
        elif kind == "max":
            local = F.max(expr).over(w)
        elif kind == "min":
            local = F.min(expr).over(w)
        elif kind == "first":
            local = F.first(F.struct(expr.alias("v"))).over(w)
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
        out = out.withColumn(f"_l_{name}", local)
    if not kb.split:
        for name, kind, _ in specs:
            value = F.col(f"_l_{name}")
            out = out.withColumn(name, value["v"] if kind == "first" else value)
        return out.drop(*[f"_l_{n}" for n, _, _ in specs])

    # Block totals straight from the clustered rows (no second pass over the window), then carried
    # over the earlier blocks of the same key.
    totals = []
    for name, kind, expr in specs:
        if kind == "sum":
            totals.append(F.sum(expr).alias(f"_t_{name}"))
        elif kind == "count":
            totals.append(F.count(expr).alias(f"_t_{name}"))
        elif kind == "max":
            totals.append(F.max(expr).alias(f"_t_{name}"))
        elif kind == "min":
            totals.append(F.min(expr).alias(f"_t_{name}"))
        else:
            totals.append(F.min_by(F.struct(expr.alias("v")), F.struct(*order)).alias(f"_t_{name}"))
    summary = kb.df.groupBy(kb.key, BLOCK).agg(*totals)
    wb = _wb(kb).rowsBetween(*BEFORE)
    carries = []
    for name, kind, _ in specs:
        t = F.col(f"_t_{name}")
        if kind in ("sum", "count"):
            carry = F.sum(t).over(wb)
        elif kind == "max":
            carry = F.max(t).over(wb)
        elif kind == "min":
            carry = F.min(t).over(wb)
        else:
            carry = F.first(t).over(wb)
        carries.append(carry.alias(f"_c_{name}"))
    summary = summary.select(kb.key, BLOCK, *carries)
    out = _attach(out, summary, kb.key)
    for name, kind, _ in specs:
        local, carry = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            value = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
        elif kind == "count":
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        elif kind == "max":
            value = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(F.greatest(carry, local))
        elif kind == "min":
            value = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(F.least(carry, local))
        else:
            value = F.coalesce(carry, local)["v"]
        out = out.withColumn(name, value)
    return out.drop(*[c for n, _, _ in specs for c in (f"_l_{n}", f"_c_{n}")])


def neighbors(
    kb: KeyedBlocks, order: list[Column], fields: list[str], k: int = 1, direction: str = "next", prefix: str = "_nb"
) -> DataFrame:
    """Attach the k following (or preceding) rows of the same key as structs ``{prefix}1..k``.

    ``{prefix}i`` is the i-th row after (or before) the current one in ``order``, null past the end.
    """
    w = _w(kb, order)
    s = F.struct(*[F.col(f) for f in fields])
    out = kb.df.withColumn("_nb_s", s)
    shift = F.lead if direction == "next" else F.lag
    for i in range(1, k + 1):
        out = out.withColumn(f"{prefix}{i}", shift("_nb_s", i).over(w))
    if not kb.split:
        return out.drop("_nb_s")
    whole = Window.partitionBy(kb.key, BLOCK)
    out = out.withColumn("_nb_rn", F.row_number().over(w)).withColumn("_nb_cnt", F.count(F.lit(1)).over(whole))
    if direction == "next":
        edge = out.where(F.col("_nb_rn") <= k)
        edge_sort = F.sort_array(F.collect_list(F.struct(F.col("_nb_rn"), F.col("_nb_s"))))
        frame = _wb(kb).rowsBetween(1, k)
    else:
        edge = out.where(F.col("_nb_rn") > F.col("_nb_cnt") - k)
        edge_sort = F.sort_array(F.collect_list(F.struct(F.col("_nb_rn"), F.col("_nb_s"))), asc=False)
        frame = _wb(kb).rowsBetween(-k, -1)
    heads = edge.groupBy(kb.key, BLOCK).agg(F.transform(edge_sort, lambda x: x["_nb_s"]).alias("_nb_h"))
    gathered = F.collect_list("_nb_h").over(frame)
    if direction != "next":
        gathered = F.reverse(gathered)
    heads = heads.select(kb.key, BLOCK, F.slice(F.flatten(gathered), 1, k).alias("_nb_far"))
    out = _attach(out, heads, kb.key)
    for i in range(1, k + 1):
        if direction == "next":
            inside = F.col("_nb_rn") + i <= F.col("_nb_cnt")
            far_index = F.col("_nb_rn") + i - F.col("_nb_cnt")
        else:
            inside = F.col("_nb_rn") - i >= 1
            far_index = F.lit(i + 1) - F.col("_nb_rn")
        out = out.withColumn(
            f"{prefix}{i}",
            F.when(inside, F.col(f"{prefix}{i}")).otherwise(F.try_element_at(F.col("_nb_far"), far_index.cast("int"))),
        )
    return out.drop("_nb_s", "_nb_rn", "_nb_cnt", "_nb_far")


def next_where(
    kb: KeyedBlocks, order: list[Column], cond: Column, fields: list[str], name: str = "_next", direction: str = "next"
) -> DataFrame:
    """Attach, as struct ``name``, the nearest later (or earlier) row of the same key meeting ``cond``.

    The scan runs as a growing frame in the direction of travel, so every row costs O(1).
    """
    if direction == "next":
        rev = [c.desc() for c in order]
    else:
        rev = order
    w = Window.partitionBy(kb.key, BLOCK).orderBy(*rev).rowsBetween(*BEFORE)
    cand = F.when(cond, F.struct(*[F.col(f) for f in fields]))
    out = kb.df.withColumn(name, F.last(cand, ignorenulls=True).over(w))
    if not kb.split:
        return out
    picked = F.when(cond, F.struct(F.struct(*order).alias("o"), F.struct(*[F.col(f) for f in fields]).alias("v")))
    edge = F.min(picked) if direction == "next" else F.max(picked)
    summary = kb.df.groupBy(kb.key, BLOCK).agg(edge.alias("_e"))
    blk_order = F.col(BLOCK).desc() if direction == "next" else F.col(BLOCK)
    wb = Window.partitionBy(kb.key).orderBy(blk_order).rowsBetween(*BEFORE)
    summary = summary.select(kb.key, BLOCK, F.last(F.col("_e"), ignorenulls=True).over(wb)["v"].alias("_far"))
    out = _attach(out, summary, kb.key)
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_far"))).drop("_far")


def scan_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], fn, schema, cluster: bool = True) -> DataFrame:
    """Run ``fn`` over every group's rows in order, inside Arrow-batched scans of whole partitions.

    Rows are clustered by ``group_cols`` (skipped with ``cluster=False`` when they already are) and
    sorted within each partition, so a group arrives as one contiguous run that may span several Arrow
    batches. ``fn`` receives a dict of NumPy arrays for one group and returns a dict of equal-length
    lists holding the output columns of ``schema``. Many small groups cost no per-group DataFrame.
    """
    import numpy as np
    import pandas as pd

    if cluster:
        df = df.repartition(*group_cols)
    df = df.sortWithinPartitions(*group_cols, *order_cols)
    names = [f.name for f in schema.fields]

    def run(batches):
        pending: list[dict] = []
        acc: dict[str, list] = {c: [] for c in names}

        def emit(parts):
            if len(parts) == 1:
                group = parts[0]
            else:
                group = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
            res = fn(group)
            for c in names:
                acc[c].extend(res[c])

        def flush():
            out = pd.DataFrame({c: pd.Series(acc[c], dtype="object") for c in names})
            for c in names:
                acc[c] = []
            return out

        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            cols = {c: pdf[c].to_numpy() for c in pdf.columns}
            change = np.zeros(n, dtype=bool)
            for c in group_cols:
                a = cols[c]
                change[1:] |= a[1:] != a[:-1]
            if pending:
                last = pending[-1]
                change[0] = any(last[c][-1] != cols[c][0] for c in group_cols)
            else:
                change[0] = True
            bounds = list(np.flatnonzero(change)) + [n]
            if bounds[0] != 0:
                # The batch opens with the tail of the group carried over from the last batch.
                pending.append({c: v[0 : bounds[0]] for c, v in cols.items()})
            for s, e in zip(bounds[:-1], bounds[1:]):
                if pending:
                    emit(pending)
                pending = [{c: v[s:e] for c, v in cols.items()}]
            if acc[names[0]]:
                yield flush()
        if pending:
            emit(pending)
        if acc[names[0]]:
            yield flush()

    return df.mapInPandas(run, schema)
