"""Streaming forms of the order monitors, with keyed state and event-time timers.

``audit_orders`` keeps, per order, its earliest create and pay seen so far. It emits the outcome as
soon as both are known. An order that has only a create (or only a pay) when its event-time timer
runs out is reported as unpaid (or as paid with no create). The timer runs ``decide_after_s`` after
the event, judged by the watermark, so an idle order still gets its outcome once later events move
the watermark on. The order stays in state for ``correct_for_s`` more: an event that arrives in that
time and changes the outcome gives a new row, which replaces the order's earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

AUDIT_SCHEMA = "order_id long, outcome string, create_ts long, pay_ts long, delay_s long"
STATE_SCHEMA = "create_ts long, create_seq long, pay_ts long, pay_seq long, reported string"


def _earlier(a, b):
    if a[0] is None:
        return b
    if b[0] is None:
        return a
    return a if (a[0], a[1]) <= (b[0], b[1]) else b


def _outcome(create_ts: int | None, pay_ts: int | None, limit_s: int) -> str:
    if create_ts is None:
        return "no_create"
    if pay_ts is None:
        return "unpaid"
    return "paid" if pay_ts - create_ts <= limit_s else "paid_late"


def _audit_step(limit_s: int, decide_after_s: int, correct_for_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        c, p, reported = (None, None), (None, None), None
        if state.exists:
            c_ts, c_seq, p_ts, p_seq, reported = state.get
            c, p = (c_ts, c_seq), (p_ts, p_seq)
        if state.hasTimedOut and reported is not None:
            state.remove()
            return
        before = (c[0], p[0], reported)
        if not state.hasTimedOut:
            for pdf in batches:
                for ts, seq, kind in zip(pdf["ts"], pdf["seq"], pdf["event_type"]):
                    if kind == "create":
                        c = _earlier(c, (int(ts), int(seq)))
                    elif kind == "pay":
                        p = _earlier(p, (int(ts), int(seq)))
        if c[0] is None and p[0] is None:
            return
        outcome = _outcome(c[0], p[0], limit_s)
        decided = state.hasTimedOut or reported is not None or (c[0] is not None and p[0] is not None)
        if decided and (c[0], p[0], outcome) != before:
            delay = p[0] - c[0] if c[0] is not None and p[0] is not None else None
            yield pd.DataFrame(
                [{"order_id": int(key[0]), "outcome": outcome, "create_ts": c[0], "pay_ts": p[0], "delay_s": delay}]
            )
        state.update((*c, *p, outcome if decided else None))
        anchor = c[0] if c[0] is not None else p[0]
        deadline = anchor + decide_after_s + (correct_for_s if decided else 0)
        state.setTimeoutTimestamp(max(deadline * 1000, state.getCurrentWatermarkMs() + 1))

    return step


def audit_orders(
    orders: DataFrame, limit_s: int = 900, decide_after_s: int = 1200, out_of_order_s: int = 60,
    correct_for_s: int = 7 * 86400,
) -> DataFrame:
    """The outcome of every order on a stream: ``paid``, ``paid_late``, ``unpaid`` or ``no_create``.

    An order's latest row holds: one reported as unpaid and paid afterwards is reported again as
    ``paid_late``, up to ``correct_for_s`` after the first decision was due."""
    events = orders.select("order_id", "event_type", "seq", "ts").withColumn("_t", F.timestamp_seconds("ts"))
    events = events.withWatermark("_t", f"{out_of_order_s} seconds")
    return events.groupBy("order_id").applyInPandasWithState(
        _audit_step(limit_s, decide_after_s, correct_for_s),
        AUDIT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


TIMEOUT_SCHEMA = "order_id long, create_seq long, status string, create_ts long, pay_ts long"
_RANKS = {"create": 0, "pay": 1}


def _timeout_step(limit_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        events = {(r["ts"], r["rank"], r["seq"]) for r in state.get[0]} if state.exists else set()
        if not state.hasTimedOut:
            for pdf in batches:
                events |= {(int(t), _RANKS.get(k, 2), int(s)) for t, k, s in zip(pdf["ts"], pdf["event_type"], pdf["seq"])}
        rows = sorted(events)
        watermark = state.getCurrentWatermarkMs()
        out = []
        while rows:
            ts, rank, seq = rows[0]
            # Nothing can come between an event and the next one, or its time limit, once the watermark is past.
            settled = min(ts + limit_s, rows[1][0] if len(rows) > 1 else ts + limit_s) if rank == 0 else ts
            if settled * 1000 >= watermark:
                break
            if rank == 0:
                paid = len(rows) > 1 and rows[1][1] == 1 and rows[1][0] - ts < limit_s
                out.append((int(key[0]), seq, "paid" if paid else "timeout", ts, rows[1][0] if paid else None))
            rows.pop(0)
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in TIMEOUT_SCHEMA.split(", ")]).astype({"pay_ts": "Int64"})
        if rows:
            state.update(([{"ts": t, "rank": r, "seq": s} for t, r, s in rows],))
            state.setTimeoutTimestamp(max(settled * 1000, watermark + 1))
        elif state.exists:
            state.remove()

    return step


def order_timeouts(orders: DataFrame, limit_s: int = 900, out_of_order_s: int = 60) -> DataFrame:
    """Per create event on a stream: ``paid`` or ``timeout``, as in the batch job of the same name.

    A create is reported once the watermark has passed the order's next event or the time limit, whichever
    comes first. ``operators.monitoring.split_by_status`` gives the two outputs.
    """
    events = orders.select("order_id", "event_type", "seq", "ts").withColumn("_t", F.timestamp_seconds("ts"))
    events = events.withWatermark("_t", f"{out_of_order_s} seconds")
    return events.groupBy("order_id").applyInPandasWithState(
        _timeout_step(limit_s), TIMEOUT_SCHEMA, "events array<struct<ts:long,rank:long,seq:long>>", "append",
        GroupStateTimeout.EventTimeTimeout,
    )


MATCH_SCHEMA = (
    "tx_id string, status string, pay_seq long, order_id long, pay_ts long, "
    "receipt_seq long, pay_channel string, receipt_ts long"
)
_WAITING = "array<struct<seq:long,ts:long,order_id:long,pay_channel:string>>"


def _match_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pair the oldest waiting payment with the oldest waiting receipt until one side runs out."""
    waiting = [list(map(tuple, side or [])) for side in state.get] if state.exists else [[], []]
    for pdf in batches:
        for is_receipt, seq, ts, order, channel in zip(
            pdf["is_receipt"], pdf["seq"], pdf["ts"], pdf["order_id"], pdf["pay_channel"]
        ):
            order = None if pd.isna(order) else int(order)
            waiting[int(is_receipt)].append((int(seq), int(ts), order, None if pd.isna(channel) else channel))
    pays, receipts = map(sorted, waiting)
    n = min(len(pays), len(receipts))
    if n:
        rows = [(key[0], "matched", p[0], p[2], p[1], r[0], r[3], r[1]) for p, r in zip(pays[:n], receipts[:n])]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCH_SCHEMA.split(", ")])
    if len(pays) == len(receipts):
        if state.exists:
            state.remove()
    else:
        names = ("seq", "ts", "order_id", "pay_channel")
        state.update(tuple([dict(zip(names, w)) for w in side[n:]] for side in (pays, receipts)))


def reconcile_streams(payments: DataFrame, receipts: DataFrame, key: str = "tx_id", seq: str = "seq") -> DataFrame:
    """Match payment and receipt streams on ``tx_id`` with no time bound.

    Each id keeps the rows that have no partner yet in state, whichever side comes first. The k-th payment
    of an id pairs with its k-th receipt, in arrival order. Redelivered copies are dropped per stream
    first. Rows still waiting stay in state; the batch job, which sees both sides whole, reports them.
    """

    def side(df: DataFrame, is_receipt: bool, order_id, pay_channel) -> DataFrame:
        return df.where(F.col(key).isNotNull()).dropDuplicates([seq]).select(
            F.col(key).alias("tx_id"), F.lit(is_receipt).alias("is_receipt"), F.col(seq).alias("seq"), "ts",
            order_id.cast("long").alias("order_id"), pay_channel.cast("string").alias("pay_channel"),
        )

    both = side(payments, False, F.col("order_id"), F.lit(None)).union(
        side(receipts, True, F.lit(None), F.col("pay_channel"))
    )
    return both.groupBy("tx_id").applyInPandasWithState(
        _match_step, MATCH_SCHEMA, f"pays {_WAITING}, receipts {_WAITING}", "append", GroupStateTimeout.NoTimeout
    )


PAIR_SCHEMA = "user_id long, first_seq long, second_seq long, first_ts long, second_ts long"
PAIR_STATE_SCHEMA = "recent array<struct<ts:long,seq:long,fail:boolean>>"


def _pair_step(max_gap_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        recent = {(int(r["ts"]), int(r["seq"]), bool(r["fail"])) for r in state.get[0]} if state.exists else set()
        new = set()
        if not state.hasTimedOut:
            for pdf in batches:
                new |= {(int(t), int(s), k == "fail") for t, s, k in zip(pdf["ts"], pdf["seq"], pdf["event_type"])}
        new -= recent
        rows = sorted(recent | new)
        pairs = [
            (int(key[0]), a[1], b[1], a[0], b[0])
            for a, b in zip(rows, rows[1:])
            if a[2] and b[2] and b[0] - a[0] <= max_gap_s and (a in new or b in new)
        ]
        if pairs:
            yield pd.DataFrame(pairs, columns=["user_id", "first_seq", "second_seq", "first_ts", "second_ts"])
        # No row older than the watermark arrives any more, so rows further back than the gap can go.
        watermark = state.getCurrentWatermarkMs()
        rows = [r for r in rows if (r[0] + max_gap_s + 1) * 1000 > watermark]
        if rows:
            state.update(([{"ts": t, "seq": s, "fail": f} for t, s, f in rows],))
            state.setTimeoutTimestamp((rows[-1][0] + max_gap_s + 1) * 1000)
        elif state.exists:
            state.remove()

    return step


def fail_pair_alerts(logins: DataFrame, max_gap_s: int = 2, out_of_order_s: int = 3600) -> DataFrame:
    """Failed-login pairs on a stream, each emitted in the micro-batch that brings its second failure.

    Two failures pair when no other event of the user seen so far lies between them. An event that
    arrives later and falls between them does not take the alert back. Events up to ``out_of_order_s``
    late still find their partners.
    """
    events = logins.select("user_id", "event_type", "seq", "ts").withColumn("_t", F.timestamp_seconds("ts"))
    events = events.withWatermark("_t", f"{out_of_order_s} seconds")
    return events.groupBy("user_id").applyInPandasWithState(
        _pair_step(max_gap_s), PAIR_SCHEMA, PAIR_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
