"""Property tests: blocked scans equal a direct computation for any rows, cuts and partition counts."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import running as R
from eventide.operators import sequence as S
from pyspark.sql import functions as F

# Made-up readings for the tests: a few keys, arrival offsets with redelivered copies, missing levels.
readings = st.lists(
    st.tuples(st.integers(1, 60), st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 99))),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows, partitions):
    by_seq = {}
    for seq, key, vc in rows:
        by_seq.setdefault(seq, (seq, key, seq * 10, vc))  # copies of one offset are identical
    data = list(by_seq.values()) + [by_seq[s] for s, _, _ in rows[: len(rows) // 3]]
    return spark.createDataFrame(data, "seq long, id string, ts long, vc int").repartition(partitions), by_seq


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, hot=st.sampled_from([None, 0, 2, 5]), block=st.sampled_from([1, 3, 7, 100]), parts=st.integers(1, 5))
def test_running_sums_equal_a_direct_scan(spark, rows, hot, block, parts):
    df, by_seq = _frame(spark, rows, parts)
    got = {r.seq: r.running_vc for r in R.running_sum(df, hot_rows=hot, block_rows=block).collect()}
    want = {}
    frame = pd.DataFrame(sorted(by_seq.values()), columns=["seq", "id", "ts", "vc"])
    for _, g in frame.groupby("id"):
        total, seen = 0, False
        for seq, vc in zip(g["seq"], g["vc"]):
            if not pd.isna(vc):
                total, seen = total + int(vc), True
            want[int(seq)] = total if seen else None
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, block=st.sampled_from([1, 2, 9]), parts=st.integers(1, 4))
def test_neighbours_and_next_where_equal_a_direct_scan(spark, rows, block, parts):
    df, by_seq = _frame(spark, rows, parts)
    kb = S.keyed_blocks(df, "id", F.floor(F.col("seq") / block), dedup_on="seq", hot_rows=0)
    nb = S.neighbors(kb, [F.col("seq")], ["seq"], k=2, direction="prev", prefix="_p")
    nxt = S.next_where(kb.with_df(nb), [F.col("seq")], F.col("vc") >= 50, ["seq"], name="_hi")
    got = {r.seq: (r._p1 and r._p1.seq, r._p2 and r._p2.seq, r._hi and r._hi.seq) for r in nxt.collect()}
    want = {}
    keyed = {}
    for seq, key, _, vc in sorted(by_seq.values()):
        keyed.setdefault(key, []).append((seq, vc))
    for items in keyed.values():
        for i, (seq, _) in enumerate(items):
            p1 = items[i - 1][0] if i >= 1 else None
            p2 = items[i - 2][0] if i >= 2 else None
            later = [s for s, v in items[i + 1 :] if v is not None and v >= 50]
            want[seq] = (p1, p2, later[0] if later else None)
    assert got == want
