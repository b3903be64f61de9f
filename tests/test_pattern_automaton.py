"""Loops, groups and partial matches of the general matcher, in batches and on streams."""

from __future__ import annotations

import pickle
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.automaton import MatchBuffer, compile_pattern
from eventide.operators.pattern_matcher import begin, begin_group, match_pattern
from eventide.plans import monitoring_jobs as MJ
from eventide.plans import pattern_jobs as J
from eventide.sources.tables import SCHEMAS, read_table

from conftest import assert_same_as_sql, duck, rows_of, sf_dir

# These patterns never reach Spark; their rows are named by the step they meet.
A = B = None


def _matches(pattern, letters: str, within: int = 10**6, dump: bool = False) -> list[str]:
    """The rows of every match, for rows that are named by the step they meet."""
    automaton = compile_pattern(pattern.elements, pattern.steps)
    buffer, out = MatchBuffer(automaton, within), []
    for ts, letter in enumerate(letters):
        flags = [letter == name for name in pattern.names]
        out += ["".join(str(seq) + " " for _, seq, _ in m) for m in buffer.push(ts, ts, flags)]
        if dump:
            buffer = MatchBuffer(automaton, within).load(pickle.loads(pickle.dumps(buffer.dump(ts))))
    return sorted(out)


def _pairs_in_turn(letters: str, lo: int, hi: int) -> list[str]:
    """Every chain of ``lo`` to ``hi`` pairs 'ab', each at the first 'a' after the pair before it."""
    out = []
    for start in range(len(letters)):
        rows, at = [], start
        while letters[at : at + 2] == "ab" and len(rows) < 2 * hi:
            rows += [at, at + 1]
            if len(rows) >= 2 * lo:
                out.append("".join(f"{r} " for r in rows))
            at = letters.find("a", at + 2)
            if at < 0:
                break
    return sorted(out)


@pytest.mark.parametrize("dump", [False, True])
def test_repeated_groups_equal_direct_enumeration(dump):
    r = random.Random(1)
    for _ in range(40):
        letters = "".join(r.choices("aabbc", k=25))
        pair = begin("a", A).next("b", B)
        assert _matches(begin_group(pair).times(2, 4).within(100), letters, dump=dump) == _pairs_in_turn(letters, 2, 4)
        assert _matches(begin_group(pair).one_or_more().within(100), letters, dump=dump) == _pairs_in_turn(letters, 1, 99)


def test_group_inside_a_group():
    inner = begin("b", B).next("c", A).consecutive()
    pattern = begin_group(begin("a", A).then_group(inner, "strict").one_or_more().consecutive()).times(2).consecutive().within(100)
    assert _matches(pattern, "abcbcabc") == ["0 1 2 3 4 5 6 7 "]
    loops = begin_group(begin("a", A).one_or_more().consecutive()).one_or_more().consecutive().within(100)
    assert _matches(loops, "aaxa") == ["0 ", "0 1 ", "1 ", "3 "]


def test_saved_partial_matches_go_on_and_run_out():
    pattern = begin("a", A).one_or_more().allow_combinations().followed_by_any("b", B).within(6)
    r = random.Random(2)
    for _ in range(30):
        letters = "".join(r.choices("abc", k=20))
        assert _matches(pattern, letters, 6, dump=True) == _matches(pattern, letters, 6)
    buffer = MatchBuffer(compile_pattern(pattern.elements, pattern.steps), 6)
    for ts in range(500):
        list(buffer.push(ts, ts, [True, False]) if ts < 8 else buffer.push(ts, ts, [False, False]))
    assert buffer.dump(500)[0] == []


def test_long_loop_within_one_time_bound(spark):
    n = 5_000
    rows = [(i, "k", i, 1 if i < n else 2) for i in range(n + 1)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    loop = begin("a", F.col("vc") == 1).times_or_more(2).consecutive().next("end", F.col("vc") == 2).within(10**6)
    found = match_pattern(df, loop, "id", "ts", "seq").select(F.col("seqs")[0].alias("first"), F.size("seqs").alias("rows"))
    got = found.agg(F.count("*"), F.min(F.col("first") + F.col("rows")), F.max(F.col("first") + F.col("rows"))).first()
    assert tuple(got) == (n - 1, n + 1, n + 1)


@pytest.mark.parametrize("cut", [dict(hot_rows=None), dict(hot_rows=0, block_ms=10**13)], ids=["whole", "cut"])
def test_loop_until_a_stop_row_equals_the_native_form(spark, cut):
    base = sf_dir("sf0.001")
    df = read_table(spark, base, "sensor_readings")
    pattern = begin("a", (F.col("vc") > 10) & (F.col("vc") <= 30)).one_or_more().until(F.col("vc") > 30).within(10**13)
    got = match_pattern(df, pattern, "id", "ts", "seq", **cut).select("id", "seqs", "first_ts", "last_ts")
    assert_same_as_sql(got, J.PATTERN_UNTIL_SQL, base)


def test_streamed_login_runs_equal_the_batch_job_after_a_restart(spark):
    base = sf_dir("sf0.01")
    logins = read_table(spark, base, "login_events")
    landing, checkpoint = tempfile.mkdtemp(prefix="eventide-runs-"), tempfile.mkdtemp(prefix="eventide-ck-")
    n = logins.agg(F.max("seq")).first()[0]
    pattern = begin("fail", F.col("event_type") == "fail").times_or_more(2).consecutive().within(2_000)
    out, state = [], []

    def run_once():
        stream = spark.readStream.schema(SCHEMAS["login_events"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        found = match_pattern(stream, pattern, "user_id", "ts", "seq", ts_to_ms=1000, out_of_order_ms=2 * 3_600_000)
        writer = found.writeStream.outputMode("append").foreachBatch(lambda df, i: out.append(df.toPandas()))
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        state.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])

    # Two landings in arrival order, then a far-future event made up for the test, which lets all others pass.
    for i in range(2):
        logins.where((F.col("seq") > i * n // 2 - 1) & (F.col("seq") <= (i + 1) * n // 2)).coalesce(1).write.parquet(f"{landing}/l{i}")
        run_once()
    last = [(n + 9, -1, None, "success", 4_000_000_000)]
    spark.createDataFrame(last, SCHEMAS["login_events"]).coalesce(1).write.parquet(f"{landing}/z")
    run_once()
    found = pd.concat(out)
    got = pd.DataFrame({
        "user_id": found["user_id"].astype("int64"), "first_seq": [s[0] for s in found["seqs"]], "last_seq": [s[-1] for s in found["seqs"]],
        "fails": [len(s) for s in found["seqs"]], "first_ts": found["first_ts"].astype("int64"), "last_ts": found["last_ts"].astype("int64"),
    })
    want = duck(base).sql(MJ.LOGIN_FAIL_RUNS_SQL).df()
    assert rows_of(got, list(want.columns)) == rows_of(want, list(want.columns)) and len(want)
    assert state[0] > 1 and state[-1] <= 1
