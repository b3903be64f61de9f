"""Event-pattern jobs over sensor readings, and the general matcher over several event tables.

For the sensor jobs, per sensor in event order (ts, then seq), a *high* reading has ``vc >= 50`` and a
*low* one ``vc < 50``; a missing level meets no condition. Each job returns ``id, seqs, first_ts,
last_ts``. The ``*_SQL`` constants state each result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.operators.pattern_matcher import begin, match_pattern
from eventide.session import use_utc
from eventide.sources.tables import read_table



def high():
    return F.col("vc") >= 50


def low():
    return F.col("vc") < 50


def very_high():
    return F.col("vc") >= 90

# Level that ends the greedy loop pattern.
GREEDY_END_LEVEL = 60
WITHIN_MS = 10_000


def rows(spark: SparkSession, base: str, **blocking) -> P.Rows:
    use_utc(spark)
    return P.event_rows(read_table(spark, base, "sensor_readings"), "id", "ts", "seq", **blocking)


_R = "WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"
_W = "WINDOW w AS (PARTITION BY id ORDER BY ts, seq)"
_AFTER = "OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"


def pattern_single(spark: SparkSession, base: str) -> DataFrame:
    """Every high reading as a one-step match."""
    return P.single(rows(spark, base), high())


PATTERN_SINGLE_SQL = f"""{_R}
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM r WHERE vc >= 50"""


def pattern_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Single-row matches on ``(high and vc < 80) or vc < 5``."""
    return P.single(rows(spark, base), (high() & (F.col("vc") < 80)) | (F.col("vc") < 5))


PATTERN_CONDITIONS_SQL = f"""{_R}
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM r WHERE (vc >= 50 AND vc < 80) OR vc < 5"""


def pattern_times(spark: SparkSession, base: str) -> DataFrame:
    """Two high readings in succession, readings between that are not high skipped."""
    return P.run_of(rows(spark, base), high(), [2])


def _high_leads(n: int) -> str:
    leads = ", ".join(f"LEAD(seq, {i}) OVER w AS s{i}, LEAD(ts, {i}) OVER w AS t{i}" for i in range(1, n + 1))
    return f"a AS (SELECT *, {leads} FROM r WHERE vc >= 50 {_W})"


PATTERN_TIMES_SQL = f"""{_R}, {_high_leads(1)}
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM a WHERE s1 IS NOT NULL"""


def pattern_times_range(spark: SparkSession, base: str) -> DataFrame:
    """Two to four high readings in succession, every length from every start."""
    return P.run_of(rows(spark, base), high(), [2, 3, 4])


PATTERN_TIMES_RANGE_SQL = f"""{_R}, {_high_leads(3)}
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM a WHERE s1 IS NOT NULL
UNION ALL SELECT id, [seq, s1, s2], ts, t2 FROM a WHERE s2 IS NOT NULL
UNION ALL SELECT id, [seq, s1, s2, s3], ts, t3 FROM a WHERE s3 IS NOT NULL"""


def pattern_one_or_more(spark: SparkSession, base: str) -> DataFrame:
    """Two or more high readings in succession, every start and length, within 10 s."""
    return P.one_or_more(rows(spark, base), high(), 2, WITHIN_MS)


PATTERN_ONE_OR_MORE_SQL = f"""{_R},
a AS (SELECT * FROM r WHERE vc >= 50),
f AS (SELECT x.id, x.ts AS t0, list(y.seq ORDER BY y.ts, y.seq) AS ls, list(y.ts ORDER BY y.ts, y.seq) AS lt
      FROM a x JOIN a y ON x.id = y.id AND (y.ts > x.ts OR (y.ts = x.ts AND y.seq >= x.seq)) AND y.ts - x.ts < {WITHIN_MS}
      GROUP BY x.id, x.seq, x.ts),
e AS (SELECT *, unnest(range(2, len(ls) + 1)) AS n FROM f)
SELECT id, ls[1:n] AS seqs, t0 AS first_ts, lt[n] AS last_ts FROM e"""


def pattern_until(spark: SparkSession, base: str) -> DataFrame:
    """Loop over readings in (10, 30] until a reading above 30 stops it."""
    loop = (F.col("vc") > 10) & (F.col("vc") <= 30)
    return P.until(rows(spark, base), loop, F.col("vc") > 30)


PATTERN_UNTIL_SQL = f"""{_R},
s AS (SELECT *, SUM(CASE WHEN vc > 30 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS seg FROM r),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts, seq) AS pos FROM s WHERE vc > 10 AND vc <= 30),
f AS (SELECT x.id, x.ts AS t0, list(y.seq ORDER BY y.pos) AS ls, list(y.ts ORDER BY y.pos) AS lt
      FROM l x JOIN l y ON x.id = y.id AND x.seg = y.seg AND y.pos >= x.pos GROUP BY x.id, x.seq, x.ts),
e AS (SELECT *, unnest(range(1, len(ls) + 1)) AS n FROM f)
SELECT id, ls[1:n] AS seqs, t0 AS first_ts, lt[n] AS last_ts FROM e"""


_NEXT = f"n AS (SELECT *, LEAD(seq) OVER w AS s1, LEAD(ts) OVER w AS t1, LEAD(vc) OVER w AS v1 FROM r {_W})"


def pattern_next(spark: SparkSession, base: str) -> DataFrame:
    """A high reading directly followed by a low one."""
    return P.next_row(rows(spark, base), high(), low())


PATTERN_NEXT_SQL = f"""{_R}, {_NEXT}
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM n WHERE vc >= 50 AND v1 < 50"""


def pattern_within(spark: SparkSession, base: str) -> DataFrame:
    """A high reading directly followed by a low one less than 2 s later."""
    return P.next_row(rows(spark, base), high(), low(), within=2_000)


PATTERN_WITHIN_SQL = f"""{_R}, {_NEXT}
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM n WHERE vc >= 50 AND v1 < 50 AND t1 - ts < 2000"""


def pattern_consecutive(spark: SparkSession, base: str) -> DataFrame:
    """Two high readings adjacent in event order."""
    return P.adjacent_run(rows(spark, base), high(), 2)


PATTERN_CONSECUTIVE_SQL = f"""{_R}, {_NEXT}
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM n WHERE vc >= 50 AND v1 >= 50"""


def pattern_not_next(spark: SparkSession, base: str) -> DataFrame:
    """A high reading whose next reading exists and is not low."""
    return P.not_next(rows(spark, base), high(), low())


PATTERN_NOT_NEXT_SQL = f"""{_R}, {_NEXT}
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM n
WHERE vc >= 50 AND s1 IS NOT NULL AND NOT COALESCE(v1 < 50, FALSE)"""


def pattern_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """A high reading and the first low reading after it."""
    return P.followed_by(rows(spark, base), high(), low())


PATTERN_FOLLOWED_BY_SQL = f"""{_R},
n AS (SELECT *, FIRST_VALUE(CASE WHEN vc < 50 THEN {{'s': seq, 't': ts}} END IGNORE NULLS) {_AFTER} AS b FROM r)
SELECT id, [seq, b.s] AS seqs, ts AS first_ts, b.t AS last_ts FROM n WHERE vc >= 50 AND b IS NOT NULL"""


def pattern_not_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """A high reading and the next very high reading (``vc >= 90``), with no low reading between."""
    return P.not_followed_by(rows(spark, base), high(), low(), very_high())


PATTERN_NOT_FOLLOWED_BY_SQL = f"""{_R},
n AS (SELECT *, FIRST_VALUE(CASE WHEN vc < 50 OR vc >= 90 THEN {{'s': seq, 't': ts, 'v': vc}} END IGNORE NULLS) {_AFTER} AS x FROM r)
SELECT id, [seq, x.s] AS seqs, ts AS first_ts, x.t AS last_ts FROM n WHERE vc >= 50 AND x.v >= 90"""


def _pairs_sql(first: str, second: str) -> str:
    return f"""{_R},
a AS (SELECT * FROM r WHERE {first}), b AS (SELECT * FROM r WHERE {second})
SELECT a.id, [a.seq, b.seq] AS seqs, a.ts AS first_ts, b.ts AS last_ts
FROM a JOIN b ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < {WITHIN_MS}"""


def pattern_followed_by_any(spark: SparkSession, base: str) -> DataFrame:
    """A high reading with every later low reading within 10 s."""
    return P.followed_by_any(rows(spark, base), high(), low(), WITHIN_MS)


PATTERN_FOLLOWED_BY_ANY_SQL = _pairs_sql("vc >= 50", "vc < 50")


def pattern_combinations(spark: SparkSession, base: str) -> DataFrame:
    """Any ordered choice of two high readings within 10 s."""
    return P.combinations(rows(spark, base), high(), WITHIN_MS)


PATTERN_COMBINATIONS_SQL = _pairs_sql("vc >= 50", "vc >= 50")


def pattern_optional(spark: SparkSession, base: str) -> DataFrame:
    """Optionally two high readings in succession, then any later low reading, within 10 s."""
    return P.optional_pair_then_any(rows(spark, base), high(), low(), WITHIN_MS)


PATTERN_OPTIONAL_SQL = f"""{_R}, {_high_leads(1)},
b AS (SELECT * FROM r WHERE vc < 50)
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM b
UNION ALL
SELECT a.id, [a.seq, a.s1, b.seq], a.ts, b.ts
FROM a JOIN b ON a.id = b.id AND (b.ts > a.t1 OR (b.ts = a.t1 AND b.seq > a.s1)) AND b.ts - a.ts < {WITHIN_MS}
WHERE a.s1 IS NOT NULL"""


def pattern_greedy(spark: SparkSession, base: str) -> DataFrame:
    """Two to three high readings, greedy, then a reading at exactly level 60 directly after.

    The end level is itself high, so a greedy loop always takes it while it has room: only three-row
    loops end there.
    """
    return P.greedy_loop_then_next(rows(spark, base), high(), F.col("vc") == GREEDY_END_LEVEL, 2, 3)


PATTERN_GREEDY_SQL = f"""{_R},
o AS (SELECT *, LEAD(seq) OVER w AS fs, LEAD(ts) OVER w AS ft, LEAD(vc) OVER w AS fv FROM r {_W}),
a AS (SELECT *, LEAD(seq, 1) OVER w AS s1, LEAD(seq, 2) OVER w AS s2 FROM o WHERE vc >= 50 {_W})
SELECT a.id, [a.seq, a.s1, x.fs] AS seqs, a.ts AS first_ts, x.ft AS last_ts
FROM a JOIN o x ON x.seq = a.s1 WHERE x.fv = {GREEDY_END_LEVEL} AND NOT (x.fv >= 50)
UNION ALL
SELECT a.id, [a.seq, a.s1, a.s2, x.fs], a.ts, x.ft
FROM a JOIN o x ON x.seq = a.s2 WHERE x.fv = {GREEDY_END_LEVEL}"""


def pattern_group(spark: SparkSession, base: str) -> DataFrame:
    """The group (high directly followed by low) twice: a pair, then the first pair after it."""
    return P.pair_twice(rows(spark, base), high(), low())


PATTERN_GROUP_SQL = f"""{_R}, {_NEXT},
p AS (SELECT *, vc >= 50 AND COALESCE(v1 < 50, FALSE) AS ps FROM n),
q AS (SELECT *, FIRST_VALUE(CASE WHEN ps THEN {{'s': seq, 's1': s1, 't1': t1}} END IGNORE NULLS) {_AFTER} AS p2 FROM p)
SELECT id, [seq, s1, p2.s, p2.s1] AS seqs, ts AS first_ts, p2.t1 AS last_ts FROM q WHERE ps AND p2 IS NOT NULL"""


# ---- the general matcher ---------------------------------------------------------------------------


def match_pattern_general(spark: SparkSession, base: str) -> DataFrame:
    """The general matcher on three tables, one pattern each, in one result.

    * logins: two or more adjacent failures of a user within 2 s;
    * orders: a create followed by a pay of the same order within 15 minutes;
    * sensors: two to three high readings, then any low one, within 10 s.

    Returns ``source, key, start_seq, seqs, steps, first_ts, last_ts`` with times in milliseconds.
    """
    use_utc(spark)
    logins = read_table(spark, base, "login_events")
    orders = read_table(spark, base, "order_events")
    sensors = read_table(spark, base, "sensor_readings")
    fail = F.col("event_type") == "fail"
    runs = match_pattern(
        logins, begin("fail", fail).times_or_more(2).consecutive().within(2_000), "user_id", "ts", "seq", ts_to_ms=1000
    )
    paid = match_pattern(
        orders,
        begin("create", F.col("event_type") == "create").followed_by("pay", F.col("event_type") == "pay").within(900_000),
        "order_id", "ts", "seq", ts_to_ms=1000,
    )
    high_low = match_pattern(
        sensors, begin("high", high()).times(2, 3).followed_by_any("low", low()).within(WITHIN_MS), "id", "ts", "seq"
    )

    def tagged(df: DataFrame, source: str, key: str, to_ms: int) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(key).cast("string").alias("key"),
            "start_seq", "seqs", "steps",
            (F.col("first_ts") * to_ms).alias("first_ts"),
            (F.col("last_ts") * to_ms).alias("last_ts"),
        )

    return (
        tagged(runs, "login_events", "user_id", 1000)
        .unionByName(tagged(paid, "order_events", "order_id", 1000))
        .unionByName(tagged(high_low, "sensor_readings", "id", 1))
    )
