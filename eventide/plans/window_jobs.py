"""Windowed sensor and feed jobs: tumbling, sliding, session and count windows, OVER frames, and
event-time or ingest-time columns.

Sensor readings count once per delivery (``seq``); feed lines use their recorded ingest clock. The
``*_SQL`` constants state each result for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows as W
from eventide.operators.sequence import BLOCK
from eventide.session import use_utc
from eventide.sources.tables import distinct_deliveries, read_table


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


def timed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct deliveries with event time ``t`` from the epoch-millisecond field."""
    return distinct_deliveries(readings(spark, base)).withColumn("t", F.timestamp_millis("ts"))


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "feed_lines")


_DISTINCT = "WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"


def _tumble_sql(size_ms: int, agg: str, name: str, where: str = "") -> str:
    return f"""{_DISTINCT}
SELECT id, make_timestamp(CAST(floor(ts / {size_ms}) AS BIGINT) * {size_ms} * 1000) AS window_start,
       make_timestamp((CAST(floor(ts / {size_ms}) AS BIGINT) * {size_ms} + {size_ms}) * 1000) AS window_end,
       {agg} AS {name}
FROM r {where} GROUP BY 1, 2, 3"""


def _slide_sql(size_ms: int, slide_ms: int, agg: str, name: str) -> str:
    return f"""{_DISTINCT},
w AS (SELECT id, vc, unnest(range(CAST(floor((ts - {size_ms}) / {slide_ms}) AS BIGINT) + 1,
                                  CAST(floor(ts / {slide_ms}) AS BIGINT) + 1)) * {slide_ms} AS s FROM r)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + {size_ms}) * 1000) AS window_end,
       {agg} AS {name}
FROM w GROUP BY id, s"""


def _session_sql(gap_ms: int, agg: str, name: str, table: str = "r", key: str = "id", t: str = "ts * 1000") -> str:
    gap_us = gap_ms * 1000
    source = _DISTINCT + "," if table == "r" else "WITH"
    return f"""{source}
x AS (SELECT *, {t} AS tu FROM {table}),
g AS (SELECT *, CASE WHEN tu - LAG(tu) OVER (PARTITION BY {key} ORDER BY tu) <= {gap_us} THEN 0 ELSE 1 END AS opens FROM x),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY {key} ORDER BY tu, opens DESC ROWS UNBOUNDED PRECEDING) AS sess FROM g)
SELECT {key}, make_timestamp(MIN(tu)) AS window_start, make_timestamp(MAX(tu) + {gap_us}) AS window_end, {agg} AS {name}
FROM s GROUP BY {key}, sess"""


# ---- tumbling and sliding event-time windows ---------------------------------------------------


def window_tumble(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor per 5 s tumbling window."""
    return W.time_window(timed_readings(spark, base), "id", "t", 5_000)


WINDOW_TUMBLE_SQL = _tumble_sql(5_000, "COUNT(*)", "readings")


def window_slide(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor per sliding window of 5 s every 2 s."""
    return W.time_window(timed_readings(spark, base), "id", "t", 5_000, 2_000)


WINDOW_SLIDE_SQL = _slide_sql(5_000, 2_000, "COUNT(*)", "readings")


def window_reduce_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per 5 s tumbling window, folded by partial aggregation."""
    return W.time_window(timed_readings(spark, base), "id", "t", 5_000, aggs={"vc_sum": F.sum(F.col("vc").cast("long"))})


WINDOW_REDUCE_SUM_SQL = _tumble_sql(5_000, "CAST(SUM(vc) AS BIGINT)", "vc_sum")


def window_aggregate_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor per 5 s window: a (sum, count) accumulator, finished by a division."""
    acc = W.time_window(
        timed_readings(spark, base).where(F.col("vc").isNotNull()),
        "id",
        "t",
        5_000,
        aggs={"_sum": F.sum(F.col("vc").cast("long")), "_count": F.count("vc")},
    )
    return acc.select("id", "window_start", "window_end", (F.col("_sum") / F.col("_count")).alias("vc_mean"))


WINDOW_AGGREGATE_MEAN_SQL = _tumble_sql(5_000, "AVG(vc)", "vc_mean", "WHERE vc IS NOT NULL")


def window_apply_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its 5 s window's bounds and the window's row count for that sensor.

    The count is a window function over (sensor, window), so a heavy sensor spreads over its windows.
    """
    from pyspark.sql import Window

    r = timed_readings(spark, base).withColumn("_w", F.window("t", "5 seconds"))
    return r.select(
        "seq",
        "id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.count(F.lit(1)).over(Window.partitionBy("id", "_w")).alias("window_readings"),
    )


WINDOW_APPLY_ROWS_SQL = f"""{_DISTINCT}
SELECT seq, id, make_timestamp(CAST(floor(ts / 5000) AS BIGINT) * 5000000) AS window_start,
       make_timestamp((CAST(floor(ts / 5000) AS BIGINT) * 5000 + 5000) * 1000) AS window_end,
       COUNT(*) OVER (PARTITION BY id, CAST(floor(ts / 5000) AS BIGINT)) AS window_readings
FROM r"""


def table_tumble_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per 3-minute tumbling window, as a table query."""
    return W.time_window(timed_readings(spark, base), "id", "t", 180_000, aggs={"vc_sum": F.sum(F.col("vc").cast("long"))})


TABLE_TUMBLE_SUM_SQL = _tumble_sql(180_000, "CAST(SUM(vc) AS BIGINT)", "vc_sum")


def table_slide_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per sliding window of 5 s every 3 s."""
    return W.time_window(
        timed_readings(spark, base), "id", "t", 5_000, 3_000, aggs={"vc_sum": F.sum(F.col("vc").cast("long"))}
    )


TABLE_SLIDE_SUM_SQL = _slide_sql(5_000, 3_000, "CAST(SUM(vc) AS BIGINT)", "vc_sum")


def register_readings_view(spark: SparkSession, base: str, name: str = "sensor_readings_timed") -> str:
    """Register distinct sensor deliveries with event time ``t`` as a temporary view."""
    timed_readings(spark, base).createOrReplaceTempView(name)
    return name


def sql_tumble_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per 3 s tumbling window, in SQL over a registered view."""
    view = register_readings_view(spark, base)
    return spark.sql(
        f"""SELECT id, window.start AS window_start, window.end AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum
            FROM {view} GROUP BY id, window(t, '3 seconds')"""
    )


SQL_TUMBLE_SUM_SQL = _tumble_sql(3_000, "CAST(SUM(vc) AS BIGINT)", "vc_sum")


def sql_hop_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per hopping window of size 3 s and slide 2 s, in SQL.

    A hop is written slide-first in some dialects; Spark's ``window`` takes the size first.
    """
    view = register_readings_view(spark, base)
    return spark.sql(
        f"""SELECT id, window.start AS window_start, window.end AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum
            FROM {view} GROUP BY id, window(t, '3 seconds', '2 seconds')"""
    )


SQL_HOP_SUM_SQL = _slide_sql(3_000, 2_000, "CAST(SUM(vc) AS BIGINT)", "vc_sum")


# ---- sessions ------------------------------------------------------------------------------------


def window_session(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor per event-time session with a 5 s gap."""
    r = readings(spark, base).withColumn("t", F.timestamp_millis("ts"))
    return W.sessions(r, "id", "t", gap_ms=5_000, dedup_on="seq")


WINDOW_SESSION_SQL = _session_sql(5_000, "COUNT(*)", "readings")


def session_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per session with a 2 s gap."""
    r = readings(spark, base).withColumn("t", F.timestamp_millis("ts"))
    return W.sessions(r, "id", "t", gap_ms=2_000, dedup_on="seq", aggs={"vc_sum": F.sum(F.col("vc").cast("long"))})


SESSION_SUM_SQL = _session_sql(2_000, "CAST(SUM(vc) AS BIGINT)", "vc_sum")


def sql_session_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per session with a 2 s gap, in one SQL statement over a registered view.

    Readings exactly one gap apart share a session, as in ``session_sum``, whose blocks also suit a sensor
    with a large share of all readings."""
    view = register_readings_view(spark, base)
    return spark.sql(
        f"""SELECT id, session_window.start AS window_start, session_window.end AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum
            FROM {view} GROUP BY id, session_window(t, '2 seconds')"""
    )


SQL_SESSION_SUM_SQL = SESSION_SUM_SQL


def window_session_dynamic(spark: SparkSession, base: str) -> DataFrame:
    """Sessions on the recorded clock where each reading sets its own gap from its level.

    A reading keeps its session open for ``1 + vc div 10`` seconds (5 s when the level is missing);
    sessions merge while a reading starts before an earlier one's gap runs out.
    """
    r = readings(spark, base).withColumn("t", F.timestamp_millis("ts"))
    gap_ms = F.coalesce(F.floor(F.col("vc") / 10) + 1, F.lit(5)) * 1000
    return W.sessions(r, "id", "t", gap_expr_ms=gap_ms, dedup_on="seq")


WINDOW_SESSION_DYNAMIC_SQL = f"""{_DISTINCT},
x AS (SELECT *, ts * 1000 AS tu, ts * 1000 + COALESCE(CAST(floor(vc / 10) AS BIGINT) + 1, 5) * 1000000 AS eu FROM r),
g AS (SELECT *, MAX(eu) OVER (PARTITION BY id ORDER BY tu ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM x),
s AS (SELECT *, SUM(CASE WHEN pe IS NULL OR tu > pe THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY tu ROWS UNBOUNDED PRECEDING) AS sess FROM g)
SELECT id, make_timestamp(MIN(tu)) AS window_start, make_timestamp(MAX(eu)) AS window_end, COUNT(*) AS readings
FROM s GROUP BY id, sess"""


# ---- count windows --------------------------------------------------------------------------------


def window_count_tumble(spark: SparkSession, base: str) -> DataFrame:
    """Sum of every 5 consecutive readings per sensor in arrival order."""
    return W.count_window_tumble(readings(spark, base), 5)


WINDOW_COUNT_TUMBLE_SQL = f"""{_DISTINCT},
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS rn FROM r)
SELECT id, MIN(seq) AS first_seq, MAX(seq) AS last_seq, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, (rn - 1) // 5 HAVING COUNT(*) = 5"""


def window_count_slide(spark: SparkSession, base: str) -> DataFrame:
    """On every second reading per sensor, the sum of the last 5 readings or fewer."""
    return W.count_window_slide(readings(spark, base), 5, 2)


WINDOW_COUNT_SLIDE_SQL = f"""{_DISTINCT},
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS rn,
             COUNT(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c,
             SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s FROM r)
SELECT id, seq, CAST(c AS INTEGER) AS readings, CAST(s AS BIGINT) AS vc_sum FROM n WHERE rn % 2 = 0"""


# ---- OVER windows ---------------------------------------------------------------------------------


def over_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level sum per sensor in event-time order; equal times share a result."""
    res = W.over_cumulative(readings(spark, base), [("cum_vc", "sum", F.col("vc").cast("long"))])
    return res.select("seq", "id", "ts", "vc", "cum_vc")


OVER_UNBOUNDED_SQL = f"""{_DISTINCT}
SELECT seq, id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_vc
FROM r"""


def over_range(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor over the 2 seconds up to each reading."""
    return W.over_range(readings(spark, base), 2_000).select("seq", "id", "ts", "vc", "range_vc")


OVER_RANGE_SQL = f"""{_DISTINCT}
SELECT seq, id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT) AS range_vc
FROM r"""


def over_rows(spark: SparkSession, base: str) -> DataFrame:
    """Sum of each reading and the two before it per sensor, in event order."""
    return W.over_rows(readings(spark, base), 2).select("seq", "id", "ts", "vc", "rows_vc")


OVER_ROWS_SQL = f"""{_DISTINCT}
SELECT seq, id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_vc
FROM r"""


# Both cumulative aggregates share the named window ``w``; a heavy sensor is cut into time blocks and
# the totals of its earlier blocks are carried in with a second named window ``b`` over the blocks.
OVER_NAMED_SPARK_SQL = f"""
WITH local AS (
  SELECT seq, id, ts, vc, {BLOCK}, COUNT(vc) OVER w AS l_cnt, SUM(vc) OVER w AS l_sum
  FROM {{blocked}}
  WINDOW w AS (PARTITION BY id, {BLOCK} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
totals AS (SELECT id, {BLOCK}, COUNT(vc) AS t_cnt, SUM(vc) AS t_sum FROM {{blocked}} GROUP BY id, {BLOCK}),
carry AS (
  SELECT id, {BLOCK}, SUM(t_cnt) OVER b AS c_cnt, SUM(t_sum) OVER b AS c_sum FROM totals
  WINDOW b AS (PARTITION BY id ORDER BY {BLOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT l.seq, l.id, l.ts, l.vc,
       CAST(COALESCE(c.c_cnt, 0) + l.l_cnt AS BIGINT) AS cnt_vc,
       CAST(CASE WHEN c.c_sum IS NULL THEN l.l_sum WHEN l.l_sum IS NULL THEN c.c_sum ELSE c.c_sum + l.l_sum END AS BIGINT) AS sum_vc
FROM local l LEFT JOIN carry c ON l.id = c.id AND l.{BLOCK} = c.{BLOCK}
"""


# Without a heavy sensor the named window is all that is needed.
OVER_NAMED_WHOLE_SPARK_SQL = """
SELECT seq, id, ts, vc, COUNT(vc) OVER w AS cnt_vc, CAST(SUM(vc) OVER w AS BIGINT) AS sum_vc
FROM {blocked}
WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def over_named(spark: SparkSession, base: str, **blocking) -> DataFrame:
    """Count and sum of levels per sensor on one shared, named event-time window in SQL."""
    kb = W.event_blocks(readings(spark, base), "id", F.col("ts"), dedup_on="seq", **blocking)
    return spark.sql(OVER_NAMED_SPARK_SQL if kb.split else OVER_NAMED_WHOLE_SPARK_SQL, blocked=kb.df)


OVER_NAMED_SQL = f"""{_DISTINCT}
SELECT seq, id, ts, vc, COUNT(vc) OVER w AS cnt_vc, CAST(SUM(vc) OVER w AS BIGINT) AS sum_vc
FROM r WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# ---- time columns ---------------------------------------------------------------------------------


def event_time_column(spark: SparkSession, base: str) -> DataFrame:
    """Distinct deliveries with event time declared from the epoch-millisecond field.

    On a stream the same projection is followed by ``withWatermark("t", "2 seconds")``.
    """
    r = readings(spark, base)
    out = r.select("seq", "id", F.timestamp_millis("ts").alias("t"), "vc")
    if r.isStreaming:
        return out.withWatermark("t", "2 seconds").distinct()
    return out.distinct()


EVENT_TIME_COLUMN_SQL = f"""{_DISTINCT}
SELECT seq, id, make_timestamp(ts * 1000) AS t, vc FROM r"""


EVENT_TIME_DDL = """CREATE OR REPLACE TEMPORARY VIEW {name} AS
SELECT seq, id, vc, timestamp_seconds(floor(ts / 1000)) AS t FROM {source}"""


def event_time_computed(spark: SparkSession, base: str) -> DataFrame:
    """Event time computed from milliseconds, truncated to whole seconds, declared as a table.

    The table is a SQL view over the readings; streams add a 5 s watermark on ``t``.
    """
    readings(spark, base).createOrReplaceTempView("readings_raw")
    spark.sql(EVENT_TIME_DDL.format(name="readings_timed", source="readings_raw"))
    t = spark.table("readings_timed")
    # The watermark comes first: it bounds the state that a stream's de-duplication keeps.
    return (t.withWatermark("t", "5 seconds") if t.isStreaming else t).distinct()


EVENT_TIME_COMPUTED_SQL = f"""{_DISTINCT}
SELECT seq, id, vc, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS t FROM r"""


def processing_time_column(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the wall-clock time it was processed (constant within one batch)."""
    return readings(spark, base).withColumn("pt", F.current_timestamp())


# ---- ingest-time windows over feed lines ------------------------------------------------------------


def window_tumble_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lines per feed per 5 s tumbling window of ingest time."""
    return W.time_window(feed_lines(spark, base), "feed", "arrived_at", 5_000, aggs={"lines": F.count(F.lit(1))})


def _ingest_us() -> str:
    return "epoch_us(arrived_at)"


WINDOW_TUMBLE_INGEST_SQL = f"""
SELECT feed, make_timestamp(CAST(floor({_ingest_us()} / 5000000) AS BIGINT) * 5000000) AS window_start,
       make_timestamp(CAST(floor({_ingest_us()} / 5000000) AS BIGINT) * 5000000 + 5000000) AS window_end,
       COUNT(*) AS lines
FROM feed_lines GROUP BY 1, 2, 3"""


def window_slide_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lines per feed per sliding ingest-time window of 5 s every 2 s."""
    return W.time_window(feed_lines(spark, base), "feed", "arrived_at", 5_000, 2_000, aggs={"lines": F.count(F.lit(1))})


WINDOW_SLIDE_INGEST_SQL = f"""
WITH w AS (SELECT feed, unnest(range(CAST(floor(({_ingest_us()} - 5000000) / 2000000) AS BIGINT) + 1,
                                     CAST(floor({_ingest_us()} / 2000000) AS BIGINT) + 1)) * 2000000 AS s FROM feed_lines)
SELECT feed, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, COUNT(*) AS lines
FROM w GROUP BY feed, s"""


def window_session_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lines per feed per ingest-time session with a 5 s gap."""
    return W.sessions(feed_lines(spark, base), "feed", "arrived_at", gap_ms=5_000, aggs={"lines": F.count(F.lit(1))})


WINDOW_SESSION_INGEST_SQL = _session_sql(5_000, "COUNT(*)", "lines", table="feed_lines", key="feed", t=_ingest_us())


def sensor_daily_levels(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and UTC day: readings, readings without a level, and the lowest, highest and mean
    level."""
    r = readings(spark, base).distinct()
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int"))
    return r.groupBy("id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.avg("vc").alias("mean_vc"),
    )


SENSOR_DAILY_LEVELS_SQL = f"""{_DISTINCT}
SELECT id, CAST(make_timestamp(CAST(floor(ts / 86400000) AS BIGINT) * 86400000000) AS DATE) AS day,
       COUNT(*) AS readings, COUNT(*) FILTER (WHERE vc IS NULL) AS missing,
       MIN(vc) AS min_vc, MAX(vc) AS max_vc, AVG(vc) AS mean_vc
FROM r GROUP BY 1, 2"""
