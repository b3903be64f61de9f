"""Late-data jobs over sensor readings: watermarked window counts, the late output, and watermark reports.

The ``*_SQL`` constants state each result for DuckDB; there the prefix maximum is a plain window over
the whole table, which is fine for a single-process check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import lateness as LT
from eventide.session import use_utc
from eventide.sources.tables import read_table


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


def _judged_sql(d: int, lateness: int) -> str:
    return f"""WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
             CAST(floor(ts / 5000) AS BIGINT) * 5000 + 5000 AS e FROM r),
j AS (SELECT *, CASE WHEN mx IS NULL OR mx < e + {d} THEN 'on_time'
                     WHEN mx < e + {d + lateness} THEN 'late_accepted' ELSE 'dropped' END AS cls FROM m)"""


def watermark_monotonic(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor 5 s window counts when time is assumed never to go back (``d = 0``)."""
    return LT.watermarked_counts(readings(spark, base), 5_000, 0).drop("late_accepted")


WATERMARK_MONOTONIC_SQL = _judged_sql(0, 0) + """
SELECT id, make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, COUNT(*) AS readings
FROM j WHERE cls <> 'dropped' GROUP BY id, e"""


def watermark_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor 5 s window counts with a 2 s out-of-order bound; later rows are dropped."""
    return LT.watermarked_counts(readings(spark, base), 5_000, 2_000).drop("late_accepted")


WATERMARK_BOUNDED_SQL = _judged_sql(2000, 0) + """
SELECT id, make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, COUNT(*) AS readings
FROM j WHERE cls <> 'dropped' GROUP BY id, e"""


def sensor_window_late_data(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor 5 s windows with a 2 s bound and 2 s allowed lateness; dropped rows go aside
    (see ``late_rows_output``)."""
    return LT.watermarked_counts(readings(spark, base), 5_000, 2_000, 2_000)


SENSOR_WINDOW_LATE_DATA_SQL = _judged_sql(2000, 2000) + """
SELECT id, make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       COUNT(*) AS readings, COUNT(*) FILTER (WHERE cls = 'late_accepted') AS late_accepted
FROM j WHERE cls <> 'dropped' GROUP BY id, e"""


def window_firings(spark: SparkSession, base: str) -> DataFrame:
    """Every result of the same windows: one on closing, then one for each reading accepted late."""
    return LT.window_firings(readings(spark, base), 5_000, 2_000, 2_000)


WINDOW_FIRINGS_SQL = _judged_sql(2000, 2000) + """,
o AS (SELECT id, e, COUNT(*) AS n FROM j WHERE cls = 'on_time' GROUP BY ALL),
f AS (SELECT id, e, n AS readings, 1 AS firing, NULL AS late_seq FROM o
      UNION ALL
      SELECT j.id, j.e, COALESCE(n, 0) + ROW_NUMBER() OVER w, (n IS NOT NULL)::INT + ROW_NUMBER() OVER w, seq
      FROM j LEFT JOIN o ON j.id = o.id AND j.e = o.e WHERE cls = 'late_accepted' WINDOW w AS (PARTITION BY j.id, j.e ORDER BY seq))
SELECT id, make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, firing, readings, late_seq
FROM f"""


def late_rows_output(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrive after their window's allowed lateness (2 s bound, 2 s lateness)."""
    return LT.dropped_rows(readings(spark, base), 5_000, 2_000, 2_000)


LATE_ROWS_OUTPUT_SQL = _judged_sql(2000, 2000) + """
SELECT seq, id, ts, vc, make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       mx - (e + 4000) AS behind_ms
FROM j WHERE cls = 'dropped'"""


def watermark_per_event(spark: SparkSession, base: str) -> DataFrame:
    """Per-row watermark (2 s bound) and delay, for choosing the out-of-order bound."""
    return LT.per_row_watermark(readings(spark, base), 2_000)


WATERMARK_PER_EVENT_SQL = """WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT seq, ts, mx - 2001 AS watermark, CASE WHEN mx > ts THEN mx - ts ELSE 0 END AS delay_ms FROM m"""


def watermark_periodic(spark: SparkSession, base: str, tick_rows: int = 1000) -> DataFrame:
    """The watermark (2 s bound) in force for each ingest batch of ``tick_rows`` arrivals, and how
    many of the batch's rows are at or behind it."""
    return LT.periodic_watermark(readings(spark, base), tick_rows, 2_000)


WATERMARK_PERIODIC_SQL = """WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
b AS (SELECT CAST(floor(seq / 1000) AS BIGINT) AS batch, MIN(seq) AS first_seq, MAX(seq) AS last_seq,
             COUNT(*) AS "rows", MAX(ts) AS max_ts FROM r GROUP BY 1),
w AS (SELECT *, MAX(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark FROM b)
SELECT w.batch, first_seq, last_seq, "rows", max_ts, watermark,
       (SELECT COUNT(*) FROM r WHERE CAST(floor(r.seq / 1000) AS BIGINT) = w.batch AND r.ts <= w.watermark) AS behind
FROM w"""
