"""Rolling per-sensor jobs over water-level readings.

Each job reads ``sensor_readings`` from a base folder, treats rows sharing ``seq`` as one delivery and
follows each sensor in arrival order. The ``*_SQL`` constants state the same results for DuckDB over a
view named after the table; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import running as R
from eventide.session import use_utc
from eventide.sources.tables import read_table


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


_DISTINCT = "WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"
_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running water-level sum per sensor, one row per delivery, in arrival order."""
    return R.running_sum(readings(spark, base))


RUNNING_SUM_SQL = f"""{_DISTINCT}
SELECT seq, id, CAST(SUM(vc) OVER ({_RUN}) AS BIGINT) AS running_vc FROM r"""


def running_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count of readings per sensor."""
    return R.running_count(readings(spark, base))


RUNNING_COUNT_SQL = f"""{_DISTINCT}
SELECT seq, id, CAST(COUNT(*) OVER ({_RUN}) AS BIGINT) AS n FROM r"""


def running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Running mean level per sensor over readings that carry a level."""
    return R.running_avg(readings(spark, base))


RUNNING_AVG_SQL = f"""{_DISTINCT}
SELECT seq, id, CAST(SUM(vc) OVER ({_RUN}) AS DOUBLE) / COUNT(vc) OVER ({_RUN}) AS avg_vc
FROM r WHERE vc IS NOT NULL"""


def running_max(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum level; the time stays that of the sensor's first reading."""
    return R.running_max(readings(spark, base))


RUNNING_MAX_SQL = f"""{_DISTINCT}
SELECT seq, id, FIRST_VALUE(ts) OVER ({_RUN}) AS first_ts, MAX(vc) OVER ({_RUN}) AS max_vc FROM r"""


def running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """For each reading, the reading holding the sensor's highest level so far (latest on a tie)."""
    return R.running_max_by(readings(spark, base))


RUNNING_MAX_BY_SQL = f"""{_DISTINCT},
b AS (SELECT seq, id, MAX(CASE WHEN vc IS NOT NULL THEN (vc::BIGINT << 40) + seq END) OVER ({_RUN}) AS k FROM r)
SELECT b.seq, b.id, m.seq AS max_seq, m.ts AS max_ts, m.vc AS max_vc
FROM b LEFT JOIN r m ON m.seq = b.k - ((b.k >> 40) << 40)"""


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Rolling fold per sensor keeping the first time and summing the levels."""
    return R.running_reduce(readings(spark, base))


RUNNING_REDUCE_SQL = f"""{_DISTINCT}
SELECT seq, id, FIRST_VALUE(ts) OVER ({_RUN}) AS first_ts, CAST(SUM(vc) OVER ({_RUN}) AS BIGINT) AS sum_vc FROM r"""


def retract_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Retract-and-add changelog of the per-sensor running sum."""
    return R.retract_changelog(readings(spark, base))


RETRACT_CHANGELOG_SQL = f"""{_DISTINCT},
s AS (SELECT seq, id, COALESCE(vc, 0) AS v,
             CAST(SUM(COALESCE(vc, 0)) OVER ({_RUN}) AS BIGINT) AS total,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS rn FROM r)
SELECT seq, id, 1 AS step, rn = 1 AS is_add, CASE WHEN rn = 1 THEN total ELSE total - v END AS vc_sum FROM s
UNION ALL
SELECT seq, id, 2 AS step, TRUE AS is_add, total AS vc_sum FROM s WHERE rn > 1"""


def group_agg(spark: SparkSession, base: str) -> DataFrame:
    """Level sum and reading count per sensor."""
    return R.group_agg(readings(spark, base))


GROUP_AGG_SQL = f"""{_DISTINCT}
SELECT id, CAST(SUM(vc) AS BIGINT) AS vc_sum, COUNT(*) AS readings FROM r GROUP BY id"""


def top_n_running(spark: SparkSession, base: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far."""
    return R.top_n_running(readings(spark, base), n=3)


def top_n_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The two highest levels per sensor with their rank."""
    return R.top_n_per_key(readings(spark, base).distinct(), n=2)


TOP_N_PER_KEY_SQL = f"""{_DISTINCT},
k AS (SELECT id, vc, ROW_NUMBER() OVER (PARTITION BY id ORDER BY vc DESC) AS rk FROM r WHERE vc IS NOT NULL)
SELECT id, vc, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 2"""


TOP_N_RUNNING_SQL = f"""{_DISTINCT}
SELECT seq, id, CAST(MAX(vc, 3) OVER ({_RUN}) AS INTEGER[]) AS top3 FROM r WHERE vc IS NOT NULL"""
