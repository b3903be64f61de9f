"""Per-reading transforms, alerts, timers, user functions and control modes over sensor readings.

The ``*_SQL`` constants state each result for DuckDB over views named after the tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.functions.accumulators import UserAggregate
from eventide.operators import alerts as A
from eventide.operators.windows import event_blocks
from eventide.session import use_utc
from eventide.sources.tables import read_table

# The sensor used by the single-sensor jobs.
DEFAULT_SENSOR = "ws_0000001"


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


_R = "WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"


def project_map(spark: SparkSession, base: str) -> DataFrame:
    """One row per reading with its level squared, as a 64-bit integer."""
    r = readings(spark, base)
    return r.select("seq", "id", (F.col("vc").cast("long") * F.col("vc").cast("long")).alias("vc_squared"))


PROJECT_MAP_SQL = "SELECT seq, id, CAST(vc AS BIGINT) * CAST(vc AS BIGINT) AS vc_squared FROM sensor_readings"


def connect_co_map(spark: SparkSession, base: str) -> DataFrame:
    """Two inputs of different types mapped to one string output: levels become ``vc + 1`` as text,
    ids get ``1`` appended."""
    r = readings(spark, base)
    ints = r.select("seq", F.lit("int").alias("side"), (F.col("vc") + 1).cast("string").alias("value"))
    strings = r.select("seq", F.lit("string").alias("side"), F.concat(F.col("id"), F.lit("1")).alias("value"))
    return ints.unionByName(strings)


CONNECT_CO_MAP_SQL = """
SELECT seq, 'int' AS side, CAST(vc + 1 AS VARCHAR) AS value FROM sensor_readings
UNION ALL
SELECT seq, 'string' AS side, id || '1' AS value FROM sensor_readings"""


def side_output_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every reading on the ``main`` route, and readings above level 5 also on the ``high`` route.

    ``sinks.files.write_routes`` writes each route to its own folder.
    """
    r = readings(spark, base)
    routes = F.when(F.col("vc") > 5, F.array(F.lit("main"), F.lit("high"))).otherwise(F.array(F.lit("main")))
    return r.select("seq", "id", "ts", "vc", F.explode(routes).alias("route"))


SIDE_OUTPUT_COPIES_SQL = """
SELECT seq, id, ts, vc, 'main' AS route FROM sensor_readings
UNION ALL
SELECT seq, id, ts, vc, 'high' AS route FROM sensor_readings WHERE vc > 5"""


def table_where_select(spark: SparkSession, base: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's readings projected as a table; on a stream the same plan runs in append mode."""
    return readings(spark, base).where(F.col("id") == sensor).select("id", "ts", "vc")


TABLE_WHERE_SELECT_SQL = f"SELECT id, ts, vc FROM sensor_readings WHERE id = '{DEFAULT_SENSOR}'"


OVER_VIEW_QUERY = "SELECT id, ts, vc FROM {source} WHERE id = :sensor AND vc >= 20"


def sql_over_view(spark: SparkSession, base: str, sensor: str = DEFAULT_SENSOR, view: str = "sensor_view") -> DataFrame:
    """A SQL query over a registered view; ``sql_over_table`` runs it over an unregistered table."""
    readings(spark, base).createOrReplaceTempView(view)
    return spark.sql(OVER_VIEW_QUERY.format(source=view), args={"sensor": sensor})


def sql_over_table(spark: SparkSession, base: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    return spark.sql(OVER_VIEW_QUERY.format(source="{t}"), args={"sensor": sensor}, t=readings(spark, base))


SQL_OVER_VIEW_SQL = f"SELECT id, ts, vc FROM sensor_readings WHERE id = '{DEFAULT_SENSOR}' AND vc >= 20"


def split_id_lateral(spark: SparkSession, base: str) -> DataFrame:
    """Each reading paired with the pieces of its id, through a table function named ``SplitPieces``
    and called as ``splitpieces``."""
    name = udfs.register_split_pieces(spark, "SplitPieces")
    r = readings(spark, base).distinct()
    return spark.sql(
        f"SELECT r.seq, r.id, p.pos, p.word FROM {{r}} r, LATERAL {name.lower()}(r.id) p", r=r
    )


SPLIT_ID_LATERAL_SQL = f"""{_R},
p AS (SELECT seq, id, CASE WHEN regexp_replace(id, '_+$', '') = '' AND id <> '' THEN []
                           ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS ws FROM r),
e AS (SELECT seq, id, ws, unnest(range(1, len(ws) + 1)) AS pos FROM p)
SELECT seq, id, CAST(pos AS INTEGER) AS pos, ws[pos] AS word FROM e"""


def udf_scalar_length(spark: SparkSession, base: str) -> DataFrame:
    """Id length in code points through a scalar function named ``IdLength``, called as ``idlength``."""
    name = udfs.register_id_length(spark, "IdLength")
    r = readings(spark, base).distinct()
    return spark.sql(f"SELECT seq, id, {name.lower()}(id) AS id_length FROM {{r}}", r=r)


UDF_SCALAR_LENGTH_SQL = f"""{_R}
SELECT seq, id, CAST(length(id) AS INTEGER) AS id_length FROM r"""


def udf_aggregate_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor through a mergeable user aggregate (64-bit sum and count)."""
    r = readings(spark, base).distinct().where(F.col("vc").isNotNull())
    return udfs.mean_of("vc").apply(r.groupBy("id"), "vc_mean")


UDF_AGGREGATE_MEAN_SQL = f"""{_R}
SELECT id, AVG(vc) AS vc_mean FROM r WHERE vc IS NOT NULL GROUP BY id"""


def dedup_values(spark: SparkSession, base: str) -> DataFrame:
    """The first reading of each (sensor, level) passes; later ones are flagged ``repeat``.

    ``repeat_notices`` gives the notice output on its own.
    """
    return A.first_and_repeats(readings(spark, base))


def repeat_notices(spark: SparkSession, base: str) -> DataFrame:
    return dedup_values(spark, base).where(F.col("status") == "repeat")


DEDUP_VALUES_SQL = f"""{_R}
SELECT seq, id, vc, CASE WHEN seq = MIN(seq) OVER (PARTITION BY id, vc) THEN 'first' ELSE 'repeat' END AS status
FROM r WHERE vc IS NOT NULL"""


def level_jump_alert(spark: SparkSession, base: str) -> DataFrame:
    """Alert when a sensor's level differs from its previous reading by more than 10."""
    return A.level_jumps(readings(spark, base), 10)


LEVEL_JUMP_ALERT_SQL = f"""{_R},
p AS (SELECT *, LAG(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r WHERE vc IS NOT NULL)
SELECT seq, id, ts, vc, prev_vc FROM p WHERE abs(vc - prev_vc) > 10"""


def rising_level_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Alarm when a sensor's level has only risen for 5 s."""
    return A.rising_alarms(readings(spark, base), 5_000)


RISING_LEVEL_ALARM_SQL = f"""{_R.replace("WITH", "WITH RECURSIVE")},
p AS (SELECT *, ROW_NUMBER() OVER w AS n, vc > COALESCE(LAG(vc) OVER w, -1) AS up FROM r
      WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
g AS (SELECT *, SUM(CASE WHEN up THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY n) AS run FROM p),
s AS (SELECT *, MIN(n) OVER (PARTITION BY id, run ORDER BY ts RANGE BETWEEN 5000 FOLLOWING AND UNBOUNDED FOLLOWING) AS after,
             MIN(n) OVER (PARTITION BY id, run) AS first FROM g WHERE up),
t AS (SELECT id, run, n, seq, ts, after FROM s WHERE n = first
      UNION ALL SELECT s.id, s.run, s.n, s.seq, s.ts, s.after FROM t JOIN s ON s.id = t.id AND s.n = t.after),
c AS (SELECT id, run - 1 AS run, ts AS stop FROM g WHERE NOT up)
SELECT t.id, t.seq AS started_seq, t.ts + 5000 AS alarm_ts FROM t LEFT JOIN c ON c.id = t.id AND c.run = t.run
WHERE stop IS NULL OR stop >= t.ts + 5000"""


def rising_level_alarm_sql(spark: SparkSession, base: str) -> DataFrame:
    """The alarm's rules as one Spark SQL statement, apart from the alarm job's code, to check that job.

    Levels rise strictly within a run and lie between 0 and 99, so a run is a short array. The fold over it
    keeps the timers started so far: a row starts one unless the last still runs. The plain windows put each
    sensor into one task; ``rising_level_alarm`` is the job for sensors with very many readings.
    """
    return spark.sql(RISING_LEVEL_RULES, readings=readings(spark, base))


RISING_LEVEL_RULES = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM {readings} WHERE vc IS NOT NULL),
p AS (SELECT *, vc > coalesce(lag(vc) OVER (PARTITION BY id ORDER BY ts, seq), -1) AS rising FROM r),
g AS (SELECT *, sum(if(rising, 0, 1)) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run FROM p),
runs AS (SELECT id, run, min(ts) AS began, array_sort(collect_list(struct(ts, seq)) FILTER (WHERE rising)) AS ups
         FROM g GROUP BY id, run),
ended AS (SELECT *, lead(began) OVER (PARTITION BY id ORDER BY run) AS cancelled FROM runs),
timers AS (SELECT id, cancelled, explode(aggregate(ups, cast(array() AS array<struct<ts: bigint, seq: bigint>>),
             (timers, x) -> if(coalesce(x.ts < try_element_at(timers, -1).ts + 5000, false), timers, array_append(timers, x)))) AS timer
           FROM ended WHERE size(ups) > 0)
SELECT id, timer.seq AS started_seq, timer.ts + 5000 AS alarm_ts FROM timers
WHERE cancelled IS NULL OR cancelled >= timer.ts + 5000"""


def high_water_episodes(spark: SparkSession, base: str, level: int = 50) -> DataFrame:
    """Every stretch of successive readings at ``level`` or above, per sensor, with its length and peak."""
    rows = readings(spark, base).where(F.col("vc").isNotNull())
    episodes = udfs.TableAggregate(
        member=F.col("vc") >= level,
        fields={
            "first": F.min(F.struct("ts", "seq")),
            "end_ts": F.max("ts"),
            "readings": F.count(F.lit(1)),
            "top": F.max(F.struct("vc", (-F.col("ts")).alias("before"))),
        },
    )
    found = episodes.apply(event_blocks(rows, "id", F.col("ts"), dedup_on="seq"), [F.col("ts"), F.col("seq")])
    return found.select(
        "id",
        F.col("first.seq").alias("start_seq"),
        F.col("first.ts").alias("start_ts"),
        "end_ts",
        "readings",
        F.col("top.vc").alias("peak"),
        (-F.col("top.before")).alias("peak_ts"),
    )


HIGH_WATER_EPISODES_SQL = f"""{_R},
n AS (SELECT *, SUM(CASE WHEN vc >= 50 THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run
      FROM r WHERE vc IS NOT NULL)
SELECT id, arg_min(seq, (ts, seq)) AS start_seq, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS readings,
       MAX(vc) AS peak, arg_min(ts, (-vc, ts)) AS peak_ts
FROM n WHERE vc >= 50 GROUP BY id, run"""


def timer_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, event-time timers 5 s after each reading; equal timers fire once."""
    return A.event_timers(readings(spark, base), 5_000)


TIMER_EVENT_TIME_SQL = f"""{_R}
SELECT id, ts + 5000 AS timer_ts, COUNT(*) AS readings FROM r GROUP BY 1, 2"""


def timer_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor id emitted 200 ms after each of its readings, on the recorded clock."""
    return A.processing_timers(readings(spark, base), 200)


TIMER_PROCESSING_TIME_SQL = f"""{_R}
SELECT seq, id, ts + 200 AS fire_ts FROM r"""


def sensor_control_modes(spark: SparkSession, base: str) -> DataFrame:
    """Each reading tagged with the control setting in force at its time: mode 1, mode 2 or default."""
    control = read_table(spark, base, "control_updates")
    return A.modes_in_force(readings(spark, base), control)


SENSOR_CONTROL_MODES_SQL = f"""{_R},
c AS (SELECT ts, seq, setting FROM control_updates),
m AS (SELECT r.seq, r.id, r.ts, r.vc, arg_max_null(c.setting, (c.ts, c.seq)) AS setting, COUNT(c.ts) AS n
      FROM r LEFT JOIN c ON c.ts <= r.ts GROUP BY 1, 2, 3, 4)
SELECT seq, id, ts, vc, CASE WHEN n > 0 AND setting = '1' THEN '1' WHEN n > 0 AND setting = '2' THEN '2' ELSE 'default' END AS mode
FROM m"""


DAY_MS = 86_400_000


def _volumes_by_day(start: np.ndarray, end: np.ndarray, flow: np.ndarray) -> dict[int, tuple[int, int, int]]:
    """Per day the milliseconds covered, the flow summed over them, and the largest flow."""
    held = end > start
    start, end, flow = start[held], end[held], flow[held]
    first, days = start // DAY_MS, (end - 1) // DAY_MS - start // DAY_MS + 1
    part = np.repeat(np.arange(len(start)), days)
    day = first[part] + np.arange(len(part)) - np.repeat(np.cumsum(days) - days, days)
    ms = np.minimum(end[part], (day + 1) * DAY_MS) - np.maximum(start[part], day * DAY_MS)
    names, place = np.unique(day, return_inverse=True)
    sums, peak = np.zeros((2, len(names)), dtype=np.int64), np.full(len(names), np.iinfo(np.int64).min)
    np.add.at(sums[0], place, ms)
    np.add.at(sums[1], place, ms * flow[part])
    np.maximum.at(peak, place, flow[part])
    return {int(d): (int(m), int(v), int(p)) for d, m, v, p in zip(names, *sums, peak)}


def _join_volumes(a: tuple, b: tuple) -> tuple:
    """Accumulators hold the first time, the last time and flow, and the volumes by day. The last flow of the
    earlier one lasts until the later one begins."""
    between = _volumes_by_day(*(np.array([x], dtype=np.int64) for x in (a[1], b[0], a[2])))
    days = dict(a[3])
    for day, (ms, volume, peak) in [*between.items(), *b[3].items()]:
        before = days.get(day, (0, 0, peak))
        days[day] = before[0] + ms, before[1] + volume, max(before[2], peak)
    return a[0], b[1], b[2], days


def flow_volume_daily(spark: SparkSession, base: str, **blocking) -> DataFrame:
    """Per flow meter and UTC day: the time covered by readings, the litres that passed, and the peak flow.

    A reading's flow lasts until the meter's next one. The aggregate's accumulators join in time order, so a
    meter with most of the readings is spread over tasks."""

    def build(rows: pd.DataFrame) -> tuple:
        ts, flow = rows["ts"].to_numpy(dtype=np.int64), rows["flow"].to_numpy(dtype=np.int64)
        return int(ts[0]), int(ts[-1]), int(flow[-1]), _volumes_by_day(ts[:-1], ts[1:], flow[:-1])

    volumes = UserAggregate(
        build, _join_volumes, lambda a: [(d, ms, v / 1000, peak) for d, (ms, v, peak) in a[3].items()],
        "epoch_day long, covered_ms long, volume_l double, peak_flow int",
    )
    rows = event_blocks(read_table(spark, base, "flow_readings").where("flow is not null"), "id", F.col("ts"), "seq", **blocking)
    found = volumes.apply(rows, ["ts", "seq"], ["ts", "flow"])
    day = F.date_from_unix_date(F.col("epoch_day").cast("int")).alias("day")
    return found.select("id", day, "covered_ms", "volume_l", "peak_flow")


FLOW_VOLUME_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM flow_readings WHERE flow IS NOT NULL),
n AS (SELECT *, LEAD(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS until FROM r),
d AS (SELECT *, unnest(range(ts // 86400000, (until - 1) // 86400000 + 1)) AS d FROM n WHERE until > ts),
m AS (SELECT id, d, flow, LEAST(until, (d + 1) * 86400000) - GREATEST(ts, d * 86400000) AS ms FROM d)
SELECT id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(SUM(ms) AS BIGINT) AS covered_ms,
       CAST(SUM(ms * flow) AS DOUBLE) / 1000 AS volume_l, MAX(flow) AS peak_flow
FROM m GROUP BY id, d"""
