"""Jobs over raw feed lines: word counts, per-line transforms and typed parsing.

``feed_lines`` holds text exactly as it landed from files or topics; ``feed`` tells the word, sensor
and behaviour feeds apart. The ``*_SQL`` constants state each result for DuckDB.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir, use_utc
from eventide.sinks import feed_tables
from eventide.sources import lines as L
from eventide.sources.tables import read_table


def feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "feed_lines").where(F.col("feed") == name)


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Final count per exact word; the one transform shared by batch and streaming word counts."""
    return (
        lines.select(F.explode(L.words(F.col(line))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_batch(spark: SparkSession, base: str) -> DataFrame:
    """Count each space-separated word over all word-feed lines."""
    return count_words(feed(spark, base, "words"))


# Words are the non-empty pieces of each line cut at single spaces.
_WORDS = """
WITH w AS (SELECT line_id, unnest(string_split(line, ' ')) AS word FROM feed_lines WHERE feed = 'words')"""

WORD_COUNT_BATCH_SQL = _WORDS + """
SELECT word, COUNT(*) AS n FROM w WHERE word <> '' GROUP BY word"""


def flat_map_words(spark: SparkSession, base: str) -> DataFrame:
    """One row per word with its 1-based position among the line's words."""
    lines = feed(spark, base, "words")
    return lines.select("line_id", F.posexplode(L.words(F.col("line"))).alias("pos", "word")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


FLAT_MAP_WORDS_SQL = """
WITH w AS (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS ws FROM feed_lines WHERE feed = 'words'),
e AS (SELECT line_id, unnest(range(1, len(ws) + 1)) AS pos, ws FROM w)
SELECT line_id, CAST(pos AS INTEGER) AS pos, ws[pos] AS word FROM e"""


def process_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per line, the text before its first space with a count of one."""
    lines = feed(spark, base, "words")
    return lines.select("line_id", F.substring_index("line", " ", 1).alias("token"), F.lit(1).alias("one"))


PROCESS_ROWS_SQL = """
SELECT line_id, CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, 1, strpos(line, ' ') - 1) END AS token,
       1 AS one
FROM feed_lines WHERE feed = 'words'"""


def sensor_lines_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings (``id string, ts long, vc int``) parsed from sensor-feed lines.

    ``sources.lines.land_parsed`` writes these to a named table and the rejects to a quarantine table;
    the valid rows are also registered as the temporary view ``sensor_lines``.
    """
    valid, _ = L.parse_sensor_lines(feed(spark, base, "sensor").select("line_id", "line"))
    valid.createOrReplaceTempView("sensor_lines")
    return valid


def sensor_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Sensor-feed lines that fail to parse, with their ids and text."""
    return L.parse_sensor_lines(feed(spark, base, "sensor").select("line_id", "line"))[1]


_SENSOR_PIECES = """
WITH p AS (SELECT line_id, string_split(line, ',') AS s FROM feed_lines WHERE feed = 'sensor')"""

SENSOR_LINES_TO_TABLE_SQL = _SENSOR_PIECES + """
SELECT line_id, s[1] AS id, TRY_CAST(s[2] AS BIGINT) AS ts, TRY_CAST(s[3] AS INTEGER) AS vc FROM p
WHERE len(s) >= 3 AND regexp_full_match(s[2], '-?[0-9]+') AND regexp_full_match(s[3], '-?[0-9]+')
  AND TRY_CAST(s[2] AS BIGINT) IS NOT NULL AND TRY_CAST(s[3] AS INTEGER) IS NOT NULL"""


def behavior_lines_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed behaviour records parsed from behaviour-feed lines; rejects via ``behavior_line_rejects``."""
    valid, _ = L.parse_behavior_lines(feed(spark, base, "behavior").select("line_id", "line"))
    return valid


def behavior_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return L.parse_behavior_lines(feed(spark, base, "behavior").select("line_id", "line"))[1]


_INT = "regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS {t}) IS NOT NULL"

BEHAVIOR_LINES_TO_TABLE_SQL = f"""
WITH p AS (SELECT line_id, string_split(line, ',') AS s FROM feed_lines WHERE feed = 'behavior')
SELECT line_id, TRY_CAST(s[1] AS BIGINT) AS user_id, TRY_CAST(s[2] AS BIGINT) AS item_id, TRY_CAST(s[3] AS INTEGER) AS category_id,
       s[4] AS behavior, TRY_CAST(s[5] AS BIGINT) AS ts
FROM p WHERE len(s) >= 5 AND {_INT.format(x='s[1]', t='BIGINT')} AND {_INT.format(x='s[2]', t='BIGINT')}
  AND {_INT.format(x='s[3]', t='INTEGER')} AND {_INT.format(x='s[5]', t='BIGINT')}"""


def feed_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every landed line into typed tables by day, and report the load per feed and day.

    The tables go to a new folder under the shared checkpoint folder; ``sinks.feed_tables`` loads single
    days into lasting ones.
    """
    use_utc(spark)
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/feeds-{uuid.uuid4().hex}"
    feed_tables.load_lines(read_table(spark, base, "feed_lines"), path)
    return feed_tables.daily_load(spark, path)


_NUMBER = "COALESCE(" + _INT + ", FALSE)"

FEED_DAILY_LOAD_SQL = f"""
WITH p AS (SELECT feed, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, string_split(line, ',') AS s FROM feed_lines),
o AS (SELECT feed, day, CASE feed
        WHEN 'words' THEN TRUE
        WHEN 'sensor' THEN {_NUMBER.format(x='s[2]', t='BIGINT')} AND {_NUMBER.format(x='s[3]', t='INTEGER')}
        WHEN 'behavior' THEN {_NUMBER.format(x='s[1]', t='BIGINT')} AND {_NUMBER.format(x='s[2]', t='BIGINT')}
          AND {_NUMBER.format(x='s[3]', t='INTEGER')} AND {_NUMBER.format(x='s[5]', t='BIGINT')}
        ELSE FALSE END AS ok FROM p)
SELECT feed, day, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ok) AS loaded, COUNT(*) FILTER (WHERE NOT ok) AS rejected
FROM o GROUP BY ALL"""
