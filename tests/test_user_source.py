"""A source written in Python gives every stored row once, however it is cut."""

from __future__ import annotations

import pytest

from eventide.plans import io_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, sf_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_source_replays_the_table(spark, scale):
    base = sf_dir(scale)
    assert_same_as_sql(J.src_user_defined(spark, base), J.SRC_USER_DEFINED_SQL, base)
    part = J.src_user_defined(spark, base, 100, 900)
    assert_same_as_sql(part, J.SRC_USER_DEFINED_SQL + " WHERE seq >= 100 AND seq < 900", base)
    assert J.src_user_defined(spark, base, 5, 5).count() == 0


def test_source_is_read_in_parts(spark, tmp_path):
    rows = read_table(spark, sf_dir("sf0.001"), "sensor_readings")
    rows.repartition(5).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    found = J.src_user_defined(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 5
    whole = sorted(map(str, rows.collect()))
    halves = J.src_user_defined(spark, str(tmp_path), end=700).union(J.src_user_defined(spark, str(tmp_path), first=700))
    assert sorted(map(str, found.collect())) == sorted(map(str, halves.collect())) == whole
