"""What reductions shuffle: sums over a series' periods, not its hours."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import periods
from tessera.operators.represent import represent_mean
from tessera.plans.common import view_of, ward_assignment


@pytest.fixture
def readings(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [("d", s, "load", t, float(t * (i + 3) % 17)) for i, s in enumerate("abcdef") for t in range(240)]
    yield spark.createDataFrame(rows, "dataset string, series string, variable string, t long, value double")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_periods_of_a_series_stay_side_by_side(readings):
    places = periods.period_profiles(readings, 240).select("series", F.spark_partition_id()).distinct()
    assert places.count() == 6


def test_clusters_are_joined_without_shuffling_hours(readings):
    view = view_of(readings, 240)
    plan = represent_mean(view.cells, ward_assignment(view, 3))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
