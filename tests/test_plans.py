"""Plan properties: batch jobs stay in the JVM, filters reach the scans, and no unpartitioned windows."""

from __future__ import annotations

import pytest

from tests.conftest import data_folder
from wattflow.config import PLUG_KEY
from wattflow.operators.averages import from_average_table, slice_averages
from wattflow.operators.forecasts import online_forecast
from wattflow.plans import alerts, averages, forecasts, stores
from wattflow.plans.averages import loads_of
from wattflow.session import dealt


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_summed_by_minute_and_then_rolled_up_once(spark):
    plan = plan_of(averages.plug_average_all_windows(spark, data_folder("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2      # minutes, then all widths together


def test_history_lookup_pushes_filters(spark):
    plan = plan_of(stores.history_slice_lookup(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(window_size), EqualTo(window_size,60)" in plan
    assert "In(timestamp" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(averages.latest_slice(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<timestamp:bigint,value:double,property:int>" in plan


def test_medians_of_earlier_days_are_dealt_by_plug_and_time_of_day(spark):
    # Readings are dealt by plug before they are copied to the widths; sorting by time of day shuffles no slices.
    plan = plan_of(forecasts.plug_archive_median(spark, data_folder("sf0.001")))
    assert "SinglePartition" not in plan
    ordered = plan[plan.index("MapInArrow"):]
    assert ordered.index("Sort [window_size") < ordered.index("HashAggregate") < ordered.index("hashpartitioning(house_id")
    assert "hashpartitioning(window_size" not in plan


@pytest.mark.parametrize("level", ["plug", "house"])
def test_minutes_are_dealt_to_a_fixed_number_of_tasks_before_they_are_copied_to_the_widths(spark, level):
    plan = plan_of(slice_averages(loads_of(spark, data_folder("sf0.001")), level))
    assert plan.index("HashAggregate") < plan.index("Generate explode") < plan.index("REPARTITION_BY_NUM")
    assert "hashpartitioning(window_size" not in plan


def test_forecasts_from_a_history_dealt_by_plug_shuffle_no_slices(spark):
    folder = data_folder("sf0.001")
    history = dealt(from_average_table(stores.stored_averages(spark, folder, "plug")), *PLUG_KEY)
    plan = plan_of(online_forecast(slice_averages(loads_of(spark, folder), "plug"), PLUG_KEY, history=history))
    assert "hashpartitioning(window_size" not in plan
    assert plan.index("Window") < plan.index("Union") < plan.index("hashpartitioning(house_id")
