"""Properties over the small tables: later data never changes earlier results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder, rows_of_spark
from wattflow.config import HOUSE_KEY, PLUG_KEY, WINDOWS
from wattflow.operators import anomalies as an
from wattflow.operators import averages as avg
from wattflow.operators import forecasts as fc
from wattflow.operators.readings import load_readings

# A cut on a boundary of every width (a multiple of 120 minutes), on the third day.
CUT = 1378159200


def _loads(spark, folder):
    return load_readings(spark.read.parquet(f"{data_folder(folder)}/readings.parquet"))


@pytest.mark.parametrize("level,key", [("plug", PLUG_KEY), ("house", HOUSE_KEY)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_data_never_changes_an_online_forecast(spark, folder, level, key):
    assert all(CUT % (w * 60) == 0 for w in WINDOWS)
    loads = _loads(spark, folder)
    full = fc.online_forecast(avg.slice_averages(loads, level), key)
    cut = fc.online_forecast(avg.slice_averages(loads.filter(F.col("timestamp") < CUT), level), key)
    source_slice = F.col("slice") - F.lit(2) * F.col("window_size").cast("bigint") * F.lit(60)
    before = full.filter(source_slice < F.lit(CUT))
    got, want = rows_of_spark(cut), rows_of_spark(before)
    assert len(got) > 0
    assert got == want


@pytest.mark.parametrize("level,key", [("plug", PLUG_KEY), ("house", HOUSE_KEY)])
def test_later_data_never_changes_an_alert(spark, level, key):
    loads = _loads(spark, "odd")
    full = an.alerts(avg.slice_averages(loads, level), level)
    cut = an.alerts(avg.slice_averages(loads.filter(F.col("timestamp") < CUT), level), level)
    got = rows_of_spark(cut)
    want = rows_of_spark(full.filter(F.col("timestamp") < F.lit(CUT)))
    assert len(got) > 0
    assert got == want
