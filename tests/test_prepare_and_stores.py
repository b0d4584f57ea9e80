"""Distributed ids against a brute-force numbering, dataset preparation and idempotent stores."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_folder
from wattflow.operators import prepare as prep
from wattflow.operators.ids import number_rows
from wattflow.plans import stores
from wattflow.schemas import READINGS
from wattflow.schemas import HOUSE_AVERAGE
from wattflow.sources.stores import insert_if_absent, read_store


def test_number_rows_matches_brute_force(spark):
    # repeated keys, a hot timestamp holding a third of the rows, and negative times
    rows = [(i % 50, (0 if i % 3 == 0 else (i * 7919) % 1000) - 200) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, timestamp bigint")
    got = number_rows(df, ["timestamp", "id"], 1000, partitions=7).collect()
    ids = sorted(r.new_id for r in got)
    assert ids == list(range(1000, 1000 + len(rows)))
    ordered = sorted(got, key=lambda r: r.new_id)
    keys = [(r.timestamp, r.id) for r in ordered]
    assert keys == sorted((t, i) for i, t in rows)


def test_number_rows_spreads_a_hot_tie_group(spark):
    hot = spark.range(4000).select(F.lit(7).alias("timestamp"), F.lit(1).alias("id"))
    rest = spark.range(40).select(F.col("id").alias("timestamp"), F.col("id"))
    df = hot.unionByName(rest)
    numbered = number_rows(df, ["timestamp", "id"], 1, partitions=4)
    rows = numbered.select("new_id", "timestamp", F.spark_partition_id().alias("p")).collect()
    assert sorted(r.new_id for r in rows) == list(range(1, 4041))
    by_ts = sorted(rows, key=lambda r: r.new_id)
    assert [r.timestamp for r in by_ts] == sorted(r.timestamp for r in rows)
    sizes = {}
    for r in rows:
        sizes[r.p] = sizes.get(r.p, 0) + 1
    assert max(sizes.values()) < 2000


def test_dataset_preparation_g6(spark):
    df = spark.createDataFrame([(1, 100, 1.0, 1, 0, 0, 0), (2, 101, 2.0, 0, 0, 0, 0),
                                (5, 102, 0.2, 1, 0, 0, 0)], READINGS)
    b = prep.dataset_bounds(df).first()
    assert (b.max_id, b.min_timestamp, b.max_timestamp, b.duration) == (5, 100, 102, 3)
    short = {(r.id, r.timestamp, r.value, r.property) for r in
             prep.extend_to_day_end(df, 104).filter("is_copy").collect()}
    assert short == {(6, 103, 1.0, 1), (7, 104, 2.0, 0)}
    long = sorted((r.id, r.timestamp) for r in prep.extend_to_day_end(df, 1000).filter("is_copy").collect())
    assert long == [(6, 103), (7, 104), (8, 105)]
    shifted = sorted((r.id, r.timestamp) for r in prep.shift_days(df, 2).collect())
    assert shifted == [(1, 172900), (2, 172901), (5, 172902)]
    hist = sorted(prep.synthesize_history(df, 2).collect(), key=lambda r: r.id)
    assert [(r.id, r.timestamp) for r in hist] == [(6, 86500), (7, 86502), (8, 100), (9, 102)]
    for r in hist:
        base = 1.0 if r.timestamp % 86400 == 100 else 0.2
        assert max(0.0, base - 1.0) <= r.value <= base + 1.0
    again = sorted(prep.synthesize_history(df, 2).collect(), key=lambda r: r.id)
    assert [r.value for r in again] == [r.value for r in hist]


def test_empty_bounds_is_an_error(spark):
    import pytest
    with pytest.raises(Exception, match="empty readings"):
        prep.dataset_bounds(spark.createDataFrame([], READINGS)).collect()


def test_insert_if_absent_first_write_wins(spark):
    path = tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/t"
    schema = "window_size int, timestamp timestamp, house_id int, average_load double"
    first = spark.createDataFrame([(60, None, 1, 1.0)], schema).withColumn(
        "timestamp", F.timestamp_seconds(F.lit(3600)))
    insert_if_absent(first, path, ["window_size", "timestamp", "house_id"], "average_load")
    second = first.withColumn("average_load", F.lit(9.0)).unionByName(
        first.withColumn("house_id", F.lit(2)).withColumn("average_load", F.lit(2.0)))
    insert_if_absent(second, path, ["window_size", "timestamp", "house_id"], "average_load")
    insert_if_absent(second, path, ["window_size", "timestamp", "house_id"], "average_load")
    got = sorted((r.house_id, r.average_load) for r in read_store(spark, path, HOUSE_AVERAGE).collect())
    assert got == [(1, 1.0), (2, 2.0)]


def test_merge_rerun_changes_nothing(spark):
    folder = data_folder("sf0.001")
    path = tempfile.mkdtemp(prefix="merge-", dir="/tmp") + "/plug"
    once = sorted(map(tuple, stores.merge_plug_averages(spark, folder, store_path=path).collect()))
    twice = sorted(map(tuple, stores.merge_plug_averages(spark, folder, store_path=path).collect()))
    assert once == twice


def test_backfill_rerun_changes_nothing(spark):
    folder = data_folder("sf0.001")
    path = tempfile.mkdtemp(prefix="backfill-", dir="/tmp") + "/out"
    once = stores.backfill_expected_tables(spark, folder, out_path=path)
    counts = {r.out_table: r["count"] for r in once.groupBy("out_table").count().collect()}
    assert set(counts) == set(stores.BACKFILL_TABLES)
    twice = stores.backfill_expected_tables(spark, folder, out_path=path)
    assert twice.count() == once.count()
    assert once.filter(F.col("out_table").startswith("house")).filter(
        F.col("plug_id").isNotNull()).count() == 0


def test_house_forecasts_from_stored_history_sum_the_readings_once(spark, monkeypatch):
    inserted, insert = [], stores.insert_if_absent

    def noted(new, *args, **kw):
        inserted.append(new.inputFiles())
        insert(new, *args, **kw)

    monkeypatch.setattr(stores, "insert_if_absent", noted)
    assert stores.house_forecast_from_stored_history(spark, data_folder("sf0.001")).count() > 0
    assert len(inserted) == 3                # stored averages, new averages, forecasts
    assert not [file for files in inserted for file in files if "/readings.parquet" in file]
