"""Streams read a table whether it is one Parquet file or a folder of them, and when it has no rows."""

from contrail import queries
from contrail.plans import gold
from contrail.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from contrail.streaming.medallion import run_update
from contrail.streaming.runner import read_folder
from tests import replay
from tests.compare import diff, same, spark_rows
from tests.landing import land
from tests.test_streaming import _raw_frame, bronze_batches, silver_batches


def test_medallion_update_reads_every_file_of_a_table_folder(spark, scratch):
    batches = bronze_batches()
    land(f"{scratch}/raw_states.parquet", batches)
    report = run_update(spark, f"{scratch}/raw_states.parquet", f"{scratch}/out")
    assert report[0] == (1, "bronze.dlt_bronze_states", sum(map(len, batches)))
    got = spark_rows(read_folder(spark, f"{scratch}/out/silver/clean_states", SILVER_SCHEMA).select(*SILVER_COLUMNS))
    want = spark_rows(replay.stream_silver(_raw_frame(spark, batches)))
    assert same(got, want), diff(got, want)
    rows = queries.medallion_update(spark, scratch).where("update = 1").collect()
    assert [tuple(r) for r in rows] == report


def test_medallion_update_before_anything_has_landed(spark, scratch):
    land(f"{scratch}/raw", [])
    assert {rows for _, _, rows in run_update(spark, f"{scratch}/raw", f"{scratch}/out")} == {0}
    land(f"{scratch}/raw", bronze_batches())
    assert run_update(spark, f"{scratch}/raw", f"{scratch}/out", 2)[0][2] == sum(map(len, bronze_batches()))


def test_features_upsert_over_a_table_folder(spark, scratch):
    land(f"{scratch}/clean_states.parquet", silver_batches(), SILVER_SCHEMA)
    silver = spark.createDataFrame([r for b in silver_batches() for r in b], SILVER_SCHEMA)
    got = queries.stream_features_upsert(spark, scratch)
    late = "icao24 = 'eeeeee'"  # its window closed before the row came in
    want = gold.flight_features(silver.where(f"not {late}"))
    assert got.columns == want.columns
    assert same(spark_rows(got), spark_rows(want)), diff(spark_rows(got), spark_rows(want))


def test_features_upsert_over_a_table_without_rows(spark, scratch):
    land(f"{scratch}/clean_states.parquet", [[]], SILVER_SCHEMA)
    got = queries.stream_features_upsert(spark, scratch)
    assert got.columns == ["icao24", "feature_ts", *gold.FEATURE_NAMES] and got.count() == 0
