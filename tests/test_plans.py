"""Physical plans: all work stays in the JVM, and single-shuffle plans stay single-shuffle."""

import contextlib
import io
import os

import pytest

from contrail import queries
from contrail.plans import gold
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    "last_seen", "geofence_positions", "congestion_aircraft", "geo_enrich", "zone_congestion", "hourly_flight_measures",
    "callsign_hourly_measures", "active_flights_approx", "change_feed_current_flights", "expectation_metrics",
    "rule_failures_by_batch", "dedup_exact", "dedup_states", "raw_to_airport_congestion", "raw_to_current_flights",
    "raw_to_anomaly_feed", "change_feed_clean_states", "check_country",
    "dq_expectation_totals", "check_silver_key_unique", "check_one_row_per_aircraft",
    "check_freshness", "late_rows", "quality_scorecard",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, name):
    text = plan(getattr(queries, name)(spark, os.path.join(data_dir(), "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def _silver(spark):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.001", "clean_states.parquet"))


@pytest.mark.parametrize("build", [gold.current_flights, gold.airport_congestion, gold.flight_features, gold.last_seen])
def test_one_shuffle_over_stored_silver(spark, build):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(build(_silver(spark)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1 or text.count("Exchange (") == 1, text


def test_top1_is_limited_before_the_shuffle(spark):
    text = plan(gold.current_flights(_silver(spark)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(gold.anomaly_feed(_silver(spark)))
    lines = text.splitlines()
    pushed = next(line for line in lines if line.startswith("PushedFilters:"))
    read = next(line for line in lines if line.startswith("ReadSchema:"))
    assert "baro_altitude" in pushed and "velocity" in pushed
    assert "true_track" not in read and "squawk" not in read


def test_change_feed_of_a_merge_scans_each_table_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = queries.change_feed_clean_states(spark, os.path.join(data_dir(), "sf0.001"))
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        text = out.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan parquet") == 2 and "ReusedExchange" in text
