"""Quality rules, gold products, merges, polygons and checks on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators.dedup import dedup_exact, dedup_states
from contrail.operators.merge import change_feed_by_key, change_feed_multiset, upsert_by_key
from contrail.operators.quality import BRONZE_RULES, quarantine
from contrail.plans import checks, gold
from contrail.plans.silver import bronze_states, silver_from_raw
from contrail.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from tests.compare import same, spark_rows
from tests.landing import T0, silver_row, state

B = 1_800_000_100
NAN = float("nan")


def raw(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_bronze_rules_drop_zero_negative_and_null(spark):
    rows = [state("a", T0, B), state("b", 0.0, B), state("c", -1.0, B), state("d", None, B), state(None, T0, B),
            state("e", T0, B, origin_country=None)]
    kept = [r["icao24"] for r in bronze_states(raw(spark, rows)).collect()]
    assert kept == ["a"]
    good, bad = quarantine(raw(spark, rows), BRONZE_RULES)
    assert good.count() + bad.count() == len(rows)
    fails = {r["icao24"]: r["failed_rules"] for r in bad.collect()}
    assert fails["d"] == ["time_position_positive"] and fails[None] == ["icao24_not_null"]


def test_silver_rule_boundaries_and_nulls(spark):
    rows = [
        state("a", T0, B, longitude=180.0, latitude=-90.0, baro_altitude=-1000.0, velocity=0.0),
        state("b", T0, B, longitude=-180.0, latitude=90.0, baro_altitude=None, velocity=None),
        state("c", T0, B, latitude=None),
        state("d", T0, B, longitude=NAN),
        state("e", T0, B, velocity=NAN),
        state("f", T0, B, velocity=-0.5),
        state("g", T0, B, baro_altitude=-1000.5),
    ]
    kept = sorted(r["icao24"] for r in silver_from_raw(raw(spark, rows)).collect())
    assert kept == ["a", "b", "e"]


def test_invalid_survivor_hides_valid_twin(spark):
    rows = [state("a", T0, B, source_time=1, longitude=500.0), state("a", T0, B + 60, source_time=2)]
    assert silver_from_raw(raw(spark, rows)).count() == 0
    survivor = dedup_states(raw(spark, rows)).collect()
    assert len(survivor) == 1 and survivor[0]["longitude"] == 500.0


def test_dedup_is_idempotent_and_partition_independent(spark):
    rows = [state("a", T0, B, callsign=c, velocity=v) for c in ("X", "Y", None) for v in (1.0, NAN, None)]
    rows += [state("b", T0, B)] * 3
    df = raw(spark, rows)
    once = dedup_states(df)
    assert same(spark_rows(dedup_states(once)), spark_rows(once))
    assert same(spark_rows(dedup_states(df.repartition(7))), spark_rows(once))
    chosen = once.filter("icao24 = 'a'").first()
    assert chosen["callsign"] is None and chosen["velocity"] is None
    assert dedup_exact(df).count() == 10 and dedup_exact(dedup_exact(df)).count() == 10


def test_airport_boxes_corners_and_outside(spark):
    corners = [(40.6, -74.2), (40.8, -73.9), (51.1, -0.6), (51.2, 0.3), (49.0, 2.4), (49.1, 2.7), (40.3, -3.7), (40.5, -3.4)]
    rows = [silver_row(f"c{i}", T0, B, latitude=la, longitude=lo) for i, (la, lo) in enumerate(corners)]
    rows += [silver_row("out", T0, B, latitude=40.81, longitude=-74.0), silver_row("nan", T0, B, latitude=NAN, longitude=-74.0),
             silver_row("null", T0, B, latitude=None)]
    labelled = {r["icao24"]: r["airport"] for r in gold.geofence_positions(silver(spark, rows)).collect()}
    assert labelled == {"c0": "JFK", "c1": "JFK", "c2": "LHR", "c3": "LHR", "c4": "CDG", "c5": "CDG", "c6": "MAD", "c7": "MAD"}


def test_congestion_counts_reports_per_minute(spark):
    jfk = dict(latitude=40.7, longitude=-74.0)
    rows = [silver_row("a", T0 + 1, B, **jfk), silver_row("a", T0 + 2, B, **jfk, baro_altitude=None),
            silver_row("a", T0 + 60, B, **jfk, velocity=NAN)]
    out = sorted(gold.airport_congestion(silver(spark, rows)).collect(), key=lambda r: r["window"]["start"])
    assert [r["flight_count"] for r in out] == [2, 1]
    assert out[0]["avg_altitude"] == 1000.0 and out[0]["window"]["start"] == dt.datetime(2027, 1, 15, 8, 0)
    assert out[1]["max_velocity"] != out[1]["max_velocity"]  # NaN is the maximum
    aircraft = gold.congestion_aircraft(silver(spark, rows)).collect()
    assert sorted((r["aircraft_count"], r["report_count"]) for r in aircraft) == [(1, 1), (1, 2)]


def test_anomaly_thresholds_are_strict(spark):
    rows = [
        silver_row("edge", T0, B, baro_altitude=15000.0, velocity=400.0, vertical_rate=25.0),
        silver_row("edge2", T0, B, vertical_rate=-25.0),
        silver_row("fast", T0, B, baro_altitude=None, velocity=401.0),
        silver_row("nan", T0, B, velocity=NAN),
        silver_row("dive", T0, B, vertical_rate=-25.5, velocity=None),
    ]
    assert sorted(r["icao24"] for r in gold.anomaly_feed(silver(spark, rows)).collect()) == ["dive", "fast", "nan"]


def test_last_seen_maxima_are_independent(spark):
    rows = [silver_row("a", T0, B + 600), silver_row("a", T0 + 100, B)]
    r = gold.last_seen(silver(spark, rows)).first()
    assert r["time_position"] == dt.datetime.fromtimestamp(T0 + 100, dt.timezone.utc).replace(tzinfo=None)
    assert r["ingest_ts"] == dt.datetime.fromtimestamp(B + 600, dt.timezone.utc).replace(tzinfo=None)


def test_features_with_all_null_velocity_still_count(spark):
    rows = [silver_row("a", T0, B, velocity=None), silver_row("a", T0 + 10, B, velocity=None)]
    r = gold.flight_features(silver(spark, rows)).first()
    assert r["avg_velocity"] is None and r["max_velocity"] is None and r["position_count"] == 2


def test_upsert_latest_never_replaces_newer_or_tied_rows(spark):
    target = silver(spark, [silver_row("a", T0 + 100, B, callsign="STORED  "), silver_row("b", T0, B, callsign="OLD     ")])
    source = silver(spark, [silver_row("a", T0 + 100, B + 60, callsign="TIE     "), silver_row("a", T0, B + 60),
                            silver_row("b", T0 + 5, B + 60, callsign="NEW     "), silver_row("c", T0, B + 60)])
    merged = gold.merge_current_flights(target, source)
    got = {r["icao24"]: r["callsign"] for r in merged.collect()}
    assert got == {"a": "STORED  ", "b": "NEW     ", "c": "TST001  "}
    assert same(spark_rows(gold.merge_current_flights(merged, source)), spark_rows(merged))
    feed = {r["icao24"]: r["change_type"] for r in change_feed_by_key(target, merged, "icao24").collect()}
    assert feed == {"b": "update", "c": "insert"}


def test_key_upsert_is_idempotent_and_change_feed_counts_copies(spark):
    target = silver(spark, [silver_row("a", T0, B), silver_row("a", T0, B), silver_row("b", T0, B)])
    source = silver(spark, [silver_row("a", T0, B, callsign="NEW     "), silver_row("d", T0, B)])
    once = upsert_by_key(target, source, ["icao24", "time_position"])
    twice = upsert_by_key(once, source, ["icao24", "time_position"])
    assert same(spark_rows(once), spark_rows(twice)) and once.count() == 3
    feed = sorted((r["change_type"], r["icao24"]) for r in change_feed_multiset(target, once).collect())
    assert feed == [("delete", "a"), ("delete", "a"), ("insert", "a"), ("insert", "d")]


ZONES = "zone_code string, center_lat double, center_lon double, vertices array<struct<lat:double, lon:double>>"


def ring(*pts):
    return [{"lat": float(la), "lon": float(lo)} for la, lo in pts]


def test_polygons_even_odd_closing_vertex_and_unusable_zones(spark):
    zones = spark.createDataFrame(
        [
            ("SQ", 0.5, 0.5, ring((0, 0), (0, 2), (2, 2), (2, 0), (0, 0))),
            ("IN", 0.5, 0.5, ring((0.5, 0.5), (0.5, 1.5), (1.5, 1.5), (1.5, 0.5))),
            # concave "C" (lon as x): the notch x in (11, 12), y in (10.5, 11.5) is outside
            ("U", 10.5, 10.5, ring((10, 10), (12, 10), (12, 12), (11.5, 12), (11.5, 11), (10.5, 11), (10.5, 12), (10, 12))),
            ("NULLV", 0.0, 0.0, None),
            ("TWO", 0.0, 0.0, ring((0, 0), (1, 1))),
            ("HOLE", 0.0, 0.0, [{"lat": 0.0, "lon": 0.0}, {"lat": 1.0, "lon": None}, {"lat": 1.0, "lon": 1.0}]),
        ],
        ZONES,
    )
    pts = silver(spark, [
        silver_row("mid", T0, B, latitude=1.0, longitude=1.0),
        silver_row("sq", T0, B, latitude=1.9, longitude=0.1),
        silver_row("out", T0, B, latitude=3.0, longitude=1.0),
        silver_row("notch", T0, B, latitude=11.0, longitude=11.5),
        silver_row("arm", T0, B, latitude=11.5, longitude=10.2),
        silver_row("null", T0, B, latitude=None, longitude=1.0),
    ])
    got = sorted((r["icao24"], r["zone_code"]) for r in gold.geo_enrich(pts, zones).collect())
    assert got == [("arm", "U"), ("mid", "IN"), ("mid", "SQ"), ("sq", "SQ")]


def test_schema_check_reports_missing_extra_and_type(spark):
    df = silver(spark, [silver_row("a", T0, B)]).drop("squawk").withColumn("extra", F.lit(1)).withColumn(
        "velocity", F.col("velocity").cast("float")
    ).withColumn("ingest_ts", F.lit(None).cast("timestamp"))
    rows = {r["column_name"]: r for r in checks.check_table_schema(spark, df).collect()}
    assert rows["squawk"]["actual_type"] is None and rows["squawk"]["ok"] is False
    assert rows["extra"]["expected_type"] is None and rows["extra"]["ok"] is False
    assert rows["velocity"]["actual_type"] == "float" and not rows["velocity"]["ok"]
    assert rows["ingest_ts"]["null_count"] == 1 and not rows["ingest_ts"]["ok"]
    assert rows["icao24"]["ok"] and len(rows) == len(SILVER_COLUMNS) + 1


def test_freshness_lag_and_empty_table(spark):
    raw_df = raw(spark, [state("a", T0, B, source_time=int(T0) + 1000)])
    fresh = silver(spark, [silver_row("a", T0 + 200, B)])
    empty = silver(spark, [])
    out = {r["table_name"]: r for r in checks.check_freshness(raw_df, {"s": fresh, "g": empty}).collect()}
    assert out["s"]["lag_seconds"] == 800.0 and out["s"]["is_fresh"] is True
    assert out["g"]["newest_ts"] is None and out["g"]["is_fresh"] is False


def test_approximate_distinct_stays_within_bounds(spark):
    import os

    from contrail import queries
    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "sf0.01")
    approx = queries.active_flights_approx(spark, folder).withColumnRenamed("report_count", "approx_reports")
    exact = queries.hourly_flight_measures(spark, folder)
    j = approx.join(exact, ["hour", "origin_country"], "full_outer").collect()
    assert all(r["approx_active_flights"] is not None and r["active_flights"] is not None for r in j)
    errors = [abs(r["approx_active_flights"] - r["active_flights"]) / r["active_flights"] for r in j]
    assert all(r["approx_active_flights"] > 0 for r in j) and max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(r["approx_reports"] == r["report_count"] for r in j)


def test_expect_or_fail_raises_on_the_first_bad_row(spark):
    import pytest

    from contrail.operators.quality import SILVER_RULES, expect_or_fail

    good = silver(spark, [silver_row("a", T0, B)])
    assert expect_or_fail(good, SILVER_RULES).count() == 1
    bad = silver(spark, [silver_row("a", T0, B), silver_row("b", T0, B, latitude=-91.0)])
    with pytest.raises(Exception, match="latitude_range"):
        expect_or_fail(bad, SILVER_RULES, "silver").collect()
