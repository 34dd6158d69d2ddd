"""Measures and checks on a few made-up rows whose results are worked out by hand: NULL groups,
repeated rows and overlapping zones."""

from contrail.operators.quality import BRONZE_DATASET, SILVER_DATASET, rule_failures_by_batch
from contrail.plans import checks, gold, silver
from contrail.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tests.landing import T0, silver_row, state

B = 1_800_000_100
ZONES = "zone_code string, center_lat double, center_lon double, vertices array<struct<lat:double, lon:double>>"


def square(code, low, high):
    return (code, 0.0, 0.0, [(low, low), (low, high), (high, high), (high, low)])


def test_measures_per_hour_count_null_groups_and_repeats(spark):
    rows = [
        silver_row("a", T0, B, callsign=None, baro_altitude=100.0),
        silver_row("a", T0, B, callsign=None, baro_altitude=100.0),
        silver_row("b", T0 + 3599, B, callsign=None, baro_altitude=None),
        silver_row("b", T0 + 3600, B, callsign="X", baro_altitude=None),
    ]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    by_callsign = gold.flight_measures(df, ["callsign"]).collect()
    got = {(r["callsign"], r["hour"].timestamp()): (r["active_flights"], r["avg_altitude"], r["report_count"]) for r in by_callsign}
    assert got == {(None, T0): (2, 100.0, 3), ("X", T0 + 3600): (1, None, 1)}
    by_country = gold.flight_measures(df, ["origin_country"]).collect()
    assert sorted((r["hour"].timestamp(), r["active_flights"], r["report_count"]) for r in by_country) == [(T0, 2, 3), (T0 + 3600, 1, 1)]


def test_a_report_counts_in_every_overlapping_zone(spark):
    zones = spark.createDataFrame([square("OUTER", 0.0, 10.0), square("INNER", 4.0, 6.0)], ZONES)
    rows = [
        silver_row("a", T0, B, latitude=5.0, longitude=5.0, baro_altitude=100.0),
        silver_row("a", T0 + 30, B, latitude=1.0, longitude=1.0, baro_altitude=300.0),
        silver_row("b", T0 + 60, B, latitude=5.0, longitude=5.0, baro_altitude=None),
        silver_row("c", T0, B, latitude=float("nan"), longitude=5.0),
        silver_row("d", T0, B, latitude=None, longitude=5.0),
    ]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    got = {
        (r["zone_code"], r["window"]["start"].timestamp()): (r["report_count"], r["aircraft_count"], r["avg_altitude"])
        for r in gold.zone_congestion(df, zones).collect()
    }
    assert got == {
        ("OUTER", T0): (2, 1, 200.0),
        ("INNER", T0): (1, 1, 100.0),
        ("OUTER", T0 + 60): (1, 1, None),
        ("INNER", T0 + 60): (1, 1, None),
    }


def test_rule_counts_and_country_names(spark):
    rows = [
        state("a", T0, B),
        state("a", T0, B),  # repeated: one of the two reaches the silver rules
        state(None, T0, B, origin_country=None),
        state("b", None, B + 60, origin_country="testland"),
        state("c", T0, B + 60, latitude=95.0, velocity=-1.0),
    ]
    raw = spark.createDataFrame(rows, BRONZE_SCHEMA)
    columns = ["batch_id", "row_count", "icao24_failed", "time_position_failed", "origin_country_failed", "passed_count"]
    assert sorted(tuple(r[c] for c in columns) for r in rule_failures_by_batch(raw).collect()) == [
        (B, 3, 1, 0, 1, 2),
        (B + 60, 2, 0, 1, 0, 1),
    ]
    counts = {(r["dataset"], r["name"]): (r["passed_records"], r["failed_records"]) for r in silver.expectation_metrics(raw).collect()}
    assert counts == {
        (BRONZE_DATASET, "icao24_not_null"): (4, 1),
        (BRONZE_DATASET, "time_position_positive"): (4, 1),
        (BRONZE_DATASET, "origin_country_not_null"): (4, 1),
        (SILVER_DATASET, "longitude_range"): (2, 0),
        (SILVER_DATASET, "latitude_range"): (1, 1),
        (SILVER_DATASET, "altitude_floor"): (2, 0),
        (SILVER_DATASET, "velocity_nonneg"): (1, 1),
    }
    countries = spark.createDataFrame([("Testland",), ("Testland",), ("Elsewhere",)], "country_name string")
    found = {(r["origin_country"], r["row_count"], r["is_valid"]) for r in checks.check_country(raw, countries).collect()}
    assert found == {("Testland", 3, True), ("testland", 1, False), (None, 1, False)}


def test_repeated_keys_are_reported_with_null_as_one_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 1), (None, 1), (None, 1), ("b", 1)], "icao24 string, t int")
    assert {(r["icao24"], r["t"], r["row_count"]) for r in checks.duplicate_keys(df, ["icao24", "t"]).collect()} == {("a", 1, 2), (None, 1, 3)}
    assert {(r["icao24"], r["row_count"]) for r in checks.duplicate_keys(df, ["icao24"]).collect()} == {("a", 3), (None, 3)}
