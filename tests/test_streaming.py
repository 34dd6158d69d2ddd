"""Streaming jobs agree with their batch definitions, drop late rows and survive restarts."""

import os

import pytest

from contrail.functions.time import utc_date
from contrail.plans import gold, lateness
from contrail.plans.silver import bronze_states
from contrail.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from contrail.streaming import jobs
from contrail.streaming.runner import read_folder, run_to_end
from tests import replay
from tests.compare import diff, same, spark_rows
from tests.landing import T0, land, silver_row, state

B = 1_800_000_100  # first ingest batch (epoch seconds)


def bronze_batches():
    """Five made-up micro-batches covering duplicates, rule failures and late rows."""
    return [
        [
            state("aaaaaa", T0, B),
            state("bbbbbb", T0 + 5, B, last_contact=T0 + 9, callsign="LATER   "),
            state("bbbbbb", T0 + 5, B, last_contact=T0 + 6, callsign="EARLIER "),
            state("cccccc", T0, B, longitude=200.0),
            state(None, T0, B),
            state("dddddd", T0 + 1, B, time_position=0.0),
        ],
        [
            state("aaaaaa", T0, B + 60, callsign="REPEAT  "),
            state("cccccc", T0, B + 60),
            state("eeeeee", T0 + 700, B + 60),
            state("ffffff", T0 + 20, B + 60, velocity=float("nan")),
        ],
        [
            state("gggggg", T0 + 50, B + 120),
            state("hhhhhh", T0 + 150, B + 120),
            state("iiiiii", T0 + 800, B + 120, latitude=None),
        ],
        [
            state("aaaaaa", T0, B + 180, callsign="LATE    "),
            state("jjjjjj", T0 + 900, B + 180),
            state("jjjjjj", T0 + 900, B + 180),
        ],
        [state("kkkkkk", T0 + 2000, B + 240, baro_altitude=-2000.0)],
    ]


def _raw_frame(spark, batches):
    rows = [r for b in batches for r in b]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_stream_silver_matches_replay_and_drops_late_rows(spark, scratch):
    batches = bronze_batches()
    land(f"{scratch}/raw", batches)
    q = jobs.stream_silver(spark, f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/ckpt", max_files_per_trigger=1)
    run_to_end(q)
    # Dedup state is evicted behind the watermark: after the last batch (newest fix T0 + 2000)
    # only keys from the last ten minutes remain.
    state_rows = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p.get("stateOperators")]
    assert state_rows[-1] == 1 and max(state_rows) > 1
    got = read_folder(spark, f"{scratch}/silver", SILVER_SCHEMA)
    want = replay.stream_silver(_raw_frame(spark, batches))
    assert same(spark_rows(got.select(*SILVER_COLUMNS)), spark_rows(want)), diff(spark_rows(got), spark_rows(want))
    keys = {(r["icao24"], r["callsign"]) for r in got.collect()}
    assert ("bbbbbb", "EARLIER ") in keys  # first by last_contact within the micro-batch
    assert ("aaaaaa", "TST001  ") in keys and ("aaaaaa", "REPEAT  ") not in keys
    assert not any(k[0] == "cccccc" for k in keys)  # invalid survivor hides its valid twin
    assert not any(k[0] == "gggggg" for k in keys)  # late
    assert ("ffffff", "TST001  ") in keys  # NaN velocity passes


def test_late_rows_report(spark):
    late = lateness.late_rows(_raw_frame(spark, bronze_batches())).collect()
    assert sorted((r["icao24"], r["batch_id"]) for r in late) == [("aaaaaa", B + 180), ("gggggg", B + 120)]


def test_stream_silver_restart_equals_one_run(spark, scratch):
    batches = bronze_batches()
    land(f"{scratch}/raw", batches[:2])
    run_to_end(jobs.stream_silver(spark, f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/ckpt", max_files_per_trigger=1))
    land(f"{scratch}/raw", batches[2:], start=2)
    run_to_end(jobs.stream_silver(spark, f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/ckpt", max_files_per_trigger=1))
    got = spark_rows(read_folder(spark, f"{scratch}/silver", SILVER_SCHEMA).select(*SILVER_COLUMNS))
    want = spark_rows(replay.stream_silver(_raw_frame(spark, batches)))
    assert same(got, want), diff(got, want)


# Each ingest batch in a file of its own, a backlog in one file, and files holding several batches.
PACKINGS = {"apart": [1, 1, 1, 1, 1], "together": [5], "mixed": [2, 3]}


def packed(batches, sizes):
    left = iter(batches)
    return [[row for _ in range(n) for row in next(left)] for n in sizes]


@pytest.mark.parametrize("sizes", PACKINGS.values(), ids=PACKINGS)
def test_stream_silver_and_metrics_do_not_depend_on_packing(spark, scratch, sizes):
    batches = bronze_batches()
    land(f"{scratch}/raw", packed(batches, sizes))
    run_to_end(jobs.stream_bronze(spark, f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/ck1", metrics=f"{scratch}/m", max_files_per_trigger=1))
    run_to_end(jobs.stream_silver(spark, f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/ck2", metrics=f"{scratch}/m", max_files_per_trigger=1))
    got = spark_rows(read_folder(spark, f"{scratch}/silver", SILVER_SCHEMA))
    want = spark_rows(replay.stream_silver(_raw_frame(spark, batches)))
    assert same(got, want), diff(got, want)
    got = jobs.read_stream_metrics(spark, f"{scratch}/m")
    want = replay.stream_expectation_metrics(_raw_frame(spark, batches))
    assert same(spark_rows(got), spark_rows(want)), diff(spark_rows(got), spark_rows(want))


def test_stream_bronze_equals_batch(spark, scratch):
    batches = bronze_batches()
    land(f"{scratch}/raw", batches)
    run_to_end(jobs.stream_bronze(spark, f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/bronze").drop("epoch")
    want = bronze_states(_raw_frame(spark, batches))
    assert same(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("sizes", PACKINGS.values(), ids=PACKINGS)
def test_stream_upsert_silver_matches_replay(spark, scratch, sizes):
    batches = bronze_batches()
    land(f"{scratch}/raw", packed(batches, sizes))
    target = spark.createDataFrame([silver_row("zzzzzz", T0, B - 60), silver_row("aaaaaa", T0, B - 60, callsign="OLD     ")], SILVER_SCHEMA)
    target.withColumn("event_date", utc_date("time_position")).write.partitionBy("event_date").parquet(f"{scratch}/silver")
    run_to_end(jobs.stream_upsert_silver(spark, f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/ckpt", max_files_per_trigger=1))
    got = spark.read.parquet(f"{scratch}/silver").select(*SILVER_COLUMNS)
    want = replay.stream_upsert_silver(_raw_frame(spark, batches), target)
    assert same(spark_rows(got), spark_rows(want)), diff(spark_rows(got), spark_rows(want))


def silver_batches():
    """Made-up silver micro-batches (one ingest time each) around the JFK box."""
    jfk = dict(latitude=40.7, longitude=-74.0)
    return [
        [silver_row("aaaaaa", T0, B, **jfk), silver_row("bbbbbb", T0 + 30, B, **jfk, velocity=450.0)],
        [silver_row("aaaaaa", T0 + 61, B + 60, **jfk), silver_row("cccccc", T0 + 61, B + 60, latitude=51.15, longitude=0.0)],
        [silver_row("dddddd", T0 + 1300, B + 120, **jfk, baro_altitude=16000.0)],
        [silver_row("eeeeee", T0 + 10, B + 180, **jfk), silver_row("aaaaaa", T0 + 1400, B + 180, **jfk)],
        [silver_row("ffffff", T0 + 3000, B + 240, **jfk)],
    ]


@pytest.mark.parametrize("sizes", PACKINGS.values(), ids=PACKINGS)
def test_stream_congestion_and_features_match_replay(spark, scratch, sizes):
    batches = silver_batches()
    land(f"{scratch}/silver", packed(batches, sizes), SILVER_SCHEMA)
    run_to_end(jobs.stream_airport_congestion(spark, f"{scratch}/silver", f"{scratch}/cong", f"{scratch}/ck1", max_files_per_trigger=1))
    run_to_end(jobs.stream_flight_features(spark, f"{scratch}/silver", f"{scratch}/feat", f"{scratch}/ck2", max_files_per_trigger=1))
    silver = spark.createDataFrame([r for b in batches for r in b], SILVER_SCHEMA)
    got = spark_rows(spark.read.parquet(f"{scratch}/cong"))
    want = spark_rows(replay.stream_airport_congestion(silver))
    assert same(got, want), diff(got, want)
    got = spark_rows(spark.read.parquet(f"{scratch}/feat"))
    want = spark_rows(replay.stream_flight_features(silver))
    assert same(got, want), diff(got, want)


def test_stream_gold_tables_equal_batch(spark, scratch):
    batches = silver_batches()
    land(f"{scratch}/silver", batches, SILVER_SCHEMA)
    silver = spark.createDataFrame([r for b in batches for r in b], SILVER_SCHEMA)
    initial = spark.createDataFrame([silver_row("aaaaaa", T0 + 5000, B - 60, callsign="STORED  ")], SILVER_SCHEMA)
    run_to_end(jobs.stream_anomaly_feed(spark, f"{scratch}/silver", f"{scratch}/anom", f"{scratch}/ck1", max_files_per_trigger=1))
    run_to_end(jobs.stream_last_seen(spark, f"{scratch}/silver", f"{scratch}/seen", f"{scratch}/ck2", max_files_per_trigger=1))
    run_to_end(
        jobs.stream_current_flights(spark, f"{scratch}/silver", f"{scratch}/cur", f"{scratch}/ck3", initial=initial, max_files_per_trigger=1)
    )
    assert same(spark_rows(spark.read.parquet(f"{scratch}/anom")), spark_rows(gold.anomaly_feed(silver)))
    assert same(
        spark_rows(read_folder(spark, f"{scratch}/seen", jobs.LAST_SEEN_SCHEMA)), spark_rows(gold.last_seen(silver))
    )
    got = read_folder(spark, f"{scratch}/cur", SILVER_SCHEMA)
    assert got.count() == got.select("icao24").distinct().count()  # one copy, however many micro-batches
    want = gold.merge_current_flights(initial, silver)
    assert same(spark_rows(got), spark_rows(want))
    assert got.filter("icao24 = 'aaaaaa'").first()["callsign"] == "STORED  "


def test_stream_restart_appends_nothing_twice(spark, scratch):
    batches = silver_batches()
    land(f"{scratch}/silver", batches[:3], SILVER_SCHEMA)
    run_to_end(jobs.stream_anomaly_feed(spark, f"{scratch}/silver", f"{scratch}/anom", f"{scratch}/ck", max_files_per_trigger=1))
    run_to_end(jobs.stream_anomaly_feed(spark, f"{scratch}/silver", f"{scratch}/anom", f"{scratch}/ck", max_files_per_trigger=1))
    land(f"{scratch}/silver", batches[3:], SILVER_SCHEMA, start=3)
    run_to_end(jobs.stream_anomaly_feed(spark, f"{scratch}/silver", f"{scratch}/anom", f"{scratch}/ck", max_files_per_trigger=1))
    silver = spark.createDataFrame([r for b in batches for r in b], SILVER_SCHEMA)
    assert same(spark_rows(spark.read.parquet(f"{scratch}/anom")), spark_rows(gold.anomaly_feed(silver)))


def test_stream_ingest_of_landed_json_is_exactly_once(spark, scratch):
    import json

    from contrail.schemas import INGESTED_SCHEMA

    state_vec = ["abc123", "CS      ", "Land", T0, T0, 1.0, 2.0, 3.0, False, 4.0, 5.0, 6.0, None, 7.0, "0001", False, 1]
    os.makedirs(f"{scratch}/landing")
    for i, payload in enumerate(
        [json.dumps({"time": int(T0), "states": [state_vec, state_vec]}), '{"time": 1, "states": [["x"', json.dumps({"states": []})]
    ):
        with open(f"{scratch}/landing/s{i}.json", "w") as fh:
            fh.write(payload)  # made-up snapshots; the second is deliberately truncated
    for _ in range(2):
        run_to_end(jobs.stream_ingest_json(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck"))
    with open(f"{scratch}/landing/s9.json", "w") as fh:
        fh.write(json.dumps({"time": int(T0) + 60, "states": [state_vec]}))
    run_to_end(jobs.stream_ingest_json(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck"))
    rows = read_folder(spark, f"{scratch}/bronze", INGESTED_SCHEMA).collect()
    assert sorted((r["file_name"].rsplit("/", 1)[-1], r["state_index"]) for r in rows) == [("s0.json", 0), ("s0.json", 1), ("s9.json", 0)]
    assert {r["source_time"] for r in rows} == {int(T0), int(T0) + 60}


def test_stream_quarantine_splits_each_micro_batch_exactly(spark, scratch):
    from contrail.operators.quality import BRONZE_RULES, quarantine
    from contrail.schemas import QUARANTINE_SCHEMA, VALIDATED_BRONZE_SCHEMA

    batches = bronze_batches()
    land(f"{scratch}/raw", batches)
    for _ in range(2):
        run_to_end(
            jobs.stream_quarantine_bronze(
                spark, f"{scratch}/raw", f"{scratch}/good", f"{scratch}/bad", f"{scratch}/ck", max_files_per_trigger=1
            )
        )
    raw = _raw_frame(spark, batches)
    good, bad = quarantine(raw, BRONZE_RULES)
    assert same(spark_rows(read_folder(spark, f"{scratch}/bad", QUARANTINE_SCHEMA)), spark_rows(bad))
    assert same(spark_rows(read_folder(spark, f"{scratch}/good", VALIDATED_BRONZE_SCHEMA)), spark_rows(bronze_states(raw)))


def test_bronze_counts_stay_per_batch_when_a_micro_batch_holds_several(spark, scratch):
    from contrail.operators.quality import BRONZE_DATASET, BRONZE_RULES, rule_counts

    batches = bronze_batches()
    land(f"{scratch}/raw", [batches[0] + batches[1], batches[2] + batches[3] + batches[4]])
    run_to_end(jobs.stream_bronze(spark, f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/ck", metrics=f"{scratch}/m"))
    got = read_folder(spark, f"{scratch}/m/bronze", jobs.METRIC_SCHEMA)
    want = rule_counts(_raw_frame(spark, batches), BRONZE_RULES, BRONZE_DATASET, by=["batch_id"])
    assert got.select("batch_id").distinct().count() == len(batches)
    assert same(spark_rows(got), spark_rows(want.select(*jobs.METRIC_SCHEMA.fieldNames())))


def test_stream_features_upsert_replaces_updated_windows(spark, scratch):
    batches = silver_batches()
    # a later micro-batch adds a row to the first five-minute window of aircraft aaaaaa
    batches.insert(2, [silver_row("aaaaaa", T0 + 120, B + 90, velocity=300.0)])
    land(f"{scratch}/silver", batches, SILVER_SCHEMA)
    run_to_end(jobs.stream_features_upsert(spark, f"{scratch}/silver", f"{scratch}/feat", f"{scratch}/ck", max_files_per_trigger=1))
    got = spark.read.parquet(f"{scratch}/feat").select("icao24", "feature_ts", *gold.FEATURE_NAMES)
    silver = spark.createDataFrame([r for b in batches for r in b], SILVER_SCHEMA)
    want = gold.flight_features(silver)
    keys = got.select("icao24", "feature_ts")
    assert keys.distinct().count() == keys.count()
    first = got.filter("icao24 = 'aaaaaa'").orderBy("feature_ts").first()
    assert first["position_count"] == 3 and first["max_velocity"] == 300.0
    on_time = want.join(got.select("icao24", "feature_ts"), ["icao24", "feature_ts"], "left_semi")
    assert same(spark_rows(got), spark_rows(on_time))


def test_a_replayed_micro_batch_adds_no_rows_downstream(spark, scratch):
    from contrail.streaming.runner import write_epoch

    df = _raw_frame(spark, bronze_batches())
    write_epoch(df, f"{scratch}/t", 0)
    before = sorted(os.listdir(f"{scratch}/t/epoch=0"))
    write_epoch(df, f"{scratch}/t", 0)
    assert sorted(os.listdir(f"{scratch}/t/epoch=0")) == before
    os.remove(f"{scratch}/t/epoch=0/_SUCCESS")  # as if the first attempt had been cut off
    write_epoch(df, f"{scratch}/t", 0)
    assert spark.read.parquet(f"{scratch}/t/epoch=0").count() == df.count()
