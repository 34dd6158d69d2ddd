"""Standalone jobs against a catalog in a scratch folder."""

import contextlib
import datetime as dt
import glob
import io
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from contrail.jobs import dq_publish, gold_refresh, ingest, merges, ml_features, silver_build
from contrail.operators.merge import upsert_latest
from contrail.operators.quality import QualityViolation
from contrail.schemas import BRONZE_SCHEMA, EVENT_LOG_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from contrail.sources.tables import Catalog
from tests.compare import same, spark_rows
from tests.landing import T0, silver_row, state

B = 1_800_000_100


def land_json(folder, payloads):
    os.makedirs(folder, exist_ok=True)
    for name, payload in payloads.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(payload)


def test_ingest_cli_appends_states_and_reports_corrupt_files(spark, scratch):
    state_vec = ["3c6444", "DLH123  ", "Germany", T0, T0, 6.1, 50.0, 11277.6, False, 232.5, 90.1, 5.2, None, 11450.6, "1000", False, 0]
    land_json(
        f"{scratch}/landing",
        {
            "a.json": json.dumps({"time": int(T0), "states": [state_vec, state_vec]}),
            "b.json": json.dumps({"time": None, "states": None}),
            "c.json": '{"time": 1, "states": [["x"',  # made-up truncated payload
        },
    )
    report = ingest.main(["--catalog", f"{scratch}/wh", "--landing", f"{scratch}/landing", "--clock", "2026-05-04T12:00:00"])
    assert report.rows_written == 2 and report.corrupt_files == 1
    cat = Catalog(spark, f"{scratch}/wh")
    rows = cat.read(ingest.RAW_TABLE).collect()
    assert {r["batch_id"] for r in rows} == {int(dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc).timestamp())}
    assert cat.read(ingest.REJECTED_TABLE).first()["file_name"].endswith("c.json")
    again = ingest.main(["--catalog", f"{scratch}/wh", "--landing", f"{scratch}/landing"])
    assert (again.rows_written, again.files_read) == (0, 0) and cat.read(ingest.RAW_TABLE).count() == 2


def test_gold_refresh_keeps_old_table_when_silver_missing_or_empty(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    old = spark.createDataFrame([silver_row("old", T0, B)], SILVER_SCHEMA)
    cat.overwrite(old, gold_refresh.CURRENT_TABLE)
    assert gold_refresh.refresh_current_flights(cat) is None
    cat.overwrite(spark.createDataFrame([], SILVER_SCHEMA), gold_refresh.SILVER_TABLE)
    assert gold_refresh.refresh_current_flights(cat) is None
    assert [r["icao24"] for r in cat.read(gold_refresh.CURRENT_TABLE).collect()] == ["old"]
    cat.overwrite(spark.createDataFrame([silver_row("a", T0, B), silver_row("a", T0 + 9, B)], SILVER_SCHEMA), gold_refresh.SILVER_TABLE)
    report = gold_refresh.main(["--catalog", f"{scratch}/wh", "--all"])
    assert report[gold_refresh.CURRENT_TABLE] == 1
    assert cat.read(gold_refresh.CURRENT_TABLE).first()["icao24"] == "a"


def test_dq_publish_uses_event_log_or_falls_back_to_row_counts(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    as_of = dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc)
    table, rows = dq_publish.publish_quality(cat, "main", as_of)
    assert table == dq_publish.ROW_COUNT_TABLE and rows == 3
    counts = {r["layer"]: r["row_count"] for r in cat.read(table).collect()}
    assert counts == {"bronze.raw_states": -1, "silver.clean_states": -1, "gold.current_flights": -1}
    exp = [("r1", "bronze.dlt_bronze_states", 10, 1)]
    log = spark.createDataFrame(
        [
            ("1", "flow_progress", as_of, ("u1", "p1", "f"), "INFO", "m", exp),
            ("2", "flow_progress", as_of, ("u1", "p1", "f"), "INFO", "m", None),
            ("3", "update_progress", as_of, ("u1", "p1", None), "INFO", "m", exp),
            ("4", "flow_progress", as_of, ("u2", "p1", "f"), "INFO", "m", []),
        ],
        EVENT_LOG_SCHEMA,
    )
    cat.overwrite(log, dq_publish.EVENT_LOG_TABLE)
    table, rows = dq_publish.publish_quality(cat, "main", as_of)
    assert table == dq_publish.RESULTS_TABLE and rows == 2
    assert {r["catalog"] for r in cat.read(table).collect()} == {"main"}


def test_fail_on_violation_writes_nothing(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    raw = spark.createDataFrame([state("a", T0, B), state("b", T0, B, latitude=95.0)], BRONZE_SCHEMA)
    with pytest.raises(QualityViolation) as err:
        silver_build.build_silver(cat, raw, fail_on_violation=True)
    assert err.value.failed["latitude_range"] == 1
    assert not cat.exists(silver_build.SILVER_TABLE)
    assert silver_build.build_silver(cat, raw.filter("icao24 = 'a'"), fail_on_violation=True) == 1
    # the built table has the layout merges expect
    merges.upsert_silver(cat, spark.createDataFrame([silver_row("z", T0, B)], SILVER_SCHEMA))
    assert sorted(r["icao24"] for r in cat.read(merges.SILVER_TABLE).collect()) == ["a", "z"]


def test_merges_rewrite_only_touched_dates_and_replay_is_noop(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    day2 = T0 + 86400 * 3
    merges.write_silver_partitioned(
        cat, spark.createDataFrame([silver_row("a", T0, B), silver_row("b", day2, B)], SILVER_SCHEMA)
    )
    day3 = T0 + 86400 * 5
    source = spark.createDataFrame(
        [silver_row("a", T0, B + 60, callsign="NEW     "), silver_row("c", T0, B + 60), silver_row("d", day3, B + 60)], SILVER_SCHEMA
    )
    merges.upsert_silver(cat, source)
    first = spark_rows(cat.read(merges.SILVER_TABLE).select(*SILVER_COLUMNS))
    merges.upsert_silver(cat, source)
    assert same(spark_rows(cat.read(merges.SILVER_TABLE).select(*SILVER_COLUMNS)), first)
    got = {r["icao24"]: r["callsign"] for r in cat.read(merges.SILVER_TABLE).collect()}
    assert got == {"a": "NEW     ", "b": "TST001  ", "c": "TST001  ", "d": "TST001  "}
    assert cat.read(merges.SILVER_TABLE).count() == 4


def test_feature_refresh_rerun_adds_no_rows(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    cat.overwrite(spark.createDataFrame([silver_row("a", T0, B), silver_row("a", T0 + 400, B)], SILVER_SCHEMA), ml_features.SILVER_TABLE)
    assert ml_features.refresh_flight_features(cat) == 2
    ml_features.refresh_flight_features(cat)
    assert cat.read(ml_features.FEATURE_TABLE).count() == 2


def test_command_line_jobs_run_end_to_end(spark, scratch):
    from tests.conftest import data_dir

    raw_path = os.path.join(data_dir(), "sf0.001", "raw_states.parquet")
    wh = f"{scratch}/wh"
    args = ["--catalog", wh, "--table", f"bronze.raw_states={raw_path}"]
    silver_rows = silver_build.main(args + ["--quarantine"])
    cat = Catalog(spark, wh, {"bronze.raw_states": raw_path})
    assert silver_rows == cat.read(silver_build.SILVER_TABLE).count() > 0
    assert cat.read(silver_build.VALIDATED_TABLE).count() + cat.read(silver_build.QUARANTINE_TABLE).count() == cat.read(
        "bronze.raw_states"
    ).count()
    gold = gold_refresh.main(args + ["--all"])
    assert gold[gold_refresh.CURRENT_TABLE] == cat.read(silver_build.SILVER_TABLE).select("icao24").distinct().count()
    features = ml_features.main(args)
    assert features == cat.read(ml_features.FEATURE_TABLE).count()
    report = merges.main(args + ["--silver", "--current-flights"])
    assert cat.read(merges.SILVER_TABLE).count() == silver_rows
    assert report[merges.CURRENT_TABLE] == gold[gold_refresh.CURRENT_TABLE]
    table, rows = dq_publish.main(args + ["--catalog-name", "main", "--as-of", "2026-05-05T00:00:00"])
    assert table == dq_publish.ROW_COUNT_TABLE and rows == 3
    counts = {r["layer"]: r["row_count"] for r in cat.read(table).collect()}
    assert counts["silver.clean_states"] == silver_rows and counts["gold.current_flights"] == report[merges.CURRENT_TABLE]


def test_incremental_merge_reads_only_recent_ingest_partitions(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    old = [state("a", T0, B), state("b", T0 + 5, B)]
    new = [state("c", T0 + 86400 * 2, B + 86400 * 2)]
    raw = spark.createDataFrame(old + new, BRONZE_SCHEMA).withColumn("ingest_date", F.to_date("ingest_ts"))
    cat.append(raw, merges.RAW_TABLE, partition_by=["ingest_date"])
    merges.upsert_silver_from_bronze(cat, cat.read(merges.RAW_TABLE), since="2027-01-16")
    assert [r["icao24"] for r in cat.read(merges.SILVER_TABLE).collect()] == ["c"]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        cat.read(merges.RAW_TABLE).filter(F.col("ingest_date") >= F.lit("2027-01-16").cast("date")).explain()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan.getvalue()


def test_a_merge_cut_off_while_replacing_is_finished_by_the_next(spark, scratch, monkeypatch):
    cat = Catalog(spark, f"{scratch}/wh")
    merges.write_silver_partitioned(cat, spark.createDataFrame([silver_row("a", T0, B), silver_row("b", T0, B)], SILVER_SCHEMA))

    def lose_partition(self, df, name, partition_by):
        for part in glob.glob(f"{self.location(name)}/event_date=*"):
            shutil.rmtree(part)  # the old rows are gone, the new ones not there
        raise RuntimeError("cut off")

    update = spark.createDataFrame([silver_row("a", T0, B + 60, callsign="NEW     ")], SILVER_SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(Catalog, "replace_partitions", lose_partition)
        with pytest.raises(RuntimeError):
            merges.upsert_silver(cat, update)
    merges.upsert_silver(cat, spark.createDataFrame([silver_row("c", T0, B + 120)], SILVER_SCHEMA))
    got = {r["icao24"]: r["callsign"] for r in cat.read(merges.SILVER_TABLE).collect()}
    assert got == {"a": "NEW     ", "b": "TST001  ", "c": "TST001  "}


def cut_off(*args):
    raise RuntimeError("cut off")


def test_a_table_rebuilt_after_a_cut_off_merge_keeps_its_rows(spark, scratch, monkeypatch):
    cat = Catalog(spark, f"{scratch}/wh")
    silver = lambda *rows: spark.createDataFrame(list(rows), SILVER_SCHEMA)
    merges.write_silver_partitioned(cat, silver(silver_row("a", T0, B)))
    merges.upsert_current_flights(cat, silver(silver_row("a", T0, B)))
    with monkeypatch.context() as patched:
        patched.setattr(merges, "_put_in_place", cut_off)
        with pytest.raises(RuntimeError):
            merges.upsert_silver(cat, silver(silver_row("a", T0, B + 60, callsign="OLD     ")))
        with pytest.raises(RuntimeError):
            merges.upsert_current_flights(cat, silver(silver_row("a", T0 + 9, B + 60, callsign="OLD     ")))
    merges.write_silver_partitioned(cat, silver(silver_row("a", T0, B + 90, callsign="REBUILT ")))
    gold_refresh.refresh_current_flights(cat)
    merges.upsert_silver(cat, silver(silver_row("b", T0, B + 120)))
    merges.upsert_current_flights(cat, silver(silver_row("b", T0, B + 120)))
    for table in (merges.SILVER_TABLE, merges.CURRENT_TABLE):
        assert {r["icao24"]: r["callsign"] for r in cat.read(table).collect()} == {"a": "REBUILT ", "b": "TST001  "}


def test_a_replaced_table_lost_half_way_is_restored_by_the_next_merge(spark, scratch, monkeypatch):
    cat = Catalog(spark, f"{scratch}/wh")
    row = lambda name, t: spark.createDataFrame([silver_row(name, t, B)], SILVER_SCHEMA)
    merges.upsert_current_flights(cat, row("a", T0))

    def lose_table(self, df, name, partition_by=None):
        shutil.rmtree(self.location(name))
        raise RuntimeError("cut off")

    with monkeypatch.context() as patched:
        patched.setattr(Catalog, "overwrite", lose_table)
        with pytest.raises(RuntimeError):
            merges.upsert_current_flights(cat, row("b", T0))
    merges.upsert_current_flights(cat, row("c", T0))
    assert sorted(r["icao24"] for r in cat.read(merges.CURRENT_TABLE).collect()) == ["a", "b", "c"]


def test_a_merge_fails_when_its_table_changes_under_it(spark, scratch, monkeypatch):
    cat = Catalog(spark, f"{scratch}/wh")
    row = lambda name, **values: spark.createDataFrame([silver_row(name, T0, B, **values)], SILVER_SCHEMA)
    merges.write_silver_partitioned(cat, row("a"))
    check = merges._expect_state

    def meanwhile(*args):
        monkeypatch.setattr(merges, "_expect_state", check)
        merges.upsert_silver(cat, row("a", callsign="OTHER   "))
        check(*args)

    monkeypatch.setattr(merges, "_expect_state", meanwhile)
    with pytest.raises(merges.MergeConflict):
        merges.upsert_silver(cat, row("a", callsign="MINE    "))
    assert [r["callsign"] for r in cat.read(merges.SILVER_TABLE).collect()] == ["OTHER   "]
    merges.upsert_silver(cat, row("a", callsign="MINE    "))
    assert [r["callsign"] for r in cat.read(merges.SILVER_TABLE).collect()] == ["MINE    "]


def test_merges_by_aircraft_leave_other_parts_alone(spark, scratch):
    table = f"{scratch}/wh/gold/positions"
    silver = lambda *rows: spark.createDataFrame(list(rows), SILVER_SCHEMA)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/part=*/*.parquet")}
    names = [f"{k:06x}" for k in range(200)]
    merges.merge_by_aircraft_at(spark, table, silver(), upsert_latest, silver(*(silver_row(n, T0, B) for n in names)))
    before = files()
    updates = silver(silver_row(names[0], T0 + 9, B, callsign="NEWER   "), silver_row(names[1], T0 - 9, B), silver_row("new", T0, B))
    for _ in range(2):  # merging again changes nothing
        merges.merge_by_aircraft_at(spark, table, updates, upsert_latest)
        rows = {r.icao24: r for r in spark.read.parquet(table).collect()}
        assert len(rows) == 201 and rows[names[0]].callsign == "NEWER   " and rows[names[1]].time_position == rows[names[2]].time_position
    touched = {rows[n].part for n in (names[0], names[1], "new")}
    kept = {f for f in before if int(f.split("part=")[1].split("/")[0]) not in touched}
    assert len(before) == 32 and len(kept) == 32 - len(touched) and all(files()[f] == before[f] for f in kept)


def test_incremental_merge_keeps_the_row_of_a_full_merge(spark, scratch):
    day = 86400
    raw = spark.createDataFrame(
        [state("a", T0, B, callsign="FIRST   "), state("a", T0, B + day, callsign="LATER   "), state("b", T0 + day, B + day)],
        BRONZE_SCHEMA,
    )
    results = []
    for folder, since in (("full", None), ("recent", "2027-01-16")):
        cat = Catalog(spark, f"{scratch}/{folder}")
        merges.upsert_silver_from_bronze(cat, raw.where(f"batch_id = {B}"))
        merges.upsert_silver_from_bronze(cat, raw, since)
        results.append(spark_rows(cat.read(merges.SILVER_TABLE).select(*SILVER_COLUMNS)))
    assert same(*results) and "FIRST   " in str(results[1])


def test_streamed_tables_feed_the_batch_jobs_and_their_rule_counts_are_published(spark, scratch):
    from contrail.streaming.medallion import run_update

    cat = Catalog(spark, f"{scratch}/wh")
    # made-up reports: one without an aircraft, one out of range, one repeated
    first = [state("a", T0, B), state("a", T0, B), state("b", T0 + 5, B, latitude=95.0), state(None, T0, B)]
    for update, rows in enumerate([first, [state("c", T0 + 9, B + 60)]], start=1):
        cat.append(spark.createDataFrame(rows, BRONZE_SCHEMA), merges.RAW_TABLE)
        run_update(spark, cat.location(merges.RAW_TABLE), cat.root, update)
    assert run_update(spark, cat.location(merges.RAW_TABLE), cat.root, 3)[0][2] == 0
    assert gold_refresh.refresh_current_flights(cat) == 2
    assert ml_features.refresh_flight_features(cat) == 2
    table, _ = dq_publish.publish_quality(cat, "main")
    assert table == dq_publish.RESULTS_TABLE
    counts = {}
    for row in cat.read(table).collect():
        for rule in row["expectations"]:
            counts[row["update_id"], rule["name"]] = (rule["passed_records"], rule["failed_records"])
    assert counts["1", "icao24_not_null"] == (3, 1) and counts["2", "icao24_not_null"] == (1, 0)
    assert counts["1", "latitude_range"] == (1, 1) and counts["2", "latitude_range"] == (1, 0)
    assert len(counts) == 14
