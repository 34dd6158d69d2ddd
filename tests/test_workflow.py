"""The scheduled workflow: reruns, new files, interrupted runs and registered tables."""

import datetime as dt
import json

import pytest

from contrail.jobs import workflow
from contrail.schemas import SNAPSHOT_FILE_SCHEMA
from contrail.sources.tables import Catalog
from contrail.streaming import medallion
from tests.compare import spark_rows
from tests.landing import T0

CLOCK = dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)


def files(spark, payloads):
    """Made-up landed snapshot files."""
    return spark.createDataFrame([(name, CLOCK, text) for name, text in payloads.items()], SNAPSHOT_FILE_SCHEMA)


def snapshot(time, *states):
    """States of (address, seconds after ``time``, latitude)."""
    rows = [[a, "TST001  ", "Testland", time + t, time + t, 10.0, lat, 900.0, False, 100.0, 5.0, 0.0, None, 950.0, "0700", False, 0] for a, t, lat in states]
    return json.dumps({"time": time, "states": rows})


FIRST = {"a.json": snapshot(int(T0), ("aa", -5, 1.0), ("aa", -5, 1.0), ("bb", -9, 95.0), (None, -1, 1.0)), "b.json": '{"time": 1, "states": [["x"'}
SECOND = {"c.json": snapshot(int(T0) + 60, ("aa", -3, 2.0), ("cc", -8, 3.0))}


def stored(cat):
    names = [n for n in workflow.register_tables(cat, "wf_")]
    return {n: spark_rows(cat.spark.table(n)) for n in names}


def report(cat):
    return {r.table_name: (r.row_count, r.failed_records) for r in workflow.table_report(cat).collect()}


def test_runs_take_only_new_files_and_a_rerun_changes_nothing(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    workflow.run_workflow(cat, files(spark, FIRST), "main", CLOCK, 1, "wf_")
    assert report(cat) == {
        "bronze.raw_states": (4, None),
        "bronze.dlt_bronze_states": (3, 1),
        "silver.clean_states": (1, 1),
        "gold.current_flights": (1, None),
        "ml_features.flight_features": (1, None),
    }
    before = stored(cat)
    assert "wf_bronze.rejected_snapshots" in before and "wf_governance.dq_results" in before
    workflow.run_workflow(cat, files(spark, FIRST), "main", CLOCK, 2, "wf_")
    assert stored(cat) == before
    workflow.run_workflow(cat, files(spark, FIRST | SECOND), "main", CLOCK + dt.timedelta(minutes=5), 3, "wf_")
    counts = report(cat)
    assert counts["bronze.raw_states"] == (6, None) and counts["silver.clean_states"] == (3, 1)
    assert counts["gold.current_flights"] == (2, None) and counts["ml_features.flight_features"][0] == 3
    current = {r.icao24: r.latitude for r in cat.read("gold.current_flights").collect()}
    assert current == {"aa": 2.0, "cc": 3.0}


def test_tables_have_comments_and_properties(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    names = workflow.run_workflow(cat, files(spark, FIRST), "main", CLOCK, 1, "described_")
    assert "described_silver.clean_states" in names
    rows = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED described_silver.clean_states").collect()}
    assert rows["Comment"].startswith("One typed report per aircraft")
    properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES described_silver.clean_states").collect()}
    assert properties["key"] == "icao24,time_position" and properties["rule.latitude_range"] == "latitude BETWEEN -90 AND 90"


def test_a_run_that_stopped_half_way_is_made_up_for(spark, scratch, monkeypatch):
    cat = Catalog(spark, f"{scratch}/wh")

    def cut_off(*args, **options):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patched:
        patched.setattr(medallion, "log_rule_counts", cut_off)
        with pytest.raises(RuntimeError):
            workflow.run_workflow(cat, files(spark, FIRST), "main", CLOCK, 1, "cut_")
    workflow.run_workflow(cat, files(spark, FIRST), "main", CLOCK, 2, "cut_")
    assert report(cat)["bronze.dlt_bronze_states"] == (3, 1) and report(cat)["silver.clean_states"] == (1, 1)


def test_no_files_at_all(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    workflow.run_workflow(cat, files(spark, {}), "main", CLOCK, 1, "none_")
    assert {n for n, _ in report(cat).values()} == {0}
