"""Corrected gold tables against a full rebuild. All reports are made up for the test."""

import random

from contrail.plans.gold import airport_congestion, anomaly_feed
from contrail.schemas import SILVER_SCHEMA
from contrail.sources.tables import Catalog
from contrail.streaming import corrections
from contrail.streaming.runner import run_to_end
from tests.compare import same, spark_rows
from tests.landing import T0, land, silver_row

INSIDE, OUTSIDE = {"latitude": 40.7, "longitude": -74.0}, {"latitude": 10.0, "longitude": 10.0}


def tables(cat):
    return [spark_rows(corrections.current_rows(cat, t)) for t in (corrections.CONGESTION_TABLE, corrections.ANOMALY_TABLE)]


def test_corrections_in_small_steps_equal_a_rebuild_and_replays_change_nothing(spark, scratch):
    rng = random.Random(3)
    batches = []
    for step in range(4):
        rows = []
        for _ in range(60):
            place = rng.choice([INSIDE, OUTSIDE, {"latitude": 51.15, "longitude": 0.0}])
            height = rng.choice([500.0, 16000.0, None])
            time = T0 + rng.choice([0, 30, 60, 86400])
            rows.append(silver_row(rng.choice("abcdefgh"), time, 1_800_100_000 + 60 * step, baro_altitude=height, velocity=rng.choice([100.0, 450.0]), **place))
        batches.append(rows)
    # the only report of a day leaves its airport and its anomaly behind
    batches[0].append(silver_row("z", T0 + 5 * 86400, 1_800_100_000, velocity=500.0, **INSIDE))
    batches[3].append(silver_row("z", T0 + 5 * 86400, 1_800_100_180, velocity=50.0, **OUTSIDE))
    land(f"{scratch}/silver", batches, SILVER_SCHEMA)
    cat = Catalog(spark, f"{scratch}/wh")
    run_to_end(corrections.stream_gold_corrections(spark, f"{scratch}/silver", cat, f"{scratch}/ck", max_files_per_trigger=1))
    stand = corrections.standing(spark.createDataFrame([r for b in batches for r in b], SILVER_SCHEMA))
    want = [spark_rows(airport_congestion(stand)), spark_rows(anomaly_feed(stand))]
    assert all(map(same, tables(cat), want)) and all(want)
    corrections.correct_gold(cat, spark.createDataFrame(batches[3], SILVER_SCHEMA))
    corrections.correct_gold(cat, spark.createDataFrame([], SILVER_SCHEMA))
    assert all(map(same, tables(cat), want))
