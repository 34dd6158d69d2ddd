"""Stored measures against exact totals, and training rows against a plain walk."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest

from contrail import queries
from contrail.jobs import measures
from contrail.plans.measures import DIMENSIONS
from contrail.plans.training import anomaly_training_rows
from contrail.schemas import SILVER_SCHEMA
from contrail.sources.tables import Catalog
from tests.conftest import data_dir
from tests.landing import T0, silver_row


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_totals_from_stored_hours_match_silver(spark, name):
    folder = os.path.join(data_dir(), name)
    groups = defaultdict(list)
    for r in queries.table(spark, folder, "clean_states").collect():
        value = {"day": r.time_position.replace(hour=0, minute=0, second=0, microsecond=0), "origin_country": r.origin_country, "callsign": r.callsign}
        for n in range(4):
            for dims in combinations(DIMENSIONS, n):
                groups[",".join(dims), *(value[d] if d in dims else None for d in DIMENSIONS)].append(r)
    got = {tuple(r)[:4]: r for r in queries.flight_measures_totals(spark, folder).collect()}
    assert got.keys() == groups.keys()
    errors = []
    for key, rows in groups.items():
        heights = [r.baro_altitude for r in rows if r.baro_altitude is not None]
        exact = len({r.icao24 for r in rows})
        assert got[key].report_count == len(rows)
        assert got[key].avg_altitude == (pytest.approx(sum(heights) / len(heights)) if heights else None)
        errors.append(abs(got[key].approx_active_flights - exact) / exact)
    assert max(errors) < 0.1 and sorted(errors)[int(0.95 * len(errors))] < 0.03


def test_single_days_are_rebuilt_in_place(spark, scratch):
    cat = Catalog(spark, f"{scratch}/wh")
    # made-up reports on two days
    rows = [silver_row("a", T0, T0), silver_row("b", T0 + 86400, T0), silver_row("c", T0 + 86400, T0, callsign=None)]
    cat.overwrite(spark.createDataFrame(rows, SILVER_SCHEMA), "silver.clean_states")
    assert measures.refresh_hourly_measures(cat) == 3
    day = dt.datetime.fromtimestamp(T0 + 86400, dt.timezone.utc).date()
    assert measures.refresh_hourly_measures(cat, [day]) == 2
    assert cat.read(measures.MEASURE_TABLE).count() == 3


def test_training_rows_take_the_newest_ended_window(spark):
    start = T0 - T0 % 300  # made-up positions around the edges of windows and after long gaps
    times = [0, 299.5, 300, 300, 600, 86400 * 3 + 10, 86400 * 3 + 299, 86400 * 9]
    rows = [silver_row("a", start + t, T0, velocity=float(k), vertical_rate=30.0 if k == 3 else None) for k, t in enumerate(times)]
    got = sorted(anomaly_training_rows(spark.createDataFrame(rows + [silver_row("b", start, T0, velocity=None)], SILVER_SCHEMA)).collect())
    known = [(r.is_anomaly, r.max_velocity, r.position_count) for r in got]
    assert known == [(False, None, None), (False, None, None), (True, 1.0, 2), (False, 3.0, 2), (False, 4.0, 1), (False, 4.0, 1), (False, 6.0, 2), (False, None, None)]
