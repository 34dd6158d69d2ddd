"""Properties over generated rows: idempotence, exact splits, change-feed algebra and
independence from partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.operators.dedup import dedup_states
from contrail.operators.merge import change_feed_multiset, upsert_by_key
from contrail.operators.quality import BRONZE_RULES, quarantine
from contrail.plans.silver import silver_from_raw
from contrail.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_SCHEMA
from tests.compare import canon, same, spark_rows
from tests.landing import T0, silver_row, state

B = 1_800_000_100
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

maybe_float = st.sampled_from([None, float("nan"), -1.0, 0.0, 1.5, 200.0])
bronze_rows = st.lists(
    st.builds(
        lambda icao, t, lon, vel, st_, batch: state(icao, t, B + 60 * batch, longitude=lon, velocity=vel, source_time=st_),
        st.sampled_from(["a", "b", None]),
        st.sampled_from([T0, T0 + 1, 0.0, None]),
        maybe_float,
        maybe_float,
        st.sampled_from([1, 2]),
        st.integers(0, 2),
    ),
    min_size=0,
    max_size=12,
)


@SETTINGS
@given(rows=bronze_rows)
def test_dedup_is_idempotent_and_ignores_partitioning(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    once = dedup_states(df)
    assert same(spark_rows(dedup_states(once)), spark_rows(once))
    assert same(spark_rows(dedup_states(df.repartition(5))), spark_rows(once))
    assert same(spark_rows(silver_from_raw(df.repartition(3))), spark_rows(silver_from_raw(df)))


@SETTINGS
@given(rows=bronze_rows)
def test_quarantine_splits_input_exactly(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    good, bad = quarantine(df, BRONZE_RULES)
    together = spark_rows(good) + spark_rows(bad.select(*BRONZE_COLUMNS))
    assert same(together, spark_rows(df))
    assert all(r["failed_rules"] for r in bad.collect())


silver_rows = st.lists(
    st.builds(
        lambda icao, dt_, cs: silver_row(icao, T0 + dt_, B, callsign=cs),
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 2),
        st.sampled_from(["X", "Y", None]),
    ),
    max_size=8,
)


@SETTINGS
@given(target=silver_rows, source=silver_rows)
def test_upsert_is_idempotent_and_change_feed_rebuilds_after(spark, target, source):
    keys = ["icao24", "time_position"]
    t = spark.createDataFrame(target, SILVER_SCHEMA)
    s = dedup_key_unique(spark.createDataFrame(source, SILVER_SCHEMA))
    after = upsert_by_key(t, s, keys)
    assert same(spark_rows(upsert_by_key(after, s, keys)), spark_rows(after))
    feed = change_feed_multiset(t, after).collect()
    rebuilt = Counter(spark_rows(t))
    for r in feed:
        row = tuple(canon(v) for v in list(r)[1:])
        if r["change_type"] == "insert":
            rebuilt[row] += 1
        else:
            rebuilt[row] -= 1
    assert +rebuilt == spark_rows(after)


def dedup_key_unique(df):
    from contrail.operators.dedup import first_per_key
    from contrail.functions.ordering import total_order

    return first_per_key(df, ["icao24", "time_position"], total_order(["callsign"]))
