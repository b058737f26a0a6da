"""Property tests: merges are idempotent and independent of row order and partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barmart import schemas as S
from barmart.operators import metrics
from barmart.operators.merge import keyed_upsert

prices = st.one_of(st.none(), st.sampled_from([0.0, -1.0, 1.0, 2.5, 100.0, 101.0]))
bar = st.tuples(st.integers(1, 3), st.integers(0, 6), prices, st.one_of(st.none(), st.integers(-1, 5)))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, items):
    data = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=d), c, c, c, c, v) for i, d, c, v in items]
    return spark.createDataFrame(data, S.STAGED_BARS_SCHEMA)


def norm(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(old=st.lists(bar, max_size=12), new=st.lists(bar, max_size=12))
def test_upsert_is_idempotent_and_order_free(spark, old, new):
    key = ["instrument_id", "trade_date"]
    old_df = frame(spark, old).dropDuplicates(key)
    new_df = frame(spark, new)
    once = keyed_upsert(old_df, new_df, key, S.OHLCV)
    twice = keyed_upsert(once, new_df, key, S.OHLCV)
    shuffled = keyed_upsert(old_df.repartition(3), new_df.orderBy("close").repartition(5), key, S.OHLCV)
    assert norm(once) == norm(twice) == norm(shuffled)
    assert once.count() == once.select(*key).distinct().count()


@SETTINGS
@given(items=st.lists(bar, max_size=20))
def test_metrics_ignore_partitioning(spark, items):
    df = frame(spark, items).dropDuplicates(["instrument_id", "trade_date"])
    assert norm(metrics.market_metrics(df)) == norm(metrics.market_metrics(df.repartition(4, "close")))
