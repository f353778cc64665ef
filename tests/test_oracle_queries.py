"""Each job against SQL that states its result, run in DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from barwise.queries import features as fq
from barwise.queries import market as mq
from tests.compare import assert_frames_match

CASES = {
    "event_bars": (fq.event_bars, fq.EVENT_BARS_SQL, ["symbol", "ts"]),
    "event_features_regression": (
        fq.event_features_regression, fq.EVENT_FEATURES_REGRESSION_SQL, ["seq"]),
    "features_regression": (fq.features_regression, fq.REGRESSION_FEATURES_SQL, ["seq"]),
    "bars_from_ticks": (mq.bars_from_ticks, mq.BARS_FROM_TICKS_SQL, ["symbol", "ts"]),
    "tick_feed_profile": (mq.tick_feed_profile, mq.TICK_FEED_PROFILE_SQL, ["symbol"]),
    "null_profile": (mq.null_profile, mq.NULL_PROFILE_SQL, ["column_name"]),
    "bar_preview": (mq.bar_preview, mq.BAR_PREVIEW_SQL, ["symbol", "ts", "seq"]),
    "bollinger_bands": (mq.bollinger_bands, mq.BOLLINGER_BANDS_SQL, ["symbol", "ts"]),
    "bar_validation_report": (mq.bar_validation_report, mq.BAR_VALIDATION_REPORT_SQL, ["symbol"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(name, spark, sf001, duck):
    fn, sql, keys = CASES[name]
    got = fn(spark, sf001).toPandas()
    want = duck.execute(sql).df()
    assert_frames_match(got, want, keys)
