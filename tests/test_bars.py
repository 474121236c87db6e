import pytest

from quantlake.plans import bars
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (bars.ohlcv_daily, bars.OHLCV_DAILY_SQL),
    (bars.ohlcv_hourly, bars.OHLCV_HOURLY_SQL),
])
def test_bars_match_reference_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def _local_start(instant, grain):
    from datetime import timezone
    from zoneinfo import ZoneInfo
    local = instant.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("America/New_York"))
    local = local.replace(minute=0, second=0, microsecond=0)
    if grain == "day":
        local = local.replace(hour=0)
    return local.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("grain,sql,step", [
    ("day", bars.OHLCV_DAILY_SQL, "1 day"), ("hour", bars.OHLCV_HOURLY_SQL, "1 hour")])
def test_refresh_window_starts_one_grain_before_the_latest_bar(spark, root, grain, sql, step):
    from tests.oracle import duckdb_frame
    latest = duckdb_frame(root, f"SELECT max(bucket_start) - INTERVAL {step} AS s FROM ({sql})")
    start = latest["s"][0].tz_convert("UTC").tz_localize(None).to_pydatetime()
    rows = {r.grain: r for r in bars.refresh_window_rows(spark, root).collect()}
    assert rows[grain].window_start == _local_start(start, grain)
    assert rows[grain].window_end == bars.REFRESH_NOW.replace(tzinfo=None)
