import json
from collections import defaultdict
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from quantlake.operators import history as H
from quantlake.plans import history as HP
from quantlake.sources.tables import read_table
from tests.oracle import assert_matches_sql, assert_same_rows

CASES = [
    (HP.incremental_load_ranges, HP.INCREMENTAL_LOAD_RANGES_SQL),
    (HP.export_load_ranges, HP.EXPORT_LOAD_RANGES_SQL),
    (HP.forward_load_windows, HP.FORWARD_LOAD_WINDOWS_SQL),
    (HP.backward_load_windows, HP.BACKWARD_LOAD_WINDOWS_SQL),
    (HP.yearly_load_windows, HP.YEARLY_LOAD_WINDOWS_SQL),
    (HP.finest_available_frequency, HP.FINEST_AVAILABLE_FREQUENCY_SQL),
    (HP.empty_streak_cutoff, HP.EMPTY_STREAK_CUTOFF_SQL),
    (HP.clip_candles_to_dates, HP.CLIP_CANDLES_TO_DATES_SQL),
    (HP.prune_covered_daily, HP.PRUNE_COVERED_DAILY_SQL),
    (HP.validate_history_requests, HP.VALIDATE_HISTORY_REQUESTS_SQL),
    (HP.parameterized_scan, HP.PARAMETERIZED_SCAN_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_history_job_matches_reference_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_history_job_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), odd_root, sql)


def _summary_by_hand(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["dataset"] != "candles":
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        p = r["request_params"] or {}
        item = (p.get("symbol"), doc.get("symbol"), doc.get("candles") or [])
        groups[(p.get("frequencyType"), p.get("frequency"))].append(item)
        groups[(None, None)].append(item)
    out = []
    for (ft, fr), items in groups.items():
        times = [c["datetime"] for _, _, cs in items for c in cs if c.get("datetime") is not None]
        out.append((ft, fr, len({s for s, _, _ in items if s is not None}),
                    len({s for _, s, cs in items if cs and s is not None}),
                    sum(len(cs) for _, _, cs in items),
                    datetime(1970, 1, 1) + timedelta(milliseconds=min(times)) if times else None,
                    sum(1 for _, _, cs in items if not cs)))
    return out


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_load_summary_matches_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    got = HP.load_summary(spark, folder)
    rows = [r.asDict() for r in read_table(spark, folder, "landed_payloads").collect()]
    assert_same_rows(got, pd.DataFrame(_summary_by_hand(rows), columns=got.columns))


def test_forward_windows_tile_the_range(spark):
    ranges = spark.createDataFrame([
        (1, datetime(2024, 11, 1), datetime(2024, 11, 21)),
        (2, datetime(2024, 11, 1), datetime(2024, 11, 1)),
        (3, datetime(2024, 11, 5), datetime(2024, 11, 1)),
        (4, datetime(2024, 11, 1), datetime(2024, 11, 10, 23, 59)),
    ], "instrument_id bigint, start_time timestamp, end_time timestamp")
    got = {(r.instrument_id, r.window_index): (r.window_start, r.window_end, r.period)
           for r in H.forward_load_windows(ranges).collect()}
    assert got[(1, 0)] == (datetime(2024, 11, 1), datetime(2024, 11, 10, 23, 59), 10)
    assert got[(1, 2)] == (datetime(2024, 11, 21), datetime(2024, 11, 21), 1)
    assert got[(2, 0)] == (datetime(2024, 11, 1), datetime(2024, 11, 1), 1)
    assert not any(k[0] == 3 for k in got)
    assert [k for k in got if k[0] == 4] == [(4, 0)]


def test_yearly_windows_cap_the_period(spark):
    inst = spark.createDataFrame([(7,)], "id bigint")
    candles = spark.createDataFrame([(7, 2, datetime(2024, 6, 30))],
                                    "instrument_id bigint, frequency_type smallint, "
                                    "candle_time timestamp")
    rows = H.yearly_load_windows(inst, candles, date(2024, 11, 29), start=date(2000, 3, 1)).collect()
    assert rows[0].window_end == date(2020, 2, 29) and rows[0].period == 20
    assert rows[1].window_start == date(2020, 3, 1) and rows[1].period == 5


def test_validate_reports_first_failing_check(spark):
    reqs = spark.createDataFrame([
        (1, "day", "10", "minute", "5"), (2, "week", "1", "daily", "1"),
        (3, "month", "4", "daily", "1"), (4, "year", "1", "hourly", "1"),
        (5, "year", "1", "minute", "2"), (6, "year", "1", "minute", "1"),
        (7, None, "1", "daily", "1"), (8, "ytd", "1", "weekly", "1"),
    ], "payload_id bigint, period_type string, period string, frequency_type string, "
       "frequency string")
    got = {r.payload_id: r.reason for r in H.validate_history_requests(reqs).collect()}
    assert got == {1: None, 2: "bad_period_type", 3: "bad_period", 4: "bad_frequency_type",
                   5: "bad_frequency", 6: "minute_needs_day", 7: "bad_period_type", 8: None}


def test_parameter_text_is_matched_literally(spark, root):
    df = spark.sql("SELECT symbol FROM {t} WHERE symbol = :s",
                   args={"s": "x' OR '1'='1"}, t=read_table(spark, root, "instrument_master"))
    assert df.count() == 0
