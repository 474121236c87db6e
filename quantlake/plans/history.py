"""History-loading jobs: load ranges, request windows, stop rules, trimming and checks."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.time import epoch_millis_to_instant
from quantlake.operators import history as H
from quantlake.operators import ingest as I
from quantlake.operators.candles import high_water_marks
from quantlake.operators.dimension import coded_candles
from quantlake.operators.tables import conform_to_table
from quantlake.operators.views import symbol_universe
from quantlake.plans.tables import STORE_PARTITIONS, store_candles
from quantlake.streaming.candles import CANDLE_SORT, candle_period, read_store
from quantlake.session import work_path
from quantlake.sources import sinks
from quantlake.sources.payloads import parsed_payloads
from quantlake.schemas import PRICE_HISTORY
from quantlake.sources.tables import read_table

UTC = timezone.utc

# Minute update request: from this start up to this end, as of this clock.
UPDATE_START = datetime(2024, 11, 20, tzinfo=UTC)
UPDATE_END = datetime(2024, 12, 1, tzinfo=UTC)
UPDATE_NOW = datetime(2024, 12, 1, tzinfo=UTC)
# Range that the report on the update universe covers.
REPORT_START, REPORT_END = datetime(2024, 9, 3, tzinfo=UTC), datetime(2024, 11, 20, tzinfo=UTC)
# Clock for rendering default request bounds.
EXPORT_NOW = datetime(2024, 12, 1, 0, 0, 30, tzinfo=UTC)
# Backfills walk back from this date; daily history ends here when none is stored.
BACKFILL_END = date(2024, 11, 29)
# Dates whose daily candles are pruned when minute candles cover them.
PRUNE_FROM, PRUNE_TO = date(2024, 9, 1), date(2024, 11, 30)
# Minute candles kept by the date clip.
CLIP_FROM, CLIP_TO = date(2024, 10, 1), date(2024, 10, 10)


def _t(spark, root, name):
    return read_table(spark, root, name)


def incremental_load_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minute range still to load per instrument."""
    return H.incremental_load_ranges(_t(spark, root, "instrument_master"),
                                     _t(spark, root, "price_history"),
                                     UPDATE_START, UPDATE_END, UPDATE_NOW)


_MARKS = """marks AS (
    SELECT instrument_id, max(candle_time) AS mark FROM price_history
    WHERE frequency_type = 1 AND frequency = 1 GROUP BY instrument_id)"""

INCREMENTAL_LOAD_RANGES_SQL = f"""
WITH {_MARKS},
r AS (
    SELECT i.id AS instrument_id, m.mark,
           CASE WHEN m.mark IS NULL OR m.mark < TIMESTAMPTZ '2024-11-20 00:00:00+00'
                THEN TIMESTAMPTZ '2024-11-20 00:00:00+00' ELSE m.mark END AS start_time,
           TIMESTAMPTZ '2024-12-01 00:00:00+00' AS end_time
    FROM instrument_master i LEFT JOIN marks m ON m.instrument_id = i.id)
SELECT *, start_time > end_time AS is_current FROM r"""


def export_load_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Default load bounds per instrument as instants, text, dates and epoch ms."""
    return H.export_load_ranges(_t(spark, root, "instrument_master"),
                                _t(spark, root, "price_history"), EXPORT_NOW)


EXPORT_LOAD_RANGES_SQL = f"""
WITH {_MARKS},
r AS (
    SELECT i.id AS instrument_id,
           coalesce(m.mark, TIMESTAMPTZ '2024-11-21 00:01:00+00') AS start_time,
           TIMESTAMPTZ '2024-12-01 00:00:00+00' AS end_time
    FROM instrument_master i LEFT JOIN marks m ON m.instrument_id = i.id)
SELECT instrument_id, start_time, end_time,
       strftime(timezone('UTC', start_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS start_text,
       strftime(timezone('UTC', end_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS end_text,
       CAST(timezone('UTC', start_time) AS DATE) AS start_date,
       CAST(timezone('UTC', end_time) AS DATE) AS end_date,
       epoch_ms(start_time) AS start_ms, epoch_ms(end_time) AS end_ms
FROM r"""


def forward_load_windows(spark: SparkSession, root: str) -> DataFrame:
    """Request windows of ten days less a minute over each instrument's load range."""
    return H.forward_load_windows(incremental_load_ranges(spark, root))


FORWARD_LOAD_WINDOWS_SQL = f"""
WITH {_MARKS},
r AS (
    SELECT i.id AS instrument_id,
           CASE WHEN m.mark IS NULL OR m.mark < TIMESTAMPTZ '2024-11-20 00:00:00+00'
                THEN TIMESTAMPTZ '2024-11-20 00:00:00+00' ELSE m.mark END AS s,
           TIMESTAMPTZ '2024-12-01 00:00:00+00' AS e
    FROM instrument_master i LEFT JOIN marks m ON m.instrument_id = i.id),
w AS (
    SELECT instrument_id, k AS window_index, s + k * INTERVAL 10 DAY AS window_start, e
    FROM r, range(0, 1000) t(k)
    WHERE s <= e AND s + k * INTERVAL 10 DAY <= e),
x AS (
    SELECT instrument_id, window_index, window_start,
           least(window_start + INTERVAL 10 DAY - INTERVAL 1 MINUTE, e) AS window_end
    FROM w)
SELECT instrument_id, CAST(window_index AS INTEGER) AS window_index, window_start, window_end,
       CAST(CASE WHEN d <= 1 THEN 1 WHEN d <= 2 THEN 2 WHEN d <= 3 THEN 3 WHEN d <= 4 THEN 4
                 WHEN d <= 5 THEN 5 ELSE 10 END AS INTEGER) AS period
FROM (SELECT *, ceil((epoch_us(window_end) - epoch_us(window_start)) / 86400000000.0) AS d
      FROM x) y"""


def backward_load_windows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-day windows back from the backfill end date per instrument with minutes."""
    return H.backward_load_windows(_t(spark, root, "price_history"), BACKFILL_END)


BACKWARD_LOAD_WINDOWS_SQL = """
WITH o AS (
    SELECT instrument_id,
           CAST(floor(date_diff('day', CAST(timezone('UTC', min(candle_time)) AS DATE),
                                DATE '2024-11-29') / 10) AS INTEGER) + 6 AS last_k
    FROM price_history WHERE frequency_type = 1 GROUP BY instrument_id)
SELECT instrument_id, CAST(k AS INTEGER) AS window_index,
       CAST(DATE '2024-11-29' - INTERVAL (10 * k + 9) DAY AS DATE) AS window_start,
       CAST(DATE '2024-11-29' - INTERVAL (10 * k) DAY AS DATE) AS window_end
FROM o, range(0, 10000) t(k) WHERE k <= last_k"""


def yearly_load_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of up to 20 years of daily history per instrument."""
    return H.yearly_load_windows(_t(spark, root, "instrument_master"),
                                 _t(spark, root, "price_history"), BACKFILL_END)


YEARLY_LOAD_WINDOWS_SQL = """
WITH r AS (
    SELECT i.id AS instrument_id,
           coalesce(CAST(timezone('UTC', max(p.candle_time)) AS DATE), DATE '2024-11-29') AS e
    FROM instrument_master i
    LEFT JOIN price_history p ON p.instrument_id = i.id AND p.frequency_type = 2
    GROUP BY i.id),
w AS (
    SELECT instrument_id, k, CAST(DATE '2000-01-01' + INTERVAL (20 * k) YEAR AS DATE) AS ws, e
    FROM r, range(0, 100) t(k)
    WHERE DATE '2000-01-01' + INTERVAL (20 * k) YEAR <= e),
x AS (
    SELECT instrument_id, k, ws,
           least(CAST(ws + INTERVAL 20 YEAR - INTERVAL 1 DAY AS DATE), e) AS we FROM w)
SELECT instrument_id, CAST(k AS INTEGER) AS window_index, ws AS window_start, we AS window_end,
       CAST(CASE WHEN n <= 1 THEN 1 WHEN n <= 2 THEN 2 WHEN n <= 3 THEN 3 WHEN n <= 5 THEN 5
                 WHEN n <= 10 THEN 10 WHEN n <= 15 THEN 15 ELSE 20 END AS INTEGER) AS period
FROM (SELECT *, year(we) - year(ws) + 1 AS n FROM x) y"""


def finest_available_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Finest minute frequency with candles per instrument and backward window."""
    return H.finest_available_frequency(_t(spark, root, "price_history"), BACKFILL_END)


FINEST_AVAILABLE_FREQUENCY_SQL = """
WITH m AS (
    SELECT instrument_id, frequency, candle_time,
           CAST(floor(date_diff('day', CAST(timezone('UTC', candle_time) AS DATE),
                                DATE '2024-11-29') / 10) AS INTEGER) AS k
    FROM price_history WHERE frequency_type = 1 AND frequency IN (1, 5, 10, 15, 30)),
f AS (
    SELECT instrument_id, k, frequency, count(DISTINCT candle_time) AS candles
    FROM m WHERE k >= 0 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY instrument_id, k ORDER BY frequency) = 1)
SELECT instrument_id, k AS window_index,
       CAST(DATE '2024-11-29' - INTERVAL (10 * k + 9) DAY AS DATE) AS window_start,
       CAST(DATE '2024-11-29' - INTERVAL (10 * k) DAY AS DATE) AS window_end,
       CAST(frequency AS SMALLINT) AS frequency, CAST(candles AS BIGINT) AS candles
FROM f"""


def empty_streak_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Where each instrument's backward walk stops, with the windows and candles kept."""
    return H.empty_streak_cutoff(_t(spark, root, "price_history"), BACKFILL_END)


EMPTY_STREAK_CUTOFF_SQL = """
WITH cur AS (
    SELECT DISTINCT instrument_id, frequency, candle_time FROM price_history
    WHERE frequency_type = 1),
counts AS (
    SELECT instrument_id, k, count(*) AS n FROM (
        SELECT instrument_id,
               CAST(floor(date_diff('day', CAST(timezone('UTC', candle_time) AS DATE),
                                    DATE '2024-11-29') / 10) AS INTEGER) AS k
        FROM cur) c
    WHERE k >= 0 GROUP BY 1, 2),
o AS (
    SELECT instrument_id,
           CAST(floor(date_diff('day', CAST(timezone('UTC', min(candle_time)) AS DATE),
                                DATE '2024-11-29') / 10) AS INTEGER) + 6 AS last_k
    FROM price_history WHERE frequency_type = 1 GROUP BY instrument_id),
w AS (
    SELECT o.instrument_id, t.k, c.n,
           sum(CASE WHEN c.n IS NULL THEN 1 ELSE 0 END) OVER (
               PARTITION BY o.instrument_id ORDER BY t.k
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS run
    FROM o JOIN range(0, 10000) t(k) ON t.k <= o.last_k
    LEFT JOIN counts c ON c.instrument_id = o.instrument_id AND c.k = t.k),
s AS (SELECT instrument_id, min(k) AS stop FROM w WHERE run = 6 GROUP BY 1)
SELECT w.instrument_id, CAST(s.stop AS INTEGER) AS stop_index,
       CAST(count(w.n) AS INTEGER) AS windows_with_data,
       CAST(coalesce(sum(w.n), 0) AS BIGINT) AS candles
FROM w JOIN s ON s.instrument_id = w.instrument_id
WHERE w.k <= s.stop GROUP BY w.instrument_id, s.stop"""


def clip_candles_to_dates(spark: SparkSession, root: str) -> DataFrame:
    """Minute candles of 2024-10-01 to 2024-10-10, first landing per candle."""
    return H.clip_candles_to_dates(_t(spark, root, "price_history"), CLIP_FROM, CLIP_TO)


CLIP_CANDLES_TO_DATES_SQL = """
SELECT instrument_id, frequency, candle_time, open, high, low, close, volume, fetched_at
FROM price_history
WHERE frequency_type = 1 AND candle_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
  AND candle_time < TIMESTAMPTZ '2024-10-11 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY instrument_id, frequency, candle_time
                           ORDER BY fetched_at) = 1"""


def prune_covered_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily candles covered by minute candles removed from a partitioned candle store.

    Only the daily partitions (one per UTC year) that lose rows are
    rewritten; a partition left empty is dropped.  Returns one row per
    removed candle.
    """
    candles = _t(spark, root, "price_history")
    store = (out or work_path(spark, "candle_store")) + "/price_history"
    store_candles(candles, store)
    stored = read_store(spark, store)
    year_start = date(PRUNE_FROM.year, 1, 1)
    daily = stored.where((F.col("frequency_type") == 2)
                         & F.col("candle_period").between(F.lit(year_start), F.lit(PRUNE_TO)))
    minute = stored.where((F.col("frequency_type") == 1)
                          & F.col("candle_period").between(F.lit(PRUNE_FROM), F.lit(PRUNE_TO)))
    pruned, report = H.prune_covered_daily(daily.unionByName(minute), PRUNE_FROM, PRUNE_TO)
    report = report.checkpoint(eager=True)
    hit = (report.select(F.lit(2).cast("smallint").alias("frequency_type"), "candle_time")
           .select("frequency_type", candle_period().alias("candle_period")).distinct())
    touched = [r.asDict() for r in hit.collect()]
    new_daily = pruned.where(F.col("frequency_type") == 2).join(F.broadcast(hit),
                                                                STORE_PARTITIONS, "left_semi")
    left = {(r["frequency_type"], r["candle_period"]) for r in
            new_daily.select(*STORE_PARTITIONS).distinct().collect()}
    if left:
        sinks.rewrite_partitions(spark, new_daily, store, STORE_PARTITIONS, CANDLE_SORT)
    sinks.remove_own_partitions(spark, store, [t for t in touched if
                                               (t["frequency_type"], t["candle_period"])
                                               not in left])
    return report


PRUNE_COVERED_DAILY_SQL = """
WITH days AS (
    SELECT DISTINCT instrument_id, CAST(timezone('UTC', candle_time) AS DATE) AS d
    FROM price_history WHERE frequency_type = 1)
SELECT p.instrument_id, p.candle_time, CAST(count(*) AS BIGINT) AS removed_rows
FROM price_history p JOIN days ON days.instrument_id = p.instrument_id
     AND days.d = CAST(timezone('UTC', p.candle_time) AS DATE)
WHERE p.frequency_type = 2
  AND CAST(timezone('UTC', p.candle_time) AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-11-30'
GROUP BY 1, 2"""


def _candle_requests(spark: SparkSession, root: str) -> DataFrame:
    p = F.col("request_params")
    return _t(spark, root, "landed_payloads").where(F.col("dataset") == "candles").select(
        "payload_id", p["periodType"].alias("period_type"), p["period"].alias("period"),
        p["frequencyType"].alias("frequency_type"), p["frequency"].alias("frequency"))


def validate_history_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every landed candle request flagged valid or with its first failing check."""
    return H.validate_history_requests(_candle_requests(spark, root))


VALIDATE_HISTORY_REQUESTS_SQL = """
WITH r AS (
    SELECT payload_id, request_params['periodType'] AS period_type,
           request_params['period'] AS period, request_params['frequencyType'] AS frequency_type,
           request_params['frequency'] AS frequency
    FROM landed_payloads WHERE dataset = 'candles'),
c AS (
    SELECT *, CASE
        WHEN period_type IS NULL OR period_type NOT IN ('day', 'month', 'year', 'ytd')
            THEN 'bad_period_type'
        WHEN period IS NULL OR NOT (
             (period_type = 'day' AND period IN ('1', '2', '3', '4', '5', '10'))
          OR (period_type = 'month' AND period IN ('1', '2', '3', '6'))
          OR (period_type = 'year' AND period IN ('1', '2', '3', '5', '10', '15', '20'))
          OR (period_type = 'ytd' AND period = '1')) THEN 'bad_period'
        WHEN frequency_type IS NULL
          OR frequency_type NOT IN ('minute', 'daily', 'weekly', 'monthly')
            THEN 'bad_frequency_type'
        WHEN frequency IS NULL OR NOT (
             (frequency_type = 'minute' AND frequency IN ('1', '5', '10', '15', '30'))
          OR (frequency_type <> 'minute' AND frequency = '1')) THEN 'bad_frequency'
        WHEN frequency_type = 'minute' AND period_type <> 'day' THEN 'minute_needs_day'
        END AS reason
    FROM r)
SELECT payload_id, period_type, period, frequency_type, frequency, reason IS NULL AS valid, reason
FROM c"""


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Candle load summary per request frequency and in total."""
    p = F.col("request_params")
    per_payload = parsed_payloads(_t(spark, root, "landed_payloads"), "candles").select(
        p["frequencyType"].alias("frequency_type"), p["frequency"].alias("frequency"),
        p["symbol"].alias("requested_symbol"), F.col("doc.symbol").alias("symbol"),
        F.coalesce(F.size("doc.candles"), F.lit(0)).alias("_n"),
        F.array_min(F.transform("doc.candles", lambda c: epoch_millis_to_instant(c["datetime"])))
        .alias("oldest_candle"))
    per_payload = per_payload.withColumn("candle_rows", F.greatest("_n", F.lit(0))).drop("_n")
    return H.load_summary(per_payload)


def parameterized_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored query with named parameters: candles of some instruments, one frequency, a range.

    Values are bound as parameters by name and never spliced into the text.
    """
    args = {k: F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else v
            for k, v in SCAN_PARAMETERS.items()}
    return spark.sql(PARAMETERIZED_SCAN_QUERY, args=args, candles=_t(spark, root, "price_history"))


PARAMETERIZED_SCAN_QUERY = """
SELECT instrument_id, frequency_type, frequency, candle_time, open, high, low, close, volume,
       fetched_at
FROM {candles}
WHERE array_contains(:ids, instrument_id) AND frequency_type = :ftype AND frequency = :freq
  AND candle_time >= :t0 AND candle_time < :t1"""

SCAN_PARAMETERS = {
    "ids": [1, 3, 5],
    "ftype": 1, "freq": 5,
    "t0": datetime(2024, 10, 1, tzinfo=UTC), "t1": datetime(2024, 11, 1, tzinfo=UTC),
}

PARAMETERIZED_SCAN_SQL = """
SELECT instrument_id, frequency_type, frequency, candle_time, open, high, low, close, volume,
       fetched_at
FROM price_history
WHERE instrument_id IN (1, 3, 5) AND frequency_type = 1 AND frequency = 5
  AND candle_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
  AND candle_time < TIMESTAMPTZ '2024-11-01 00:00:00+00'"""


def union_candle_batches(spark: SparkSession, root: str) -> DataFrame:
    """All landed candle responses as one candle batch keyed by instrument id.

    Every window and symbol response is one scan of the landing table (a bag
    union: repeats stay), the symbol is swapped for the instrument id, and
    frequency codes outside the dictionary or unknown symbols drop out.
    """
    rows = coded_candles(I.ingest_candles(_t(spark, root, "landed_payloads")),
                         _t(spark, root, "instrument_master"))
    return conform_to_table(rows, PRICE_HISTORY)


def daily_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges of vendor daily candles to fetch again."""
    return H.daily_history_gaps(_t(spark, root, "price_history"))


def universe_load_report(spark: SparkSession, root: str, start: datetime = REPORT_START,
                         end: datetime = REPORT_END) -> DataFrame:
    """What a minute-candle update over a range finds for every symbol of the update universe."""
    master = _t(spark, root, "instrument_master")
    return H.universe_load_report(symbol_universe(_t(spark, root, "watch_list"), master), master,
                                  high_water_marks(_t(spark, root, "price_history")),
                                  I.ingest_candles(_t(spark, root, "landed_payloads")), start, end)
