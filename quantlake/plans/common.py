"""Shared SQL fragments for the reference queries."""

# Latest landing of every candle key.
CURRENT_CANDLES_CTE = """
current_candles AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, frequency_type, frequency, candle_time
        ORDER BY fetched_at DESC) = 1
)"""


def bars_sql(grain: str, source: str = "current_candles", where: str = "TRUE") -> str:
    """Reference SQL for New York bars of 1-minute candles from ``source``."""
    return f"""
SELECT instrument_id,
       timezone('America/New_York',
                date_trunc('{grain}', timezone('America/New_York', candle_time))) AS bucket_start,
       first(open ORDER BY candle_time) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY candle_time) AS close,
       avg(close) AS avg_price,
       CAST(sum(volume) AS BIGINT) AS volume,
       last(previous_close ORDER BY candle_time) AS previous_close,
       last(previous_close_time ORDER BY candle_time) AS previous_close_time,
       CAST(count(*) AS INTEGER) AS source_candle_count,
       min(candle_time) AS source_min_candle_time,
       max(candle_time) AS source_max_candle_time
FROM {source}
WHERE frequency_type = 1 AND frequency = 1 AND {where}
GROUP BY 1, 2"""
