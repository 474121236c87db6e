"""quantlake: market and portfolio data jobs on Spark.

Landed brokerage responses become typed instrument, quote, fundamental,
candle and account tables; keyed merges keep them current; minute candles
roll up into New York hourly and daily bars; snapshot, search and
price-series queries run over whole tables.  Everything is a DataFrame
transformation made of Spark built-ins.
"""

__version__ = "0.1.0"
