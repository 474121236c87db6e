"""Declared schemas of the stored tables and of the vendor payloads.

Every table and payload has one declared schema here; nothing is inferred at
read time.  Vendor field maps (JSON name -> column) sit beside the schemas so
that ingestion, conformance and validation share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 10)

CANDLE_KEY = ["instrument_id", "frequency_type", "frequency", "candle_time"]


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "date": T.DateType(),
    "decimal(38,10)": DECIMAL, "map<string,string>": T.MapType(T.StringType(), T.StringType()),
}


def ddl(text: str) -> T.StructType:
    """A StructType from a flat ``name type, ...`` list (no session needed)."""
    fields = []
    for part in text.replace("decimal(38, 10)", "decimal(38,10)").split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.strip()], True))
    return T.StructType(fields)


PRICE_HISTORY = ddl(
    "instrument_id bigint, frequency_type smallint, frequency smallint, candle_time timestamp, "
    "open double, high double, low double, close double, volume bigint, previous_close double, "
    "previous_close_time timestamp, need_extended_hours_data boolean, fetched_at timestamp"
)

INSTRUMENT = ddl(
    "id bigint, symbol string, asset_type string, cusip string, description string, exchange string, "
    "asset_main_type string, asset_sub_type string, quote_type string, ssid bigint, realtime boolean, "
    "first_seen_at timestamp, last_seen_at timestamp"
)

QUOTE_FIELDS = [
    ("week_52_high", "double"), ("week_52_low", "double"), ("ask_mic_id", "string"),
    ("ask_price", "double"), ("ask_size", "bigint"), ("ask_time", "timestamp"),
    ("bid_mic_id", "string"), ("bid_price", "double"), ("bid_size", "bigint"),
    ("bid_time", "timestamp"), ("close_price", "double"), ("high_price", "double"),
    ("last_mic_id", "string"), ("last_price", "double"), ("last_size", "bigint"),
    ("low_price", "double"), ("mark", "double"), ("mark_change", "double"),
    ("mark_percent_change", "double"), ("net_change", "double"), ("net_percent_change", "double"),
    ("open_price", "double"), ("post_market_change", "double"),
    ("post_market_percent_change", "double"), ("quote_time", "timestamp"),
    ("trade_time", "timestamp"), ("security_status", "string"), ("total_volume", "bigint"),
]

QUOTE_HISTORY = ddl(
    "instrument_id bigint, as_of_time timestamp, "
    + ", ".join(f"{n} {t}" for n, t in QUOTE_FIELDS)
)

FUNDAMENTAL_FIELDS = [
    ("week_52_high", "double"), ("week_52_low", "double"), ("dividend_amount", "double"),
    ("dividend_yield", "double"), ("dividend_date", "timestamp"), ("pe_ratio", "double"),
    ("peg_ratio", "double"), ("pb_ratio", "double"), ("pr_ratio", "double"), ("pcf_ratio", "double"),
    ("gross_margin_ttm", "double"), ("gross_margin_mrq", "double"),
    ("net_profit_margin_ttm", "double"), ("net_profit_margin_mrq", "double"),
    ("operating_margin_ttm", "double"), ("operating_margin_mrq", "double"),
    ("return_on_equity", "double"), ("return_on_assets", "double"),
    ("return_on_investment", "double"), ("quick_ratio", "double"), ("current_ratio", "double"),
    ("interest_coverage", "double"), ("total_debt_to_capital", "double"),
    ("lt_debt_to_equity", "double"), ("total_debt_to_equity", "double"), ("eps_ttm", "double"),
    ("eps_change_percent_ttm", "double"), ("eps_change_year", "double"), ("eps_change", "double"),
    ("rev_change_year", "double"), ("rev_change_ttm", "double"), ("rev_change_in", "double"),
    ("shares_outstanding", "double"), ("market_cap_float", "double"), ("market_cap", "double"),
    ("book_value_per_share", "double"), ("short_int_to_float", "double"),
    ("short_int_day_to_cover", "double"), ("div_growth_rate_3_year", "double"),
    ("dividend_pay_amount", "double"), ("dividend_pay_date", "timestamp"), ("beta", "double"),
    ("vol_1_day_avg", "double"), ("vol_10_day_avg", "double"), ("vol_3_month_avg", "double"),
    ("avg_10_days_volume", "bigint"), ("avg_1_day_volume", "bigint"),
    ("avg_3_month_volume", "bigint"), ("declaration_date", "timestamp"), ("dividend_freq", "int"),
    ("eps", "double"), ("dtn_volume", "bigint"), ("next_dividend_pay_date", "timestamp"),
    ("next_dividend_date", "timestamp"), ("fund_leverage_factor", "double"),
]

FUNDAMENTAL_HISTORY = ddl(
    "instrument_id bigint, as_of_time timestamp, "
    + ", ".join(f"{n} {t}" for n, t in FUNDAMENTAL_FIELDS)
)

WATCH_LIST = ddl(
    "symbol string, symbol_name string, asset_type string, is_active boolean, added_at timestamp"
)

STOCK_LIST = ddl("symbol string, symbol_name string, type string")

LANDED_PAYLOADS = ddl(
    "payload_id bigint, dataset string, fetched_at timestamp, "
    "request_params map<string,string>, body string"
)

BAR_COLUMNS = [
    "instrument_id", "bucket_start", "open", "high", "low", "close", "avg_price", "volume",
    "previous_close", "previous_close_time", "source_candle_count",
    "source_min_candle_time", "source_max_candle_time",
]

BARS = ddl(
    "instrument_id bigint, bucket_start timestamp, open double, high double, low double, "
    "close double, avg_price double, volume bigint, previous_close double, "
    "previous_close_time timestamp, source_candle_count int, source_min_candle_time timestamp, "
    "source_max_candle_time timestamp, refreshed_at timestamp"
)

# Frequency-type dictionary of the candle store: id -> code.
FREQUENCY_TYPES = [(1, "minute"), (2, "daily"), (3, "weekly"), (4, "monthly")]

# Vendor fundamental field names, JSON name -> column, in the vendor's order.
FUNDAMENTAL_FIELD_MAP = [
    ("high52", "week_52_high"), ("low52", "week_52_low"), ("dividendAmount", "dividend_amount"),
    ("dividendYield", "dividend_yield"), ("dividendDate", "dividend_date"),
    ("peRatio", "pe_ratio"), ("pegRatio", "peg_ratio"), ("pbRatio", "pb_ratio"),
    ("prRatio", "pr_ratio"), ("pcfRatio", "pcf_ratio"), ("grossMarginTTM", "gross_margin_ttm"),
    ("grossMarginMRQ", "gross_margin_mrq"), ("netProfitMarginTTM", "net_profit_margin_ttm"),
    ("netProfitMarginMRQ", "net_profit_margin_mrq"), ("operatingMarginTTM", "operating_margin_ttm"),
    ("operatingMarginMRQ", "operating_margin_mrq"), ("returnOnEquity", "return_on_equity"),
    ("returnOnAssets", "return_on_assets"), ("returnOnInvestment", "return_on_investment"),
    ("quickRatio", "quick_ratio"), ("currentRatio", "current_ratio"),
    ("interestCoverage", "interest_coverage"), ("totalDebtToCapital", "total_debt_to_capital"),
    ("ltDebtToEquity", "lt_debt_to_equity"), ("totalDebtToEquity", "total_debt_to_equity"),
    ("epsTTM", "eps_ttm"), ("epsChangePercentTTM", "eps_change_percent_ttm"),
    ("epsChangeYear", "eps_change_year"), ("epsChange", "eps_change"),
    ("revChangeYear", "rev_change_year"), ("revChangeTTM", "rev_change_ttm"),
    ("revChangeIn", "rev_change_in"), ("sharesOutstanding", "shares_outstanding"),
    ("marketCapFloat", "market_cap_float"), ("marketCap", "market_cap"),
    ("bookValuePerShare", "book_value_per_share"), ("shortIntToFloat", "short_int_to_float"),
    ("shortIntDayToCover", "short_int_day_to_cover"),
    ("divGrowthRate3Year", "div_growth_rate_3_year"), ("dividendPayAmount", "dividend_pay_amount"),
    ("dividendPayDate", "dividend_pay_date"), ("beta", "beta"), ("vol1DayAvg", "vol_1_day_avg"),
    ("vol10DayAvg", "vol_10_day_avg"), ("vol3MonthAvg", "vol_3_month_avg"),
    ("avg10DaysVolume", "avg_10_days_volume"), ("avg1DayVolume", "avg_1_day_volume"),
    ("avg3MonthVolume", "avg_3_month_volume"), ("declarationDate", "declaration_date"),
    ("dividendFreq", "dividend_freq"), ("eps", "eps"), ("dtnVolume", "dtn_volume"),
    ("nextDividendPayDate", "next_dividend_pay_date"), ("nextDividendDate", "next_dividend_date"),
    ("fundLeverageFactor", "fund_leverage_factor"),
]

# Vendor quote field names, JSON name -> column, in the vendor's order.
QUOTE_FIELD_MAP = [
    ("52WeekHigh", "week_52_high"), ("52WeekLow", "week_52_low"), ("askMICId", "ask_mic_id"),
    ("askPrice", "ask_price"), ("askSize", "ask_size"), ("bidMICId", "bid_mic_id"),
    ("bidPrice", "bid_price"), ("bidSize", "bid_size"), ("closePrice", "close_price"),
    ("highPrice", "high_price"), ("lastMICId", "last_mic_id"), ("lastPrice", "last_price"),
    ("lastSize", "last_size"), ("lowPrice", "low_price"), ("mark", "mark"),
    ("markChange", "mark_change"), ("markPercentChange", "mark_percent_change"),
    ("netChange", "net_change"), ("netPercentChange", "net_percent_change"),
    ("openPrice", "open_price"), ("postMarketChange", "post_market_change"),
    ("postMarketPercentChange", "post_market_percent_change"),
    ("securityStatus", "security_status"), ("totalVolume", "total_volume"),
    ("quoteTime", "quote_time"), ("tradeTime", "trade_time"), ("askTime", "ask_time"),
    ("bidTime", "bid_time"),
]

# Vendor position measure names, JSON name -> column.
POSITION_FIELD_MAP = [
    ("longQuantity", "long_quantity"), ("shortQuantity", "short_quantity"),
    ("averagePrice", "average_price"), ("averageLongPrice", "average_long_price"),
    ("taxLotAverageLongPrice", "taxlot_average_long_price"),
    ("currentDayProfitLoss", "current_day_profit_loss"),
    ("currentDayProfitLossPercentage", "current_day_profit_loss_percentage"),
    ("marketValue", "market_value"), ("maintenanceRequirement", "maintenance_requirement"),
    ("longOpenProfitLoss", "long_open_profit_loss"),
    ("previousSessionLongQuantity", "previous_session_long_quantity"),
    ("currentDayCost", "current_day_cost"),
]

# Vendor balance field names, JSON name -> column; isInCall is the one boolean.
BALANCE_FIELD_MAP = [
    ("accruedInterest", "accrued_interest"), ("cashAvailableForTrading", "cash_available_for_trading"),
    ("cashAvailableForWithdrawal", "cash_available_for_withdrawal"), ("cashBalance", "cash_balance"),
    ("bondValue", "bond_value"), ("cashReceipts", "cash_receipts"),
    ("liquidationValue", "liquidation_value"), ("longOptionMarketValue", "long_option_market_value"),
    ("longStockValue", "long_stock_value"), ("longMarketValue", "long_market_value"),
    ("moneyMarketFund", "money_market_fund"), ("mutualFundValue", "mutual_fund_value"),
    ("shortOptionMarketValue", "short_option_market_value"), ("shortStockValue", "short_stock_value"),
    ("shortMarketValue", "short_market_value"), ("isInCall", "is_in_call"),
    ("unsettledCash", "unsettled_cash"), ("cashDebitCallValue", "cash_debit_call_value"),
    ("pendingDeposits", "pending_deposits"), ("accountValue", "account_value"),
    ("savings", "savings"), ("cashCall", "cash_call"),
    ("longNonMarginableMarketValue", "long_non_marginable_market_value"),
    ("totalCash", "total_cash"),
]

# Balance blocks of an account payload: JSON block name -> block label.
BALANCE_BLOCKS = [
    ("initialBalances", "initial"), ("currentBalances", "current"), ("projectedBalances", "projected"),
]

# Valid request periods per period type, and valid frequencies per frequency type.
VALID_PERIODS = {
    "day": ["1", "2", "3", "4", "5", "10"],
    "month": ["1", "2", "3", "6"],
    "year": ["1", "2", "3", "5", "10", "15", "20"],
    "ytd": ["1"],
}
VALID_FREQUENCIES = {
    "minute": ["1", "5", "10", "15", "30"],
    "daily": ["1"],
    "weekly": ["1"],
    "monthly": ["1"],
}

# Minute frequencies from finest to coarsest, and the request periods for windows.
MINUTE_FREQUENCIES = [1, 5, 10, 15, 30]
DAY_PERIODS = [1, 2, 3, 4, 5, 10]
YEAR_PERIODS = [1, 2, 3, 5, 10, 15, 20]
