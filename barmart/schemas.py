"""Fixed schemas, table names, keys and required columns of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed candle record as the loader receives it.  ``begin``/``end`` stay
# strings so that an unparseable value can fail the load explicitly.
CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Fields of a candle the loader uses, in the order it hands them on.
CANDLE_FIELDS = [
    "run_id", "ticker", "begin", "open", "high", "low", "close", "volume", "fetched_at",
]

LOAD_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("tickers_arg", T.StringType()),
        T.StructField("start_arg", T.StringType()),
        T.StructField("end_arg", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

OHLCV = ["open", "high", "low", "close", "volume"]


def _ohlcv_fields():
    return [
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]


RAW_BARS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("ticker", T.StringType(), False),
        T.StructField("trade_date", T.DateType(), False),
        *_ohlcv_fields(),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType(), False),
        T.StructField("ticker", T.StringType(), False),
        T.StructField("exchange", T.StringType(), False),
        T.StructField("currency", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)

STAGED_BARS_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType(), False),
        T.StructField("trade_date", T.DateType(), False),
        *_ohlcv_fields(),
    ]
)

MARKET_DATA_SCHEMA = T.StructType(
    [*STAGED_BARS_SCHEMA.fields, T.StructField("prev_close", T.DoubleType())]
)

METRIC_COLUMNS = [
    "close", "return", "log_return", "volatility_20", "volatility_50",
    "cumulative_return", "ma_20", "ma_50", "avg_volume_20", "volume_ratio_20",
    "rolling_max_close", "drawdown",
]

MARKET_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType(), False),
        T.StructField("trade_date", T.DateType(), False),
        *[T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS],
    ]
)

# Warehouse tables, in creation order (raw first, marts last).
RAW_BARS_DAILY = "raw_bars_daily"
STG_INSTRUMENTS = "stg_instruments"
STG_BARS_DAILY = "stg_bars_daily"
MART_MARKET_DATA = "mart_market_data"
MART_MARKET_METRICS = "mart_market_metrics"

TABLE_SCHEMAS = {
    RAW_BARS_DAILY: RAW_BARS_SCHEMA,
    STG_INSTRUMENTS: INSTRUMENTS_SCHEMA,
    STG_BARS_DAILY: STAGED_BARS_SCHEMA,
    MART_MARKET_DATA: MARKET_DATA_SCHEMA,
    MART_MARKET_METRICS: MARKET_METRICS_SCHEMA,
}
WAREHOUSE_TABLES = list(TABLE_SCHEMAS)

# Tables derived from the marts for readers outside the warehouse; dropping the warehouse tables keeps them.
DASHBOARD_FEED = "dashboard_feed"
SERVED_SCHEMAS = {
    DASHBOARD_FEED: T.StructType(
        [
            T.StructField("ticker", T.StringType(), False),
            T.StructField("trade_date", T.DateType(), False),
            *[T.StructField(c, T.DoubleType()) for c in (
                "close", "return", "cumulative_return", "volatility_20", "volatility_50", "drawdown", "volume_ratio_20")],
        ]
    ),
}
# What raw and staging hold in each storage period, by ticker and by instrument.  Loads keep these in step,
# so that checks and marts need only the periods that changed.
RAW_PERIODS = "raw_periods"
STAGED_PERIODS = "stg_periods"
PERIOD_SUMMARIES = {RAW_BARS_DAILY: RAW_PERIODS, STG_BARS_DAILY: STAGED_PERIODS}
_SPAN_FIELDS = [T.StructField("period", T.StringType()), T.StructField("min_date", T.DateType()),
                T.StructField("max_date", T.DateType()), T.StructField("total_rows", T.LongType())]
NULL_COUNTS = [f"null_{c}" for c in OHLCV]
ANOMALY_COUNTS = ["bad_high_low", "open_outside_range", "close_outside_range", "bad_volume"]
SERVED_SCHEMAS[RAW_PERIODS] = T.StructType([T.StructField("ticker", T.StringType()), *_SPAN_FIELDS])
SERVED_SCHEMAS[STAGED_PERIODS] = T.StructType([
    T.StructField("instrument_id", T.LongType()), *_SPAN_FIELDS,
    T.StructField("first_close", T.DoubleType()), T.StructField("max_close", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in [*NULL_COUNTS, *ANOMALY_COUNTS]],
])
# Drop order: marts before staging before raw.
DROP_ORDER = [MART_MARKET_METRICS, MART_MARKET_DATA, STG_BARS_DAILY, STG_INSTRUMENTS, RAW_BARS_DAILY]

TABLE_KEYS = {
    RAW_BARS_DAILY: ["source", "ticker", "trade_date"],
    STG_INSTRUMENTS: ["instrument_id"],
    STG_BARS_DAILY: ["instrument_id", "trade_date"],
    MART_MARKET_DATA: ["instrument_id", "trade_date"],
    MART_MARKET_METRICS: ["instrument_id", "trade_date"],
    DASHBOARD_FEED: ["ticker", "trade_date"],
}
# Tables stored in one folder per calendar year (or month) of this date column,
# so that a load rewrites only the periods it touches.
TABLE_PARTITION_DATE = {
    RAW_BARS_DAILY: "trade_date",
    STG_BARS_DAILY: "trade_date",
    MART_MARKET_DATA: "trade_date",
    MART_MARKET_METRICS: "trade_date",
    DASHBOARD_FEED: "trade_date",
}
PARTITION_COLUMN = "_period"

# Secondary unique keys.
TABLE_UNIQUE = {STG_INSTRUMENTS: [["ticker"]]}

REQUIRED_COLUMNS = {name: [f.name for f in s.fields if not f.nullable] for name, s in TABLE_SCHEMAS.items()}

# Defaults of the loader (first requested date) and of new instruments (exchange and currency codes).
DEFAULT_START = "2010-01-01"
DEFAULT_CURRENCY = "RUB"
DEFAULT_EXCHANGE = "MOEX"
