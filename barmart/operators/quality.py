"""Data-quality checks of the raw, staging and mart layers.

Each check is one aggregation (partial aggregates on the map side, a final
aggregate after a shuffle of the grouping keys only).  Whole-table counters
use ``sum(when(cond, 1).otherwise(0))`` so that an unknown condition counts 0
and an empty table yields one row of NULLs.  The constraint checks
(``not_null_violations``, ``key_violations``, ``orphan_rows``) return the
offending rows; ``require_empty`` turns them into a publish guard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.operators.staging import stage_bars
from barmart.schemas import ANOMALY_COUNTS, NULL_COUNTS, OHLCV


class QualityError(RuntimeError):
    """Raised when a table fails a constraint check and must not be published."""


def _flag_sum(cond):
    return F.sum(F.when(cond, 1).otherwise(0))


def _null_counts(prefix: str = "null_"):
    return [_flag_sum(F.col(c).isNull()).alias(f"{prefix}{c}") for c in OHLCV]


def raw_duplicates(raw: DataFrame) -> DataFrame:
    """(ticker, trade_date) pairs held more than once across sources."""
    grouped = raw.groupBy("ticker", "trade_date").agg(F.count(F.lit(1)).alias("duplicate_count"))
    return grouped.where(F.col("duplicate_count") > 1)


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """One row of NULL counts per price and volume column."""
    return raw.agg(*_null_counts())


def _bad_high_low():
    return F.col("high") < F.col("low")


def _bad_volume():
    return F.col("volume") <= 0


def raw_anomalies(raw: DataFrame) -> DataFrame:
    """One row counting high < low and volume <= 0."""
    return raw.agg(_flag_sum(_bad_high_low()).alias("bad_high_low"), _flag_sum(_bad_volume()).alias("bad_volume"))


def raw_source_conflicts(raw: DataFrame) -> DataFrame:
    """(ticker, trade_date) pairs whose sources disagree on the close or the volume.

    One row per pair held by more than one source with differing values
    (NULL counts as a value): the number of sources and the lowest and
    highest close and volume among them.
    """
    grouped = raw.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_distinct(F.coalesce(F.col("close").cast("string"), F.lit("NULL")),
                         F.coalesce(F.col("volume").cast("string"), F.lit("NULL"))).alias("_variants"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )
    return grouped.where(F.col("_variants") > 1).drop("_variants")


def staging_drift(staged: DataFrame, raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per ticker, how far staging has drifted from what the current raw layer would stage.

    ``missing`` counts bars raw would stage that staging lacks, ``changed``
    bars whose values differ (NULL-safe), ``stale`` staged bars of the
    instrument that raw no longer holds.  Only tickers with some drift are
    listed.  Raw is resolved per (ticker, date) as staging does.
    """
    fresh = stage_bars(raw, instruments).select("instrument_id", "trade_date",
                                                F.struct(*OHLCV).alias("_new"))
    old = staged.select("instrument_id", "trade_date", F.struct(*OHLCV).alias("_old"))
    both = fresh.join(old, ["instrument_id", "trade_date"], "full_outer")
    flags = both.select(
        "instrument_id",
        (F.col("_old").isNull() & F.col("_new").isNotNull()).alias("_missing"),
        (F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("_changed"),
        (F.col("_new").isNull() & F.col("_old").isNotNull()).alias("_stale"),
    )
    per = flags.groupBy("instrument_id").agg(
        F.count_if("_missing").alias("missing"), F.count_if("_changed").alias("changed"),
        F.count_if("_stale").alias("stale"),
    ).where((F.col("missing") + F.col("changed") + F.col("stale")) > 0)
    out = per.join(instruments.select("instrument_id", "ticker"), "instrument_id", "inner")
    return out.select("ticker", "missing", "changed", "stale").orderBy("ticker")


def _span():
    return [F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"), F.count(F.lit(1)).alias("total_rows")]


def _coverage(df: DataFrame) -> DataFrame:
    return df.groupBy("ticker").agg(*_span()).orderBy("ticker")


def raw_coverage(raw: DataFrame) -> DataFrame:
    """Date span and row count per raw ticker as stored, sorted by ticker."""
    return _coverage(raw)


def _staged_with_ticker(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    return bars.join(instruments.select("instrument_id", "ticker"), "instrument_id", "inner")


def list_instruments(instruments: DataFrame) -> DataFrame:
    """The dimension for review, sorted by ticker."""
    return instruments.select("ticker", "exchange", "currency", "created_at").orderBy("ticker")


def staged_coverage(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Date span and bar count per ticker in staging; unmatched bars are left out."""
    return _coverage(_staged_with_ticker(bars, instruments))


def staged_null_counts(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """NULL counts of each price and volume column per ticker."""
    df = _staged_with_ticker(bars, instruments)
    return df.groupBy("ticker").agg(*_null_counts()).orderBy("ticker")


def _anomaly_counts():
    def outside(c):
        return (F.col(c) < F.col("low")) | (F.col(c) > F.col("high"))

    conditions = [_bad_high_low(), outside("open"), outside("close"), _bad_volume()]
    return [_flag_sum(cond).alias(name) for cond, name in zip(conditions, ANOMALY_COUNTS)]


def staged_anomalies(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Implausible bars per ticker: high < low, open or close outside [low, high], volume <= 0."""
    return _staged_with_ticker(bars, instruments).groupBy("ticker").agg(*_anomaly_counts()).orderBy("ticker")


def staged_duplicates(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """(ticker, trade_date) pairs that occur more than once in staging."""
    df = _staged_with_ticker(bars, instruments)
    grouped = df.groupBy("ticker", "trade_date").agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.where(F.col("cnt") > 1).orderBy("ticker", "trade_date")


def mart_row_counts(market_data: DataFrame, market_metrics: DataFrame) -> DataFrame:
    """Row counts of both marts in one row, from one scan of each."""
    tagged = market_data.select(F.lit(True).alias("_data")).unionByName(
        market_metrics.select(F.lit(False).alias("_data"))
    )
    return tagged.agg(
        F.count_if(F.col("_data")).alias("mart_data_rows"),
        F.count_if(~F.col("_data")).alias("mart_metrics_rows"),
    )


def mart_date_range(market_metrics: DataFrame) -> DataFrame:
    """Overall first and last trade date of the metrics mart."""
    return market_metrics.agg(F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"))


def raw_periods(raw: DataFrame, period: Column) -> DataFrame:
    """Date span and row count of each ticker in each storage ``period``."""
    return raw.groupBy("ticker", period.alias("period")).agg(*_span())


def staged_periods(bars: DataFrame, period: Column) -> DataFrame:
    """One pass over staged bars: span, first and highest close, NULL and anomaly counts by instrument and ``period``."""
    return bars.groupBy("instrument_id", period.alias("period")).agg(
        *_span(), F.min_by("close", "trade_date").alias("first_close"), F.max("close").alias("max_close"),
        *_null_counts(), *_anomaly_counts(),
    )


def coverage_of_periods(periods: DataFrame) -> DataFrame:
    """``raw_coverage`` or ``staged_coverage`` from summaries by ticker and period."""
    spans = [F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"), F.sum("total_rows").alias("total_rows")]
    return periods.groupBy("ticker").agg(*spans).orderBy("ticker")


def staged_checks_of_periods(periods: DataFrame, instruments: DataFrame) -> dict[str, DataFrame]:
    """Coverage, NULL counts and anomalies per ticker, without reading the bars again."""
    known = _staged_with_ticker(periods, instruments)

    def totals(columns):
        return known.groupBy("ticker").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("ticker")

    return {
        "staged_coverage": coverage_of_periods(known),
        "staged_null_counts": totals(NULL_COUNTS),
        "staged_anomalies": totals(ANOMALY_COUNTS),
    }


def preview_market_data(market_data: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by (instrument_id, trade_date): date, close and previous close."""
    return market_data.orderBy("instrument_id", "trade_date").limit(n).select("trade_date", "close", "prev_close")


PREVIEW_METRIC_COLUMNS = [
    "trade_date", "close", "return", "log_return", "volatility_20", "volatility_50",
    "cumulative_return", "ma_20", "ma_50", "avg_volume_20", "volume_ratio_20", "drawdown",
]


def preview_metrics(market_metrics: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` metrics rows by (instrument_id, trade_date), without the id and the peak."""
    return market_metrics.orderBy("instrument_id", "trade_date").limit(n).select(*PREVIEW_METRIC_COLUMNS)


def not_null_violations(df: DataFrame, cols) -> DataFrame:
    """One row per required column that holds NULLs, with the number of such rows."""
    cols = list(cols)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "null_rows")
    return long.where(F.col("null_rows") > 0)


def key_violations(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row; NULL keys group together."""
    keys = list(keys)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.where(F.col("cnt") > 1)


def orphan_rows(fact: DataFrame, instruments: DataFrame, key: str = "instrument_id") -> DataFrame:
    """Fact rows whose instrument id is missing from the dimension, returned whole."""
    return fact.join(instruments.select(key), key, "left_anti")


def require_empty(violations: DataFrame, what: str) -> None:
    """Refuse to publish: raise ``QualityError`` when the check returned any row."""
    sample = violations.take(5)
    if sample:
        raise QualityError(f"{what}: {len(sample)}+ violating rows, e.g. {sample}")
