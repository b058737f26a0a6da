"""Analysis reports over the finished metrics mart and the instrument dimension.

Reports that rank rows use a global ``orderBy(...).limit(k)``, which Spark
plans as ``TakeOrderedAndProject``: each partition keeps its own top ``k``
and only those candidates are merged, so no task sees more than ``k`` rows
per partition.  Ties are broken by ticker, then trade date, both ascending
in binary order.  The dimension is joined on instrument_id; Spark broadcasts
it when its measured size is below the broadcast threshold and falls back to
a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.metrics import ma_crossover, ma_crossover_below, market_metrics


def with_ticker(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Metrics rows matched to the dimension for their ticker; unmatched rows drop out."""
    return metrics.join(instruments.select("instrument_id", "ticker"), "instrument_id", "inner")


def _top(df: DataFrame, order, k: int) -> DataFrame:
    return df.orderBy(*order, F.asc("ticker"), F.asc("trade_date")).limit(k)


def worst_returns(metrics: DataFrame, instruments: DataFrame, k: int = 10, skip_nulls: bool = False) -> DataFrame:
    """Lowest daily returns in percent; NULL returns sort first unless skipped."""
    df = with_ticker(metrics, instruments)
    if skip_nulls:
        df = df.where(F.col("return").isNotNull())
    top = _top(df, [F.asc_nulls_first("return")], k)
    return top.select("ticker", "trade_date", (F.col("return") * 100).alias("return_pct"))


def best_returns(metrics: DataFrame, instruments: DataFrame, k: int = 10) -> DataFrame:
    """Highest daily returns in percent; NULL returns sort last."""
    top = _top(with_ticker(metrics, instruments), [F.desc_nulls_last("return")], k)
    return top.select("ticker", "trade_date", (F.col("return") * 100).alias("return_pct"))


def deepest_drawdowns(metrics: DataFrame, instruments: DataFrame, k: int = 10, skip_nulls: bool = False) -> DataFrame:
    """Days with the lowest drawdown, unscaled; NULL drawdowns first unless skipped."""
    df = with_ticker(metrics, instruments)
    if skip_nulls:
        df = df.where(F.col("drawdown").isNotNull())
    return _top(df, [F.asc_nulls_first("drawdown")], k).select("ticker", "trade_date", "drawdown")


def largest_drawdowns(metrics: DataFrame, instruments: DataFrame, k: int = 20, skip_nulls: bool = False) -> DataFrame:
    """The deepest drawdowns with the close, twenty by default."""
    df = with_ticker(metrics, instruments)
    if skip_nulls:
        df = df.where(F.col("drawdown").isNotNull())
    return _top(df, [F.asc_nulls_first("drawdown")], k).select("ticker", "trade_date", "close", "drawdown")


def volume_spikes(metrics: DataFrame, instruments: DataFrame, k: int = 10) -> DataFrame:
    """Highest volume ratios against the 20-row average volume."""
    top = _top(with_ticker(metrics, instruments), [F.desc_nulls_last("volume_ratio_20")], k)
    return top.select("ticker", "trade_date", "volume_ratio_20")


def close_above_ma(metrics: DataFrame, instruments: DataFrame, k: int = 10) -> DataFrame:
    """Most recent days with close strictly above ma_20: a level test, not a crossing."""
    df = with_ticker(metrics, instruments).where(F.col("close") > F.col("ma_20"))
    top = df.orderBy(F.desc("trade_date"), F.asc("ticker")).limit(k)
    return top.select("ticker", "trade_date", "close", "ma_20")


def _year(col: str = "trade_date"):
    return F.lpad(F.year(col).cast("string"), 4, "0")


def yearly_avg_return(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Mean daily return per ticker and calendar year, neither compounded nor annualised."""
    df = with_ticker(metrics, instruments)
    out = df.groupBy("ticker", _year().alias("year")).agg(F.avg("return").alias("avg_return"))
    return out.orderBy("year", "ticker")


def yearly_volatility(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Mean of volatility_20 per ticker and calendar year."""
    df = with_ticker(metrics, instruments)
    out = df.groupBy("ticker", _year().alias("year")).agg(F.avg("volatility_20").alias("avg_volatility"))
    return out.orderBy("year", "ticker")


def extreme_moves(metrics: DataFrame, move: float = 0.02, extreme: float = 0.05) -> DataFrame:
    """One row counting returns above ``move``, below ``-move`` and beyond ``extreme`` either way.

    Bounds are strict and the counts overlap; NULL returns count nowhere; an
    empty mart gives one row of NULLs.
    """
    r = F.col("return")

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    return metrics.agg(
        count(r > move).alias("days_above_2pct"),
        count(r < -move).alias("days_below_minus2pct"),
        count(F.abs(r) > extreme).alias("extreme_moves"),
    )


def dashboard_feed(metrics: DataFrame, instruments: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Serving table for dashboards, per ticker and date.

    Filters apply after the metrics were computed over whole series, so a
    date filter never restarts a window or the cumulative baseline.  Tickers
    are compared exactly with the stored ticker.
    """
    df = with_ticker(metrics, instruments)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("trade_date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        df = df.where(F.col("trade_date") <= F.to_date(F.lit(str(end))))
    return df.select(
        "ticker", "trade_date", "close", "return", "cumulative_return",
        "volatility_20", "volatility_50", "drawdown", "volume_ratio_20",
    )


def latest_metrics(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """The most recent metrics row of each ticker: the dashboard's current snapshot.

    ``max_by`` on the trade date is a per-key aggregation with partial
    aggregates, so no instrument's history is sorted or gathered in one task.
    """
    cols = ["close", "return", "cumulative_return", "volatility_20", "volatility_50", "ma_20", "ma_50",
            "volume_ratio_20", "rolling_max_close", "drawdown"]
    latest = metrics.groupBy("instrument_id").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by(F.struct(*cols), "trade_date").alias("_m"),
    )
    out = with_ticker(latest, instruments)
    return out.select("ticker", "trade_date", *[F.col(f"_m.{c}").alias(c) for c in cols])


def dashboard_feed_from_bars(staged: DataFrame, instruments: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """``dashboard_feed`` computed straight from staged bars, reading only the requested tickers.

    Every metric is a window over one instrument's own series, so keeping
    only the requested instruments before the windows gives the same values
    as filtering the finished mart; Spark cannot push a filter that arrives
    through the dimension join below the windows by itself.  Date filters
    still apply after the windows.
    """
    dim = instruments
    if tickers is not None:
        dim = instruments.where(F.col("ticker").isin(list(tickers)))
        staged = staged.join(dim.select("instrument_id"), "instrument_id", "left_semi")
    return dashboard_feed(market_metrics(staged), dim, tickers, start, end)


def crossovers(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Moving-average crossings (see ``metrics.ma_crossover``) with the ticker."""
    crossed = ma_crossover(metrics.select("instrument_id", "trade_date", "close", "ma_20"))
    return with_ticker(crossed, instruments).select("ticker", "trade_date", "close", "ma_20")


def crossovers_below(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Days on which the close fell below its 20-row moving average, with the ticker."""
    return with_ticker(ma_crossover_below(metrics), instruments).select("ticker", "trade_date", "close", "ma_20")
