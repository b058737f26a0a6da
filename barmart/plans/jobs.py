"""Runnable jobs over a folder of input tables, one per published query.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds ``candles``,
``load_runs``, ``raw_bars``, ``instruments`` and ``staged_bars`` as Parquet,
the last three being the warehouse as it stood before the landed runs.  Jobs
that write create a fresh warehouse under the session's shared work folder,
register the existing tables there without copying them, run the step, and
return what they read back.  Parameters that the data cannot supply (the
clock, today's date) are fixed here so that runs repeat exactly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart import schemas as S
from barmart.operators import indicators, ingest, market, metrics, quality, reports, series, staging
from barmart.plans import pipelines
from barmart.plans.scratch import scratch_root
from barmart.sources import Warehouse, read_candles, read_table
from barmart.streaming import monitor

# Fixed clock of the jobs: the write time of upserts and new instruments, and "today".
CLOCK = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
TODAY = CLOCK.date().isoformat()

# Runs from this moment on form the second of two loads.
SECOND_LOAD_FROM = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)

KEY = ["instrument_id", "trade_date"]


def table(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def table_path(d: str, name: str) -> str:
    return f"{d.rstrip('/')}/{name}.parquet"


def existing_warehouse(spark: SparkSession, d: str) -> Warehouse:
    """A new warehouse whose raw, dimension and staging tables are the given ones."""
    wh = Warehouse(spark, scratch_root(spark))
    pipelines.adopt_tables(wh, {
        S.RAW_BARS_DAILY: table_path(d, "raw_bars"),
        S.STG_INSTRUMENTS: table_path(d, "instruments"),
        S.STG_BARS_DAILY: table_path(d, "staged_bars"),
    })
    return wh


def _metrics(spark: SparkSession, d: str) -> DataFrame:
    return metrics.market_metrics(table(spark, d, "staged_bars"))


def _only(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*KEY, *cols)


# -- ingest ---------------------------------------------------------------------------


def read_candles_job(spark, d):
    """Landed candles with the fixed schema, loader fields only."""
    return read_candles(spark, table_path(d, "candles"))


def parse_run_tickers_job(spark, d):
    """Distinct requested tickers of every run, with the place of their first mention."""
    return ingest.parse_run_tickers(table(spark, d, "load_runs"))


def select_universe_job(spark, d):
    """Candles of every ticker any run requested, from the default start to today."""
    watch = ingest.parse_run_tickers(table(spark, d, "load_runs")).select("ticker")
    return ingest.select_universe(table(spark, d, "candles"), watch, end=TODAY)


def normalize_candles_job(spark, d):
    """Every candle as a daily bar: trade date from begin, NaN prices as NULL."""
    return ingest.normalize_candles(table(spark, d, "candles"))


def combine_batches_job(spark, d):
    """All runs' normalised batches in one load, with each row's run, source and start time."""
    return ingest.combine_batches(table(spark, d, "candles"), table(spark, d, "load_runs"))


def load_report_job(spark, d):
    """Candle rows received per run and requested ticker, zeros included."""
    return ingest.load_report(table(spark, d, "load_runs"), table(spark, d, "candles"))


def upsert_raw_bars_job(spark, d):
    """Every candle upserted into the existing raw table, written and read back."""
    wh = existing_warehouse(spark, d)
    tx = wh.begin()
    merged = ingest.upsert_raw_bars(tx.read(S.RAW_BARS_DAILY), table(spark, d, "candles"), table(spark, d, "load_runs"), CLOCK)
    tx.write(S.RAW_BARS_DAILY, merged)
    return tx.commit().read(S.RAW_BARS_DAILY)


def resolve_raw_sources_job(spark, d):
    """One raw row per exact ticker and date: latest ingestion, then lowest source."""
    return staging.resolve_raw_sources(table(spark, d, "raw_bars"))


def load_raw_bars_job(spark, d):
    """The loader over every run, upserted into the existing raw table, written and read back."""
    wh = existing_warehouse(spark, d)
    return pipelines.load_raw_bars(wh, read_candles(spark, table_path(d, "candles")), table(spark, d, "load_runs")).table


# -- pipelines -----------------------------------------------------------------------------


def full_rebuild_job(spark, d):
    """A rebuild of the whole warehouse from landed candles and runs; the metrics mart."""
    wh = existing_warehouse(spark, d)
    res = pipelines.full_rebuild(wh, read_candles(spark, table_path(d, "candles")), table(spark, d, "load_runs"), now=CLOCK)
    return res.table


def incremental_load_job(spark, d):
    """The landed runs added to the existing warehouse; the recomputed metrics mart."""
    wh = existing_warehouse(spark, d)
    res = pipelines.incremental_load(wh, read_candles(spark, table_path(d, "candles")), table(spark, d, "load_runs"), now=CLOCK)
    return res.table


def loaded_twice(spark: SparkSession, d: str) -> Warehouse:
    """A warehouse rebuilt from the runs before 2024, with all later runs added by a second load."""
    wh = Warehouse(spark, scratch_root(spark))
    candles, runs = read_candles(spark, table_path(d, "candles")), table(spark, d, "load_runs")
    later = F.col("started_at") >= F.lit(SECOND_LOAD_FROM)
    pipelines.full_rebuild(wh, candles, runs.where(~later), now=CLOCK)
    pipelines.incremental_load(wh, candles, runs.where(later), now=CLOCK)
    return wh


def second_load_job(spark, d):
    """Later runs added to a warehouse that an earlier load built; the metrics mart."""
    return loaded_twice(spark, d).read(S.MART_MARKET_METRICS)


def refresh_dashboard_job(spark, d):
    """The landed runs added to the existing warehouse; the dashboard's table published with the marts."""
    wh = existing_warehouse(spark, d)
    candles = read_candles(spark, table_path(d, "candles"))
    pipelines.incremental_load(wh, candles, table(spark, d, "load_runs"), now=CLOCK, dashboard=True)
    return wh.read(S.DASHBOARD_FEED)


def raw_history_job(spark, d):
    """Every value each raw bar has had under the landed runs, and when it was current."""
    return ingest.raw_history(read_candles(spark, table_path(d, "candles")), table(spark, d, "load_runs"))


def known_closes_job(spark, d):
    """The latest close of each requested ticker as it was known when its run started."""
    return ingest.known_closes(table(spark, d, "candles"), table(spark, d, "load_runs"))


def feed_monitor_job(spark, d):
    """The landed candles read as a stream: arrivals, repeats, late and incomplete candles per hour."""
    root = scratch_root(spark, "feed")
    # A pattern, as a stream reads folders or patterns, not a single file.
    monitor.start_feed_monitor(spark, table_path(d, "candles*"), f"{root}/totals", f"{root}/progress", "36500 days").awaitTermination()
    return monitor.feed_report(spark, f"{root}/totals")


def load_tickers_job(spark, d):
    """All known tickers from 2015 to March 2026 loaded from landed candles, without a run log; the metrics mart."""
    wh = existing_warehouse(spark, d)
    tickers = ",".join(r.ticker for r in wh.read(S.STG_INSTRUMENTS).select("ticker").collect())
    candles = read_candles(spark, table_path(d, "candles"))
    return pipelines.load_tickers(wh, candles, tickers, "2015-01-01", "2026-03-16", now=CLOCK).table


def build_staging_job(spark, d):
    """Staging loaded from the existing raw table and dimension, written and read back."""
    return pipelines.build_staging(existing_warehouse(spark, d), now=CLOCK).table


def build_marts_job(spark, d):
    """Both marts rebuilt from the existing staging and published together; the metrics mart."""
    return pipelines.build_marts(existing_warehouse(spark, d)).table


def run_reports_job(spark, d):
    """All analysis reports over the metrics of the given staging, stacked as ``report, row_json``.

    The metrics mart is written once and every report reads it.
    """
    tx = existing_warehouse(spark, d).begin()
    tx.write(S.MART_MARKET_METRICS, metrics.market_metrics(tx.read(S.STG_BARS_DAILY)))
    snap = tx.commit()
    return pipelines.union_reports(pipelines.run_reports(snap.read(S.MART_MARKET_METRICS), snap.read(S.STG_INSTRUMENTS)))


def raw_checks_job(spark, d):
    """The four raw checks, stacked as ``report, row_json``."""
    return pipelines.union_reports(pipelines.raw_checks(table(spark, d, "raw_bars")))


def init_tables_job(spark, d):
    """Missing warehouse tables created empty next to the existing ones; row count per table."""
    return pipelines.init_tables(existing_warehouse(spark, d))


def drop_tables_job(spark, d):
    """The five warehouse tables dropped; whether each existed before and remains after."""
    return pipelines.drop_tables(existing_warehouse(spark, d))


def replace_marts_job(spark, d):
    """Both marts replaced in one publish; row count per mart read back."""
    wh = existing_warehouse(spark, d)
    data = metrics.market_data(table(spark, d, "staged_bars"))
    return pipelines.replace_marts(wh, data, metrics.market_metrics(data))


# -- metrics ---------------------------------------------------------------------------------


def market_data_job(spark, d):
    """The market-data mart: every staged bar with the previous row's close."""
    return metrics.market_data(table(spark, d, "staged_bars"))


def first_close_job(spark, d):
    """Each instrument's baseline close on every row."""
    return _only(metrics.first_close(table(spark, d, "staged_bars")), "first_close")


def daily_return_job(spark, d):
    """Simple daily return of every staged bar."""
    return _only(metrics.daily_return(table(spark, d, "staged_bars")), "return")


def log_return_job(spark, d):
    """Logarithmic daily return of every staged bar."""
    return _only(metrics.log_return(table(spark, d, "staged_bars")), "log_return")


def rolling_mean_return_job(spark, d):
    """Mean daily return over the last 20 and 50 rows."""
    return _only(metrics.rolling_mean_return(table(spark, d, "staged_bars")), "mean_return_20", "mean_return_50")


def rolling_mean_sq_return_job(spark, d):
    """Mean squared daily return over the last 20 and 50 rows."""
    return _only(metrics.rolling_mean_sq_return(table(spark, d, "staged_bars")), "mean_sq_return_20", "mean_sq_return_50")


def volatility_20_job(spark, d):
    """Population standard deviation of returns over the last 20 rows."""
    return _only(metrics.volatility_20(table(spark, d, "staged_bars")), "volatility_20")


def volatility_50_job(spark, d):
    """Population standard deviation of returns over the last 50 rows."""
    return _only(metrics.volatility_50(table(spark, d, "staged_bars")), "volatility_50")


def cumulative_return_job(spark, d):
    """Return since the instrument's first staged bar."""
    return _only(metrics.cumulative_return(table(spark, d, "staged_bars")), "cumulative_return")


def ma_20_job(spark, d):
    """Moving average of close over the last 20 rows."""
    return _only(metrics.ma_20(table(spark, d, "staged_bars")), "ma_20")


def ma_50_job(spark, d):
    """Moving average of close over the last 50 rows."""
    return _only(metrics.ma_50(table(spark, d, "staged_bars")), "ma_50")


def avg_volume_20_job(spark, d):
    """Mean volume over the last 20 rows, current day included."""
    return _only(metrics.avg_volume_20(table(spark, d, "staged_bars")), "avg_volume_20")


def volume_ratio_20_job(spark, d):
    """Volume against its 20-row average."""
    return _only(metrics.volume_ratio_20(table(spark, d, "staged_bars")), "volume_ratio_20")


def rolling_max_close_job(spark, d):
    """Highest close so far."""
    return _only(metrics.rolling_max_close(table(spark, d, "staged_bars")), "rolling_max_close")


def drawdown_job(spark, d):
    """Fall of the close from the highest close so far, as a fraction."""
    return _only(metrics.drawdown(table(spark, d, "staged_bars")), "drawdown")


def market_metrics_job(spark, d):
    """The metrics mart over every staged bar."""
    return _metrics(spark, d)


def dashboard_feed_job(spark, d):
    """The dashboard's serving table for every ticker and date."""
    return reports.dashboard_feed(_metrics(spark, d), table(spark, d, "instruments"))


def ma_crossover_job(spark, d):
    """Days on which the close crosses above its 20-row moving average."""
    return reports.crossovers(_metrics(spark, d), table(spark, d, "instruments"))


def ma_crossover_below_job(spark, d):
    """Days on which the close crosses below its 20-row moving average."""
    return reports.crossovers_below(_metrics(spark, d), table(spark, d, "instruments"))


def missing_dates_job(spark, d):
    """Trading dates inside each instrument's span without a bar."""
    return metrics.missing_dates(table(spark, d, "staged_bars"))


def drawdown_episodes_job(spark, d):
    """Every slump of each ticker from its peak to its recovery."""
    return series.drawdown_episodes(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def period_bars_job(spark, d):
    """Weekly, monthly and yearly bars with their returns."""
    return series.period_bars(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def trend_indicators_job(spark, d):
    """Exponential moving averages and the relative strength index of every staged bar."""
    return indicators.trend_indicators(table(spark, d, "staged_bars"))


def trailing_returns_job(spark, d):
    """Return of every staged bar over a month, a year and the year so far."""
    return indicators.trailing_returns(table(spark, d, "staged_bars"))


def move_patterns_job(spark, d):
    """Days that complete three falls and a rise, three rises and a fall, or five alternating moves."""
    return indicators.move_patterns(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def market_breadth_job(spark, d):
    """How many instruments rose, fell or were in a slump on each trading day."""
    return market.market_breadth(table(spark, d, "staged_bars"))


def return_quantiles_job(spark, d):
    """Quantiles of daily returns per ticker and year, with totals."""
    return market.return_quantiles(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def worst_day_recoveries_job(spark, d):
    """Each ticker's five worst days and what followed."""
    return market.worst_day_recoveries(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def activity_totals_job(spark, d):
    """Trading activity by exchange and year, with subtotals and a grand total."""
    return market.activity_totals(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


# -- quality -------------------------------------------------------------------------------------


def raw_duplicates_job(spark, d):
    """Ticker-dates held more than once in raw."""
    return quality.raw_duplicates(table(spark, d, "raw_bars"))


def raw_null_counts_job(spark, d):
    """NULL counts of each price and volume column in raw."""
    return quality.raw_null_counts(table(spark, d, "raw_bars"))


def raw_anomalies_job(spark, d):
    """Raw bars with high below low and with non-positive volume."""
    return quality.raw_anomalies(table(spark, d, "raw_bars"))


def raw_coverage_job(spark, d):
    """Date span and row count per raw ticker."""
    return quality.raw_coverage(table(spark, d, "raw_bars"))


def mart_row_counts_job(spark, d):
    """Row counts of both marts built from staging."""
    data = metrics.market_data(table(spark, d, "staged_bars"))
    return quality.mart_row_counts(data, metrics.market_metrics(data))


def mart_date_range_job(spark, d):
    """First and last trade date of the metrics mart."""
    return quality.mart_date_range(_metrics(spark, d))


def preview_market_data_job(spark, d):
    """The first ten market-data rows by instrument and date."""
    return quality.preview_market_data(metrics.market_data(table(spark, d, "staged_bars")))


def preview_metrics_job(spark, d):
    """The first ten metrics rows by instrument and date."""
    return quality.preview_metrics(_metrics(spark, d))


def not_null_violations_job(spark, d):
    """Raw bars checked for its required columns plus ``close``."""
    return quality.not_null_violations(table(spark, d, "raw_bars"), ["source", "ticker", "trade_date", "ingested_at", "close"])


def key_violations_job(spark, d):
    """Raw bars checked for the key (ticker, trade_date), which sources can repeat."""
    return quality.key_violations(table(spark, d, "raw_bars"), ["ticker", "trade_date"])


def orphan_rows_job(spark, d):
    """Staged bars whose instrument is missing from the dimension."""
    return quality.orphan_rows(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def list_instruments_job(spark, d):
    """The dimension sorted by ticker."""
    return quality.list_instruments(table(spark, d, "instruments"))


def staged_coverage_job(spark, d):
    """Date span and bar count per ticker in staging."""
    return quality.staged_coverage(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def staged_null_counts_job(spark, d):
    """NULL counts per ticker in staging."""
    return quality.staged_null_counts(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def staged_anomalies_job(spark, d):
    """Implausible bars per ticker in staging."""
    return quality.staged_anomalies(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


def staged_duplicates_job(spark, d):
    """Ticker-dates occurring more than once in staging."""
    return quality.staged_duplicates(table(spark, d, "staged_bars"), table(spark, d, "instruments"))


# -- reports -------------------------------------------------------------------------------------


def worst_returns_job(spark, d):
    """The ten lowest daily returns in percent, NULL returns first."""
    return reports.worst_returns(_metrics(spark, d), table(spark, d, "instruments"))


def worst_returns_skip_nulls_job(spark, d):
    """The ten lowest non-NULL daily returns in percent."""
    return reports.worst_returns(_metrics(spark, d), table(spark, d, "instruments"), skip_nulls=True)


def best_returns_job(spark, d):
    """The ten highest daily returns in percent."""
    return reports.best_returns(_metrics(spark, d), table(spark, d, "instruments"))


def deepest_drawdowns_job(spark, d):
    """The ten lowest drawdowns, NULLs first."""
    return reports.deepest_drawdowns(_metrics(spark, d), table(spark, d, "instruments"))


def volume_spikes_job(spark, d):
    """The ten highest volume ratios."""
    return reports.volume_spikes(_metrics(spark, d), table(spark, d, "instruments"))


def close_above_ma_job(spark, d):
    """The ten most recent days with the close above its 20-row average."""
    return reports.close_above_ma(_metrics(spark, d), table(spark, d, "instruments"))


def yearly_avg_return_job(spark, d):
    """Mean daily return per ticker and year."""
    return reports.yearly_avg_return(_metrics(spark, d), table(spark, d, "instruments"))


def yearly_volatility_job(spark, d):
    """Mean 20-row volatility per ticker and year."""
    return reports.yearly_volatility(_metrics(spark, d), table(spark, d, "instruments"))


def largest_drawdowns_job(spark, d):
    """The twenty lowest drawdowns with the close."""
    return reports.largest_drawdowns(_metrics(spark, d), table(spark, d, "instruments"))


def extreme_moves_job(spark, d):
    """Counts of returns above 2%, below -2% and beyond 5% either way."""
    return reports.extreme_moves(_metrics(spark, d))


# -- staging ----------------------------------------------------------------------------------------


def extract_instruments_job(spark, d):
    """Distinct non-blank raw tickers as instrument candidates."""
    return staging.extract_instruments(table(spark, d, "raw_bars"))


def upsert_instruments_job(spark, d):
    """New raw tickers added to the given dimension, written and read back."""
    wh = existing_warehouse(spark, d)
    tx = wh.begin()
    dim = staging.upsert_instruments(tx.read(S.STG_INSTRUMENTS), staging.extract_instruments(tx.read(S.RAW_BARS_DAILY)), CLOCK)
    tx.write(S.STG_INSTRUMENTS, dim, sort_by=["instrument_id"])
    return tx.commit().read(S.STG_INSTRUMENTS)


def stage_bars_job(spark, d):
    """Raw bars resolved and keyed by instrument id."""
    return staging.stage_bars(table(spark, d, "raw_bars"), table(spark, d, "instruments"))


def upsert_staged_bars_job(spark, d):
    """Raw bars staged against the given dimension and upserted into staging, written and read back."""
    wh = existing_warehouse(spark, d)
    tx = wh.begin()
    new = staging.stage_bars(tx.read(S.RAW_BARS_DAILY), tx.read(S.STG_INSTRUMENTS))
    tx.write(S.STG_BARS_DAILY, staging.upsert_staged_bars(tx.read(S.STG_BARS_DAILY), new))
    return tx.commit().read(S.STG_BARS_DAILY)


# -- additional checks and serving queries -------------------------------------------------------


def latest_metrics_job(spark, d):
    """The most recent metrics row of each ticker."""
    return reports.latest_metrics(_metrics(spark, d), table(spark, d, "instruments"))


def raw_source_conflicts_job(spark, d):
    """Ticker-dates whose raw sources disagree on close or volume."""
    return quality.raw_source_conflicts(table(spark, d, "raw_bars"))


def staging_drift_job(spark, d):
    """Per ticker, how far staging has drifted from the current raw layer."""
    return quality.staging_drift(table(spark, d, "staged_bars"), table(spark, d, "raw_bars"), table(spark, d, "instruments"))
