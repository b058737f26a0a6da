"""Ingest: from landed candle records to the raw bar layer.

The loader's work (parse each run's ticker list, keep the requested tickers
and dates, normalise candles to daily bars, combine the runs' batches and
upsert them into raw) is one lazy plan.  Candles are joined to their run on
``run_id``; the run log is small next to the candles (one row per loader
run) and Spark broadcasts it when its measured size allows, otherwise it
shuffles both sides on ``run_id``.  No rows pass through the Spark driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions import ascii_trim, nan_to_null, parse_trade_date, split_ticker_list, strict_date, utc_date
from barmart.operators.merge import keyed_upsert, pick_last
from barmart.schemas import DEFAULT_START, OHLCV

RAW_KEY = ["source", "ticker", "trade_date"]
RAW_VALUES = [*OHLCV, "ingested_at"]


class EmptyTickerList(ValueError):
    """A ticker list with no ticker in it."""


def parse_ticker_list(tickers) -> list[str]:
    """Requested tickers from a comma-separated string or an iterable of strings.

    Entries are trimmed of spaces and upper-cased, empty entries dropped and
    repeats removed, keeping the first occurrence's place.  An empty result
    is an error.
    """
    parts = tickers.split(",") if isinstance(tickers, str) else list(tickers)
    seen: dict[str, None] = {}
    for p in parts:
        t = str(p).strip(" ").upper()
        if t:
            seen.setdefault(t, None)
    if not seen:
        raise EmptyTickerList(f"no ticker in {tickers!r}")
    return list(seen)


def parse_run_tickers(load_runs: DataFrame) -> DataFrame:
    """One row per run and distinct requested ticker, with its 1-based first position.

    Runs whose list holds no ticker yield no rows (see ``runs_without_tickers``).
    Purely row-local: no shuffle.
    """
    entries = load_runs.select("run_id", split_ticker_list("tickers_arg").alias("_entries"))
    exploded = entries.select("run_id", "_entries", F.explode(F.array_distinct("_entries")).alias("ticker"))
    return exploded.select("run_id", "ticker", F.array_position("_entries", F.col("ticker")).cast("int").alias("position"))


def runs_without_tickers(load_runs: DataFrame) -> DataFrame:
    """Runs whose ticker list has no ticker: the loader fails these runs."""
    return load_runs.where(F.size(split_ticker_list("tickers_arg")) == 0).select("run_id", "tickers_arg")


def select_universe(candles: DataFrame, tickers, start: str = DEFAULT_START, end=None) -> DataFrame:
    """Candles of the requested tickers whose trade date lies in [start, end], both inclusive.

    ``tickers`` is a comma-separated list (parsed by ``parse_ticker_list``)
    or a DataFrame watchlist with a ``ticker`` column, used as a left-semi
    join so that large lists stay distributed.  Either way a list without a
    ticker raises ``EmptyTickerList``.  ``end`` defaults to today.
    The trade date is the first ten characters of ``begin`` compared as an
    ISO date string, so rows pass through unchanged.
    """
    day = F.substring("begin", 1, 10)
    end_col = F.date_format(F.current_date(), "yyyy-MM-dd") if end is None else F.lit(str(end))
    in_range = (day >= F.lit(str(start))) & (day <= end_col)
    if isinstance(tickers, DataFrame):
        watch = tickers.select(F.upper(ascii_trim("ticker")).alias("ticker"))
        watch = watch.where(F.length("ticker") > 0)
        if watch.isEmpty():
            raise EmptyTickerList("the watch list has no ticker")
        kept = candles.where(in_range).join(watch.distinct(), "ticker", "left_semi")
        return kept.select(*candles.columns)
    wanted = parse_ticker_list(tickers)
    return candles.where(F.col("ticker").isin(wanted) & in_range)


def normalize_candles(candles: DataFrame, keep=()) -> DataFrame:
    """Daily bars from candles: trade date from ``begin``, OHLCV with NaN as NULL.

    An unparseable ``begin`` fails the job.  ``keep`` names extra candle
    columns to carry along (for example ``run_id``).
    """
    return candles.select(
        *keep,
        "ticker",
        parse_trade_date("begin").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        F.col("volume").cast("long").alias("volume"),
    )


def concat_batches(*batches: DataFrame) -> DataFrame | None:
    """Bag union of any number of batches by column name; duplicates stay.

    Returns ``None`` when no batch is given, so that the caller writes
    nothing; empty batches simply contribute no rows.
    """
    if not batches:
        return None
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def combine_batches(candles: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Bag union of every run's normalised batch, with the run it came from.

    Candles of runs missing from the run log drop out.  Duplicates stay.
    """
    runs = load_runs.select("run_id", "source", "started_at")
    joined = candles.join(runs, "run_id", "inner")
    return normalize_candles(joined, keep=("run_id", "source", "started_at"))


def load_report(load_runs: DataFrame, candles: DataFrame) -> DataFrame:
    """Rows received per run and requested ticker, zeros included.

    Candle counts are aggregated per (run, ticker) before the join, so the
    join sees one row per pair instead of one per candle.
    """
    requested = parse_run_tickers(load_runs).select("run_id", "ticker")
    counts = candles.groupBy("run_id", "ticker").agg(F.count(F.lit(1)).alias("_n"))
    joined = requested.join(counts, ["run_id", "ticker"], "left")
    return joined.select("run_id", "ticker", F.coalesce("_n", F.lit(0)).cast("long").alias("fetched_rows"))


def _run_windows(load_runs: DataFrame, default_start: str) -> DataFrame:
    """Per run: its source, start time, requested tickers and ISO date bounds (runs with no ticker dropped)."""
    iso = "yyyy-MM-dd"
    return load_runs.select(
        "run_id", "source", "started_at",
        split_ticker_list("tickers_arg").alias("_wanted"),
        F.date_format(F.to_date(F.coalesce(F.col("start_arg"), F.lit(default_start))), iso).alias("_from"),
        F.date_format(F.coalesce(F.to_date("end_arg"), utc_date("started_at")), iso).alias("_to"),
    ).where(F.size("_wanted") > 0)


def requested_candles(candles: DataFrame, load_runs: DataFrame, default_start: str = DEFAULT_START) -> DataFrame:
    """Candles the loader keeps, joined to their run (source, started_at); not yet normalised.

    A candle is kept when its ticker equals an entry of its run's list and
    its trade date lies in [start_arg or ``default_start``, end_arg or the
    run's own UTC date].  Runs with no ticker keep nothing.  Dates compare as
    ISO strings; a requested candle whose ``begin`` is not a date is kept so
    that normalising it fails the load instead of silently dropping it.
    """
    runs = _run_windows(load_runs, default_start)
    day = F.substring("begin", 1, 10)
    joined = candles.join(runs, "run_id", "inner")
    in_range = (day >= F.col("_from")) & (day <= F.col("_to"))
    kept = joined.where(F.array_contains("_wanted", F.col("ticker")) & (in_range | strict_date(day).isNull()))
    return kept.drop("_wanted", "_from", "_to")


def requested_bars(candles: DataFrame, load_runs: DataFrame, default_start: str = DEFAULT_START) -> DataFrame:
    """Normalised bars the loader keeps, with run_id, source, started_at and fetched_at."""
    kept = requested_candles(candles, load_runs, default_start)
    return normalize_candles(kept, keep=("run_id", "source", "started_at", "fetched_at"))


def clock(now=None):
    """A timestamp column for ``now``: a datetime, an ISO string, or the current time."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, _dt.datetime):
        return F.lit(now).cast("timestamp")
    return F.to_timestamp(F.lit(str(now)))


def _write_order():
    """Last-write order of a batch row: run start, run id, fetch time."""
    return [F.col("started_at"), F.col("run_id"), F.col("fetched_at")]


def upsert_raw_bars(existing: DataFrame, candles: DataFrame, load_runs: DataFrame, now=None) -> DataFrame:
    """Upsert every candle, normalised and under its run's source, into raw.

    The last write per (source, ticker, trade_date) wins, by run start, run
    id and fetch time, then by the greatest OHLCV tuple (NULL lowest).  A
    winning write replaces all of OHLCV and sets ``ingested_at`` to ``now``.
    """
    runs = load_runs.select("run_id", "source", "started_at")
    batch = normalize_candles(candles.join(runs, "run_id", "inner"), keep=("run_id", "source", "started_at", "fetched_at"))
    batch = batch.withColumn("ingested_at", clock(now))
    return keyed_upsert(existing, batch, RAW_KEY, RAW_VALUES, order=_write_order())


def load_into_raw(existing: DataFrame, candles: DataFrame, load_runs: DataFrame, default_start: str = DEFAULT_START) -> DataFrame:
    """The loader's raw table: requested candles of every run upserted into ``existing``.

    Runs apply in order of start time, then run id; within a run the later
    fetch wins, then the greatest OHLCV tuple.  A winning write sets
    ``ingested_at`` to its run's start time.
    """
    batch = requested_bars(candles, load_runs, default_start).withColumn("ingested_at", F.col("started_at"))
    return keyed_upsert(existing, batch, RAW_KEY, RAW_VALUES, order=_write_order())


def last_writes(candles: DataFrame, load_runs: DataFrame, default_start: str = DEFAULT_START) -> DataFrame:
    """The rows that ``load_into_raw`` would upsert: one per key, the last write of all runs."""
    batch = requested_bars(candles, load_runs, default_start).withColumn("ingested_at", F.col("started_at"))
    return pick_last(batch, RAW_KEY, _write_order(), RAW_VALUES)


def listed_bars(candles: DataFrame, tickers, start: str, end, source: str, now=None) -> DataFrame:
    """Normalised bars of a ticker list and date range, whatever run fetched them, as rows for raw.

    Raises ``ValueError`` for a list without a ticker.  A requested candle
    whose ``begin`` is not a date fails the load instead of dropping out.
    """
    day = F.substring("begin", 1, 10)
    listed = candles.sparkSession.createDataFrame([(t,) for t in parse_ticker_list(tickers)], "ticker string")
    wanted = candles.join(listed, "ticker", "left_semi")
    kept = wanted.where(strict_date(day).isNull() | ((day >= F.lit(str(start))) & (day <= F.lit(str(end)))))
    bars = normalize_candles(kept, keep=("fetched_at",))
    return bars.withColumns({"source": F.lit(source), "ingested_at": clock(now)})


def raw_history(candles: DataFrame, load_runs: DataFrame, default_start: str = DEFAULT_START) -> DataFrame:
    """Every value each raw bar has had, with the time it was current from and to.

    Applies the runs as ``load_into_raw`` does, starting from empty raw.  A
    write that repeats the current values opens no version, and ``valid_to``
    of the current version is NULL.  A window holds one bar's writes, at most
    one for each moment at which a run started.
    """
    bars = requested_bars(candles, load_runs, default_start)
    writes = pick_last(bars, [*RAW_KEY, "started_at"], ["run_id", "fetched_at"], OHLCV)
    in_time = Window.partitionBy(*RAW_KEY).orderBy("started_at")
    values = F.struct(*OHLCV)
    changed = writes.withColumn("same", F.lag(values).over(in_time).eqNullSafe(values)).where(~F.col("same"))
    return changed.select(*RAW_KEY, *OHLCV, F.col("started_at").alias("valid_from"),
                          F.lead("started_at").over(in_time).alias("valid_to"))


def known_closes(candles: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The latest close of each requested ticker as it was known when its run started.

    Known are candles of any run fetched before that moment; those without a
    close don't count.  The latest trade date wins, then the latest fetch, then
    the highest close.  Fetches and runs of a ticker are merged in time order
    and the best candle so far is carried on.  Candles shrink to one row for
    each fetch before they are shuffled, so a ticker that holds a large share
    of them brings few rows.
    """
    close = nan_to_null("close")
    best = F.struct(parse_trade_date("begin").alias("trade_date"), "fetched_at", close.alias("close"))
    fetches = candles.where(close.isNotNull()).groupBy("ticker", F.col("fetched_at").alias("at")).agg(F.max(best).alias("known"))
    runs = parse_run_tickers(load_runs).join(load_runs.select("run_id", "started_at"), "run_id")
    asked = runs.select("ticker", F.col("started_at").alias("at"), F.lit(None).cast(fetches.schema["known"].dataType).alias("known"), "run_id")
    # At the same moment the run comes first: a candle must have been fetched before it.
    in_time = Window.partitionBy("ticker").orderBy("at", F.col("run_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    both = fetches.withColumn("run_id", F.lit(None).cast(asked.schema["run_id"].dataType)).unionByName(asked)
    found = both.withColumn("known", F.max("known").over(in_time)).where(F.col("run_id").isNotNull())
    behind = F.date_diff(utc_date("at"), F.col("known.trade_date"))
    return found.select("run_id", "ticker", "known.trade_date", "known.close", "known.fetched_at", behind.alias("days_behind"))
