"""Staging layer: instrument dimension and bars keyed by instrument id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions import non_blank_ticker
from barmart.operators.ingest import clock
from barmart.operators.merge import keyed_upsert
from barmart.operators.numbering import number_rows
from barmart.schemas import DEFAULT_CURRENCY, DEFAULT_EXCHANGE, OHLCV

BAR_KEY = ["instrument_id", "trade_date"]


def extract_instruments(raw: DataFrame, exchange: str = DEFAULT_EXCHANGE, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Distinct raw tickers that are non-blank after trimming ASCII spaces.

    Tickers are kept exactly as stored: staging does not clean them, so
    case and surrounding spaces make different instruments.
    """
    tickers = raw.where(non_blank_ticker("ticker")).select("ticker").distinct()
    return tickers.select("ticker", F.lit(exchange).alias("exchange"), F.lit(currency).alias("currency"))


def upsert_instruments(existing: DataFrame, candidates: DataFrame, now=None) -> DataFrame:
    """Add unseen candidate tickers with new ids; existing rows never change.

    New tickers are numbered after the largest existing id (from 1 on an
    empty dimension) in ascending binary ticker order, with ``created_at``
    set to ``now``.  Candidates need ``ticker``, ``exchange`` and
    ``currency``; a repeated candidate ticker is added once.
    """
    fresh = candidates.join(existing.select("ticker"), "ticker", "left_anti").dropDuplicates(["ticker"])
    cols = ["instrument_id", "ticker", "exchange", "currency", "created_at"]
    if fresh.isEmpty():
        return existing.select(*cols)
    # Largest existing id as a scalar subquery: evaluated once, no join needed.
    base = existing.select(F.coalesce(F.max("instrument_id"), F.lit(0)).cast("long")).scalar()
    numbered = number_rows(fresh, ["ticker"], "instrument_id", base + F.lit(1))
    added = numbered.select("instrument_id", "ticker", "exchange", "currency", clock(now).alias("created_at"))
    return existing.select(*cols).unionByName(added)


def resolve_raw_sources(raw: DataFrame) -> DataFrame:
    """One raw row per exact (ticker, trade_date): latest ingested_at, then lowest source."""
    return _resolve(raw, ["ticker", "trade_date"]).select(
        "ticker", "trade_date", "source", *OHLCV, "ingested_at"
    )


def _resolve(df: DataFrame, key) -> DataFrame:
    # min over (-ingested micros, source, values): the latest ingestion wins, then the
    # lowest source in binary order; a NULL ingestion time sorts as the earliest.
    neg_ingested = F.coalesce(-F.unix_micros("ingested_at"), F.lit(2**63 - 1))
    pick = F.struct(
        neg_ingested.alias("_t"), F.col("source").alias("_s"),
        F.struct(*[F.col(c) for c in ["source", *OHLCV, "ingested_at"]]).alias("_v"),
    )
    agg = df.select(*key, pick.alias("_pick")).groupBy(*reversed(key)).agg(F.min("_pick").alias("_pick"))
    return agg.select(*key, "_pick._v.*")


def stage_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw rows resolved per (ticker, date) and keyed by the exact-matching instrument id.

    Because tickers and ids are both unique in the dimension, resolving per
    (instrument_id, trade_date) after the join is the same as resolving per
    (ticker, trade_date) before it; joining first lets the dimension be
    broadcast and leaves a single shuffle on the bar key.
    """
    joined = raw.join(instruments.select("ticker", "instrument_id"), "ticker", "inner")
    return _resolve(joined, BAR_KEY).select(*BAR_KEY, *OHLCV)


def upsert_staged_bars(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge staged bars on (instrument_id, trade_date); nothing is ever deleted."""
    return keyed_upsert(existing, staged, BAR_KEY, OHLCV)


def changed_bars(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """The staged bars that ``existing`` lacks or holds with other values (NULL equals NULL).

    Both hold each bar once, so one join on the bar's key finds them.
    """
    held = existing.select(*BAR_KEY, F.struct(*OHLCV).alias("_held"))
    both = staged.select(*BAR_KEY, *OHLCV).join(held, [*reversed(BAR_KEY)], "left")
    return both.where(~F.struct(*OHLCV).eqNullSafe(F.col("_held"))).drop("_held")


def stage_and_upsert(existing: DataFrame, raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """``upsert_staged_bars(existing, stage_bars(raw, instruments))`` in one shuffle.

    Existing bars rank below any raw row; raw rows compete by ingestion time
    and source as in ``stage_bars``.
    """
    joined = raw.join(instruments.select("ticker", "instrument_id"), "ticker", "inner")
    neg_ingested = F.coalesce(-F.unix_micros("ingested_at"), F.lit(2**63 - 1))
    new = joined.select(*BAR_KEY, *OHLCV, F.lit(0).alias("_p"), neg_ingested.alias("_t"), F.col("source").alias("_s"))
    old = existing.select(
        *BAR_KEY, *OHLCV, F.lit(1).alias("_p"), F.lit(None).cast("long").alias("_t"),
        F.lit(None).cast("string").alias("_s"),
    )
    both = new.unionByName(old)
    pick = F.struct("_p", "_t", "_s", F.struct(*[F.col(c) for c in OHLCV]).alias("_v"))
    agg = both.select(*BAR_KEY, pick.alias("_pick")).groupBy(*reversed(BAR_KEY)).agg(F.min("_pick").alias("_pick"))
    return agg.select(*BAR_KEY, "_pick._v.*")


__all__ = [
    "changed_bars",
    "extract_instruments",
    "resolve_raw_sources",
    "stage_and_upsert",
    "stage_bars",
    "upsert_instruments",
    "upsert_staged_bars",
]
