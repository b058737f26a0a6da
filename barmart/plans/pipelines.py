"""Warehouse pipelines: table lifecycle, loader, staging and mart builds.

Every pipeline works inside one ``Transaction``: each step writes a new
table version (cutting the lineage, so later steps read files rather than
recompute), the publish guards run on what was written, and a single
manifest publish at the end makes all of the run's tables visible at once.
A failure at any step raises and publishes nothing, so readers keep seeing
the complete previous warehouse; a rerun starts from scratch and ignores the
stopped attempt's unreferenced folders.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart import schemas
from barmart.functions import utc_date
from barmart.operators import ingest, metrics, quality, reports, staging
from barmart.operators.merge import keyed_upsert, replace_rows
from barmart.sources.warehouse import EMPTY, PERIODS, Snapshot, Transaction, Warehouse, period_of, union_reports

S = schemas

# Commit metadata: which raw version staging was built from, and which staging version the marts.
STAGING_FROM_RAW = "staging_from_raw"
STAGING_DIM = "staging_dim"
MARTS_FROM_STAGING = "marts_from_staging"


@dataclass
class StepResult:
    """What a pipeline step produced: its main table and named check reports.

    A step returns its reports as lazy DataFrames; a whole pipeline runs them
    and returns the stored results.  Names starting with an underscore are hand-offs between steps rather than reports.
    """

    table: DataFrame
    checks: dict[str, DataFrame] = field(default_factory=dict)
    # Storage periods the step rewrote; None for the whole table.
    written: list[str] | None = None


# -- table lifecycle ----------------------------------------------------------------


def init_tables(wh: Warehouse) -> DataFrame:
    """Create whichever of the five tables is missing, empty with its schema; keep the others.

    Returns ``table_name, row_count`` read back after the step.  Running it
    again changes nothing (and publishes nothing).
    """
    tx = wh.begin()
    missing = [n for n in S.WAREHOUSE_TABLES if not tx.exists(n)]
    for name in missing:
        tx.create_empty(name)
    snap = tx.commit() if missing else tx.base
    return snap.row_counts(S.WAREHOUSE_TABLES)


def drop_tables(wh: Warehouse) -> DataFrame:
    """Drop the five tables if present, marts first; other tables under the root are untouched.

    The files go too where this handle wrote them; those of earlier runs and
    adopted ones stay on disk, no longer part of the warehouse.
    Returns ``table_name, existed, remains``.
    """
    tx = wh.begin()
    existed = {n: tx.exists(n) for n in S.WAREHOUSE_TABLES}
    for name in [*S.DROP_ORDER, *S.PERIOD_SUMMARIES.values()]:
        tx.drop(name)
    snap = tx.commit() if any(existed.values()) else tx.base
    wh.remove_unused([*S.DROP_ORDER, *S.PERIOD_SUMMARIES.values()])
    rows = [(n, existed[n], snap.exists(n)) for n in S.DROP_ORDER]
    return wh.spark.createDataFrame(rows, "table_name string, existed boolean, remains boolean")


def _write_marts(tx: Transaction, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    data = tx.write(S.MART_MARKET_DATA, metrics.market_data(staged))
    mets = tx.write(S.MART_MARKET_METRICS, metrics.market_metrics(data))
    return data, mets


def _refresh_marts(tx: Transaction, changed: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Recompute the marts only from each touched instrument's earliest changed date on.

    Rows before that date cannot change (every metric looks only backwards),
    so they are kept, and only the storage periods holding recomputed rows are
    rewritten.  At least 50 bars before the date, the instrument's first close
    and its earlier peak give the recomputed rows exactly the values of a full
    recompute.  Close and peak come from the period summary, which also tells
    how far back those 50 bars reach; older periods are not read.  Also
    returns the rewritten periods.
    """
    dates = changed.groupBy("instrument_id").agg(F.min("trade_date").alias("_from"))
    spans = tx.read(S.STAGED_PERIODS).join(dates, "instrument_id").withColumn("_start", period_of("_from", tx.period))
    before = F.col("period") < F.col("_start")
    newer = Window.partitionBy("instrument_id").orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, -1)
    between = F.coalesce(F.sum(F.when(before, F.col("total_rows"))).over(newer), F.lit(0))
    reach = spans.withColumn("_used", F.when(~before | (between < metrics.CONTEXT_ROWS), F.col("period")))
    # One row per instrument, stored so that its size is known and the bars are joined where they lie.
    starts = tx.stash(reach.groupBy("instrument_id", "_from", "_start").agg(
        F.min_by("first_close", "min_date").alias("first_close"),
        F.max(F.when(F.col("_used").isNull(), F.col("max_close"))).alias("peak_before"),
        F.min("_used").alias("_since"), F.collect_set("_used").alias("_periods")), "mart_starts")
    first_year, used = starts.select("_start", F.explode("_periods").alias("_used")).agg(F.min("_start"), F.collect_set("_used")).first()
    if first_year is None:
        return tx.read(S.MART_MARKET_DATA), tx.read(S.MART_MARKET_METRICS), []
    starts = starts.drop("_start", "_periods")
    history = tx.read(S.STG_BARS_DAILY, used).join(starts.select("instrument_id", "_from", "_since"), "instrument_id")
    history = history.where(period_of("trade_date", tx.period) >= F.col("_since")).drop("_since")
    years = sorted(y for y in tx.tables[S.STG_BARS_DAILY]["partitions"] if y >= first_year)
    new_data = metrics.market_data(history).where(F.col("trade_date") >= F.col("_from"))
    new_metrics = metrics.metrics_since(history, starts)

    def replace(new):
        def merge(old):
            kept = old.join(starts.select("instrument_id", "_from"), "instrument_id", "left").where(
                F.col("_from").isNull() | (F.col("trade_date") < F.col("_from"))).drop("_from")
            return kept.unionByName(new.select(*old.columns))
        return merge

    data = tx.upsert_years(S.MART_MARKET_DATA, years, replace(new_data))
    mets = tx.upsert_years(S.MART_MARKET_METRICS, years, replace(new_metrics))
    return data, mets, years


def replace_marts(wh: Warehouse, market_data: DataFrame, market_metrics: DataFrame) -> DataFrame:
    """Replace both marts in one publish; returns ``table_name, row_count`` read back.

    Refuses marts with a NULL in a required column or a repeated key.
    """
    tx = wh.begin()
    guard_table(S.MART_MARKET_DATA, tx.write(S.MART_MARKET_DATA, market_data))
    guard_table(S.MART_MARKET_METRICS, tx.write(S.MART_MARKET_METRICS, market_metrics))
    snap = tx.commit()
    return snap.row_counts([S.MART_MARKET_DATA, S.MART_MARKET_METRICS])


def adopt_tables(wh: Warehouse, tables: dict[str, str]) -> None:
    """Publish existing Parquet locations as warehouse tables without copying them.

    This migrates an existing warehouse: its files become the first version
    of each named table and are never written to.
    """
    tx = wh.begin()
    for name, location in tables.items():
        tx.register(name, location)
    tx.commit()


def change_period(wh: Warehouse, period: str) -> None:
    """Rewrite all dated tables with one folder per ``period`` (``year`` or ``month``), in one publish.

    The next load recomputes staging and marts in full.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}")
    tx = wh.begin()
    if tx.period == period:
        return
    tx.period = period
    for name in [n for n in tx.tables if tx.base.partitioned(n)]:
        tx.write(name, tx.read(name))
    for key in (STAGING_FROM_RAW, STAGING_DIM, MARTS_FROM_STAGING, *S.PERIOD_SUMMARIES.values()):
        tx.meta.pop(key, None)
    tx.commit()


# -- publish guards --------------------------------------------------------------------


def table_violations(name: str, df: DataFrame, keys_by_construction: bool = False) -> DataFrame:
    """NOT NULL, key and unique violations of ``df`` as table ``name``, as ``check, detail`` rows.

    ``keys_by_construction`` skips the primary-key check (a shuffle) for
    tables produced by an aggregation on that key, where repeats cannot
    occur; NOT NULL and secondary unique keys are always checked.
    """
    parts = [
        quality.not_null_violations(df, S.REQUIRED_COLUMNS[name]).select(
            F.lit("not null").alias("check"), F.to_json(F.struct("*")).alias("detail")
        )
    ]
    key_sets = [] if keys_by_construction else [S.TABLE_KEYS[name]]
    for keys in [*key_sets, *S.TABLE_UNIQUE.get(name, [])]:
        parts.append(
            quality.key_violations(df, keys).select(
                F.lit("key " + ",".join(keys)).alias("check"), F.to_json(F.struct("*")).alias("detail")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def guard_table(name: str, df: DataFrame, keys_by_construction: bool = False) -> None:
    """Refuse to publish ``df`` as ``name`` when a required column is NULL or a key repeats.

    All checks of the table run as one Spark job.
    """
    quality.require_empty(table_violations(name, df, keys_by_construction), f"{name} constraints")


# -- period summaries ----------------------------------------------------------------------


def summarise_periods(tx: Transaction, name: str, written: list[str] | None = None) -> DataFrame:
    """Bring the period summary of raw or staging in step with the table; returns the summary.

    Only the ``written`` periods are read if the stored summary describes the
    version this transaction started from, else the whole table (``None``).
    """
    summary = S.PERIOD_SUMMARIES[name]
    summarise = {S.RAW_BARS_DAILY: quality.raw_periods, S.STG_BARS_DAILY: quality.staged_periods}[name]
    if tx.meta.get(summary) != fingerprint(tx.base.tables.get(name)) or not tx.exists(summary):
        written = None
    if written == []:
        return tx.read(summary)
    found = summarise(tx.read(name, written), period_of("trade_date", tx.period))
    if written is not None:
        found = tx.read(summary).where(~F.col("period").isin(written)).unionByName(found)
    out = tx.write(summary, found)
    tx.meta[summary] = fingerprint(tx.tables[name])
    return out


def upsert_raw(tx: Transaction, years: list[str], bars: DataFrame) -> DataFrame:
    """Upsert ``bars``, one per key and all in ``years``, into raw; returns the whole table.

    Raw that a load wrote holds each key once; raw taken over from elsewhere
    may not, so there the rows of a key are merged.
    """
    entry = tx.tables[S.RAW_BARS_DAILY] if tx.exists(S.RAW_BARS_DAILY) else EMPTY
    loaded = tx.view().partitioned(S.RAW_BARS_DAILY) and tx.meta.get(S.PERIOD_SUMMARIES[S.RAW_BARS_DAILY]) == fingerprint(entry)
    if entry == EMPTY:
        return tx.upsert_years(S.RAW_BARS_DAILY, years, lambda old: bars)
    merge = replace_rows if loaded else keyed_upsert
    return tx.upsert_years(S.RAW_BARS_DAILY, years, lambda old: merge(old, bars, ingest.RAW_KEY, ingest.RAW_VALUES))


# -- steps -------------------------------------------------------------------------------


def load_raw_step(tx: Transaction, candles: DataFrame, load_runs: DataFrame, guard: bool = True) -> StepResult:
    """The loader: upsert the requested candles of every run into raw_bars_daily.

    Raw is stored by calendar year and only the years the kept candles fall
    in are rewritten.  Nothing is written when no run delivered a kept candle.  Checks:
    ``load_report`` (rows per run and requested ticker), ``failed_runs``
    (runs whose list has no ticker) and ``raw_coverage``.
    """
    # The kept bars are written once; periods, merge and changed keys all come from there.
    bars = tx.stash(ingest.last_writes(candles, load_runs), "landed_bars")
    years = sorted(r[0] for r in bars.select(period_of("trade_date", tx.period)).distinct().collect())
    written = years if tx.view().partitioned(S.RAW_BARS_DAILY) else None
    if not years:
        raw = tx.read(S.RAW_BARS_DAILY) if tx.exists(S.RAW_BARS_DAILY) else tx.write(
            S.RAW_BARS_DAILY, tx.read_or_empty(S.RAW_BARS_DAILY))
    else:
        # Only the years the batch falls in are merged and rewritten.
        raw = upsert_raw(tx, years, bars)
    # Years not rewritten passed the guard when they were written.
    guarded = tx.read(S.RAW_BARS_DAILY, years) if years and tx.view().partitioned(S.RAW_BARS_DAILY) else raw
    if guard:
        guard_table(S.RAW_BARS_DAILY, guarded, keys_by_construction=True)
    checks = {
        "_written_pairs": bars.select("ticker", "trade_date"),
        "load_report": ingest.load_report(load_runs, candles),
        "failed_runs": ingest.runs_without_tickers(load_runs),
        "raw_coverage": quality.coverage_of_periods(summarise_periods(tx, S.RAW_BARS_DAILY, written)),
    }
    return StepResult(raw, checks, written)


def fingerprint(entry) -> str:
    return json.dumps(entry, sort_keys=True)


def staging_step(tx: Transaction, exchange: str = S.DEFAULT_EXCHANGE, currency: str = S.DEFAULT_CURRENCY,
                 now=None, guard: bool = True, raw_before: str | None = None,
                 changed_raw: DataFrame | None = None, raw_written: list[str] | None = None) -> StepResult:
    """Extend the dimension from raw, then stage and upsert bars; returns the staging table.

    When the warehouse records that staging was built from the raw version
    ``raw_before`` (the state before this load) and ``changed_raw`` names the
    (ticker, trade_date) pairs the load wrote, only those pairs are restaged,
    and only the years with bars whose values differ are rewritten; the result
    is the same as restaging all of raw.  ``raw_written`` names the storage
    periods that hold the pairs.  Otherwise all of raw is restaged.
    ``checks["_restaged_keys"]`` holds the (instrument_id, trade_date) keys
    of the bars that changed.
    """
    raw = tx.read(S.RAW_BARS_DAILY)
    dim_old = tx.read_or_empty(S.STG_INSTRUMENTS)
    synced = (
        changed_raw is not None and raw_before is not None
        and tx.meta.get(STAGING_FROM_RAW) == raw_before
        and tx.meta.get(STAGING_DIM) == fingerprint(tx.tables.get(S.STG_INSTRUMENTS))
        and tx.view().partitioned(S.STG_BARS_DAILY) and tx.view().partitioned(S.RAW_BARS_DAILY)
    )
    # In step, the dimension already holds every ticker of the previous raw, so new
    # instruments and all their bars can only come from the ticker-dates this load wrote.
    source = changed_raw if synced else raw
    dim = tx.write(
        S.STG_INSTRUMENTS,
        staging.upsert_instruments(dim_old, staging.extract_instruments(source, exchange, currency), now),
        sort_by=["instrument_id"],
    )
    if guard:
        guard_table(S.STG_INSTRUMENTS, dim)
    if synced:
        affected = tx.read(S.RAW_BARS_DAILY, raw_written).join(changed_raw, ["trade_date", "ticker"], "left_semi")
        # Resolved by ticker and date, as the join before has already brought those rows together.
        bars = staging.resolve_raw_sources(affected).join(dim.select("ticker", "instrument_id"), "ticker")
        changed = tx.stash(staging.changed_bars(tx.read(S.STG_BARS_DAILY, raw_written), bars), "changed_bars")
        years = sorted(r[0] for r in changed.select(period_of("trade_date", tx.period)).distinct().collect())
        restaged = changed.select("instrument_id", "trade_date")
        staged = tx.upsert_years(S.STG_BARS_DAILY, years, lambda old: replace_rows(old, changed, staging.BAR_KEY, S.OHLCV)) if years \
            else tx.read(S.STG_BARS_DAILY)
    else:
        staged_old = tx.read_or_empty(S.STG_BARS_DAILY)
        staged = tx.write(S.STG_BARS_DAILY, staging.stage_and_upsert(staged_old, raw, dim))
        restaged = years = None
    if guard:
        checked = tx.read(S.STG_BARS_DAILY, years) if restaged is not None else staged
        guard_table(S.STG_BARS_DAILY, checked, keys_by_construction=True)
    tx.meta[STAGING_FROM_RAW] = fingerprint(tx.tables[S.RAW_BARS_DAILY])
    tx.meta[STAGING_DIM] = fingerprint(tx.tables[S.STG_INSTRUMENTS])
    checks = staging_checks(staged, dim) | quality.staged_checks_of_periods(summarise_periods(tx, S.STG_BARS_DAILY, years), dim)
    if restaged is not None:
        checks["_restaged_keys"] = restaged
    return StepResult(staged, checks, years)


def staging_checks(staged: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The five staging reports plus the orphan-bar report."""
    return {
        "list_instruments": quality.list_instruments(dim),
        "staged_coverage": quality.staged_coverage(staged, dim),
        "staged_null_counts": quality.staged_null_counts(staged, dim),
        "staged_anomalies": quality.staged_anomalies(staged, dim),
        "staged_duplicates": quality.staged_duplicates(staged, dim),
        # Bars of instruments that left the dimension are kept and fed to the
        # marts, so orphans are reported rather than refused.
        "orphan_rows": quality.orphan_rows(staged, dim),
    }


def marts_step(tx: Transaction, staging_before: str | None = None, changed: DataFrame | None = None,
               dashboard: bool = False) -> StepResult:
    """Recompute both marts from staging; previous contents are discarded.

    The dashboard's table is written with them if ``dashboard`` is set or the
    warehouse already has one, so that it always matches the published marts.

    When the marts were built from the staging version ``staging_before``
    and ``changed`` lists the staging keys this load wrote, only the touched
    instruments are recomputed, from their earliest changed date on (same
    result).  The marts hold one row per staged bar with the staging key, so
    the staging guard already covers their key and required columns.  Staging
    taken over from elsewhere has not passed that guard and is checked here.
    """
    staged = tx.read(S.STG_BARS_DAILY)
    synced = (
        changed is not None and staging_before is not None
        and tx.meta.get(MARTS_FROM_STAGING) == staging_before
        and tx.view().partitioned(S.MART_MARKET_DATA) and tx.view().partitioned(S.MART_MARKET_METRICS)
    )
    if tx.meta.get(S.STAGED_PERIODS) != fingerprint(tx.tables.get(S.STG_BARS_DAILY)):
        guard_table(S.STG_BARS_DAILY, staged)
    data, mets, years = _refresh_marts(tx, changed) if synced else (*_write_marts(tx, staged), None)
    tx.meta[MARTS_FROM_STAGING] = fingerprint(tx.tables[S.STG_BARS_DAILY])
    dim = tx.read_or_empty(S.STG_INSTRUMENTS)
    if years is not None and tx.view().partitioned(S.DASHBOARD_FEED):
        # Its tickers and dates are those of the marts, so the same periods change.
        feed = reports.dashboard_feed(tx.read(S.MART_MARKET_METRICS, years), dim)
        tx.upsert_years(S.DASHBOARD_FEED, years, lambda old: feed)
    elif dashboard or tx.exists(S.DASHBOARD_FEED):
        tx.write(S.DASHBOARD_FEED, reports.dashboard_feed(mets, dim))
    return StepResult(mets, mart_checks(data, mets) | {"orphan_rows": quality.orphan_rows(staged, dim)}, years)


def mart_checks(data: DataFrame, mets: DataFrame) -> dict[str, DataFrame]:
    return {
        "mart_row_counts": quality.mart_row_counts(data, mets),
        "mart_date_range": quality.mart_date_range(mets),
        "preview_market_data": quality.preview_market_data(data),
        "preview_metrics": quality.preview_metrics(mets),
    }


# -- whole pipelines ---------------------------------------------------------------------


def publish(tx: Transaction, checks: dict[str, DataFrame]) -> tuple[Snapshot, dict[str, DataFrame]]:
    """Run the checks on what was written, then publish tables and check results together."""
    named = {name: df for name, df in checks.items() if not name.startswith("_")}
    tx.write_reports(named)
    snap = tx.commit()
    return snap, {name: snap.report(name) for name in named}


def load_raw_bars(wh: Warehouse, candles: DataFrame, load_runs: DataFrame) -> StepResult:
    """Run the loader and publish raw_bars_daily."""
    tx = wh.begin()
    snap, checks = publish(tx, load_raw_step(tx, candles, load_runs).checks)
    return StepResult(snap.read(S.RAW_BARS_DAILY), checks)


def build_staging(wh: Warehouse, exchange: str = S.DEFAULT_EXCHANGE, currency: str = S.DEFAULT_CURRENCY,
                  now=None) -> StepResult:
    """Load the staging layer from raw and publish stg_instruments and stg_bars_daily together."""
    tx = wh.begin()
    snap, checks = publish(tx, staging_step(tx, exchange, currency, now).checks)
    return StepResult(snap.read(S.STG_BARS_DAILY), checks)


def build_marts(wh: Warehouse) -> StepResult:
    """Recompute both marts from staging and publish them in one step."""
    tx = wh.begin()
    snap, checks = publish(tx, marts_step(tx).checks)
    return StepResult(snap.read(S.MART_MARKET_METRICS), checks)


def publish_dashboard_feed(wh: Warehouse) -> DataFrame:
    """Store the dashboard's serving table from the published metrics mart and dimension; returns it read back."""
    tx = wh.begin()
    tx.write(S.DASHBOARD_FEED, reports.dashboard_feed(tx.read(S.MART_MARKET_METRICS), tx.read(S.STG_INSTRUMENTS)))
    return tx.commit().read(S.DASHBOARD_FEED)


def full_rebuild(wh: Warehouse, candles: DataFrame, load_runs: DataFrame,
                 exchange: str = S.DEFAULT_EXCHANGE, currency: str = S.DEFAULT_CURRENCY, now=None,
                 on_write: Callable[[str], None] | None = None) -> StepResult:
    """Discard the warehouse and rebuild raw, staging and both marts from all landed candles.

    Drop, create, load, stage and build happen in one transaction: the new
    versions are written first and published together last, so a failed
    run leaves the previous warehouse readable.  Returns the metrics mart.
    """
    tx = wh.begin()
    tx.on_write = on_write
    for name in S.DROP_ORDER:
        tx.drop(name)
    for name in S.WAREHOUSE_TABLES:
        tx.create_empty(name)
    load = load_raw_step(tx, candles, load_runs)
    stage = staging_step(tx, exchange, currency, now)
    marts = marts_step(tx)
    snap, checks = publish(tx, {**load.checks, **stage.checks, **marts.checks})
    return StepResult(snap.read(S.MART_MARKET_METRICS), checks)


def incremental_load(wh: Warehouse, candles: DataFrame, load_runs: DataFrame,
                     exchange: str = S.DEFAULT_EXCHANGE, currency: str = S.DEFAULT_CURRENCY, now=None,
                     on_write: Callable[[str], None] | None = None, dashboard: bool = False) -> StepResult:
    """Add landed runs to the existing warehouse and refresh both marts; one publish.

    Raw is upserted (only the years the runs touch are rewritten), the
    dimension extended, staging upserted without deleting rows, and the marts
    recomputed.  On a warehouse this library keeps in step (staging built
    from the current raw, marts from the current staging) only what the load
    can change is restaged and recomputed: the written ticker-dates, the bars
    of new instruments, and each touched instrument from its earliest changed
    date on.  A warehouse of unknown lineage is restaged and recomputed in
    full.  Either way the result equals a full recompute.  ``dashboard``
    publishes the dashboard's table with the marts.
    """
    tx = wh.begin()
    tx.on_write = on_write
    for name in S.WAREHOUSE_TABLES:
        if not tx.exists(name):
            tx.create_empty(name)
    raw_before = fingerprint(tx.tables[S.RAW_BARS_DAILY])
    staging_before = fingerprint(tx.tables[S.STG_BARS_DAILY])
    load = load_raw_step(tx, candles, load_runs)
    synced = tx.meta.get(STAGING_FROM_RAW) == raw_before
    pairs = load.checks["_written_pairs"] if synced else None
    stage = staging_step(tx, exchange, currency, now, raw_before=raw_before, changed_raw=pairs, raw_written=load.written)
    marts = marts_step(tx, staging_before=staging_before, changed=stage.checks.pop("_restaged_keys", None),
                       dashboard=dashboard)
    snap, checks = publish(tx, {**load.checks, **stage.checks, **marts.checks})
    return StepResult(snap.read(S.MART_MARKET_METRICS), checks)


def load_tickers(wh: Warehouse, candles: DataFrame, tickers: str, start: str = S.DEFAULT_START, end=None,
                 source: str = "api", exchange: str = S.DEFAULT_EXCHANGE, currency: str = S.DEFAULT_CURRENCY,
                 now=None) -> StepResult:
    """Load a comma-separated ticker list and date range into the warehouse, without a run log; one publish.

    The latest fetch of each bar wins.  ``end`` defaults to the date of
    ``now``.  Staging and marts follow as in ``incremental_load``.  Checks
    include ``load_report``: fetched rows per listed ticker, zeros included.
    """
    if end is None:
        end = wh.spark.range(1).select(utc_date(ingest.clock(now)).alias("d")).first().d
    tx = wh.begin()
    for name in S.WAREHOUSE_TABLES:
        if not tx.exists(name):
            tx.create_empty(name)
    raw_before, staging_before = fingerprint(tx.tables[S.RAW_BARS_DAILY]), fingerprint(tx.tables[S.STG_BARS_DAILY])
    bars = tx.stash(ingest.listed_bars(candles, tickers, start, end, source, now), "listed_bars")
    periods = sorted(r[0] for r in bars.select(period_of("trade_date", tx.period)).distinct().collect())
    written = periods if tx.view().partitioned(S.RAW_BARS_DAILY) else None
    if periods:
        tx.upsert_years(S.RAW_BARS_DAILY, periods, lambda old: keyed_upsert(
            old, bars, ingest.RAW_KEY, ingest.RAW_VALUES, order=[F.col("fetched_at")]))
    listed = wh.spark.createDataFrame([(t,) for t in ingest.parse_ticker_list(tickers)], "ticker string")
    report = listed.join(bars.groupBy("ticker").agg(F.count("*").alias("n")), "ticker", "left")
    report = report.select("ticker", F.coalesce("n", F.lit(0)).alias("fetched_rows"))
    stage = staging_step(tx, exchange, currency, now, raw_before=raw_before, changed_raw=bars.select("ticker", "trade_date"),
                         raw_written=written)
    marts = marts_step(tx, staging_before=staging_before, changed=stage.checks.pop("_restaged_keys", None))
    coverage = quality.coverage_of_periods(summarise_periods(tx, S.RAW_BARS_DAILY, written))
    snap, checks = publish(tx, {"load_report": report, "raw_coverage": coverage, **stage.checks, **marts.checks})
    return StepResult(snap.read(S.MART_MARKET_METRICS), checks)


def raw_checks(raw: DataFrame) -> dict[str, DataFrame]:
    """The four raw-layer checks."""
    return {
        "raw_duplicates": quality.raw_duplicates(raw),
        "raw_null_counts": quality.raw_null_counts(raw),
        "raw_anomalies": quality.raw_anomalies(raw),
        "raw_coverage": quality.raw_coverage(raw),
    }


def run_reports(market_metrics: DataFrame, instruments: DataFrame) -> dict[str, DataFrame]:
    """The nine analysis reports (plus the NULL-skipping form of the worst returns)."""
    m, i = market_metrics, instruments
    return {
        "worst_returns": reports.worst_returns(m, i),
        "worst_returns_skip_nulls": reports.worst_returns(m, i, skip_nulls=True),
        "best_returns": reports.best_returns(m, i),
        "deepest_drawdowns": reports.deepest_drawdowns(m, i),
        "volume_spikes": reports.volume_spikes(m, i),
        "close_above_ma": reports.close_above_ma(m, i),
        "yearly_avg_return": reports.yearly_avg_return(m, i),
        "yearly_volatility": reports.yearly_volatility(m, i),
        "largest_drawdowns": reports.largest_drawdowns(m, i),
        "extreme_moves": reports.extreme_moves(m),
    }


__all__ = [
    "StepResult",
    "adopt_tables",
    "build_marts",
    "build_staging",
    "change_period",
    "drop_tables",
    "full_rebuild",
    "guard_table",
    "incremental_load",
    "init_tables",
    "load_raw_bars",
    "load_tickers",
    "publish_dashboard_feed",
    "raw_checks",
    "replace_marts",
    "run_reports",
    "union_reports",
]
