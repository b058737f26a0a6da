"""Command-line runner: ``python -m barmart <command> ...`` (or through ``spark-submit``).

Commands
  full-rebuild   ROOT CANDLES RUNS   rebuild the warehouse at ROOT from landed candles and the run log
  incremental    ROOT CANDLES RUNS   add landed runs to the warehouse at ROOT
  load           ROOT CANDLES        add the candles of --tickers between --start and --end, without a run log
  checks         ROOT                print the stored check results of the latest loads
  raw-checks     ROOT                print the four raw-layer checks
  reports        ROOT                print the analysis reports over the published marts
  dashboard      ROOT                store the dashboard's serving table from the published marts

Reports are printed whole, tab-separated; --rows limits each.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from barmart import schemas as S
from barmart.plans import pipelines
from barmart.sources import Warehouse, read_candles, read_load_runs


def print_report(name: str, df: DataFrame, rows: int | None) -> None:
    """Print a report with a header line, fetching one partition at a time."""
    print(f"== {name}")
    print("\t".join(df.columns))
    for row in (df if rows is None else df.limit(rows)).toLocalIterator():
        print("\t".join("NULL" if value is None else str(value) for value in row))


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="barmart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("command", choices=["full-rebuild", "incremental", "load", "checks", "raw-checks", "reports", "dashboard"])
    ap.add_argument("root", help="warehouse root (a shared folder)")
    ap.add_argument("candles", nargs="?", help="landed candle files")
    ap.add_argument("runs", nargs="?", help="loader run log (Parquet)")
    ap.add_argument("--format", default="parquet", help="candle file format: parquet, json or csv")
    ap.add_argument("--tickers", help="load: comma-separated tickers")
    ap.add_argument("--start", default=S.DEFAULT_START, help="load: first trade date (default: %(default)s)")
    ap.add_argument("--end", help="load: last trade date (default: today)")
    ap.add_argument("--source", default="api", help="load: source label of the bars (default: %(default)s)")
    ap.add_argument("--exchange", default=S.DEFAULT_EXCHANGE)
    ap.add_argument("--currency", default=S.DEFAULT_CURRENCY)
    ap.add_argument("--rows", type=int, help="rows shown per report (default: all)")
    ap.add_argument("--period", choices=["year", "month"],
                    help="storage period of dated tables, fixed by the first load (default: year)")
    args = ap.parse_args(argv)
    if args.command in ("full-rebuild", "incremental") and not (args.candles and args.runs):
        ap.error("CANDLES and RUNS are required")
    if args.command == "load" and not (args.candles and args.tickers):
        ap.error("CANDLES and --tickers are required")

    spark = SparkSession.builder.appName(f"barmart {args.command}").getOrCreate()
    wh = Warehouse(spark, args.root, period=args.period)
    market = {"exchange": args.exchange, "currency": args.currency}
    if args.command in ("full-rebuild", "incremental"):
        step = pipelines.full_rebuild if args.command == "full-rebuild" else pipelines.incremental_load
        named = step(wh, read_candles(spark, args.candles, args.format), read_load_runs(spark, args.runs), **market).checks
    elif args.command == "load":
        named = pipelines.load_tickers(wh, read_candles(spark, args.candles, args.format), args.tickers, args.start,
                                       args.end, args.source, **market).checks
    elif args.command == "checks":
        snap = wh.snapshot()
        named = {name: snap.report(name) for name in sorted(snap.reports)}
    elif args.command == "raw-checks":
        named = pipelines.raw_checks(wh.read(S.RAW_BARS_DAILY))
    elif args.command == "reports":
        snap = wh.snapshot()
        named = pipelines.run_reports(snap.read(S.MART_MARKET_METRICS), snap.read(S.STG_INSTRUMENTS))
    else:
        pipelines.publish_dashboard_feed(wh)
        named = {}
    for name, df in named.items():
        print_report(name, df, args.rows)


if __name__ == "__main__":
    main()
