"""Summaries of each instrument's price series: slumps and period bars.

Both shuffle the staged bars once by instrument (period bars after a partial
aggregation) and match the few resulting rows to the dimension for their
ticker; bars of instruments missing from it drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions import ratio_minus_one, safe_divide
from barmart.operators.reports import with_ticker


def drawdown_episodes(staged: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every slump once: from the peak before it through its lowest close to the recovery.

    A slump is a longest run of rows whose close is below the highest close so
    far; rows without a close are ignored.  ``recovery_date`` is NULL while the
    slump lasts, and ``depth`` is NULL for a peak of 0.
    """
    series = Window.partitionBy("instrument_id").orderBy("trade_date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = staged.where(F.col("close").isNotNull()).select("instrument_id", "trade_date", "close")
    below = F.col("close") < F.col("highest")
    marked = bars.withColumn("highest", F.max("close").over(so_far)).withColumn("below", below)
    # Each row at a new or equal high opens a group; the rows below it that follow are its slump.
    grouped = marked.withColumn("high", F.sum(F.when(F.col("below"), 0).otherwise(1)).over(so_far))
    low = F.min(F.when(F.col("below"), F.struct("close", "trade_date")))
    groups = grouped.groupBy("instrument_id", "high").agg(
        F.min("trade_date").alias("peak_date"), F.max("close").alias("peak_close"), low.alias("low"),
        F.count_if("below").alias("bars_below"),
    )
    next_high = F.lead("peak_date").over(Window.partitionBy("instrument_id").orderBy("high"))
    slumps = groups.withColumn("recovery_date", next_high).where(F.col("bars_below") > 0)
    return with_ticker(slumps, instruments).select(
        "ticker", "peak_date", "peak_close", F.col("low.trade_date").alias("trough_date"),
        F.col("low.close").alias("trough_close"), "recovery_date",
        ratio_minus_one("low.close", "peak_close").alias("depth"), "bars_below",
    )


def period_bars(staged: DataFrame, instruments: DataFrame, periods=("week", "month", "year")) -> DataFrame:
    """Weekly, monthly and yearly bars with the return against the instrument's previous bar of that kind.

    Weeks start on Monday.  NULL prices and volumes are skipped, periods
    without a staged row give none, and ``bars`` counts all staged rows.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in periods])
    rows = staged.select("*", F.inline(starts))
    rolled = rows.groupBy("instrument_id", "period", "period_start").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("trade_date"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("trade_date"))).alias("close"),
        F.sum("volume").alias("volume"), F.count("*").alias("bars"),
    )
    previous = F.lag("close").over(Window.partitionBy("instrument_id", "period").orderBy("period_start"))
    compared = rolled.withColumn("previous", previous)
    return with_ticker(compared, instruments).select(
        "ticker", "period", "period_start", "open", "high", "low", "close", "volume", "bars",
        safe_divide(F.col("close") - F.col("previous"), F.col("previous")).alias("return"),
    )
