"""Views of the whole market: breadth, loss risk, worst days and trading activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions import safe_divide
from barmart.operators.metrics import DATE, KEY, daily_return
from barmart.operators.reports import with_ticker


def market_breadth(staged: DataFrame) -> DataFrame:
    """For each trading day, how many instruments rose, fell, stayed or were in a slump.

    An instrument is listed from its first to its last bar, also on days
    without one, and in a slump while its latest close is below its highest
    so far.  Each span counts where it starts and where it ends, and a running
    sum over the calendar gives the spans that hold a day, so no span is
    expanded.  The calendar has one row per day, however many instruments
    there are.
    """
    series = Window.partitionBy(KEY).orderBy(DATE)
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    rows = daily_return(staged.select(KEY, DATE, "close"))
    low = F.coalesce(F.last("close", ignorenulls=True).over(so_far) < F.max("close").over(so_far), F.lit(False)).cast("int")
    rows = rows.withColumn("slump", low).select(
        DATE, "return", "slump", F.lag("slump", 1, 0).over(series).alias("before"),
        F.lag(DATE).over(series).isNull().cast("int").alias("first"), F.lead(DATE).over(series).isNull().alias("final"))
    day = F.struct(
        F.col(DATE), F.lit(1).alias("bars"), F.col("first").alias("listed"), (F.col("slump") - F.col("before")).alias("in_slump"), F.col("return"))
    gone = F.struct(
        F.date_add(DATE, 1).alias(DATE), F.lit(0).alias("bars"), F.lit(-1).alias("listed"), (-F.col("slump")).alias("in_slump"),
        F.lit(None).cast("double").alias("return"))
    changes = rows.select(F.inline(F.when(F.col("final"), F.array(day, gone)).otherwise(F.array(day))))
    days = changes.groupBy(DATE).agg(
        F.sum("bars").alias("bars"), F.sum("listed").alias("listed"), F.sum("in_slump").alias("in_slump"),
        F.count_if(F.col("return") > 0).alias("advancing"), F.count_if(F.col("return") < 0).alias("declining"),
        F.count_if(F.col("return") == 0).alias("unchanged"))
    calendar = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({c: F.sum(c).over(calendar) for c in ("listed", "in_slump")}).where("bars > 0")
    return days.select(DATE, "listed", "advancing", "declining", "unchanged", "in_slump", safe_divide("in_slump", "listed").alias("share_in_slump"))


def return_quantiles(staged: DataFrame, instruments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of daily returns per ticker and year, per ticker, per year and for the whole market.

    A column is NULL where a total runs over all its values.  Every quantile
    is one of the group's returns, and its rank is off by at most a share of
    1 / ``accuracy``.  Each task summarises its rows in small sketches, which
    are merged, so that even the grand total sorts nothing.
    """
    shares = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    returns = with_ticker(daily_return(staged.select(KEY, DATE, "close")).where(F.col("return").isNotNull()), instruments)
    returns = returns.select("ticker", F.date_format(DATE, "yyyy").alias("year"), "return")
    ticker, year = F.col("ticker"), F.col("year")
    found = returns.groupingSets([[ticker, year], [ticker], [year], []], ticker, year).agg(
        F.count("*").alias("days"), F.percentile_approx("return", list(shares.values()), accuracy).alias("q"))
    return found.where("days > 0").select("ticker", "year", "days", *[F.col("q")[k].alias(n) for k, n in enumerate(shares)])


def worst_day_recoveries(staged: DataFrame, instruments: DataFrame, places: int = 5, ahead: Sequence[int] = (5, 20)) -> DataFrame:
    """Each ticker's worst days, the returns after them and the date on which the loss was made good.

    ``recovered_on`` is the first later date whose close is at least the one
    before the worst day.  Later closes are found by row, NULLs included.
    """
    series = Window.partitionBy(KEY).orderBy(DATE)
    rows = daily_return(staged.select(KEY, DATE, "close"))
    later = {f"return_next_{n}": safe_divide(F.lead("close", n).over(series) - F.col("close"), F.col("close")) for n in ahead}
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("return", DATE)).alias("place")
    worst = rows.withColumns(later).where(F.col("return").isNotNull()).select("*", rank).where(F.col("place") <= places)
    # A handful of rows per instrument meet its own bars only.
    bars = staged.select(KEY, F.col(DATE).alias("day"), F.col("close").alias("then"))
    back = worst.join(bars, KEY).where((F.col("day") > F.col(DATE)) & (F.col("then") >= F.col("prev_close")))
    back = back.groupBy(KEY, "place").agg(F.min("day").alias("recovered_on"))
    return with_ticker(worst.join(back, [KEY, "place"], "left"), instruments).select("ticker", "place", DATE, "return", *later, "recovered_on")


def activity_totals(staged: DataFrame, instruments: DataFrame) -> DataFrame:
    """Instruments, bars, volume and turnover by exchange and year, with subtotals and a grand total.

    ``level`` names the grouping, which tells a subtotal's NULL from that of
    bars whose instrument is missing from the dimension.  Bars are added up by
    instrument and year before they meet the dimension.
    """
    years = staged.groupBy(KEY, F.date_format(DATE, "yyyy").alias("year")).agg(
        F.count("*").alias("bars"), F.sum("volume").alias("volume"), F.sum(F.col("close") * F.col("volume")).alias("turnover"))
    rows = years.join(instruments.select(KEY, "exchange"), KEY, "left")
    exchange, year = F.col("exchange"), F.col("year")
    level = F.element_at(F.array(*map(F.lit, ["exchange_year", "exchange", "year", "total"])), (F.grouping_id() + 1).cast("int"))
    found = rows.groupingSets([[exchange, year], [exchange], [year], []], exchange, year).agg(
        level.alias("level"), F.count_distinct(KEY).alias("instruments"), F.sum("bars").alias("bars"),
        F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"))
    return found.where("bars > 0").select("level", "exchange", "year", "instruments", "bars", "volume", "turnover")
