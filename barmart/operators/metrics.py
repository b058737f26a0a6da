"""Per-instrument time-series metrics over staged daily bars.

Every metric is a window function over ``Window.partitionBy(key).orderBy(date)``
with frames that count rows, not days.  All of them share that one
partitioning and ordering, so Spark plans the whole metrics mart as a single
Exchange (hash on the instrument) and a single Sort, followed by the Window
operators.  A window partition holds one instrument's series, which is at most
one row per trading day of the covered span, so no partition grows with the
number of instruments.

Rules kept on purpose (they match the warehouse's published definitions):

* frames have no warm-up: a 50-row mean on the first row is that row's value;
* ``prev_close`` is the previous row's close even across calendar gaps and
  even when it is NULL (NULLs are not skipped);
* a NULL operand or a zero divisor gives NULL, never an error or infinity;
* volatility is the population standard deviation, not annualised;
* the cumulative baseline is the earliest row's close, even when NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions import ratio_minus_one, safe_divide
from barmart.operators.numbering import number_rows

KEY = "instrument_id"
DATE = "trade_date"


def _window(key: str, date: str):
    return Window.partitionBy(key).orderBy(date)


def _last_rows(key: str, date: str, n: int):
    """Frame of the current row and up to ``n - 1`` earlier rows."""
    return _window(key, date).rowsBetween(-(n - 1), Window.currentRow)


def _so_far(key: str, date: str):
    return _window(key, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def market_data(bars: DataFrame, key: str = KEY, date: str = DATE, value: str = "close") -> DataFrame:
    """Every bar with ``prev_close``: the close of the same instrument's previous row."""
    return bars.withColumn("prev_close", F.lag(value).over(_window(key, date)))


def with_prev_close(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    return df if _has(df, "prev_close") else market_data(df, key, date)


def first_close(df: DataFrame, key: str = KEY, date: str = DATE, value: str = "close") -> DataFrame:
    """Close of the instrument's earliest row on every row, even when that close is NULL."""
    return df.withColumn("first_close", F.first(value, ignorenulls=False).over(_so_far(key, date)))


def return_expr(close: str = "close", prev: str = "prev_close") -> Column:
    """(close - prev) / prev, difference over divisor; NULL when prev is NULL or 0."""
    return safe_divide(F.col(close) - F.col(prev), F.col(prev))


def daily_return(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Simple daily return against the previous row's close."""
    df = with_prev_close(df, key, date)
    return df.withColumn("return", return_expr())


def with_return(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    return df if _has(df, "return") else daily_return(df, key, date)


def log_return_expr(close: str = "close", prev: str = "prev_close") -> Column:
    """ln(close / prev); NULL when the ratio is NULL, zero or negative."""
    ratio = safe_divide(F.col(close), F.col(prev))
    return F.when(ratio > 0, F.ln(ratio))


def log_return(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    df = with_prev_close(df, key, date)
    return df.withColumn("log_return", log_return_expr())


def rolling_mean_return(df: DataFrame, ns=(20, 50), key: str = KEY, date: str = DATE) -> DataFrame:
    """Mean of the non-NULL returns over the last ``n`` rows, for each ``n``."""
    df = with_return(df, key, date)
    return df.select(
        "*", *[F.avg("return").over(_last_rows(key, date, n)).alias(f"mean_return_{n}") for n in ns]
    )


def rolling_mean_sq_return(df: DataFrame, ns=(20, 50), key: str = KEY, date: str = DATE) -> DataFrame:
    """Mean of the squared non-NULL returns over the last ``n`` rows, for each ``n``."""
    df = with_return(df, key, date)
    sq = F.col("return") * F.col("return")
    return df.select("*", *[F.avg(sq).over(_last_rows(key, date, n)).alias(f"mean_sq_return_{n}") for n in ns])


def volatility_expr(n: int, key: str = KEY, date: str = DATE) -> Column:
    """Population standard deviation of the non-NULL returns in the last ``n`` rows."""
    return F.stddev_pop("return").over(_last_rows(key, date, n))


def volatility(df: DataFrame, n: int, key: str = KEY, date: str = DATE) -> DataFrame:
    df = with_return(df, key, date)
    return df.withColumn(f"volatility_{n}", volatility_expr(n, key, date))


def volatility_20(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    return volatility(df, 20, key, date)


def volatility_50(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    return volatility(df, 50, key, date)


def cumulative_return(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """close / first_close - 1; NULL for the whole series when the first close is NULL or 0."""
    if not _has(df, "first_close"):
        df = first_close(df, key, date)
    return df.withColumn("cumulative_return", ratio_minus_one("close", "first_close"))


def moving_average(df: DataFrame, n: int, value: str = "close", name: str | None = None,
                   key: str = KEY, date: str = DATE) -> DataFrame:
    """Mean of the non-NULL values over the current row and up to ``n - 1`` earlier rows."""
    return df.withColumn(name or f"ma_{n}", F.avg(value).over(_last_rows(key, date, n)))


def ma_20(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    return moving_average(df, 20, key=key, date=date)


def ma_50(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    return moving_average(df, 50, key=key, date=date)


def avg_volume_20(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Mean volume over the last 20 rows, current day included, as a double."""
    return moving_average(df, 20, value="volume", name="avg_volume_20", key=key, date=date)


def volume_ratio_20(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """volume / avg_volume_20; NULL when the volume or the average is NULL or the average is 0."""
    if not _has(df, "avg_volume_20"):
        df = avg_volume_20(df, key, date)
    return df.withColumn("volume_ratio_20", safe_divide("volume", "avg_volume_20"))


def rolling_max_close(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Highest non-NULL close so far (the frame is unbounded despite the name)."""
    return df.withColumn("rolling_max_close", F.max("close").over(_so_far(key, date)))


def drawdown(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """close / rolling_max_close - 1, a fraction that is at most 0 for positive prices."""
    if not _has(df, "rolling_max_close"):
        df = rolling_max_close(df, key, date)
    return df.withColumn("drawdown", ratio_minus_one("close", "rolling_max_close"))


def market_metrics(bars: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """The 14-column metrics mart, one row per input bar (orphans included).

    ``bars`` needs ``key``, ``date``, ``close`` and ``volume``; a
    ``prev_close`` column is reused when present.  ``return`` is computed
    once, before all frames, so that one pass over each frame serves every
    metric in it.
    """
    w20 = _last_rows(key, date, 20)
    w50 = _last_rows(key, date, 50)
    so_far = _so_far(key, date)
    base = with_prev_close(bars.select(key, date, "close", "volume",
                                       *(["prev_close"] if _has(bars, "prev_close") else [])), key, date)
    returns = base.select(key, date, "close", "volume", return_expr().alias("return"), log_return_expr().alias("log_return"))
    framed = returns.select(
        key, date, "close", "volume", "return", "log_return",
        F.stddev_pop("return").over(w20).alias("volatility_20"),
        F.stddev_pop("return").over(w50).alias("volatility_50"),
        F.first("close", ignorenulls=False).over(so_far).alias("first_close"),
        F.avg("close").over(w20).alias("ma_20"),
        F.avg("close").over(w50).alias("ma_50"),
        F.avg("volume").over(w20).alias("avg_volume_20"),
        F.max("close").over(so_far).alias("rolling_max_close"),
    )
    return framed.select(
        key, date, "close", "return", "log_return", "volatility_20", "volatility_50",
        ratio_minus_one("close", "first_close").alias("cumulative_return"),
        "ma_20", "ma_50", "avg_volume_20",
        safe_divide("volume", "avg_volume_20").alias("volume_ratio_20"),
        "rolling_max_close",
        ratio_minus_one("close", "rolling_max_close").alias("drawdown"),
    )


def ma_crossover(df: DataFrame, n: int = 20, key: str = KEY, date: str = DATE) -> DataFrame:
    """Rows where the close crosses above its ``n``-row moving average.

    A crossing needs close > ma on this row and, on the previous row of the
    same instrument, a non-NULL close and average with close <= ma.  The
    first row is never a crossing and a NULL close breaks the comparison.
    """
    ma = f"ma_{n}"
    if not _has(df, ma):
        df = moving_average(df, n, key=key, date=date)
    w = _window(key, date)
    flagged = df.select("*", F.lag("close").over(w).alias("_pc"), F.lag(ma).over(w).alias("_pm"))
    crossing = (
        (F.col("close") > F.col(ma)) & F.col("_pc").isNotNull() & F.col("_pm").isNotNull()
        & (F.col("_pc") <= F.col("_pm"))
    )
    return flagged.where(crossing).drop("_pc", "_pm")


def ma_crossover_below(df: DataFrame, n: int = 20, key: str = KEY, date: str = DATE) -> DataFrame:
    """Rows where the close crosses below its ``n``-row moving average.

    A crossing needs close < ma on this row and close >= ma on the previous
    row of the same instrument.  Values that differ by less than 1e-12 of the
    average count as equal, so that rounding makes no crossing.
    """
    ma = f"ma_{n}"
    if not _has(df, ma):
        df = moving_average(df, n, key=key, date=date)
    below = F.col(ma) - F.col("close") >= F.abs(F.col(ma)) * 1e-12
    below = below & (F.col("close") != F.col(ma))
    flagged = df.select("*", below.alias("_below")).select("*", F.lag("_below").over(_window(key, date)).alias("_before"))
    return flagged.where(F.col("_below") & ~F.col("_before")).drop("_below", "_before")


def missing_dates(bars: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Trading dates inside each instrument's span on which it has no bar.

    Trading dates are the distinct dates of all bars, numbered in order.
    Each bar takes its date's number (a broadcast join: the calendar has at
    most one row per calendar day of the covered span, however many
    instruments there are); consecutive bars of an instrument whose numbers
    differ by more than one enclose missing dates, and only those gaps are
    expanded.  The work grows with the bars plus the missing dates, not
    with the calendar length of each span.
    """
    present = bars.select(key, date)
    calendar = number_rows(present.select(date).distinct(), [date], "_idx", 0)
    indexed = present.join(F.broadcast(calendar), date)
    prev = F.lag("_idx").over(Window.partitionBy(key).orderBy("_idx"))
    steps = indexed.select(key, "_idx", prev.alias("_prev"))
    gaps = steps.where(F.col("_idx") - F.col("_prev") > 1)
    missing = gaps.select(key, F.explode(F.sequence(F.col("_prev") + 1, F.col("_idx") - 1)).alias("_idx"))
    return missing.join(F.broadcast(calendar), "_idx").select(key, date)


CONTEXT_ROWS = 50  # the 50-row volatility needs 50 returns, hence 50 earlier closes


def last_rows(bars: DataFrame, before: DataFrame, n: int = CONTEXT_ROWS, key: str = KEY, date: str = DATE) -> DataFrame:
    """The last ``n`` bars of each instrument dated before its ``_from`` date in ``before``."""
    w = Window.partitionBy(key).orderBy(F.desc(date))
    earlier = bars.join(before.select(key, "_from"), key).where(F.col(date) < F.col("_from")).drop("_from")
    return earlier.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def metrics_from(context: DataFrame, rows: DataFrame, anchors: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Metrics of ``rows``, given each instrument's ``context`` (its last 50 earlier bars).

    Every frame of a metric reaches at most 50 rows back, so the context
    gives the same values as the whole history would, except for the two
    whole-history anchors, taken from ``anchors``: ``first_close`` (the
    close of the instrument's earliest bar) and ``peak_before`` (its highest
    close before the context ends, NULL when there is none).
    """
    cols = [key, date, "close", "volume"]
    m = market_metrics(context.select(*cols).unionByName(rows.select(*cols)), key, date)
    m = m.join(rows.select(key, date), [key, date], "left_semi")
    return _anchored(m.join(anchors.select(key, "first_close", "peak_before"), key, "left"))


def metrics_since(bars: DataFrame, starts: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Metrics of each instrument's bars from its ``_from`` date in ``starts`` on.

    ``bars`` reach at least ``CONTEXT_ROWS`` bars further back.  ``starts``
    also holds what lies before them, as ``anchors`` of ``metrics_from`` does.
    It has one row per instrument, so no bars are shuffled to pick the rows.
    """
    m = market_metrics(bars, key, date).join(starts.select(key, "_from", "first_close", "peak_before"), key)
    return _anchored(m.where(F.col(date) >= F.col("_from")).drop("_from"))


def _anchored(m: DataFrame) -> DataFrame:
    """Metrics over part of a history, corrected by its ``first_close`` and ``peak_before``."""
    m = m.withColumn("rolling_max_close", F.greatest("peak_before", "rolling_max_close"))
    m = m.withColumn("cumulative_return", ratio_minus_one("close", "first_close"))
    m = m.withColumn("drawdown", ratio_minus_one("close", "rolling_max_close"))
    return m.drop("first_close", "peak_before")
