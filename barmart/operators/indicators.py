"""Indicators of each instrument's series that fixed row frames can't express.

All shuffle the bars once by instrument.  As in ``metrics``, a window
partition holds one instrument's series, at most one row per trading day.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions import ratio_minus_one, safe_divide
from barmart.operators.metrics import DATE, KEY, daily_return
from barmart.operators.reports import with_ticker

_BEFORE = Window.unboundedPreceding


def _carry(ends: Column, factor: float) -> Column:
    """The average after some whole blocks, each acting as ``a * factor + end``."""
    return F.aggregate(ends, F.lit(0.0), lambda a, end: a * factor + end)


def running_averages(rows: DataFrame, step: Column, averages: Mapping[str, tuple[Column, float]]) -> DataFrame:
    """Exponential running averages: each starts as its first value, each further value ``x`` adds ``w * (x - average)``.

    ``averages`` maps a new column to its value and weight ``w``, 0 < w < 1.
    ``step`` numbers the steps of each series from 0 and a value counts at the
    row where its step begins; later rows of a step have NULL values and
    repeat the average.  All values of one average start with the same step.

    An average is linear in the one before, so a stretch of steps acts on it
    as a pair: a factor and a summand.  The summands of short blocks are
    ordinary running sums of values scaled by powers of ``1 - w``, and only
    one pair per finished block is carried on.
    """
    slowest = max(w for _, w in averages.values())
    # Scaled values stay below 1e60, far from the largest double.
    size = max(1, min(256, int(-60 / math.log10(1 - slowest))))
    out = rows.withColumn("_step", step)
    out = out.withColumns({"_block": F.floor(F.col("_step") / size), "_place": F.col("_step") % size})
    series = Window.partitionBy(KEY).orderBy("_block", DATE)
    block = Window.partitionBy(KEY, "_block").orderBy(DATE).rowsBetween(_BEFORE, 0)
    started = Window.partitionBy(KEY).orderBy(DATE).rowsBetween(_BEFORE, -1)
    first = {n: F.count(x).over(started) == 0 for n, (x, _) in averages.items()}
    out = out.withColumns({f"_x_{n}": x * F.when(first[n], 1.0).otherwise(w) for n, (x, w) in averages.items()})
    out = out.withColumns({
        f"_sum_{n}": F.sum(F.col(f"_x_{n}") * F.pow(F.lit(1 - w), -F.col("_place"))).over(block) * F.pow(F.lit(1 - w), "_place")
        for n, (_, w) in averages.items()
    })
    # The first row of a block's last step holds the block's summand.
    last = (F.col("_place") == size - 1) & F.coalesce(F.lag("_step").over(series) != F.col("_step"), F.lit(True))
    out = out.withColumn("_last", last)
    for n, (_, w) in averages.items():
        ends = F.collect_list(F.when(F.col("_last"), F.coalesce(f"_sum_{n}", F.lit(0.0)))).over(series.rowsBetween(_BEFORE, 0))
        carried = _carry(F.slice(ends, 1, F.col("_block").cast("int")), (1 - w) ** size)
        out = out.withColumn(n, F.coalesce(f"_sum_{n}", F.lit(0.0)) + carried * F.pow(F.lit(1 - w), F.col("_place") + 1))
    return out.select(*rows.columns, *averages)


def trend_indicators(staged: DataFrame, spans: Sequence[int] = (12, 26), strength: int = 14) -> DataFrame:
    """Exponential moving averages of close, and the relative strength index, for every staged bar.

    ``ema_n`` has the weight 2 / (n + 1).  ``rsi_n`` is the share of gains in
    the running averages (weight 1 / n) of gains and losses between successive
    closes, in percent; NULL before the first change and while both are 0.
    A row without a close repeats the results before it.
    """
    series = Window.partitionBy(KEY).orderBy(DATE)
    bars = staged.select(KEY, DATE, "close").withColumns({
        "_seen": F.count("close").over(series.rowsBetween(_BEFORE, 0)),
        "_change": F.col("close") - F.last("close", ignorenulls=True).over(series.rowsBetween(_BEFORE, -1)),
    })
    change = F.col("_change")
    averages = {f"ema_{n}": (F.col("close"), 2 / (n + 1)) for n in spans}
    averages["_gain"] = (F.when(change > 0, change).when(change <= 0, 0.0), 1 / strength)
    averages["_loss"] = (F.when(change < 0, -change).when(change >= 0, 0.0), 1 / strength)
    found = running_averages(bars, F.greatest(F.col("_seen") - 1, F.lit(0)), averages)
    rsi = safe_divide(100 * F.col("_gain"), F.col("_gain") + F.col("_loss"))
    return found.select(
        KEY, DATE, *[F.when(F.col("_seen") > 0, F.col(f"ema_{n}")).alias(f"ema_{n}") for n in spans],
        F.when(F.col("_seen") > 1, rsi).alias(f"rsi_{strength}"),
    )


def trailing_returns(staged: DataFrame) -> DataFrame:
    """Return of every staged bar over the past month, the past year and the year so far.

    The base is the latest close on or before the same day a month or a year
    earlier (the month's last day if it has no such day), or before the
    current year, however old; NULL without one or for a base of 0.
    """
    def back(interval: str) -> Column:
        return F.expr(f"last_value(close) IGNORE NULLS OVER (PARTITION BY {KEY} ORDER BY {DATE} "
                      f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {interval} PRECEDING)")

    earlier_years = Window.partitionBy(KEY).orderBy(F.year(DATE)).rangeBetween(_BEFORE, -1)
    latest = F.max(F.when(F.col("close").isNotNull(), F.struct(DATE, "close"))).over(earlier_years)
    based = staged.select(KEY, DATE, "close", back("'1' MONTH").alias("month"), back("'1' YEAR").alias("year"))
    based = based.withColumn("ytd", latest["close"])
    names = {"return_1m": "month", "return_1y": "year", "return_ytd": "ytd"}
    return based.select(KEY, DATE, *[safe_divide(F.col("close") - F.col(b), F.col(b)).alias(n) for n, b in names.items()])


def move_patterns(staged: DataFrame, instruments: DataFrame, patterns: Sequence[str] = ("DDDU", "UUUD", "DUDUD")) -> DataFrame:
    """Every row that completes one of the ``patterns`` of rises (U) and falls (D), with the return that followed.

    Successive rows of an instrument match the letters in order; a return of 0
    or NULL matches neither.  Occurrences may overlap.  ``pattern_return`` runs
    from the close before the first matching row to the last one's.
    """
    if not patterns or any(not p or set(p) - set("UD") for p in patterns):
        raise ValueError("patterns must consist of the letters U and D")
    series, longest = Window.partitionBy(KEY).orderBy(DATE), max(map(len, patterns))
    moved = daily_return(staged.select(KEY, DATE, "close"))
    moved = moved.withColumn("move", F.when(F.col("return") > 0, "U").when(F.col("return") < 0, "D").otherwise("-"))
    recent = F.concat(*[F.lag("move", k, "-").over(series) for k in range(longest - 1, 0, -1)], F.col("move"))
    each = [
        F.when(F.endswith(F.col("recent"), F.lit(p)), F.struct(
            F.lit(p).alias("pattern"), F.lag(DATE, len(p) - 1).over(series).alias("start_date"), F.lag("close", len(p)).over(series).alias("base")))
        for p in dict.fromkeys(patterns)
    ]
    found = moved.withColumn("recent", recent).select(
        KEY, F.col(DATE).alias("end_date"), "close", F.lead("return").over(series).alias("next_return"), F.array_compact(F.array(*each)).alias("found"))
    found = found.where(F.size("found") > 0).select(KEY, "end_date", "close", "next_return", F.inline("found"))
    return with_ticker(found, instruments).select(
        "ticker", "pattern", "start_date", "end_date", ratio_minus_one("close", "base").alias("pattern_return"), "next_return")
