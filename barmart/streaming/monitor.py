"""Watching the candle feed: per hour of arrival, how much came in, and how much was late, repeated or incomplete.

Candles are grouped by the hour they were fetched in and by a bucket of their
hash.  The state of a group is the set of its different candles, each as a
128-bit hash with what is counted about it; buckets keep one busy hour from
gathering in one task.  The watermark drops the state of hours that no row may
still reach.  After every batch the changed groups' totals are appended to the
output folder together with the batch number, and ``feed_report`` takes the
latest of each.  A batch that runs again after a failure appends the same
totals again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart import schemas as S
from barmart.functions import nan_to_null, parse_trade_date, utc_date
from barmart.schemas import OHLCV

TOTALS = ("hour timestamp, bucket int, arrived long, candles long, late_candles long, incomplete_candles long, "
          "oldest_trade_date date, batch long")


def feed_totals(candles: DataFrame, delay: str, buckets: int = 64) -> DataFrame:
    """Totals by hour and bucket of a stream (or table) of candles; rows may come ``delay`` after the latest one seen."""
    columns = [f.name for f in S.CANDLE_SCHEMA.fields]
    # A hash skips NULLs, so it also takes which columns are NULL.
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    day = parse_trade_date("begin")
    filled = [nan_to_null(c) if c != "volume" else F.col(c) for c in OHLCV]
    candle = F.struct(
        F.xxhash64(missing, *columns).alias("h1"), F.xxhash64(*columns, missing).alias("h2"), day.alias("day"),
        (day < utc_date("fetched_at")).alias("late"), F.greatest(*[c.isNull() for c in filled]).alias("incomplete"))
    rows = candles.withWatermark("fetched_at", delay).select("fetched_at", candle.alias("candle"))
    grouped = rows.groupBy(F.window("fetched_at", "1 hour").alias("hour"), F.pmod("candle.h1", F.lit(buckets)).cast("int").alias("bucket"))
    found = grouped.agg(F.count("*").alias("arrived"), F.collect_set("candle").alias("seen"))
    return found.select(
        F.col("hour.start").alias("hour"), "bucket", "arrived", F.size("seen").cast("long").alias("candles"),
        F.size(F.filter("seen", lambda c: c["late"])).cast("long").alias("late_candles"),
        F.size(F.filter("seen", lambda c: c["incomplete"])).cast("long").alias("incomplete_candles"),
        F.array_min("seen.day").alias("oldest_trade_date"),
    )


def start_feed_monitor(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_location: str, delay: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start watching the Parquet files that land in ``landing_dir`` (a folder or a pattern); returns the ``StreamingQuery``.

    ``delay`` says how far a candle's fetch time may lie behind the latest one
    seen; later ones are left out.  ``output_dir`` belongs to one checkpoint.
    """
    reader = spark.readStream.schema(S.CANDLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(output_dir)

    writer = feed_totals(reader.parquet(landing_dir), delay).writeStream.outputMode("update").foreachBatch(append)
    writer = writer.option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def feed_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per hour with a candle, from the latest totals of each group.

    ``candles`` counts different candles and ``repeated_rows`` the rows beyond
    them.  Late ones have a trade date before the day of the fetch, and
    incomplete ones lack a price or the volume.
    """
    totals = spark.read.schema(TOTALS).parquet(output_dir)
    latest = totals.groupBy("hour", "bucket").agg(F.max_by(F.struct(*totals.columns[2:-1]), "batch").alias("now")).select("hour", "now.*")
    sums = {c: F.sum(c).alias(c) for c in ("candles", "late_candles", "incomplete_candles")}
    return latest.groupBy("hour").agg(
        sums["candles"], F.sum(F.col("arrived") - F.col("candles")).alias("repeated_rows"), sums["late_candles"], sums["incomplete_candles"],
        F.min("oldest_trade_date").alias("oldest_trade_date"))
