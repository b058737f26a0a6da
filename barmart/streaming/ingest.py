"""Streaming ingest: landed candle files applied as incremental loads, batch by batch.

Files arrive in any order and any batch sizes, but the warehouse must end up
as if everything had been loaded at once, where run order decides which
write wins.  Raw rows do not carry their run, so the stream keeps a state
table, ``stream_raw_writes``: for every raw key it has written, the winning
write with its run start, run id and fetch time.  Each micro-batch shrinks to
the last write of each key and merges those into that state with the same last-write-wins rule as the loader, so
a late-landing older run loses to a newer run seen earlier.  The updated
winners are then upserted into raw (only the years the batch touches), the
dimension and staging are extended, and both marts refreshed, all in one
warehouse publish together with the batch id.  Like an incremental load, a batch restages only the ticker-dates it wrote
and recomputes each touched instrument from its earliest changed date, once
the warehouse's staging and marts are known to be in step.  A batch that was
already published (a retry after a failure) is
skipped, so each batch is applied exactly once; Spark's checkpoint resumes
the stream after the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barmart import schemas as S
from barmart.operators import ingest
from barmart.operators.merge import pick_last, replace_rows
from barmart.plans import pipelines
from barmart.sources.warehouse import Warehouse, period_of
from barmart.streaming.progress import StreamProgress

STREAM_WRITES = "stream_raw_writes"
# Candles whose run is not in the run log yet.
STREAM_WAITING = "stream_waiting_candles"
STREAM_WRITES_SCHEMA = T.StructType(
    [
        *S.RAW_BARS_SCHEMA.fields,
        T.StructField("started_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

WRITE_VALUES = [c for c in STREAM_WRITES_SCHEMA.names if c not in ingest.RAW_KEY]
WRITE_ORDER = ["started_at", "run_id", "fetched_at"]


def last_stream_writes(bars: DataFrame) -> DataFrame:
    """The last write of each raw key among a batch's bars, with the run and fetch it came from."""
    return pick_last(bars.withColumn("ingested_at", F.col("started_at")), ingest.RAW_KEY, WRITE_ORDER, WRITE_VALUES)


def later_writes(held: DataFrame, new: DataFrame) -> DataFrame:
    """For each key of ``new``, the later of its write there and the one in ``held``; both have a key once."""
    write = F.struct(*WRITE_ORDER, F.struct(*WRITE_VALUES).alias("values"))
    both = new.select(*ingest.RAW_KEY, write.alias("new")).join(
        held.select(*ingest.RAW_KEY, write.alias("held")), [*reversed(ingest.RAW_KEY)], "left")
    return both.withColumn("last", F.greatest("new", "held")).select(*ingest.RAW_KEY, "last.values.*")


def stream_schemas() -> dict[str, T.StructType]:
    return {**S.TABLE_SCHEMAS, STREAM_WRITES: STREAM_WRITES_SCHEMA, STREAM_WAITING: S.CANDLE_SCHEMA}


def stream_partition_dates() -> dict[str, str]:
    return {**S.TABLE_PARTITION_DATE, STREAM_WRITES: "trade_date"}


def stream_warehouse(spark: SparkSession, root: str, period: str | None = None) -> Warehouse:
    """A warehouse handle that also knows the stream's state table."""
    return Warehouse(spark, root, stream_schemas(), stream_partition_dates(), period)


class CandleStreamLoader:
    """Applies one micro-batch of candles to the warehouse (``foreachBatch`` target).

    ``load_runs`` is the run log, or a function that reads it; a function is
    called for every batch, so that runs logged meanwhile are known.
    """

    def __init__(self, warehouse: Warehouse, load_runs: DataFrame | Callable[[], DataFrame], query_name: str,
                 checkpoint_location: str | None = None,
                 exchange: str = S.DEFAULT_EXCHANGE, currency: str = S.DEFAULT_CURRENCY, now=None):
        self.wh = warehouse
        self.read_runs = load_runs if callable(load_runs) else lambda: load_runs
        self.progress = StreamProgress(query_name, checkpoint_location)
        self.exchange = exchange
        self.currency = currency
        self.now = now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.progress.done(self.wh, batch_id):
            return
        tx = self.wh.begin()
        load_runs = self.read_runs()
        cols = [f.name for f in S.CANDLE_SCHEMA.fields]
        landed = batch.select(*cols).unionByName(tx.read_or_empty(STREAM_WAITING).select(*cols))
        waiting = landed.join(load_runs.select("run_id"), "run_id", "left_anti")
        if tx.exists(STREAM_WAITING) or not waiting.isEmpty():
            batch = tx.stash(landed.join(load_runs.select("run_id"), "run_id", "left_semi").select(*cols), "known_runs")
            tx.write(STREAM_WAITING, waiting)
        for name in S.WAREHOUSE_TABLES:
            if not tx.exists(name):
                tx.create_empty(name)
        raw_before = pipelines.fingerprint(tx.tables[S.RAW_BARS_DAILY])
        staging_before = pipelines.fingerprint(tx.tables[S.STG_BARS_DAILY])
        changed_pairs, partitioned = None, tx.view().partitioned(S.RAW_BARS_DAILY)
        # The batch is read once and shrinks to the last write of each key; all later steps start from those.
        new = tx.stash(last_stream_writes(ingest.requested_bars(batch, load_runs)), "landed_bars")
        years = sorted(r[0] for r in new.select(period_of("trade_date", tx.period)).distinct().collect())
        if years:
            # Winners so far compete with the batch on run order, not on arrival.
            if tx.exists(STREAM_WRITES):
                new = tx.stash(later_writes(tx.read(STREAM_WRITES, years), new), "winning_writes")
            tx.upsert_years(STREAM_WRITES, years, lambda old: replace_rows(old, new, ingest.RAW_KEY, WRITE_VALUES))
            raw = pipelines.upsert_raw(tx, years, new)
            changed_pairs = new.select("ticker", "trade_date")
        else:
            raw = tx.read(S.RAW_BARS_DAILY)
        # Periods not rewritten passed the guard when they were written.
        written = years if partitioned else None
        pipelines.guard_table(S.RAW_BARS_DAILY, tx.read(S.RAW_BARS_DAILY, written), keys_by_construction=True)
        pipelines.summarise_periods(tx, S.RAW_BARS_DAILY, written)
        stage = pipelines.staging_step(
            tx, self.exchange, self.currency, self.now, raw_before=raw_before,
            changed_raw=changed_pairs if changed_pairs is not None else raw.limit(0).select("ticker", "trade_date"),
            raw_written=written)
        pipelines.marts_step(tx, staging_before=staging_before, changed=stage.checks.pop("_restaged_keys", None))
        self.progress.record(tx, batch_id)
        tx.commit()


def start_candle_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                        load_runs: DataFrame | Callable[[], DataFrame],
                        checkpoint_location: str, query_name: str = "candles", max_files_per_trigger: int | None = None,
                        fmt: str = "parquet", available_now: bool = True, **params):
    """Start the streaming ingest of ``landing_dir``; returns the ``StreamingQuery``.

    ``available_now=True`` processes every landed file and stops (a
    scheduled catch-up run); otherwise the query keeps watching the folder.
    Pass a function that reads the run log where runs are logged while the
    stream runs.  Candles that land before their run is logged wait in the
    warehouse and are applied with the first batch after it.
    """
    reader = spark.readStream.schema(S.CANDLE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing_dir)
    loader = CandleStreamLoader(stream_warehouse(spark, warehouse.root, warehouse.period), load_runs, query_name, checkpoint_location, **params)
    writer = stream.writeStream.queryName(query_name).foreachBatch(loader).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
