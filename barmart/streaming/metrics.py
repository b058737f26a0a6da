"""Streaming metrics: keep the metrics mart current as staged bars arrive.

State lives in warehouse tables published together with the mart after each
micro-batch:

* ``stream_bars``: every bar received so far, one per key;
* ``stream_state``: one row per instrument with its first bar (date and
  close, the cumulative baseline), its last date, its highest close so far,
  and the date of its 50th most recent bar (where the context of the next
  append starts).

A batch splits its instruments in two.  When every incoming bar of an
instrument is later than the instrument's last bar (the usual case), only
the new rows are computed: the metrics' frames reach back at most 50 rows
(the 50-row volatility needs 50 returns, hence 50 earlier closes), so the
instrument's last 50 bars plus the state's baseline and peak give exactly the
values a full recompute would.  When a bar arrives that is not later than the
last one (a late bar, a backfill or a correction), the instrument is
recomputed over its whole series, which corrects every later return, window,
peak and cumulative return.  Untouched instruments keep their mart rows.

Bars and mart are stored by period, and a batch rewrites only periods with
changed rows: those of its own bars and, for late instruments, all later ones.

Batches are applied exactly once: the last applied batch id is stored with
the publish and retries are skipped; Spark's checkpoint resumes the stream
after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barmart import schemas as S
from barmart.operators import metrics
from barmart.operators.merge import keyed_upsert
from barmart.sources.warehouse import Snapshot, Transaction, Warehouse, period_of
from barmart.streaming.progress import StreamProgress

STREAM_BARS = "stream_bars"
STREAM_STATE = "stream_state"
KEY = ["instrument_id", "trade_date"]
CONTEXT_ROWS = 50

STATE_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType(), False),
        T.StructField("first_date", T.DateType()),
        T.StructField("first_close", T.DoubleType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("peak", T.DoubleType()),
        T.StructField("context_from", T.DateType()),
    ]
)
STATE_COLS = [f.name for f in STATE_SCHEMA.fields]
MART_COLS = [f.name for f in S.MARKET_METRICS_SCHEMA.fields]


def stream_schemas():
    return {**S.TABLE_SCHEMAS, STREAM_BARS: S.STAGED_BARS_SCHEMA, STREAM_STATE: STATE_SCHEMA}


def stream_partition_dates() -> dict[str, str]:
    return {**S.TABLE_PARTITION_DATE, STREAM_BARS: "trade_date"}


def instrument_state(bars: DataFrame) -> DataFrame:
    """Per-instrument state of a set of bars, computed from scratch."""
    recent = Window.partitionBy("instrument_id").orderBy(F.desc("trade_date"))
    ranked = bars.select("instrument_id", "trade_date", "close", F.row_number().over(recent).alias("_rn"))
    return ranked.groupBy("instrument_id").agg(
        F.min("trade_date").alias("first_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max("trade_date").alias("last_date"),
        F.max("close").alias("peak"),
        F.min(F.when(F.col("_rn") <= CONTEXT_ROWS, F.col("trade_date"))).alias("context_from"),
    )


def append_metrics(context: DataFrame, new: DataFrame, state: DataFrame) -> DataFrame:
    """Metrics of ``new`` bars that all follow their instrument's ``context`` (its last 50 bars).

    ``state`` supplies the baseline and the peak before the context; an
    instrument without state starts its series with the new bars.
    """
    own_first = new.groupBy("instrument_id").agg(F.min_by("close", "trade_date").alias("_own_first"))
    anchors = own_first.join(state.select("instrument_id", "first_date", "first_close", "peak"), "instrument_id", "left")
    has_state = F.col("first_date").isNotNull()
    anchors = anchors.select(
        "instrument_id",
        F.when(has_state, F.col("first_close")).otherwise(F.col("_own_first")).alias("first_close"),
        F.when(has_state, F.col("peak")).alias("peak_before"),
    )
    return metrics.metrics_from(context, new, anchors).select(*MART_COLS)


def _periods(snapshot: Snapshot, name: str) -> list[str]:
    """The storage periods in which a dated table has rows."""
    return sorted(snapshot.tables[name]["partitions"]) if snapshot.partitioned(name) else []


class MetricsStreamUpdater:
    """Applies one micro-batch of staged bars to the metrics state (``foreachBatch`` target)."""

    def __init__(self, warehouse: Warehouse, query_name: str, checkpoint_location: str | None = None):
        self.wh = Warehouse(warehouse.spark, warehouse.root, stream_schemas(), stream_partition_dates(), warehouse.period)
        self.progress = StreamProgress(query_name, checkpoint_location)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.progress.done(self.wh, batch_id):
            return
        tx = self.wh.begin()
        self.apply(tx, batch.select(*KEY, *S.OHLCV))
        self.progress.record(tx, batch_id)
        tx.commit()

    def apply(self, tx: Transaction, incoming: DataFrame) -> None:
        # Written once, as the source would be read anew for every use.
        batch = tx.stash(incoming, "batch")
        touched_periods = sorted(r[0] for r in batch.select(period_of("trade_date", tx.period)).distinct().collect())
        before = tx.view()
        old_state = tx.read_or_empty(STREAM_STATE)
        tx.upsert_years(STREAM_BARS, touched_periods, lambda old: keyed_upsert(old, batch, KEY, S.OHLCV))
        incoming = tx.read(STREAM_BARS, touched_periods).join(batch.select(*KEY), KEY, "left_semi")

        # An instrument is late when a bar arrives that is not after its last bar.
        first_new = batch.groupBy("instrument_id").agg(F.min("trade_date").alias("_new_from"))
        touched = tx.stash(first_new.join(old_state.select("instrument_id", "last_date", "context_from"), "instrument_id", "left").select(
            "instrument_id", "_new_from", "context_from",
            (F.col("last_date").isNotNull() & (F.col("_new_from") <= F.col("last_date"))).alias("_late"),
        ), "touched")
        late = touched.where("_late").select("instrument_id", "_new_from")
        ahead = touched.where(~F.col("_late")).select("instrument_id")
        late_from, context_from = touched.agg(
            F.min(F.when(F.col("_late"), period_of("_new_from", tx.period))),
            F.min(F.when(~F.col("_late"), period_of("context_from", tx.period))),
        ).first()

        # Late instruments: recompute the series and the state.  Rows before the
        # earliest new bar stay as they are, since every metric looks backwards.
        late_bars = tx.read(STREAM_BARS, None if late_from else []).join(late.select("instrument_id"), "instrument_id", "left_semi")
        late_mart = metrics.market_metrics(late_bars).join(late, "instrument_id").where(F.col("trade_date") >= F.col("_new_from")).select(*MART_COLS)
        late_state = instrument_state(late_bars)

        # Appends: the last 50 bars before the new ones, plus the state.
        ahead_state = old_state.join(ahead, "instrument_id", "left_semi")
        recent = [p for p in _periods(before, STREAM_BARS) if context_from and p >= context_from]
        old_bars = before.read(STREAM_BARS, recent) if before.partitioned(STREAM_BARS) else before.read_or_empty(STREAM_BARS)
        context = old_bars.join(ahead_state.select("instrument_id", "context_from"), "instrument_id").where(
            F.col("trade_date") >= F.col("context_from")).drop("context_from")
        new_rows = incoming.join(ahead, "instrument_id", "left_semi")
        ahead_mart = append_metrics(context, new_rows, ahead_state)
        tail_state = instrument_state(context.unionByName(new_rows.select(*context.columns)))
        merged_state = tail_state.join(
            ahead_state.select("instrument_id", F.col("first_date").alias("_fd"), F.col("first_close").alias("_fc"),
                               F.col("peak").alias("_pk")), "instrument_id", "left")
        has_old = F.col("_fd").isNotNull()
        ahead_state_new = merged_state.select(
            "instrument_id",
            F.when(has_old, F.col("_fd")).otherwise(F.col("first_date")).alias("first_date"),
            F.when(has_old, F.col("_fc")).otherwise(F.col("first_close")).alias("first_close"),
            "last_date",
            F.greatest("_pk", "peak").alias("peak"),
            "context_from",
        )

        # Appended instruments keep their earlier rows, late ones those before the new bars.
        def replace(old: DataFrame) -> DataFrame:
            kept = old.join(late, "instrument_id", "left").where(F.col("_new_from").isNull() | (F.col("trade_date") < F.col("_new_from")))
            return kept.select(*MART_COLS).unionByName(late_mart).unionByName(ahead_mart)

        changed = {p for p in _periods(tx.view(), STREAM_BARS) if late_from and p >= late_from}
        tx.upsert_years(S.MART_MARKET_METRICS, changed | set(touched_periods), replace)
        kept_state = old_state.join(touched.select("instrument_id"), "instrument_id", "left_anti")
        tx.write(STREAM_STATE, kept_state.select(*STATE_COLS).unionByName(late_state.select(*STATE_COLS))
                 .unionByName(ahead_state_new.select(*STATE_COLS)), sort_by=["instrument_id"])


def start_metrics_stream(spark: SparkSession, bars_dir: str, warehouse: Warehouse, checkpoint_location: str,
                         query_name: str = "metrics", max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the streaming metrics update over staged-bar files in ``bars_dir``."""
    reader = spark.readStream.schema(S.STAGED_BARS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(bars_dir)
    updater = MetricsStreamUpdater(warehouse, query_name, checkpoint_location)
    writer = stream.writeStream.queryName(query_name).foreachBatch(updater).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
