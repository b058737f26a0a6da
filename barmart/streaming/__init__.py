"""Structured Streaming front ends of the warehouse pipelines."""

from barmart.streaming.ingest import CandleStreamLoader, start_candle_stream
from barmart.streaming.metrics import MetricsStreamUpdater, start_metrics_stream

__all__ = ["CandleStreamLoader", "MetricsStreamUpdater", "start_candle_stream", "start_metrics_stream"]
