"""Readers for landed candle files, input tables and the versioned warehouse."""

from barmart.sources.candles import read_candles, read_load_runs, read_table
from barmart.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_candles", "read_load_runs", "read_table"]
