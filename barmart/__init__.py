"""barmart: daily price-bar warehouse and analytics on Spark.

Raw candles are loaded into a raw layer, resolved into a staging layer keyed
by instrument, and turned into two marts (market data and per-instrument
metrics).  Every step is a lazy ``DataFrame -> DataFrame`` function; the
warehouse module adds atomic, versioned publishing on plain Parquet.
"""

__version__ = "0.1.0"
