"""Scans of landed candle files and of the warehouse's input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart import schemas


def read_candles(spark: SparkSession, path: str, fmt: str = "parquet", keep_all: bool = False) -> DataFrame:
    """Scan landed candles with the fixed candle schema, never an inferred one.

    ``fmt`` is any batch file format Spark reads (``parquet``, ``json``,
    ``csv``).  A file missing a column yields NULLs for it and extra fields
    are ignored.  By default only the fields the loader uses are kept
    (``end`` and ``value`` are pruned away, so Parquet never reads them);
    ``keep_all=True`` returns every candle column.

    When the files carry no ``ticker`` column but sit in ``ticker=X/``
    folders, Spark's partition discovery supplies it.
    """
    reader = spark.read.schema(schemas.CANDLE_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(path)
    cols = [f.name for f in schemas.CANDLE_SCHEMA.fields] if keep_all else schemas.CANDLE_FIELDS
    return df.select(*cols)


def read_load_runs(spark: SparkSession, path: str) -> DataFrame:
    """Scan the loader-run log with its fixed schema."""
    return spark.read.schema(schemas.LOAD_RUN_SCHEMA).parquet(path)


_INPUT_SCHEMAS = {
    "candles": schemas.CANDLE_SCHEMA,
    "load_runs": schemas.LOAD_RUN_SCHEMA,
    "raw_bars": schemas.RAW_BARS_SCHEMA,
    "instruments": schemas.INSTRUMENTS_SCHEMA,
    "staged_bars": schemas.STAGED_BARS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's fixed schema.

    The schema is applied as nullable so that untidy files (NULLs where the
    warehouse would require a value) still load and can be checked.
    """
    schema = _INPUT_SCHEMAS[name]
    nullable = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    df = spark.read.schema(nullable).parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return df.select(*[F.col(f.name) for f in schema.fields])
