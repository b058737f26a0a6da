"""A warehouse of five Parquet tables with atomic, versioned publishing.

Parquet has no transactions and Spark cannot overwrite a folder it is reading
from.  Each write therefore goes to a new version folder,
``<root>/<table>/v<seq>-<token>/``, and becomes visible only when a manifest
naming it is published.  Manifests are small JSON files
``<root>/_manifests/m-<seq>.json``; the one with the highest sequence number
is the current state.  Publishing writes the manifest under a temporary name
and renames it into place, so readers see either the previous or the new
manifest, never a mix.  A stopped run leaves only unreferenced version
folders, which no reader ever opens.

Tables keyed by a trade date are stored as one folder per calendar year; a
manifest entry then maps each year to its folder, and an upsert rewrites only
the years its rows fall in while the other years keep their folders.

Files are handled with Hadoop's ``FileSystem`` API, so the root can be any
shared file system Spark can write to (HDFS, object stores, local disk in
tests).  One writer at a time is assumed; a second writer that races for the
same sequence number fails instead of overwriting.

The results of a run's checks are stored beside the tables and published by
the same manifest (``Transaction.write_reports``, ``Snapshot.report``).

Old versions are kept until ``Warehouse.remove_unused`` deletes them.  It
covers only what the same handle wrote: this code never deletes data it did
not create in the same run, so versions of earlier runs are left to the
operator.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barmart import schemas

MANIFESTS = "_manifests"
# Per-run scratch files (intermediate results written once, read several times).
WORK = "_work"
# Check results, one row of JSON each, and how their timestamps are written.
REPORTS = "_reports"
REPORT_FILES = "row_json string, place bigint, report string"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Manifest entry of a table that exists but holds no rows (no folder needed).
EMPTY = ""


class ConcurrentCommitError(RuntimeError):
    """Another writer published a manifest first."""


class StoragePeriodError(ValueError):
    """The warehouse stores its dated tables by another period than the caller asked for."""


class MissingTableError(LookupError):
    """The table is not present in the warehouse."""


def union_reports(named: Mapping[str, DataFrame]) -> DataFrame:
    """Stack named reports into one long table ``report, row_json`` for a single action."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*"), JSON_OPTIONS).alias("row_json"))
             for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


class Warehouse:
    """Handle on a warehouse root.  Cheap to create; reads the current manifest on demand."""

    def __init__(self, spark: SparkSession, root: str, table_schemas: Mapping[str, T.StructType] | None = None,
                 partition_dates: Mapping[str, str] | None = None, period: str | None = None):
        if period is not None and period not in PERIODS:
            raise ValueError(f"period must be one of {sorted(PERIODS)}")
        self._asked_period, self._stored_period = period, None
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {**schemas.SERVED_SCHEMAS, **(table_schemas or schemas.TABLE_SCHEMAS)}
        # Table -> date column whose calendar year names the table's folders.
        self.partition_dates = dict(schemas.TABLE_PARTITION_DATE if partition_dates is None else partition_dates)
        # Manifest locations of the table versions written through this handle.
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.snapshot()

    @property
    def period(self) -> str:
        """``year`` or ``month``: dated tables have one folder for each.

        The first publish fixes it for the whole warehouse; ``change_period``
        in ``barmart.plans.pipelines`` rewrites the tables for another one.
        """
        return self._stored_period or self._asked_period or "year"

    # -- manifests -------------------------------------------------------------

    def _path(self, rel: str):
        return self._Path(f"{self.root}/{rel}")

    def _manifest_names(self) -> list[str]:
        folder = self._path(MANIFESTS)
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return sorted(n for n in names if n.startswith("m-") and n.endswith(".json"))

    def snapshot(self) -> Snapshot:
        """The current published state; reads through it never see a later publish."""
        names = self._manifest_names()
        if not names:
            return Snapshot(self, 0, {})
        doc = self._manifest(names[-1])
        self._stored_period = doc.get("period") or _period_in_use(doc["tables"])
        if self._asked_period and self._stored_period and self._asked_period != self._stored_period:
            raise StoragePeriodError(f"{self.root} stores its tables by {self._stored_period}, not by {self._asked_period}")
        return Snapshot(self, int(doc["seq"]), dict(doc["tables"]), dict(doc.get("meta", {})), dict(doc.get("reports", {})))

    def _manifest(self, name: str) -> dict:
        stream = self._fs.open(self._path(f"{MANIFESTS}/{name}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _publish(self, base_seq: int, tables: Mapping[str, str], meta: Mapping | None = None, period: str | None = None,
                 reports: Mapping | None = None) -> int:
        current = self.snapshot().seq
        if current != base_seq:
            raise ConcurrentCommitError(f"warehouse moved from version {base_seq} to {current}")
        seq = base_seq + 1
        doc = {
            "seq": seq,
            "tables": dict(sorted(tables.items())),
            "meta": dict(meta or {}),
            "reports": dict(reports or {}),
            "period": period or self.period,
            "published_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        }
        folder = self._path(MANIFESTS)
        self._fs.mkdirs(folder)
        tmp = self._path(f"{MANIFESTS}/.pending-{uuid.uuid4().hex}")
        final = self._path(f"{MANIFESTS}/m-{seq:012d}.json")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(doc, indent=1).encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            raise ConcurrentCommitError(f"manifest {seq} was published by another writer")
        self._stored_period = doc["period"]
        if self._asked_period:
            self._asked_period = doc["period"]
        return seq

    def remove_unused(self, names=None, keep: int = 1) -> list[str]:
        """Delete table versions that this handle wrote and that none of the last ``keep`` publishes names.

        ``names`` restricts this to some tables.  Versions written by other
        runs and adopted files always stay.  Returns the deleted locations.
        A reader that still holds an older snapshot loses its files, so keep
        as many publishes as readers may lag behind.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1: the current version is always kept")
        used = {place for m in self._manifest_names()[-keep:] for entry in self._manifest(m)["tables"].values()
                for place in _locations(entry)}
        unused = sorted(p for p in self._written - used if names is None or p.split("/", 1)[0] in set(names))
        for place in unused:
            self._fs.delete(self._path(place), True)
            self._written.discard(place)
        return unused

    # -- convenience over the current snapshot ------------------------------------

    def exists(self, name: str) -> bool:
        return self.snapshot().exists(name)

    def read(self, name: str, years=None) -> DataFrame:
        return self.snapshot().read(name, years)

    def begin(self) -> Transaction:
        """Start a transaction on the current state."""
        return Transaction(self, self.snapshot())

    def row_counts(self, names=None) -> DataFrame:
        """``table_name, row_count`` of the present tables among ``names`` (all five by default)."""
        return self.snapshot().row_counts(names)


# Storage periods of dated tables and the length of their ``YYYY`` / ``YYYY-MM`` names.
PERIODS = {"year": 4, "month": 7}


def _period_in_use(tables: Mapping) -> str | None:
    """The period that folder names show, for manifests that don't state it."""
    lengths = {len(name) for entry in tables.values() if isinstance(entry, dict) for name in entry["partitions"]}
    return next((period for period, length in PERIODS.items() if length in lengths), None)


def _locations(entry) -> list[str]:
    """The folders that a manifest entry names."""
    return list(entry["partitions"].values()) if isinstance(entry, dict) else [entry]


def period_of(date_col, period: str = "year"):
    """Folder name of a date's storage period: ``YYYY`` for years, ``YYYY-MM`` for months."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(col, "yyyy" if period == "year" else "yyyy-MM")


def _resolve(root: str, location: str) -> str:
    """Manifest locations are relative to the root unless they are absolute paths or URIs."""
    if location.startswith("/") or "://" in location or location.startswith("file:"):
        return location
    return f"{root}/{location}"


class Snapshot:
    """An immutable published state: table name -> version folder (relative to the root)."""

    def __init__(self, warehouse: Warehouse, seq: int, tables: Mapping, meta: Mapping | None = None,
                 reports: Mapping | None = None):
        self.warehouse = warehouse
        self.seq = seq
        # Check name -> where its latest stored result lies, and its columns.
        self.reports = dict(reports or {})
        self.tables = dict(tables)
        # Free-form commit metadata, e.g. the last applied stream batch.
        self.meta = dict(meta or {})

    def exists(self, name: str) -> bool:
        return name in self.tables

    def partitioned(self, name: str) -> bool:
        return isinstance(self.tables.get(name), dict)

    def read(self, name: str, years=None) -> DataFrame:
        """Read table ``name``; ``years`` (period names) restricts a dated table to those periods."""
        if name not in self.tables:
            raise MissingTableError(f"table {name} is not in the warehouse")
        wh = self.warehouse
        entry = self.tables[name]
        empty = wh.spark.createDataFrame([], wh.schemas[name])
        if entry == EMPTY:
            return empty
        if isinstance(entry, dict):
            parts = entry["partitions"]
            wanted = sorted(parts) if years is None else sorted(y for y in parts if y in set(years))
            if not wanted:
                return empty
            return wh.spark.read.schema(wh.schemas[name]).parquet(*[_resolve(wh.root, parts[y]) for y in wanted])
        df = wh.spark.read.schema(wh.schemas[name]).parquet(_resolve(wh.root, entry))
        if years is not None:
            df = df.where(period_of(wh.partition_dates[name], wh.period).isin(list(years)))
        return df

    def read_or_empty(self, name: str) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        wh = self.warehouse
        return wh.spark.createDataFrame([], wh.schemas[name])

    def report(self, name: str) -> DataFrame:
        """The latest stored result of check ``name``, all rows in their order."""
        if name not in self.reports:
            raise MissingTableError(f"no result of check {name} is stored in the warehouse")
        wh, entry = self.warehouse, self.reports[name]
        rows = wh.spark.read.schema(REPORT_FILES).parquet(f"{wh.root}/{entry['path']}").where(F.col("report") == name)
        columns = T.StructType.fromJson(entry["schema"])
        return rows.orderBy("place").select(F.from_json("row_json", columns, JSON_OPTIONS).alias("_row")).select("_row.*")

    def row_counts(self, names=None) -> DataFrame:
        names = [n for n in (names or schemas.WAREHOUSE_TABLES) if self.exists(n)]
        parts = [self.read(n).select(F.lit(n).alias("table_name")) for n in names]
        if not parts:
            return self.warehouse.spark.createDataFrame([], "table_name string, row_count bigint")
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
        # Tables with no rows still get a row with a zero count.
        names_df = self.warehouse.spark.createDataFrame([(n,) for n in names], "table_name string")
        out = names_df.join(counted, "table_name", "left")
        return out.select("table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


class Transaction:
    """Pending writes and drops on top of a snapshot, published together by ``commit``.

    ``write`` materialises a DataFrame into a fresh version folder right away
    (so later steps read the written files, not a long lineage) but nothing
    becomes visible before ``commit``.  ``on_write`` is called with the table
    name after each successful write, for progress reporting.
    """

    def __init__(self, warehouse: Warehouse, base: Snapshot, on_write: Callable[[str], None] | None = None):
        self.warehouse = warehouse
        self.base = base
        self.tables = dict(base.tables)
        self.meta = dict(base.meta)
        self.reports = dict(base.reports)
        self.on_write = on_write
        self.period = warehouse.period
        self._token = uuid.uuid4().hex[:12]

    def view(self) -> Snapshot:
        return Snapshot(self.warehouse, self.base.seq, self.tables, self.meta, self.reports)

    def exists(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, years=None) -> DataFrame:
        return self.view().read(name, years)

    def read_or_empty(self, name: str) -> DataFrame:
        return self.view().read_or_empty(name)

    def _write_files(self, name: str, df: DataFrame, sort_by=None):
        """Write ``df`` into a fresh version folder; returns the manifest entry for what was written."""
        wh = self.warehouse
        schema = wh.schemas[name]
        out = df.select(*[f.name for f in schema.fields])
        keys = list(sort_by if sort_by is not None else schemas.TABLE_KEYS.get(name, []))
        rel = f"{name}/v{self.base.seq + 1:06d}-{self._token}-{uuid.uuid4().hex[:8]}"
        date_col = wh.partition_dates.get(name)
        if date_col is None:
            if keys:
                out = out.sortWithinPartitions(*keys)
            out.write.mode("errorifexists").parquet(f"{wh.root}/{rel}")
            wh._written.add(rel)
            return rel
        part = schemas.PARTITION_COLUMN
        out = out.withColumn(part, period_of(date_col, self.period)).sortWithinPartitions(part, *keys)
        out.write.mode("errorifexists").partitionBy(part).parquet(f"{wh.root}/{rel}")
        folder = wh._path(rel)
        written = {}
        if wh._fs.exists(folder):
            for status in wh._fs.listStatus(folder):
                child = status.getPath().getName()
                if status.isDirectory() and child.startswith(part + "="):
                    written[child.split("=", 1)[1]] = f"{rel}/{child}"
        wh._written.update(written.values())
        return {"partitions": written}

    def write_reports(self, named: Mapping[str, DataFrame]) -> None:
        """Run the named checks in one Spark job and store their whole results, to be published with the tables."""
        path = f"{REPORTS}/v{self.base.seq + 1:06d}-{self._token}-{uuid.uuid4().hex[:8]}"
        stacked = union_reports(named).withColumn("place", F.monotonically_increasing_id())
        stacked.write.mode("errorifexists").partitionBy("report").parquet(f"{self.warehouse.root}/{path}")
        for name, df in named.items():
            self.reports[name] = {"path": path, "schema": df.schema.jsonValue()}

    def write(self, name: str, df: DataFrame, sort_by=None) -> DataFrame:
        """Write ``df`` as the next version of ``name``; return a DataFrame reading it back."""
        self.tables[name] = self._write_files(name, df, sort_by)
        if self.on_write is not None:
            self.on_write(name)
        return self.read(name)

    def upsert_years(self, name: str, years, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace only the ``years`` (storage periods) of a dated table by ``merge(rows of those periods)``.

        ``merge`` must return rows of the given years only, which holds for
        keyed merges whose key contains the date.  A table not yet stored by
        year (an adopted single file, an empty table) is rewritten whole.
        Returns a DataFrame reading the whole table back.
        """
        years = sorted(set(years))
        if not self.view().partitioned(name):
            return self.write(name, merge(self.read_or_empty(name)))
        written = self._write_files(name, merge(self.read(name, years)))
        parts = {y: p for y, p in self.tables[name]["partitions"].items() if y not in years}
        parts.update(written["partitions"])
        self.tables[name] = {"partitions": parts}
        if self.on_write is not None:
            self.on_write(name)
        return self.read(name)

    def stash(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result once into this run's work folder and read it back.

        Cuts the lineage so that a result used several times is computed once
        and every use sees the same rows.  The folder belongs to this run and
        is removed when the transaction commits.
        """
        wh = self.warehouse
        path = f"{wh.root}/{WORK}/{self._token}/{label}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._stashed = True
        return wh.spark.read.schema(df.schema).parquet(path)

    def create_empty(self, name: str) -> None:
        """Create ``name`` as an empty table with its fixed schema."""
        self.tables[name] = EMPTY
        if self.on_write is not None:
            self.on_write(name)

    def register(self, name: str, location: str) -> None:
        """Reference existing Parquet files as ``name`` without copying them.

        Later writes to ``name`` go to new version folders; the referenced
        files are only ever read.  A location that doesn't exist is an error.
        """
        path = self.warehouse._Path(_resolve(self.warehouse.root, location))
        if not path.getFileSystem(self.warehouse.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            raise MissingTableError(f"{location} does not exist, so it can't become table {name}")
        self.tables[name] = location

    def drop(self, name: str) -> bool:
        """Remove ``name`` from the pending state; True when it was present."""
        return self.tables.pop(name, None) is not None

    def commit(self) -> Snapshot:
        seq = self.warehouse._publish(self.base.seq, self.tables, self.meta, self.period, self.reports)
        if getattr(self, "_stashed", False):
            # Only this run's own work folder is removed.
            self.warehouse._fs.delete(self.warehouse._path(f"{WORK}/{self._token}"), True)
        return Snapshot(self.warehouse, seq, self.tables, self.meta, self.reports)
