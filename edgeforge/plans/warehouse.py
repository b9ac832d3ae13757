"""Stored tables in zones: ``lookup`` (stage 0), ``edge`` (stage 1), ``side``.

Each write of a table goes to a fresh version folder
``<root>/<zone>/<name>/<version>/``. A version is complete once Spark's
committer has written its ``_SUCCESS`` marker; readers only ever open the
newest complete version, so a table becomes visible only when whole and
a stopped write is never read. A complete version is the record that
the table was built: a restarted build skips it. Of the versions that one
process made, the one before the newest stays too, as a DataFrame handed
out earlier may still read it; older ones are removed, and folders from
other runs are left as they are.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.sources.sinks import read_tsv, write_parquet, write_tsv

ZONES = ("lookup", "edge", "side")


class HadoopFs:
    """Thin access to the cluster file system through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def glob(self, pattern: str) -> list[tuple[str, int, int]]:
        """``(path, length, modification_time)`` of paths matching ``pattern``."""
        fs, p = self._fs(pattern)
        found = fs.globStatus(p)
        if found is None:
            return []
        return [(str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime())) for s in found]

    def list_files(self, path: str) -> list[tuple[str, int, int]]:
        """Every file under ``path`` (or ``path`` itself when it is a file)."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        it = fs.listFiles(p, True)
        out = []
        while it.hasNext():
            s = it.next()
            out.append((str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime())))
        return out

    def delete(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same in every application.

    Spark itself checkpoints into a new random folder below it each time;
    stored tables need the configured folder, so that a later application
    finds them. When the setting is absent, the folder given to
    ``setCheckpointDir`` is used; in local mode (tests, a laptop) a fresh one
    is made if there is none, on a cluster that is an error, as machine-local
    folders are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgeforge-checkpoint-"))
    return sc.getCheckpointDir()


def fingerprint(fs: HadoopFs, paths: Iterable[str]) -> str:
    """A digest of the listed input files' names, sizes and change times."""
    h = hashlib.sha1()
    for path in sorted(paths):
        h.update(path.encode())
        for name, length, mtime in sorted(fs.list_files(path)):
            h.update(f"|{os.path.basename(name)}:{length}:{mtime}".encode())
    return h.hexdigest()[:16]


class Warehouse:
    """Zoned, versioned table store under one root folder."""

    def __init__(self, spark: SparkSession, root: str, row_group_rows: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFs(spark)
        self.row_group_rows = row_group_rows
        self._made: dict[tuple[str, str], list[str]] = {}

    def table_dir(self, zone: str, name: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}")
        return f"{self.root}/{zone}/{name}"

    def complete_version(self, zone: str, name: str) -> str | None:
        markers = self.fs.glob(f"{self.table_dir(zone, name)}/*/_SUCCESS")
        if not markers:
            return None
        newest = max(markers, key=lambda m: (m[2], m[0]))[0]
        return newest.rsplit("/", 1)[0]

    def is_complete(self, zone: str, name: str) -> bool:
        return self.complete_version(zone, name) is not None

    def read(self, zone: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        version = self.complete_version(zone, name)
        if version is None:
            raise FileNotFoundError(f"no complete copy of {zone}/{name} under {self.root}")
        if version.endswith(".tsv"):
            if schema is None:
                raise ValueError("a text table needs its schema to be read back")
            return read_tsv(self.spark, version, schema)
        return self.spark.read.parquet(version)

    def write(self, df: DataFrame, zone: str, name: str, fmt: str = "parquet") -> str:
        """Write a new version of a table; of this run's versions, keep it and the one before."""
        suffix = ".tsv" if fmt == "tsv" else ""
        version = f"{self.table_dir(zone, name)}/{uuid.uuid4().hex}{suffix}"
        if fmt == "tsv":
            write_tsv(df, version)
        else:
            write_parquet(df, version, row_group_rows=self.row_group_rows)
        made = self._made.setdefault((zone, name), [])
        for older in made[:-1]:
            self.fs.delete(older)
        made[:] = [*made[-1:], version]
        return version

    def sub(self, name: str) -> "Warehouse":
        """A separate warehouse in a sub-folder, for an alternative export."""
        return Warehouse(self.spark, f"{self.root}/{name}", self.row_group_rows)

    def materialize(self, zone: str, name: str, build: Callable[[], DataFrame], *,
                    reuse: bool = True) -> DataFrame:
        """The stored table, built and written first unless a complete copy exists."""
        if not (reuse and self.is_complete(zone, name)):
            self.write(build(), zone, name)
        return self.read(zone, name)

    def row_count(self, zone: str, name: str, schema: T.StructType | None = None) -> int:
        return self.read(zone, name, schema).count()


class KeyedTable:
    """A stored table of which an update rewrites only the part that holds changed keys.

    Rows lie in ``buckets`` by a hash of their keys. An update writes a new
    version of each bucket that it touches, and then a list of where every
    bucket lies; readers follow the newest complete list, so an update becomes
    visible as a whole. With more buckets than a usual update has keys, most
    buckets stay as they are.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType, keys: Iterable[str], buckets: int = 64):
        self.warehouse, self.name, self.schema, self.keys = warehouse, name, schema, list(keys)
        self.buckets = buckets
        self.spark = warehouse.spark

    def places(self) -> dict[int, str]:
        """The folder of every bucket that has rows."""
        if not self.warehouse.is_complete("side", f"{self.name}_places"):
            return {}
        return {r["bucket"]: r["path"] for r in self.warehouse.read("side", f"{self.name}_places").collect()}

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._rows(sorted(self.places().values()))

    def replace(self, rows: DataFrame) -> list[int]:
        """Adds ``rows``, one for each key, in place of those with equal keys; returns the buckets written anew."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        rows = rows.persist()
        try:
            touched = sorted(r["bucket"] for r in rows.select(bucket).distinct().collect())
            if not touched:
                return []
            places = self.places()
            current = self._rows([places[b] for b in touched if b in places])
            new = rows.select(*[F.col(k).alias(f"new_{k}") for k in self.keys])
            same = reduce(and_, [current[k].eqNullSafe(new[f"new_{k}"]) for k in self.keys])
            merged = current.join(new, same, "left_anti").unionByName(rows)
            folder = f"{self.warehouse.table_dir('side', self.name)}/{uuid.uuid4().hex}"
            merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        finally:
            rows.unpersist()
        places |= {b: f"{folder}/bucket={b}" for b in touched}
        self.warehouse.write(self.spark.createDataFrame(sorted(places.items()), "bucket int, path string").coalesce(1), "side", f"{self.name}_places")
        return touched


# Part of every warehouse's name: raise it when a job's results change, so that older tables are not reused.
RESULTS_VERSION = 4


def stream_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Where the streaming jobs over a folder keep progress and results, whatever files arrive there."""
    folder = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{checkpoint_root(spark)}/edgeforge-streams/v{RESULTS_VERSION}-{folder}")


def default_warehouse(spark: SparkSession, input_paths: Iterable[str]) -> Warehouse:
    """A warehouse keyed by the inputs, under the session's checkpoint folder.

    Identical inputs map to the same folder, so stored tables of an earlier
    (possibly stopped) build are reused; changed inputs get a new folder.
    """
    fs = HadoopFs(spark)
    root = f"{checkpoint_root(spark)}/edgeforge-warehouse/v{RESULTS_VERSION}-{fingerprint(fs, input_paths)}"
    return Warehouse(spark, root)
