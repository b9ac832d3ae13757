"""Database snapshot files (SQLite) read on executors as DataFrames.

A snapshot is one file holding several tables. ``snapshot_tables`` lists
its tables from the file's catalogue and ``read_snapshot_table`` loads one
table through a Python data source: the table's rowid range is cut into
slices and each slice is read by its own task, so a large table is read
in parallel. Filters on columns are handed to SQLite, which then returns
the matching rows only, and rows travel in Arrow batches. The file must
sit on a path every executor can open (a shared mount).
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
    StringStartsWith,
)

SOURCE_NAME = "edgeforge_sqlite"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
BATCH_ROWS = 10_000
COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64()}
# The most values that SQLite binds in one statement is 32,766; longer lists are left to Spark.
MOST_VALUES = 10_000


def _connect(path: str) -> sqlite3.Connection:
    local = path[len("file:"):] if path.startswith("file:") else path
    return sqlite3.connect(f"file:{local}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


# Tables and columns of the published snapshot whose names here follow no rule.
TABLE_NAMES = {"geneDiseaseNetwork": "disgenet_network", "geneAttributes": "disgenet_genes", "diseaseAttributes": "disgenet_diseases"}
COLUMN_NAMES = {"pLI": "pli"}


def snake_case(name: str) -> str:
    """``associationType`` as ``association_type``, ``geneNID`` as ``gene_nid``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def table_name(original: str) -> str:
    """The name that the jobs use for a table of the snapshot file."""
    name = TABLE_NAMES.get(original, snake_case(original))
    return name if name.startswith("disgenet_") else f"disgenet_{name}"


def snapshot_tables(path: str) -> list[str]:
    """Names of the user tables in a snapshot file."""
    with _connect(path) as con:
        rows = con.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite_%' ORDER BY name"
        ).fetchall()
    return [r[0] for r in rows]


def declared_columns(path: str, table: str) -> list[tuple[str, str]]:
    """``(column, spark type)`` from the table's declared affinities."""
    with _connect(path) as con:
        info = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    out = []
    for _, name, decl, *_ in info:
        d = (decl or "").upper()
        if "INT" in d:
            kind = "long"
        elif any(k in d for k in ("REAL", "FLOA", "DOUB", "NUM", "DEC")):
            kind = "double"
        else:
            kind = "string"
        out.append((name, kind))
    return out


def rowid_slices(path: str, table: str, slices: int) -> list[tuple[int, int]]:
    """The table's rowid range in up to ``slices`` ranges, both ends included."""
    with _connect(path) as con:
        low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(table)}").fetchone()
    if low is None:
        return []
    step = -(-(high - low + 1) // slices)
    return [(a, min(a + step - 1, high)) for a in range(low, high + 1, step)]


def column_kinds(spark: SparkSession, path: str, table: str, slices: int = 8) -> dict[str, str]:
    """What each column can be read as: ``long``, ``double``, ``string``, or ``mixed``.

    The file format lets any column hold any value. A column is read by its
    declared type only if all its cells are of that type; others are ``mixed``
    and become text, so that no cell is lost. SQLite counts the cells, slice by
    slice in tasks.
    """
    declared = declared_columns(path, table)
    odd = {"long": "('integer', 'null')", "double": "('real', 'integer', 'null')", "string": "('text', 'null')"}
    counts = ", ".join(f"total(typeof({_quote(c)}) NOT IN {odd[kind]})" for c, kind in declared)
    sql = f"SELECT {counts} FROM {_quote(table)} WHERE rowid BETWEEN ? AND ?"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with _connect(path) as con:
            for batch in batches:
                for low, high in zip(batch["low"].tolist(), batch["high"].tolist()):
                    yield pd.DataFrame({"at": range(len(declared)), "odd": con.execute(sql, (low, high)).fetchone()})

    ranges = rowid_slices(path, table, slices)
    parts = spark.createDataFrame(ranges, "low long, high long").repartition(max(1, len(ranges)))
    mixed = {r["at"] for r in parts.mapInPandas(count, "at int, odd double").where("odd > 0").select("at").distinct().collect()}
    return {c: "mixed" if i in mixed else kind for i, (c, kind) in enumerate(declared)}


class _Slice(InputPartition):
    def __init__(self, low: int, high: int):
        self.low = low
        self.high = high


class _SnapshotReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: T.StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.slices = int(options.get("slices", "8"))
        self.columns = {f.name: f.dataType.simpleString().replace("bigint", "long") for f in schema.fields}
        self.mixed = set(filter(None, options.get("mixed", "").split("\n")))
        self.conditions: list[str] = []
        self.values: list[object] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes the filters that SQLite answers exactly as Spark does; columns of mixed types compare differently."""
        for item in filters:
            name = ".".join(item.attribute) if hasattr(item, "attribute") else None
            sql = None if name is None or name in self.mixed or name not in self.columns else self._condition(item, f"{_quote(name)} COLLATE BINARY")
            if sql is None:
                yield item
            else:
                self.conditions.append(sql[0])
                self.values += sql[1]

    @staticmethod
    def _condition(item: Filter, column: str) -> tuple[str, Sequence[object]] | None:
        if type(item) in COMPARISONS and isinstance(item.value, (str, int, float)):
            return f"{column} {COMPARISONS[type(item)]} ?", [item.value]
        if isinstance(item, In) and len(item.value) <= MOST_VALUES:
            return f"{column} IN ({', '.join('?' * len(item.value))})", list(item.value)
        if isinstance(item, StringStartsWith):
            return f"substr({column}, 1, ?) = ?", [len(item.value), item.value]
        if isinstance(item, IsNull):
            return f"{column} IS NULL", []
        if isinstance(item, IsNotNull):
            return f"{column} IS NOT NULL", []
        return None

    def partitions(self) -> list[_Slice]:
        return [_Slice(*r) for r in rowid_slices(self.path, self.table, self.slices)] or [_Slice(0, -1)]

    def read(self, partition: _Slice) -> Iterator[pa.RecordBatch]:
        where = " AND ".join(["rowid BETWEEN ? AND ?", *self.conditions])
        sql = f"SELECT {', '.join(map(_quote, self.columns))} FROM {_quote(self.table)} WHERE {where}"
        with _connect(self.path) as con:
            cells = con.execute(sql, (partition.low, partition.high, *self.values))
            while rows := cells.fetchmany(BATCH_ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_as_text, column), pa.string()) if kind == "string" else pa.array(column, ARROW_TYPES[kind])
                     for column, kind in zip(zip(*rows), self.columns.values())], list(self.columns))


def _as_text(cell: object) -> str | None:
    return cell if cell is None or isinstance(cell, str) else cell.hex() if isinstance(cell, bytes) else str(cell)


class SnapshotTableSource(DataSource):
    """``spark.read.format("edgeforge_sqlite").schema(...).option("path", p).option("table", t)``.

    Columns are ``long``, ``double`` or ``string``. The option ``mixed`` names the
    text columns that also hold other values, one a line. Without a schema every
    column is text.
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> T.StructType:
        columns = [c for c, _ in declared_columns(self.options["path"], self.options["table"])]
        self.options["mixed"] = "\n".join(columns)
        return T.StructType([T.StructField(c, T.StringType()) for c in columns])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _SnapshotReader(self.options, schema)


def read_snapshot_table(spark: SparkSession, path: str, table: str, slices: int = 8,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """One snapshot table, or the given columns of it, with columns of their declared types.

    A column that holds anything else is text, so that no cell is lost.
    """
    spark.dataSource.register(SnapshotTableSource)
    spark.conf.set(PUSHDOWN, "true")
    kinds = column_kinds(spark, path, table, slices)
    types = {"long": T.LongType(), "double": T.DoubleType()}
    schema = T.StructType([T.StructField(c, types.get(kinds[c], T.StringType())) for c in columns or kinds])
    mixed = "\n".join(c for c, kind in kinds.items() if kind == "mixed")
    return spark.read.format(SOURCE_NAME).schema(schema).options(path=path, table=table, slices=str(slices), mixed=mixed).load()


def read_snapshot(spark: SparkSession, path: str, slices: int = 8) -> dict[str, DataFrame]:
    """Every table of a snapshot file, discovered from its catalogue, under the names that the jobs use."""
    tables = {}
    for original in snapshot_tables(path):
        df = read_snapshot_table(spark, path, original, slices)
        tables[table_name(original)] = df.select(*[F.col(f"`{c}`").alias(COLUMN_NAMES.get(c, snake_case(c))) for c in df.columns])
    return tables
