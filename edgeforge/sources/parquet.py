"""Parquet scans with column choice and filters written as an OR of AND groups.

The filter is turned into one Spark predicate before the scan, so
Catalyst pushes its comparisons into the Parquet reader (row-group
statistics skip data) and prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Comparison = tuple[str, str, Any]

_OPS = {
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "in": lambda c, v: c.isin(list(v)),
    "not in": lambda c, v: ~c.isin(list(v)),
}


def dnf_predicate(filters: Sequence[Sequence[Comparison]] | Sequence[Comparison]) -> Column:
    """Build ``(a AND b) OR (c AND d) ...`` from ``[[(col, op, value), ...], ...]``.

    A flat list of comparisons is one AND group. A comparison with a null
    cell is false, so such rows never pass their group.
    """
    if filters and isinstance(filters[0], tuple):
        filters = [filters]
    disjunction: Column | None = None
    for group in filters:
        conj: Column | None = None
        for name, op, value in group:
            if op not in _OPS:
                raise ValueError(f"unsupported comparison {op!r}")
            # No negation wraps a term, so a null comparison can only fail
            # its group; the plain comparison stays pushable to the scan.
            term = _OPS[op](F.col(name), value)
            conj = term if conj is None else conj & term
        if conj is not None:
            disjunction = conj if disjunction is None else disjunction | conj
    return disjunction if disjunction is not None else F.lit(True)


def scan_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None,
                 filters: Sequence[Sequence[Comparison]] | Sequence[Comparison] | None = None) -> DataFrame:
    """Read Parquet, keep rows passing ``filters`` and return ``columns`` in that order."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    if filters:
        df = df.where(dnf_predicate(filters))
    if columns:
        df = df.select(*columns)
    return df
