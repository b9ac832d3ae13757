"""Line tables: raw text files as ``(file_name, member, line_no, line)`` rows.

Every text input of the edge builder (delimited dumps with preambles,
ragged tagged files, members of archives) is first turned into a line
table. Parsing then works on that table with plain DataFrame operations:
a preamble is a ``line_no`` filter, a header is a per-file row joined back
to the data lines, and a ragged row is a split padded with nulls. This
keeps every step distributed; no file is ever parsed in one task except
where its compression makes that unavoidable (gzip, tar, zip).
"""

from __future__ import annotations

import io
import re
import tarfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.functions.text import quote_regex, split_literal

HEADERS_AT_ONCE = 16
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _relative(path_col: Column, base: str | None) -> Column:
    if not base:
        return path_col
    base = base.rstrip("/") + "/"
    # file_path is a URI; strip everything up to and including the base.
    return F.regexp_replace(path_col, "^.*?" + quote_regex(base), "")


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], base: str | None = None) -> DataFrame:
    """Read plain or compressed text files into a line table.

    Line numbers are 1-based within each file. They are computed without
    moving lines between tasks: each scan split counts its lines, a small
    per-file running sum over the splits gives each split's offset, and a
    line's number is its offset plus its position inside the split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        _relative(F.col("_metadata.file_path"), base).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("row_id").alias("first_row_id")
    )
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("offset", F.coalesce(F.sum("n_lines").over(before), F.lit(0)))
    return raw.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        F.lit(None).cast("string").alias("member"),
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def _open_uri(path: str) -> BinaryIO:
    """A file opened where it lies, through Arrow's file systems."""
    filesystem, name = FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", path), safe=":/@"))
    return filesystem.open_input_file(name)


def _archive_members(name: str, archive: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    """Each file of an archive, opened; a member has to be read before the next is asked for."""
    if name.lower().endswith(".zip"):
        with zipfile.ZipFile(archive) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    with zf.open(info) as member:
                        yield info.filename, member
    else:
        with tarfile.open(fileobj=archive, mode="r:*") as tf:
            for info in tf:
                if info.isfile():
                    yield info.name, tf.extractfile(info)


def _member_lines(member: BinaryIO, chunk: int) -> Iterator[pd.DataFrame]:
    lines = io.TextIOWrapper(member, "utf-8", errors="replace", newline="\n")
    start = 1
    while part := [line.removesuffix("\n").removesuffix("\r") for line in islice(lines, chunk)]:
        yield pd.DataFrame({"line_no": range(start, start + len(part)), "line": part})
        start += len(part)
    lines.detach()


def _explode_archives(batches: Iterator[pd.DataFrame], chunk: int = 10_000) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            with io.BytesIO(row.content) if hasattr(row, "content") else _open_uri(row.path) as archive:
                for name, member in _archive_members(row.path, archive):
                    for part in _member_lines(member, chunk):
                        yield part.assign(file_name=row.file_name, member=name)[LINE_SCHEMA.names]


def read_archive_lines(
    spark: SparkSession, paths: str | Sequence[str], base: str | None = None
) -> DataFrame:
    """Read every regular member of ``.tar.gz``/``.tgz``/``.tar``/``.zip`` files.

    Archives are spread over tasks (one archive is unpacked by one task,
    as its compression is not splittable) and each member becomes lines
    numbered from 1. Archives are read as streams, a few thousand lines at
    a time, so their size doesn't matter. Only in a store that nothing but
    Spark can open does a task hold the packed archive in memory. Pick the
    wanted member with a filter on ``member`` afterwards.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").load(paths).select("path", _relative(F.col("path"), base).alias("file_name"), "content")
    first = files.select("path").first()
    try:
        if first:
            _open_uri(first["path"]).close()
        files = files.drop("content")
    except (OSError, ValueError):
        pass
    return files.mapInPandas(_explode_archives, LINE_SCHEMA)


def files_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix))


def headed_records(
    lines: DataFrame,
    *,
    header_line: int = 1,
    data_start: int | None = None,
    sep: str = "\t",
    strip_header_prefix: str | None = None,
) -> DataFrame:
    """Pair each data line with its own file's header.

    Per file and member: ``header_line`` holds the header, data starts at
    ``data_start`` (default: the next line) and empty lines are skipped.
    Returns ``file_name, member, line_no, fields, header`` where ``fields``
    and ``header`` are the split cells. Pick a field by name with
    :func:`field`. The header table has one row per file and member, a
    few hundred bytes each, so it is broadcast: data lines are neither
    shuffled nor sorted.
    """
    data_start = data_start if data_start is not None else header_line + 1
    head_text = F.col("line")
    if strip_header_prefix:
        head_text = F.regexp_replace(head_text, "^" + quote_regex(strip_header_prefix), "")
    headers = (
        lines.where(F.col("line_no") == header_line)
        .select(
            F.col("file_name").alias("h_file"),
            F.col("member").alias("h_member"),
            split_literal(head_text, sep).alias("header"),
        )
        .dropDuplicates()
    )
    data = lines.where((F.col("line_no") >= data_start) & (F.col("line") != "")).select(
        "file_name", "member", "line_no", split_literal(F.col("line"), sep).alias("fields")
    )
    cond = (data["file_name"] == headers["h_file"]) & data["member"].eqNullSafe(headers["h_member"])
    return data.join(F.broadcast(headers), cond, "inner").drop("h_file", "h_member")


def field(name: str) -> Column:
    """A cell of a :func:`headed_records` row, chosen by its header name."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def field_at(index: int) -> Column:
    """A cell chosen by 1-based position; null when the row is shorter."""
    return F.try_element_at(F.col("fields"), F.lit(index))


def ragged_rows(lines: DataFrame, *, skip: int, width: int, sep: str = "\t") -> DataFrame:
    """Positional columns ``c_0 .. c_{width-1}`` of lines after a preamble.

    Lines ``1..skip`` of each file and empty lines are dropped. Short rows
    are padded with null and cells past ``width`` are dropped.
    """
    fields = split_literal(F.col("line"), sep)
    return (
        lines.where((F.col("line_no") > skip) & (F.col("line") != ""))
        .select("file_name", "member", "line_no", fields.alias("fields"))
        .select(
            "file_name",
            "member",
            "line_no",
            *[field_at(i + 1).alias(f"c_{i}") for i in range(width)],
        )
    )


def field_counts(lines: DataFrame, *, header_line: int = 1, data_start: int | None = None,
                 sep: str = "\t") -> DataFrame:
    """Header width and found width of every non-empty data line."""
    recs = headed_records(lines, header_line=header_line, data_start=data_start, sep=sep)
    return recs.select(
        "file_name",
        "member",
        "line_no",
        F.size("header").cast("long").alias("expected_fields"),
        F.size("fields").cast("long").alias("found_fields"),
    )


def files_by_header(read: Callable[..., DataFrameReader], files: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The given files, grouped by the column names in their first lines; empty files are left out.

    Spark reads the start of each file only, many files at a time. A header is a single line.
    """
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: tuple(read(multiLine="false").csv(file).columns), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def _typed(cell: Column, kind: T.DataType) -> Column:
    """A text cell as ``kind``: an empty one is an empty text, or null for any other type."""
    return F.coalesce(cell, F.lit("")) if isinstance(kind, T.StringType) else F.nullif(cell, F.lit("")).cast(kind)


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, *, sep: str = "\t",
                   header: bool = True, line_breaks: bool = False) -> DataFrame:
    """Read delimited files (plain or compressed), or folders of them, with a declared schema.

    With ``header`` each file's first line names its columns. They are taken by
    name, so files may differ in the order and number of their columns; one that
    a file lacks is null for its rows, and one that all files lack is an error.
    Without ``header`` columns are taken by position. Doubled
    quotes inside quoted cells are unescaped, empty cells are empty strings in
    text columns and null in others, and no type is inferred. With
    ``line_breaks`` quoted cells may hold them; a file is then read by one task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)

    def read(multiLine: str = str(line_breaks).lower()) -> DataFrameReader:
        return spark.read.options(
            sep=sep, header=str(header).lower(), quote='"', escape='"', emptyValue="", mode="PERMISSIVE", multiLine=multiLine,
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")

    as_text = lambda names: T.StructType([T.StructField(n, T.StringType()) for n in names])
    name = lambda n: "`" + n.replace("`", "``") + "`"
    if not header:
        return read().schema(as_text(schema.names)).csv(paths).select(*[_typed(F.col(name(f.name)), f.dataType).alias(f.name) for f in schema])
    # Listed names are encoded, and a name given to a reader may be a pattern.
    files = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(f)) for f in spark.read.text(paths).inputFiles()]
    groups = files_by_header(read, files)
    if missing := set(schema.names).difference(*groups) if groups else ():
        raise ValueError(f"no file under {paths} has a column {sorted(missing)}")
    parts = [
        read().schema(as_text(found)).csv(group).select(*[
            (_typed(F.col(name(f.name)), f.dataType) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
        for found, group in groups.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
