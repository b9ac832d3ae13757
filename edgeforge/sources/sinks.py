"""Table writers: Parquet with a row-group cap, and tab-separated text.

The text writer and reader form an exact round trip: nulls, empty
strings, tabs, quotes and line breaks inside values all survive, because
every value is quoted, quotes are escaped by doubling, null is written as
the marker ``\\N`` and the empty string as a quoted empty field. A text
cell that starts with a backslash gets one more, so none looks like the marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROW_GROUP_ROWS = 1_000_000


def write_parquet(df: DataFrame, path: str, *, row_group_rows: int = DEFAULT_ROW_GROUP_ROWS,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet with at most ``row_group_rows`` per row group."""
    (
        df.write.mode(mode)
        .option("parquet.block.row.count.limit", str(row_group_rows))
        .parquet(path)
    )


NULL_MARKER = "\\N"

_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_tsv(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated text with one header line per file."""
    marked = {c: F.when(F.col(f"`{c}`").startswith("\\"), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`"))
              for c, kind in df.dtypes if kind == "string"}
    df.withColumns(marked).write.mode(mode).options(**_TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by :func:`write_tsv` back with declared types."""
    df = spark.read.schema(schema).options(**_TSV_READ_OPTIONS).csv(path)
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\", "") for c, kind in df.dtypes if kind == "string"})


# Bulk imports read an empty field as a missing value and columns from a separate header file.
_IMPORT_OPTIONS = {"sep": "\t", "header": "false", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_import_files(df: DataFrame, path: str) -> int:
    """Write rows to ``path/data`` and their column names to one file in ``path/header``; return the row count.

    Missing values and empty texts are both empty fields.
    """
    df.write.options(**_IMPORT_OPTIONS).csv(f"{path}/data")
    spark = df.sparkSession
    spark.createDataFrame([("\t".join(df.columns),)], "value string").coalesce(1).write.text(f"{path}/header")
    return read_import_files(spark, path, df.schema).count()


def read_import_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the data files of :func:`write_import_files` back with declared types."""
    return spark.read.schema(schema).options(**_IMPORT_OPTIONS, multiLine="true", mode="FAILFAST").csv(f"{path}/data")
