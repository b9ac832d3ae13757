"""Structured Streaming versions of the incremental jobs.

Each job reads a raw table as a stream of files, keeps its progress (and
any state) in a checkpoint folder, and writes through an exactly-once
sink: Spark's file sink for appended edges, and ``foreachBatch`` with
versioned table writes for results that are updated in place. Running a
job again resumes from its checkpoint: rows already handled are neither
lost nor repeated. The ``availableNow`` trigger processes everything that
has arrived and stops, which suits scheduled runs; a continuously running
deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.operators.records import asc_nulls_last
from edgeforge.functions.text import descending_number
from edgeforge.plans import disease_edges as de
from edgeforge.plans import gene_edges as ge
from edgeforge.plans.warehouse import HadoopFs, KeyedTable, Warehouse


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, a glob of folders, or one file) read as a stream of files.

    All files that have arrived form one batch unless a limit is given.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[{") or HadoopFs(spark).is_dir(path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def utc_day(ts: Column, dtype: T.DataType) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


class StreamRunner:
    """Runs streaming jobs with checkpoints and outputs under one warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse
        self.root = f"{warehouse.root}/streams"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/{name}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}/output"

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append a stream to a Parquet folder through the exactly-once file sink."""
        q = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint(name))
            .option("path", self.output(name))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.spark.read.schema(df.schema).parquet(self.output(name))

    def upsert(self, name: str, df: DataFrame, keys: list[str], mode: str = "update") -> DataFrame:
        """Merge each batch of updated rows into a stored table, replacing rows by key.

        A batch rewrites only the buckets of the table that hold its keys; in
        ``complete`` mode it is the whole table. The merge of a batch is
        idempotent, so a batch replayed after a failure leaves the same table.
        """
        wh, table = self.warehouse, KeyedTable(self.warehouse, name, df.schema, keys)

        def merge(batch: DataFrame, _batch_id: int) -> None:
            table.replace(batch)

        def replace(batch: DataFrame, _batch_id: int) -> None:
            wh.write(batch, "side", name)

        q = (
            df.writeStream.foreachBatch(merge if mode == "update" else replace)
            .option("checkpointLocation", self.checkpoint(name))
            .outputMode(mode)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if mode == "update":
            return table.read()
        if not wh.is_complete("side", name):
            wh.write(self.spark.createDataFrame([], df.schema), "side", name)
        return wh.read("side", name)


def daily_arrivals(runner: StreamRunner, sources: dict[str, str]) -> DataFrame:
    """Rows per (resource, UTC day of arrival); late rows count in their own day.

    ``sources`` maps a resource name to its table path. There is no
    watermark, so no row is dropped for lateness; the state holds one
    count per (resource, day) and the full table is rewritten each batch.
    """
    parts = []
    for resource, path in sources.items():
        stream = read_table_stream(runner.spark, path)
        dtype = stream.schema["ingested_at"].dataType
        parts.append(stream.select(F.lit(resource).alias("resource"), utc_day(F.col("ingested_at"), dtype).alias("day")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("resource", "day").agg(F.count(F.lit(1)).alias("row_count"))
    return runner.upsert("daily_arrivals", counts, ["resource", "day"], mode="complete")


def biogrid_best_score(runner: StreamRunner, path: str) -> DataFrame:
    """Highest-scoring human record per ordered gene pair, kept current per batch.

    The running best of each pair is the stream's aggregation state; each
    batch's changed pairs are merged into the stored table. The ordering
    matches the batch job: numeric score descending (non-numeric last),
    then pubmed id, phenotypes and source ascending.
    """
    recs = ge.biogrid_human_records(read_table_stream(runner.spark, path))
    order = [
        *asc_nulls_last(descending_number(F.col("score"))),
        *asc_nulls_last(F.col("pubmed_evidence")),
        *asc_nulls_last(F.col("phenotypes")),
        *asc_nulls_last(F.col("source")),
    ]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in ge.EDGE_PAYLOAD]).alias("_row"))
    best = recs.groupBy(*ge.PAIR).agg(F.min(packed).alias("_b")).select(
        *ge.PAIR, *[F.col("_b._row")[c].alias(c) for c in ge.EDGE_PAYLOAD]
    )
    return runner.upsert("biogrid_best_score", best, ge.PAIR)


def screen_mapped_pairs(runner: StreamRunner, path: str, gene_map: DataFrame) -> DataFrame:
    """Screen pairs mapped to gene pairs; a pair seen before adds nothing."""
    pairs = read_table_stream(runner.spark, path).select("ensembl_id_1", "ensembl_id_2")
    # The batch job's distinct() becomes a stateful de-duplication here.
    mapped = ge.human_interactome_target_target(pairs, gene_map)
    return runner.append("screen_mapped_pairs", mapped)


def jensen_edges(runner: StreamRunner, path: str, aliases: DataFrame) -> DataFrame:
    """Evidence rows resolved to gene ids as they arrive, appended to the edge table."""
    stream = read_table_stream(runner.spark, path)
    return runner.append("jensen_edges", de.jensenlab_target_disease(stream, aliases))


def pathway_edges(runner: StreamRunner, path: str, genes: DataFrame) -> DataFrame:
    """Pathway interactions mapped to gene pairs as they arrive, appended to the edge table."""
    stream = read_table_stream(runner.spark, path)
    return runner.append("pathway_edges", ge.pathwaycommons_target_target(stream, genes))
