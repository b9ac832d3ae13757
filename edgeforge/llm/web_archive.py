"""Web archives in WARC files with a two-level capture index.

Pages are sorted by their address with the host reversed, so a site's pages lie
together, and written as gzipped WARC records. The index lists every record's
key and place in compressed blocks; a sparse directory keeps the first and last
key of each block and where it lies. A lookup binary-searches the directory,
reads one block, binary-searches that, and reads only the records it needs.
:func:`look_up` does so for any number of addresses, spread over the cluster.

Tasks write files under names of their own and report them in the directory,
which Spark commits as a whole: files of tasks that were lost or repeated are
not in it and are never read. The folder must be one that ``pyarrow`` can open
on every executor.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.llm.store import stored

BLOCK_RECORDS = 1000
BLOCK_BYTES = 8 << 20  # of compressed records, after which a block ends early
GZIP_LEVEL = 2
RANGE_BLOCKS = 64  # blocks of the directory that a lookup searches together
MOST_RANGES = 4096  # ranges of the directory, which every task of a lookup holds; larger archives have longer ones
DIRECTORY = "first_key string, last_key string, records long, index_file string, at long, size long, warc_file string, warc_at long, warc_size long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def url_key(url: Column) -> Column:
    """An address with its host reversed: ``http://a.example.org/x`` becomes ``org,example,a)/x``."""
    address = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, url: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit has the headers of the full response but not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(body)))]
    if url is not None:  # control characters would end the line
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20%]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields)
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _parsed(record: bytes, with_payload: bool) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    refers_to = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"][1:-1], url and re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), url), fields["WARC-Type"],
            refers_to and refers_to[1:-1], digest, size, payload if with_payload and fields["WARC-Type"] == "response" else None)


def _gzipped(data: bytes) -> bytes:
    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archive(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for every row and returns the directory of the index.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is stored as a response and the others as revisits
    that refer to it. Null payloads are empty. Rows without an id are stored as
    responses. Ids become ``urn:page:<id>``; records are dated by the time of this call; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
                        url_key(F.col(url_col)).alias("key")).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    # Only payloads that occur more than once, so mostly small enough for a broadcast.
    first = stored(
        rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    planned = (
        rows.join(first, "digest", "left")
        .select("key", "id", "url", "payload", F.when(F.col("id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))
        .repartitionByRange("key", "id").sortWithinPartitions("key", "id"))
    urn = lambda value: None if value is None else f"urn:page:{value}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        warc_file, index_file = f"{name}.warc.gz", f"{name}.cdx.gz"
        blocks, lines, warc_at, block_at, index_at = [], [], 0, 0, 0

        def end_block() -> None:
            nonlocal index_at, block_at, lines
            block = _gzipped("\n".join(json.dumps(line) for line in lines).encode())
            index.write(block)
            blocks.append((lines[0][0], lines[-1][0], len(lines), index_file, index_at, len(block), warc_file, block_at, warc_at - block_at))
            index_at, block_at, lines = index_at + len(block), warc_at, []

        batch = next(batches, None)
        if batch is None:
            return
        with filesystem.open_output_stream(f"{root}/{warc_file}", compression=None) as warc, \
                filesystem.open_output_stream(f"{root}/{index_file}", compression=None) as index:
            while batch is not None:
                for key, page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    record_id = urn(page_id) or f"urn:uuid:{uuid.uuid4()}"
                    record = _gzipped(_record(record_id, url, urn(refers_to), payload.encode(), date))
                    warc.write(record)
                    lines.append((key, warc_at - block_at, len(record)))
                    warc_at += len(record)
                    if len(lines) == BLOCK_RECORDS or warc_at - block_at > BLOCK_BYTES:
                        end_block()
                batch = next(batches, None)
            if lines:
                end_block()
        if blocks:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(blocks, columns=[c.split()[0] for c in DIRECTORY.split(", ")]), preserve_index=False)

    return stored(planned.mapInArrow(write, DIRECTORY))


def _fetched(filesystem: FileSystem, root: str, block: tuple, asked: Sequence[str] | None, with_payload: bool) -> pd.DataFrame:
    """A block's records, all or those with the ``asked`` keys; records that lie side by side are read at once."""
    with filesystem.open_input_file(f"{root}/{block.index_file}") as index:
        lines = [json.loads(x) for x in zlib.decompress(index.read_at(block.size, block.at), 31).split(b"\n")]
    if asked is None:
        spans = [(0, len(lines))]
    else:
        names, spans = [line[0] for line in lines], []
        for key in asked:
            first, last = bisect_left(names, key), bisect_right(names, key)
            if spans and spans[-1][1] == first:
                spans[-1] = (spans[-1][0], last)
            elif first < last:
                spans.append((first, last))
    found = []
    with filesystem.open_input_file(f"{root}/{block.warc_file}") as warc:
        for first, last in spans:
            start, end = lines[first][1], lines[last - 1][1] + lines[last - 1][2]
            data = memoryview(warc.read_at(end - start, block.warc_at + start))
            found += [_parsed(zlib.decompress(data[at - start:at - start + size], 31), with_payload) for _, at, size in lines[first:last]]
    return pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")])


def read_archive(directory: DataFrame, folder: str, *, keys: Sequence[str] | None = None, with_payload: bool = True) -> DataFrame:
    """The archive's records, all of them or those with any of the given :func:`url_key` values.

    ``keys`` is a list that fits into every task. A revisit has the size and
    digest of the payload that it refers to, but no payload of its own.
    """
    wanted = None if keys is None else sorted(set(keys))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.itertuples():
                asked = None if wanted is None else wanted[bisect_left(wanted, block.first_key):bisect_right(wanted, block.last_key)]
                if asked != []:
                    yield _fetched(filesystem, root, block, asked, with_payload)

    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return directory.repartition(max(1, min(directory.count(), tasks))).mapInPandas(read, RECORDS)


def look_up(directory: DataFrame, folder: str, keys: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """The records with any of the :func:`url_key` values in the only column of ``keys``, however many there are.

    Each record comes once, also if its key is asked for repeatedly; null keys
    and keys that the archive lacks find nothing. Records are as in :func:`read_archive`.
    """
    blocks = directory.count()
    ranges = min(MOST_RANGES, -(-blocks // RANGE_BLOCKS))
    # Blocks with one and the same key are dealt by their place, so no range is longer than others.
    ranged = stored(directory.repartitionByRange(max(1, ranges), "first_key", "last_key", "warc_file", "warc_at")
                    .withColumn("range", F.spark_partition_id()))
    ends = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high"))
                  .select("low", "high", "range").collect())
    lows, highs, names = ([end[i] for end in ends] for i in range(3))

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        return pd.Series([names[bisect_left(highs, k):bisect_right(lows, k)] for k in key])

    key = F.col(f"`{keys.columns[0]}`")
    asked = keys.select(key.alias("key")).where("key is not null").distinct().withColumn("range", F.explode(ranges_of("key")))

    def match(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        wanted = sorted(asked["key"])
        blocks["asked"] = [wanted[bisect_left(wanted, low):bisect_right(wanted, high)] for low, high in zip(blocks["first_key"], blocks["last_key"])]
        return blocks[blocks["asked"].map(len) > 0].drop(columns="range")

    matched = asked.groupBy("range").cogroup(ranged.groupBy("range")).applyInPandas(match, f"{DIRECTORY}, asked array<string>")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.itertuples():
                yield _fetched(filesystem, root, block, list(block.asked), with_payload)

    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return matched.repartition(max(1, min(blocks, tasks))).mapInPandas(read, RECORDS)
