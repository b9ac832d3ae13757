"""Removal of long passages that occur more than once, found with a family of suffix arrays.

Texts are compared as bytes. A byte goes if any string of ``length`` bytes that
covers it also starts elsewhere, in the same text or another.

**The index.** Every task sorts the suffixes of each batch it reads. Only their first
``length`` bytes matter, so suffixes are ordered by a fingerprint of those: that
brings equal strings together, which is all that is asked of the order. The sorted
batches form levels. A new one is merged with the last level while that is not
larger, so level sizes grow geometrically and each suffix is moved a logarithmic
number of times; a scan of the neighbours in each merge finds the equal strings. Tasks
first index what they have read, then the strings that may be equal meet in one task.

**What is indexed.** A suffix for every byte would take many times the size of the
texts. Strings of ``length`` bytes are therefore taken together in ranges. A range has
all strings in which the same short gram has the least hash, so equal strings always lie
in equal places of such ranges, wherever they occur. Two fingerprints tell most ranges
apart: if what all strings of a range share is unique, none of them is repeated; if the
whole range occurs again, all are. Only the ranges at the edge of a passage are left.
These are cut into short ranges, and those into single strings, by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeforge.llm.store import stored

WORD = 8
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
PLACE_BITS = 28
PIECE = 1 << 27  # bytes of a text that are looked at together
SHORT_RANGES = (16, 1)
FINGERPRINT = (1 << 64) - 2  # the last bit is free to tell whether a string was seen again
RANGES = "text_id binary, at long, first long, last long, core long, whole long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    up_to = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:len(values) - width + 1], up_to[width - 1:len(values)])


def text_ranges(data: bytes, length: int) -> np.ndarray:
    """The ranges of a text of at least ``length`` bytes, as rows ``(at, first, last, core, whole)``.

    Strings that start from ``first`` to ``last`` share the gram at ``at``, whose
    fingerprint is ``core``; ``whole`` is that of all they cover.
    """
    words = min(len(MIX), length // (2 * WORD))
    found = []
    for start in range(0, len(data) - length + 1, PIECE):
        piece = memoryview(data)[start:start + PIECE + length - 1]
        each = np.ndarray(len(piece) - WORD + 1, "<u8", piece, strides=(1,))
        grams = len(piece) - words * WORD + 1
        hashes = sum(each[i * WORD:i * WORD + grams] * MIX[i] for i in range(words))
        hashes = (hashes ^ hashes >> np.uint64(32)) * MIX[0]
        hashes ^= hashes >> np.uint64(29)
        # The least hash, and of equal ones the first.
        places = np.uint64((1 << PLACE_BITS) - 1)
        least = _least(hashes & ~places | np.arange(grams, dtype=np.uint64), length - words * WORD + 1) & places
        last = np.flatnonzero(np.append(least[1:] != least[:-1], True))
        first = np.append(0, last[:-1] + 1)
        at = least[last].astype(np.int64)
        whole = [xxhash.xxh3_64_intdigest(piece[f:l + length], a - f + 1) for a, f, l in zip(at.tolist(), first.tolist(), last.tolist())]
        found.append(np.stack([at + start, first + start, last + start, hashes[at].view(np.int64), np.array(whole, np.uint64).view(np.int64)], axis=1))
    return np.concatenate(found)


def short_ranges(content: bytes, at: int, first: int, last: int, length: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Cuts a range, whose bytes are ``content``, into ranges of up to ``width`` strings; rows as of :func:`text_ranges`."""
    found, data = [], memoryview(content)
    for begin in range(at + (first - at) // width * width, last + 1, width):
        f, l = max(first, begin), min(last, begin + width - 1)
        core = xxhash.xxh3_64_intdigest(data[begin + width - 1 - first:begin + length - first])
        found.append((at, f, l, core, xxhash.xxh3_64_intdigest(data[f - first:l - first + length], f - begin + 1)))
    return found


def _range_batch(ids: pa.Array, of: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Ranges with the ids of their texts, as :data:`RANGES`."""
    names = [c.split()[0] for c in RANGES.split(", ")]
    prints = rows[:, 3:] & np.int64(-2)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(of)), *map(pa.array, rows[:, :3].T), *map(pa.array, prints.T)], names)


def _merged(*levels: np.ndarray) -> np.ndarray:
    """Sorted fingerprints of all levels, each once; the last bit of those that occur again is set."""
    together = np.sort(np.concatenate(levels), kind="stable")
    ends = np.flatnonzero(np.append(together[1:] >> np.uint64(1) != together[:-1] >> np.uint64(1), True))
    return together[ends] | (np.diff(ends, prepend=-1) > 1).astype(np.uint64)


def _index(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """The fingerprints of all batches as one level."""
    levels: list[np.ndarray] = []
    for batch in batches:
        level = _merged(*(c.to_numpy().view(np.uint64) for c in batch.columns))
        while levels and len(levels[-1]) <= len(level):
            level = _merged(levels.pop(), level)
        levels.append(level)
    return _merged(*levels) if levels else np.zeros(0, np.uint64)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``again``: each value that occurs twice or more in any of the columns, once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(_index(batches).view(np.int64))], ["again"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = _index(batches)
        again = level[level & np.uint64(1) == 1] & np.uint64(FINGERPRINT)
        yield pa.RecordBatch.from_arrays([pa.array(again.view(np.int64))], ["again"])

    return fingerprints.mapInArrow(read, "again long").repartition(F.col("again").bitwiseAND(F.lit(-2))).mapInArrow(meet, "again long")


def _sorted_out(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ranges that are repeated as a whole, and those of which single strings may be.

    Of the latter, ranges with equal bytes are given once.
    """
    again = stored(repeated_fingerprints(ranges.select("core", "whole")))
    shared = ranges.join(again.withColumnRenamed("again", "core"), "core")
    known = stored(shared.join(again, F.col("whole") == F.col("again"), "left"))
    kinds = known.groupBy("core", "whole").agg(F.min(F.struct("text_id", "at", "first", "last")).alias("one"))
    several = kinds.groupBy("core").count().where("count > 1").select("core")
    return known.where("again is not null").select("text_id", "first", "last"), kinds.join(several, "core", "left_semi").select("one.*")


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``(text_id, first, last)``: places in texts at which strings start that also start elsewhere.

    ``texts`` has ``(text_id, data)``, with equal ids for equal data. Ranges may overlap and repeat.
    """

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_ranges(data.as_py(), length) for data in batch.column(1)]
            if found:
                yield _range_batch(batch.column(0), np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found))

    def cut_ranges(width: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(*(c.to_pylist() for c in batch.columns[1:]))
                found = [short_ranges(content, at, first, last, length, width) for at, first, last, content in rows]
                if found:
                    flat = np.array([[*r[:3], *np.array(r[3:], np.uint64).view(np.int64)] for f in found for r in f], np.int64)
                    yield _range_batch(batch.column(0), np.repeat(np.arange(len(found)), [len(f) for f in found]), flat)

        return cut

    long_enough = texts.where(F.octet_length("data") >= length)
    whole, rest = _sorted_out(stored(long_enough.mapInArrow(cut_texts, RANGES)))
    found = [whole]
    source = long_enough.select("text_id", F.lit(0).alias("begin"), "data")
    keys = ["text_id"]
    for width in SHORT_RANGES:
        bytes_of = F.substring("data", F.col("first") - F.col("begin") + 1, F.col("last") - F.col("first") + length)
        # Copies of a text give the same ranges: one of each is enough.
        pieces = stored(rest.join(source, keys).groupBy("text_id", "at", "first", "last").agg(F.min(bytes_of).alias("data")))
        whole, rest = _sorted_out(stored(pieces.mapInArrow(cut_ranges(width), RANGES)))
        found.append(whole)
        source, keys = pieces.select("text_id", "at", F.col("first").alias("begin"), "data"), ["text_id", "at"]
    return found[0].unionByName(found[1]).unionByName(found[2])


def remove_repeated_passages(docs: DataFrame, *, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, removed, kept)`` for every row of ``docs``.

    ``removed`` are the byte ranges ``(start, end)`` that go, in order, ``end`` not
    included, with a kept byte between any two; ``kept`` are the other bytes. As ranges
    may begin inside a character, they need not be valid UTF-8. Null texts are
    empty. Repeated rows count as repetitions like any others, so texts of at least ``length``
    bytes that occur twice are removed whole. Other columns are ignored. ``length`` is 16 or more.
    """
    if length < 2 * WORD:
        raise ValueError(f"length must be at least {2 * WORD}")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    text_id = F.unhex(F.md5("data")).alias("text_id")
    ranges = repeated_ranges(rows.select(text_id, "data"), length)
    by_text = stored(ranges.groupBy("text_id").agg(F.collect_set(F.struct("first", (F.col("last") + length).alias("end"))).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, ranges in zip(batch.column(1), batch.column(2)):
                data, spans, at, parts = data.as_py(), [], 0, []
                for first, end in sorted((r["first"], r["end"]) for r in ranges.as_py() or ()):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": first, "end": end})
                for span in spans:
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                removed.append(spans)
                kept.append(b"".join([*parts, data[at:]]))
            sizes = pa.array([len(d) for d in batch.column(1).to_pylist()], pa.int64())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "removed", "kept"])

    joined = rows.withColumn("text_id", text_id).join(by_text, "text_id", "left").select("id", "data", "ranges")
    id_type = joined.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
