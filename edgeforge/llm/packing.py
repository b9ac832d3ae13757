"""Packing tokenised texts into fixed-length training sequences with minimum bin slack.

Each sequence is filled by the combination of still available piece lengths
that leaves the least slack, found by subset-sum dynamic programming over a
bitset. Only the lengths matter for that, and there are at most ``capacity``
of them, so the plan is made from a histogram: one combination is reused for
as many sequences as the histogram allows. The plan therefore depends on the
number of lengths, not on the size of the corpus, and Spark then hands every
piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 0
# Chunks of text whose ids a Python worker remembers; at this many it starts afresh.
REMEMBERED_CHUNKS = 500_000
LATIN_END = "\u0250"
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class ByteLetters(dict):
    """What the vocabulary writes for each character: one letter for each of its UTF-8 bytes."""

    def __missing__(self, code: int) -> str:
        (written, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = written
        return written


class ChunkIds(dict):
    """Token ids of chunks of text without spaces, as little-endian 32-bit bytes.

    The vocabulary drops white space and never joins tokens across it, so a
    text's ids are those of its chunks in order, and a chunk needs to be
    tokenised once only. It also lower-cases, and parts words from the signs
    that follow them, so ``Word``, ``word`` and ``word,`` share one lookup. A
    chunk with one of its special tokens, such as an end marker, is tokenised whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
            self.parts.clear()
        word, lower = chunk.rstrip(SIGNS), chunk.lower()
        # A dotted capital I is two characters in lower case, and the second is a sign.
        ends_in_letter = word and word[-1] < LATIN_END and word[-1].lower()[-1].isalnum()
        if ends_in_letter and not any(token in lower for token in self.special):
            ids = self.part(word) + self.part(chunk[len(word):])
        else:
            ids = self.part(chunk)
        self[chunk] = ids
        return ids

    def part(self, text: str) -> bytes:
        lower = text.lower()
        plain = lower.isalpha() and (lower.isascii() or max(lower) < LATIN_END)
        key = lower if plain else text
        ids = self.parts.get(key)
        if ids is None:
            if plain:  # one Latin word: normalising and splitting would leave it as it is
                found = [t.id for t in self.model.tokenize(lower.translate(self.letters))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = self.parts[key] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's one copy, which later tasks in the same process use again."""
    return ChunkIds(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, *, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and an end id, cut at ``capacity``.

    Only texts longer than ``capacity`` are cut. A null text is an empty one
    and consists of the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = chunk_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(ids_of.of(text.as_py() or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return kept.mapInArrow(cut, schema)


def fullest(available: list[int], capacity: int) -> list[int]:
    """Items of ``available`` with the greatest sum of at most ``capacity``, as a list of lengths."""
    sums, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in available:
        steps.append(sums)
        sums |= (sums << length) & within
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in zip(reversed(available[:len(steps)]), reversed(steps)):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where the pieces of each length go: ``(length, first_rank, repeats, sequence, offset)``, and the sequence count.

    A row says: from ``first_rank`` on, the next ``repeats`` pieces of this
    length go to the sequences ``sequence``, ``sequence + 1``, ... at
    ``offset``. Every sequence holds the longest piece left, so that long
    ones do not pile up at the end, and the fullest combination of others.
    """
    left = {n: c for n, c in histogram.items() if c}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        room = capacity - longest
        available = [
            n for n in sorted(left, reverse=True) if n <= room
            for _ in range(min(left[n] - (n == longest), room // n))
        ]
        chosen = [longest, *fullest(available, room)]
        times = {n: chosen.count(n) for n in chosen}
        repeats = min(left[n] // k for n, k in times.items())
        offset = 0
        for n in chosen:
            plan.append((n, used[n], repeats, sequence, offset))
            used[n] += repeats
            left[n] -= repeats
            offset += n
        left = {n: c for n, c in left.items() if c}
        sequence += repeats
    return plan, sequence


def _ranked(pieces: DataFrame, rows_per_slice: int) -> DataFrame:
    """Adds ``rank``, from 0, among the pieces of equal length.

    A length may hold most pieces, so its pieces are numbered in slices and
    each slice starts where the ones before it end.
    """
    slices = max(1, -(-pieces.count() // rows_per_slice))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("length", "slice").count()
    starts = counts.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = sliced.withColumn("n", F.row_number().over(within) - 1)
    return numbered.join(starts, ["length", "slice"]).withColumn("rank", F.col("first") + F.col("n")).drop(
        "slice", "first", "n")


def pack(pieces: DataFrame, capacity: int, *, rows_per_slice: int = 20_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of :func:`cut_pieces`.

    ``pieces`` should be stored, as it is read several times. Every piece gets
    exactly one place; the places of a sequence follow each other from 0
    without gaps and end at ``capacity`` or before.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(histogram, capacity)[0]), np.int64).reshape(-1, 5)
    # One sorted key for (length, first rank): ranks stay below 2**48.
    places = pieces.sparkSession.sparkContext.broadcast(((plan[:, 0] << 48) + plan[:, 1], plan))
    ranked = _ranked(pieces, rows_per_slice).select("doc_id", "piece", "start", "length", "ids_crc32", "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = places.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, _, sequence, offset = rows[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + rank - first), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ", ".join(f"{c} {t}" for c, t in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every piece of every text with its place in a training sequence of at most ``capacity`` tokens.

    Rows with a null id are packed too; repeated rows are packed as often as
    they occur. Other columns of ``docs`` are ignored, and an empty table
    gives an empty result.
    """
    pieces = cut_pieces(docs, tokenizer_path, capacity, id_col=id_col, text_col=text_col).checkpoint()
    return pack(pieces, capacity)
