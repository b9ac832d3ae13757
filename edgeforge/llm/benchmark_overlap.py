"""Finding and removing training texts that repeat passages of a benchmark.

Every benchmark item is cut into windows of ``window`` consecutive words, and
the training texts are scanned for them in two steps. Wherever a window lies in
a text, it covers one whole block of half its length when the text is laid out
in such blocks from its start. So only the blocks are looked up in a broadcast
set first; around those that are found, every window is then verified word by
word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.llm.store import stored

# Everything that ends a word, once A-Z are lower-cased: ASCII without letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Windows of this many benchmark words are broadcast (under 100 MB); a larger set is joined by shuffling.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.filter(parts, lambda w: w != "")


def _runs(word_list: Column, length: Column | int) -> Column:
    """Every run of ``length`` consecutive words of an array, joined by spaces."""
    most = F.size(word_list) - length
    starts = F.when(most >= 0, F.sequence(F.lit(0), most)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(word_list, i + 1, length), " "))


def benchmark_windows(benchmark: DataFrame, window: int, *, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(window, n_words, items)``: each distinct window and the ids of the items that hold it.

    An item with fewer words than ``window`` is one window of its own length;
    one without words has none.
    """
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    return (
        items.select("item", length.alias("n_words"), F.explode(_runs(F.col("w"), length)).alias("window"))
        .groupBy("window").agg(F.min("n_words").alias("n_words"), F.collect_set("item").alias("items")))


def _block(n_words: int) -> int:
    """Length of the blocks of which a run of ``n_words`` always covers a whole one."""
    return (n_words + 1) // 2


def _text_blocks(n_words: int) -> Column:
    """The blocks of array column ``w``, each with the words of all runs that it is the first block of."""
    size, w = _block(n_words), F.col("w")
    around = lambda i, first, end: F.concat_ws(" ", *[F.get(w, i + k) for k in range(first, end)])
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)), F.lit(size)),
        lambda i: F.struct(F.lit(n_words).alias("n_words"), i.alias("at"), around(i, 0, size).alias("block"),
                           around(i, 1 - size, n_words).alias("near")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, n_words, spans, items)`` for every row of ``docs``.

    ``spans`` are the word ranges ``(first, last)`` that match a benchmark
    window, from 0 and last included, sorted; ``items`` the ids of the items
    they come from. Both are empty for a text that shares nothing, or that is
    null or has no words. Repeated rows give repeated results; benchmark items
    without an id are matched but not named. Other columns are ignored.
    """
    known = stored(benchmark_windows(benchmark, window))
    # At most one row for each length up to the window.
    lengths = sorted(r["n_words"] for r in known.select("n_words").distinct().collect()) or [window]
    half = F.floor((F.col("n_words") + 1) / 2).cast("int")
    blocks = known.select("n_words", F.explode(_runs(F.split("window", " "), half)).alias("block")).distinct()
    windows = known.select("window", "items")
    if known.count() <= BROADCAST_WINDOWS:
        blocks, windows = F.broadcast(blocks), F.broadcast(windows)
    parts = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
        .select("row", "id", F.size("w").alias("text_words"), F.inline(F.concat(*map(_text_blocks, lengths))))
        .join(blocks.withColumn("met", F.lit(True)), ["n_words", "block"], "left")
        # One row of each text stays whether it matches or not.
        .where(F.col("met") | (F.col("at") == 0))
    )
    first = F.greatest(F.col("at") + 1 - F.floor((F.col("n_words") + 1) / 2), F.lit(0)).cast("int")
    found = parts.select(
        "row", "id", "text_words", "n_words", first.alias("first"),
        F.posexplode_outer(F.when(F.col("met"), _runs(F.split("near", " "), F.col("n_words")))).alias("skip", "window"),
    ).join(windows, "window", "left")
    start = F.col("first") + F.col("skip")
    span = F.when(F.col("items").isNotNull(), F.struct(start.alias("first"), (start + F.col("n_words") - 1).alias("last")))
    return found.groupBy("row", "id", F.col("text_words").alias("n_words")).agg(
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    ).drop("row")


def covered_words(spans: Column) -> Column:
    """How many words lie in any of the sorted, possibly overlapping spans."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["end"], s["first"] - 1))).alias("n"),
            F.greatest(a["end"], s["last"]).alias("end")),
        lambda a: a["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that repeat any benchmark window; all columns are kept.

    Whether a text goes depends on the text alone: rows with equal ids, or without an id, are judged one by one.
    """
    # A short key, so that the list of what goes stays small and the texts need not be shuffled for it.
    key = F.xxhash64(text_col)
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"))
    hits = benchmark_hits(texts, benchmark, window=window, id_col="id", text_col="text")
    bad = stored(hits.where(F.size("spans") > 0).select("id").distinct())
    return docs.join(bad, key == bad["id"], "left_anti")
