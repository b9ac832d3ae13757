"""Queries that apply each operator to a whole table of a source folder.

Each takes ``(spark, source_dir)``, reads ``<source_dir>/<table>.parquet`` and
returns one row per input row (or per found item), with digests in place of
long texts so that results of two runs can be compared cheaply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeforge.llm import benchmark_overlap, chat, chat_repair, language_model, main_text, near_copies, packing, personal_data, repeated_passages, text_quality, vector_search, web_archive, whitening
from edgeforge.plans.warehouse import checkpoint_root

TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(id_col: str, parts: int) -> Column:
    """Whether a row is kept out of training: one part in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> text_quality.QualityModel:
    """The classifier fitted on the labelled documents that are not held out."""
    known = labels.where(~held_out("doc_id", 4) & F.col("quality").isNotNull()).select("doc_id", "quality")
    return text_quality.fit_on_labels(docs.select("doc_id", "text").join(F.broadcast(
        known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(5_000)), "doc_id"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors found for every twentieth embedding."""
    return vector_search.search(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability under the neural model and under plain word counts."""
    scored = language_model.score_texts(table(spark, source_dir, "documents"), ~held_out("doc_id", 7))
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def text_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is well-written text, and whether it would be kept."""
    docs = table(spark, source_dir, "documents")
    model = quality_model(docs, table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 4).alias("held_out"),
                         text_quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= text_quality.ACCEPTED).cast("int"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(table(spark, source_dir, "documents"))
    spans = F.col("spans")
    joined = lambda chosen: F.array_join(
        F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id among its near-copies."""
    groups = near_copies.near_copy_groups(table(spark, source_dir, "documents"), shingle=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as it is found by its address in a newly written web archive."""
    folder = f"{checkpoint_root(spark)}/web-archives/{uuid.uuid4().hex}"
    pages = table(spark, source_dir, "pages")
    directory = web_archive.write_archive(pages, folder, least_revisit_bytes=0)
    number = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return web_archive.look_up(directory, folder, pages.select(web_archive.url_key(F.col("url"))), with_payload=False).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each document's words repeat passages of the benchmark, and of which items."""
    hits = benchmark_overlap.benchmark_hits(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        benchmark_overlap.covered_words(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation rendered as training text, described by what parsing it gives back.

    ``conversations`` holds complete messages ``(conv_id, turn, role, text)``. Each
    is an event with a place of its own, so messages with equal turn numbers all stay.
    """
    place = F.struct("turn", F.monotonically_increasing_id().alias("row"))
    events = conversations.select("conv_id", place.alias("turn"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    turns = chat.final_turns(events).withColumn("turn", F.col("turn.turn"))
    read = chat.render_conversations(turns).select(
        "conv_id", "formatted", chat.parse_conversation(F.col("formatted")).alias("turns"))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        read.withColumn("learned", chat.learned_text(F.col("turns")))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and the cheapest edits that put it right.

    ``turns`` are ``(conv_id, turn, role, text)``. ``conversations`` has the ids to
    report, also those of which no turn is left; repeated ids are reported once.
    """
    found = chat_repair.repaired_texts(chat_repair.repair_conversations(turns)).withColumnRenamed("conv_id", "id")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ids = conversations.select("conv_id").distinct()
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.packed_sequences(table(spark, source_dir, "documents"), tokenizer_path(), capacity=2048)


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once every passage of 400 bytes that occurs again is removed."""
    left = repeated_passages.remove_repeated_passages(table(spark, source_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding along the four components of greatest variance, each scaled to variance 1."""
    return whitening.whitened_components(table(spark, source_dir, "embeddings")).withColumnRenamed("id", "vec_id")
