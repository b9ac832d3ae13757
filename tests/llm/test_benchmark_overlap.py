"""Benchmark passages in texts, against a direct search."""

import random
import re

from pyspark.sql import functions as F

from edgeforge.llm.benchmark_overlap import benchmark_hits, covered_words, remove_contaminated


def words_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def direct(text, items, window):
    words, hit, named = words_of(text), set(), set()
    for item, item_text in items:
        known = words_of(item_text)
        n = min(window, len(known))
        for run in {tuple(known[i:i + n]) for i in range(len(known) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == run:
                    hit.update(range(i, i + n))
                    named |= {item} - {None}
    return len(words), len(hit), sorted(named)


def test_hits_match_a_direct_search(spark):
    rng = random.Random(11)
    say = lambda n: " ".join(rng.choice(["a", "B", "c1", "été", "Éa"]) for _ in range(n))
    items = [(1, say(25)), (2, say(12)), (3, say(4)), (4, None), (5, ""), (6, say(9)), (None, say(10)), (2, say(11)), (7, say(7))]
    texts = [say(rng.randint(0, 60)) for _ in range(40)]
    texts += [None, "", "!?", items[0][1].upper().replace(" ", "--"), say(3) + " " + items[1][1] + "\n" + items[1][1]]
    texts += ["filler " * 30_000 + items[0][1], texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = benchmark_hits(docs, benchmark, window=10)
    got = {r.id: (r.n_words, r.hit, sorted(r["items"]))
           for r in hits.withColumn("hit", covered_words(F.col("spans"))).collect()}
    assert got == {i: direct(t, items, 10) for i, t in enumerate(texts)}


def test_contaminated_texts_go_and_clean_ones_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"before {passage} after"), (2, "one two three four five six seven eight nine"), (3, None), (None, "clean"), (2, "x")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_words int")
    kept = remove_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in rows[1:])


def test_clean_texts_stay_beside_contaminated_ones_with_the_same_id(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(None, passage), (None, "clean"), (None, None), (2, f"so {passage}"), (2, "clean too"), (3, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = remove_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "clean"), (2, "clean too")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r["items"]) for r in benchmark_hits(docs, nothing).collect()] == [(2, [], [])]
    assert benchmark_hits(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
