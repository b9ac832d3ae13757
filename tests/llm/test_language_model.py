"""The language model: whole-corpus counts, probabilities that add up, and texts it has not seen."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from edgeforge.llm.language_model import (BATCH, CLASSES, ENDINGS, OWN_CLASSES, LogBilinear, _minibatches, count_tokens, endings, head_share, score_texts,
                                            split_tokens, token_logs, tokens, train, vocabulary)


def test_every_context_is_normalised(spark):
    texts = spark.createDataFrame([(" ".join(f"w{i}x{i % 7}" for i in range(n)),) for n in (900, 1500, 40)], "text string")
    words = vocabulary(count_tokens(texts))
    model = train(texts, words, LogBilinear.start(words))
    tables = model.tables()
    entries = np.arange(len(words.entries))
    assert len(entries) == 1501 + ENDINGS
    for before, earlier in ((0, 0), (5, 700), (CLASSES - 1, 3)):
        contexts = np.stack([words.classes, np.full(len(entries), before), np.full(len(entries), earlier), entries])
        logs = token_logs(model, words, contexts, *tables)
        assert abs(np.exp(logs).sum() - 1) < 1e-3
        # The same by one plain formula for each class and each word of a class.
        guess = model.vectors[before] @ model.context[0] + model.vectors[earlier] @ model.context[1]
        of_class = np.exp(model.vectors @ guess + model.bias)
        of_word = np.exp(model.word_vectors @ guess + model.word_bias)
        plain = of_class[words.classes] / of_class.sum()
        shared = words.classes >= OWN_CLASSES
        plain[shared] *= (of_word / np.bincount(words.classes, of_word)[words.classes])[shared]
        assert np.allclose(np.exp(logs), plain, rtol=1e-3)


def test_tokens_of_many_texts_at_once():
    texts = ["", " ", None, "a", "\x0b\x0cOne  TWO\t", "É\x1cb\x85\xa0c d\r\n\x00", "x y"]
    words, edges = split_tokens(pa.array(texts, pa.string()))
    plain = [[*(t or "").encode().lower().split(), b""] for t in texts]
    assert [words.to_pylist()[a:b] for a, b in zip(edges, edges[1:])] == plain
    assert endings(words[3:]).tolist() == [(31 * w[-1] + w[-2:][0]) % ENDINGS if w else 0 for w in words.to_pylist()[3:]]


def test_minibatches_hold_every_token_and_know_where_texts_start(spark):
    texts = [f"a b{i % 50} c" for i in range(3000)] + ["", "a"]
    words = vocabulary(count_tokens(spark.createDataFrame([(t,) for t in texts], "text string")))
    parts = list(_minibatches(iter([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])]), words))
    assert [p.shape[1] for p in parts] == [BATCH, BATCH, 12_003 - 2 * BATCH]
    a, b, c = (words.classes[words.numbers(pa.array([w]))][0] for w in (b"a", b"b0", b"c"))
    assert parts[0][:3, :5].T.tolist() == [[a, 0, 0], [b, a, 0], [c, b, a], [0, c, b], [a, 0, 0]]
    assert parts[-1][:3, -3:].T.tolist() == [[0, 0, 0], [a, 0, 0], [0, a, 0]]
    one_each = [pa.RecordBatch.from_arrays([pa.array(["a " * 3000])], ["text"])] * 3
    assert [p.shape[1] for p in _minibatches(iter(one_each), words)] == [BATCH, 6002 - BATCH, 3001]


def test_words_of_many_contexts_are_scored_as_one_by_one(spark):
    texts = spark.createDataFrame([(" ".join(f"w{i}x{i % 7}" for i in range(1500)),)], "text string")
    words = vocabulary(count_tokens(texts))
    model = LogBilinear.start(words)
    members = np.flatnonzero(words.classes == words.classes[OWN_CLASSES])
    rng = np.random.default_rng(2)
    before, earlier, chosen = rng.integers(0, 9, 400), rng.integers(0, 9, 400), rng.choice(members, 400)
    at_once = model.word_logs(before, earlier, chosen, members)
    one_by_one = [model.word_logs(before[i:i + 1], earlier[i:i + 1], chosen[i:i + 1], members)[0] for i in range(400)]
    assert np.allclose(at_once, one_by_one, atol=1e-5)


def test_more_words_have_vectors_in_larger_corpora():
    assert head_share(10 ** 6) < head_share(10 ** 9) < head_share(10 ** 13) < 10 ** 7


def test_scores_of_seen_and_unseen_texts(spark):
    rng = random.Random(6)
    # Two made-up languages, so that a word's neighbours say which words may follow.
    languages = [[f"{a}{b}{end}" for a in "bcdfgh" for b in "aeiou"] for end in ("no", "ta")]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=80)), "x") for i in range(600)]
    rows += [(1000, None, None), (1001, "", None), (1002, "NEW Words\there Éé", None), (1003, "bano " * 60_000, None), (None, "bano", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r.id: r for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    counts = Counter()
    for i, text, _ in rows:
        if i is not None and i % 5:
            counts.update(tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base)) and r.score <= 0
    unseen = [got[i] for i in range(0, 600, 5)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = score_texts(docs, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
