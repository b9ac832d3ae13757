"""The quality classifier: accuracy on texts it has not seen, and odd rows. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from edgeforge.llm.text_quality import FEATURES, _hinge, features, fit, fit_on_labels, keep_good_texts, quality_score


def sample(rng, n):
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        poor = i % 4 == 0
        if poor:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "***" for w in words], [w for w in words for _ in range(6)]])
        rows.append((i, " ".join(words).capitalize() if not poor else " ".join(words), int(not poor)))
    return rows


def test_unseen_texts_are_told_apart():
    rng = random.Random(8)
    train, test = sample(rng, 400), sample(rng, 400)
    model = fit([t for _, t, _ in train], np.array([q == 1 for *_, q in train]))
    right = [(model.score(t) >= 0.7) == (q == 1) for _, t, q in test]
    assert np.mean(right) > 0.97


def test_words_tell_texts_of_equal_shape_apart():
    rng = random.Random(4)
    lists = (["cheap", "pills", "offer", "casino", "winner"], ["river", "stone", "garden", "letter", "morning"])
    text = lambda good: " ".join(rng.choices(lists[int(good)], k=12)) + "."
    good = np.arange(200) % 2 == 1
    model = fit([text(g) for g in good], good)
    assert min(model.score(text(1)) for _ in range(50)) > 0.7 > 0.3 > max(model.score(text(0)) for _ in range(50))


def test_weights_are_the_best_linear_ones():
    rng = np.random.default_rng(2)
    rows = [np.sort(rng.choice(40, 6, replace=False)) for _ in range(120)]
    values = [rng.normal(size=6) for _ in rows]
    y, cost = rng.choice([-1.0, 1.0], 120), np.full(120, 0.7)
    w = _hinge(rows, values, y, cost, epochs=400, seed=1)
    x = np.zeros((120, FEATURES + 1))
    for i, (r, v) in enumerate(zip(rows, values)):
        x[i, r] = v
    x = x[:, :40]
    loss = lambda u: u @ u / 2 + (cost * np.maximum(0, 1 - y * (x @ u))).sum()
    best = loss(w[:40])
    # The loss is convex, so no step in any direction may lower it.
    assert all(loss(w[:40] + size * rng.normal(size=40)) >= best - 1e-6 for size in (1e-3, 1e-2, 0.1) for _ in range(300))


def test_table_functions_and_odd_rows(spark):
    rows = [*sample(random.Random(9), 200), (None, None, None), (900, "", None), (901, "fine words here " + "and more text " * 90_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("x"))
    model = fit_on_labels(df)
    scores = df.select(quality_score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == len(rows) and all(0 <= r.s <= 1 for r in scores)
    assert keep_good_texts(df, model).columns == df.columns
    assert fit_on_labels(df.limit(0)).score("a") == 0.5
    assert fit(["a", "b"], np.array([True, True])).score(None) == 0.75
    assert len(features(None)) == len(features("")) == 0
