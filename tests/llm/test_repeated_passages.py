"""Removal of repeated passages against a count of all strings of the length."""

import random
from collections import Counter

import numpy as np
import pytest

from edgeforge.llm.repeated_passages import remove_repeated_passages, repeated_fingerprints

SCHEMA = "doc_id long, text string, removed string"


def brute(texts, length):
    """For each text its repeated runs and what is left."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.append(False, gone)))
        results.append((len(d), [tuple(e) for e in edges.reshape(-1, 2).tolist()], bytes(b for b, g in zip(d, gone) if not g)))
    return results


def check(spark, texts, length):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeated_passages(df, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, length)


@pytest.mark.parametrize("length", [17, 60, 400])
def test_like_a_count_of_all_strings(spark, length):
    rng = random.Random(length)
    letters = "ab cdé \n"
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [some(length + extra) for extra in (-8, -3, 0, 1, 5, 30, 2 * length)]
    texts = [None, "", "short", some(length), "a" * (3 * length), "ab" * length]
    for _ in range(60):
        parts = [some(rng.randint(0, length)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 12)
            parts.insert(rng.randint(0, 3), rng.choice([passage, passage[cut:], passage[:len(passage) - cut], passage + passage]))
        texts.append("".join(parts))
    texts += texts[10:14] + [texts[20]] * 5 + [texts[21].replace("a", "b", 3)]
    check(spark, texts, length)


def test_nothing_repeated_and_no_rows(spark):
    check(spark, ["one text that is long enough", "and another one that differs"], 16)
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0


def test_fingerprints_seen_again(spark):
    rng = np.random.default_rng(1)
    values = (rng.integers(-1 << 62, 1 << 62, 40_000) * 2).tolist()
    values += values[:500] + values[:100] + [0, -2, -2]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    assert sorted(r.again for r in repeated_fingerprints(df).collect()) == sorted([*values[:500], -2])
