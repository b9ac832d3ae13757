"""Near-copy groups against brute force over all fingerprint pairs."""

import random

import pytest
from pyspark.sql import functions as F

from edgeforge.llm.near_copies import fingerprint, fingerprint_links, keep_one_per_group, near_copy_groups
from edgeforge.operators.graph import connected_components


def signed(x):
    return x - (1 << 64) if x >= 1 << 63 else x


def brute_components(values, max_bits):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b) & ((1 << 64) - 1) and bin((a ^ b) & ((1 << 64) - 1)).count("1") > max_bits:
                    continue
                low = min(label[a], label[b])
                if label[a] != low or label[b] != low:
                    label[a] = label[b] = low
                    changed = True
    return label


@pytest.mark.parametrize("max_bits,crowded", [(0, 1000), (1, 1000), (2, 1000), (3, 1000), (3, 2), (2, 1)])
def test_links_connect_the_same_groups_as_all_pairs(spark, max_bits, crowded):
    rng = random.Random(7)
    values = {0, signed((1 << 64) - 1)}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(9):
            flipped = centre
            for _ in range(rng.randint(0, 6)):
                flipped ^= 1 << rng.randrange(64)
            values.add(signed(flipped))
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    links = fingerprint_links(df, max_bits, crowded)
    got = {r.id: r.component for r in connected_components(df.select(F.col("fp").alias("id")), links).collect()}
    assert got == brute_components(sorted(values), max_bits)


def test_groups_of_copies_and_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [
        (5, base), (3, base.upper()), (9, base.replace(" ", "\t")), (4, base + " more"), (7, "something else entirely"),
        (8, None), (6, ""), (2, " \n"), (None, base), (11, "one two"), (11, "one two"), (12, "long " * 50_000),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = sorted((r.id or 0, r.component_id) for r in near_copy_groups(docs).collect())
    assert got == [(0, 3), (2, 2), (3, 3), (4, 3), (5, 3), (6, 2), (7, 7), (8, 2), (9, 3), (11, 11), (11, 11), (12, 12)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [2, 3, 7, 11, 12]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(100)) for w in ("a", "b"))
    rows = [(1, one), (2, one), (2, two), (None, "only here"), (None, "without ids"), (None, "without ids"), (3, two), (3, two)]
    kept = keep_one_per_group(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _row0 int"))
    assert kept.columns == ["doc_id", "text", "_row0"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "only here"), (0, "without ids"), (1, one), (2, two)]


def test_short_and_empty_texts():
    assert fingerprint(None, 3) == fingerprint(" \t\n", 3) == 0
    assert fingerprint("A b", 3) == fingerprint("a\nB ", 3) != 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(docs).count() == 0
    assert keep_one_per_group(docs).count() == 0
