"""Packed sequences: every piece placed once, without gaps, close to the fewest sequences."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgeforge.llm.packing import chunk_ids, fullest, packed_sequences, plan_sequences


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_fullest_matches_trying_every_subset():
    rng = random.Random(3)
    for _ in range(200):
        items = sorted((rng.randint(1, 30) for _ in range(rng.randint(0, 9))), reverse=True)
        room = rng.randint(0, 60)
        best = max(sum(c) for n in range(len(items) + 1) for c in itertools.combinations(items, n) if sum(c) <= room)
        chosen = fullest(items, room)
        assert sum(chosen) == best
        rest = list(items)
        for c in chosen:
            rest.remove(c)


def first_fit_decreasing(histogram, capacity):
    rooms = []
    for length in sorted((n for n, c in histogram.items() for _ in range(c)), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            at = len(rooms)
            rooms.append(capacity)
        rooms[at] -= length
    return len(rooms)


def test_plan_places_every_piece_once():
    rng = random.Random(5)
    histogram = {n: rng.randint(1, 400) for n in rng.sample(range(1, 101), 40)} | {100: 7}
    plan, sequences = plan_sequences(histogram, 100)
    filled = {}
    ranks = {n: set() for n in histogram}
    for length, first, repeats, sequence, offset in plan:
        for i in range(repeats):
            ranks[length].add(first + i)
            filled.setdefault(sequence + i, []).append((offset, length))
    assert ranks == {n: set(range(c)) for n, c in histogram.items()}
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == [0, *itertools.accumulate(n for _, n in sorted(parts))][:-1]
        assert sum(n for _, n in parts) <= 100
    assert len(filled) == sequences <= first_fit_decreasing(histogram, 100)


def test_texts_of_every_kind_are_packed_whole(spark, tokenizer_path):
    rows = [
        (1, "Hello world, it's a test."), (2, None), (3, ""), (4, "word " * 5000), (4, "word " * 5000),
        (None, "café   é 中文\t\r\n x y 12345"), (2**60 + 1, "a" * 9000),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    got = packed_sequences(docs, tokenizer_path).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected.append((i or -1, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    filled = {}
    for r in got:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == [0, *itertools.accumulate(n for _, n in sorted(parts))][:-1]
        assert sum(n for _, n in parts) <= 2048


def test_empty_table(spark, tokenizer_path):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0


def test_ids_of_chunks_are_those_of_the_text(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = ["\u0130.", "a\u0130!? \u0130", "Word, word!", "\u00c9t\u00e9... x's", "\u01c5)", "", " \n"] + [f"{a}{t}{b}" for t in special for a, b in [("", ""), ("x", "."), ("one ", " two,"), (".", "y")]]
    for text in texts:
        assert np.frombuffer(chunk_ids(tokenizer_path).of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
