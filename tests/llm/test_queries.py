"""Queries over whole tables, with digests computed independently."""

import hashlib
from collections import defaultdict

from edgeforge.llm import queries


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_conversations(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    conversations = defaultdict(list)
    for r in turns.collect():
        conversations[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in queries.formatted_conversations(turns).collect()}
    assert set(got) == set(conversations)
    for conv_id, rows in conversations.items():
        rows.sort()
        learned = "".join(text for *_, role, text in rows if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(rows), digest("".join(f"{role}\n{text}\n" for *_, role, text in rows)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
