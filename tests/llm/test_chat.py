"""Chat logs: folding events, and exact round trips of rendered conversations. All turns are made up for the test."""

import random

from pyspark.sql import functions as F

from edgeforge.llm.chat import final_turns, learned_text, parse_conversation, render_conversations

TURNS = "conv_id long, turn long, role string, text string"


def test_rendering_is_reversible(spark):
    rng = random.Random(4)
    pieces = ["\\", "<", "/", "turn", ">", "\n", " ", "<turn user>", "</turn>\n", "<\\/turn>", "é", "$1", "assistant"]
    rows = [(c, t, rng.choice(["user", "assistant", "a>b\\", "x\n"]), "".join(rng.choices(pieces, k=rng.randint(0, 12))))
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(100, None, None, None), (100, 1, "assistant", ""), (None, 0, "user", "hi"), (None, 0, "user", "hi"), (101, 0, "assistant", "x" * 200_000)]
    shuffled = rng.sample(rows, len(rows))
    out = render_conversations(spark.createDataFrame(shuffled, TURNS)).withColumn("turns", parse_conversation(F.col("formatted")))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.mine) for r in out.withColumn("mine", learned_text(F.col("turns"))).collect()}
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns, mine = want.get(c, ([], ""))
        want[c] = ([*turns, (role or "", text or "")], mine + (text or "") * (role == "assistant"))
    assert got == want


def test_events_fold_into_final_turns(spark):
    events = [
        (1, 0, 1, "message", "user", "Hi"), (1, 0, 5, "edit", "user", "Hello"),
        (1, 1, 2, "message", "assistant", ""), (1, 1, 3, "delta", None, "Wr"), (1, 1, 4, "delta", None, "ong"),
        (1, 1, 6, "regenerate", "assistant", None), (1, 1, 7, "delta", None, "Right"), (1, 1, 8, "delta", None, "!"),
        (2, 0, 1, "delta", "assistant", "a"), (2, 0, 2, "delta", None, "b"), (2, 0, 2, "delta", None, "b"),
    ]
    df = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    got = sorted(tuple(r) for r in final_turns(df).collect())
    assert got == [(1, 0, "user", "Hello"), (1, 1, "assistant", "Right!"), (2, 0, "assistant", "abb")]
    assert render_conversations(final_turns(df.limit(0))).count() == 0
