"""Conversation repair against a search over all edits."""

import heapq
import random
import re

import pytest

from edgeforge.llm.chat_repair import BLOCK_TURNS, repair_conversations, repair_edits, repaired_texts

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def brute(signs):
    """The cheapest edits, the first in the alphabet among ties: all ways in the order of their cost and letters."""
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, roles = heapq.heappop(ways)
        if at == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        can = [("I", 3, at, roles + r) for r in "ua"]
        if at < len(signs):
            sign = signs[at]
            can.append(("D", 4, at + 1, roles))
            if sign != "x":
                more = 3 * sign.isupper()
                can += [("R", 3 + more, at + 1, roles + r) for r in "ua"] + [("K", more, at + 1, roles + sign.lower())]
        for letter, more, then, after in can:
            if re.fullmatch("(s?(ua)*u?)?", after):
                heapq.heappush(ways, (cost + more, letters + letter, then, after))


@pytest.mark.parametrize("most", [6, 30, 12 * BLOCK_TURNS])
def test_cheapest_edits(most):
    rng = random.Random(most)
    for _ in range(200 if most < 50 else 10):
        signs = "".join(rng.choice("suauauauaUAxoOS") for _ in range(rng.randint(0, most)))
        assert repair_edits(signs) == brute(signs)


def test_faults_edits_and_texts(spark):
    # All made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", " \t"), (2, 5, "assistant", "Two"),
        (3, None, "user", None), (3, None, None, "Who?"), (3, 2, "assistant", "Me."),
        (None, 0, "assistant", "Alone."), (4, 0, "user", "long " * 100_000 + "."),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.conv_id: r for r in repaired_texts(repair_conversations(df)).collect()}
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.\nuser:Hi there!\nassistant:Hello.")
    assert tuple(got[2]) == (2, 2, 1, 1, 1, 2, 11, "KDDK", "user:One.\nassistant:Two")
    assert tuple(got[3]) == (3, 0, 1, 0, 0, 1, 7, "RDK", "user:Who?\nassistant:Me.")
    assert tuple(got[None]) == (None, 0, 0, 0, 0, 0, 3, "IK", "user:\nassistant:Alone.")
    assert (got[4].audit, got[4].cost) == ("KI", 3)


def test_empty_table(spark):
    assert repaired_texts(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000)]
    del rows[7001]
    got = repaired_texts(repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))).first()
    assert (got.cost, got.gaps, got.illegal) == (3, 1, 1) and got.audit == "K" * 7001 + "I" + "K" * 12_998
