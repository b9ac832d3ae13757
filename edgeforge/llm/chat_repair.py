"""Repair of conversations whose turns do not follow each other as they should.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs. The cheapest edits that lead there are found by
iterative-deepening A*: a depth-first search tries the edits of each turn in the
order of their letters and gives up a way once it costs more than a bound; the
bound then rises to the least cost that any given-up way would have had. What a
failed state needs at least is remembered, so later passes do not enter it in vain.
The first way that arrives is the cheapest, and among equally cheap ones the first
in the alphabet.

For the search a conversation is a short text with one sign for each turn, so it is
small whatever the turns say, and equal courses of conversation are solved once.
Long conversations are searched in blocks, from each state that the block before can
end in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
MUST_GO, OTHER_ROLE = "x", "o"
ROLES = {"u": "user", "a": "assistant"}
# The state is what stands last: nothing, a system turn, a user turn or an assistant turn.
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = frozenset(("", "a"))
# Whatever follows, it costs at most this much more from one state than from another: a turn deleted and one added.
STATES_APART = COSTS[DELETE] + COSTS[INSERT]
IN_ORDER = ("su", "ua", "au")
BLOCK_TURNS = 8
BATCH_ROWS, BATCH_CHARACTERS = 5_000, 8 << 20


@lru_cache(maxsize=10_000)
def known_failures(signs: str, ends: frozenset[str], last: bool) -> dict[tuple[int, str], float]:
    """What a state ``(turn, role before)`` that led nowhere costs at least; filled by all searches over the same turns."""
    return {}


@lru_cache(maxsize=100_000)
def cheapest_edits(signs: str, state: str, ends: frozenset[str], last: bool, most: float = math.inf) -> tuple[float, str]:
    """Cost and letters of the edits that lead from ``state`` over all turns to one of ``ends``; infinite if beyond ``most``.

    A turn's sign is the first letter of its role (``o`` for one that no sound
    conversation has), in upper case for a truncated text, or ``x`` if it has to go.
    Turns can be added before any turn, and at the end too if ``last``.
    """
    # What the turns from each on cost at least.
    least = [0] * (len(signs) + 1)
    for i in range(len(signs) - 1, -1, -1):
        stay = COSTS[REROLE if signs[i] in "oO" else KEEP] + TRUNCATED_COST * signs[i].isupper()
        least[i] = least[i + 1] + (COSTS[DELETE] if signs[i] == MUST_GO else min(COSTS[DELETE], stay))
    failed = known_failures(signs, ends, last)

    def needs(at: int, state: str) -> float:
        return failed.get((at, state), least[at])

    def ways(at: int, state: str) -> Iterator[tuple[str, float, int, str]]:
        """Each edit possible here, in the order of the letters: its letter, its cost and where it leads."""
        here = at < len(signs)
        role = AFTER[state][-1]  # the one that a new or renamed turn must have
        if here:
            yield DELETE, COSTS[DELETE], at + 1, state
        if here or last:
            yield INSERT, COSTS[INSERT], at, role
        if here and signs[at] != MUST_GO:
            more = TRUNCATED_COST * signs[at].isupper()
            if signs[at].lower() in AFTER[state]:
                yield KEEP, COSTS[KEEP] + more, at + 1, signs[at].lower()
            yield REROLE, COSTS[REROLE] + more, at + 1, role

    def search(at: int, state: str, bound: float) -> str | None:
        if needs(at, state) > bound:
            return None
        if at == len(signs) and state in ends:
            return ""
        for letter, cost, then, after in ways(at, state):
            rest = search(then, after, bound - cost) if cost <= bound else None
            if rest is not None:
                return letter + rest
        failed[at, state] = min((cost + needs(then, after) for _, cost, then, after in ways(at, state)), default=math.inf)
        return None

    bound = needs(0, state)
    while bound <= most:
        found = search(0, state, bound)
        if found is not None:
            return bound, found
        bound = needs(0, state)
    return math.inf, ""


def repair_edits(signs: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, given as one sign for each turn."""
    # For each state that the blocks so far can end in: the cost, the rank of the
    # letters in the alphabet, and the letters as (those of the blocks before, those of this one).
    reached: dict[str, tuple[float, int, tuple | None]] = {"": (0, 0, None)}
    for start in range(0, max(len(signs), 1), BLOCK_TURNS):
        last = start + BLOCK_TURNS >= len(signs)
        best: dict[str, tuple] = {}
        for state, (cost, rank, before) in reached.items():
            block = signs[start:start + BLOCK_TURNS]
            most = math.inf if last else cheapest_edits(block, state, frozenset(AFTER), False)[0] + STATES_APART
            for end in ["sound"] if last else AFTER:
                more, edits = cheapest_edits(block, state, SOUND_ENDS if last else frozenset([end]), last, most)
                way = (cost + more, rank, edits, before)
                if more < math.inf and (end not in best or way[:3] < best[end][:3]):
                    best[end] = way
        # The letters of two ways differ before either ends, so earlier blocks decide first.
        ranked = sorted(best, key=lambda end: best[end][1:3])
        reached = {end: (best[end][0], ranked.index(end), (best[end][3], best[end][2])) for end in best}
    (cost, _, way), = reached.values()
    blocks = []
    while way is not None:
        way, edits = way
        blocks.append(edits)
    return int(cost), "".join(reversed(blocks))


def _edited(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation, whose turns come twice: first without their texts, then with them."""
    seen, signs, notes, before = set(), [], [], None
    edits, place = None, 0

    def added() -> Iterator[tuple]:
        nonlocal place, last_role
        while edits[place:place + 1] == INSERT:
            last_role = AFTER[last_role][-1]
            yield conv_id, place, INSERT, COSTS[INSERT], None, None, False, ROLES[last_role], ""
            place += 1

    last_role = ""
    for conv_id, with_text, turn, role, digest, fault, text in turns:
        if not with_text:
            if fault != "blank" and digest in seen:
                fault = "duplicate"
            seen.add(digest)
            first = role[:1] if role[:1] in ("s", "u", "a") else OTHER_ROLE
            signs.append(MUST_GO if fault in ("blank", "duplicate") else first.upper() if fault else first)
            notes.append((fault, before is not None and before + first not in IN_ORDER))
            before = first
            continue
        if edits is None:
            edits, seen, notes = repair_edits("".join(signs))[1], None, iter(notes)
        yield from added()
        edit, (fault, misplaced) = edits[place], next(notes)
        cost = COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit == REROLE:
            last_role = AFTER[last_role][-1]
            role = ROLES[last_role]
        elif edit == KEEP:
            last_role = role[:1]
        yield conv_id, place, edit, cost, fault, turn, misplaced, *((None, None) if edit == DELETE else (role, text))
        place += 1
    yield from added()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, in the order of ``place``.

    ``turns`` has ``(conv_id, turn, role, text)``. The result has ``(conv_id, place,
    edit, cost, fault, turn, misplaced, role, text)``: ``edit`` is D for a deleted
    turn, I for an added one with an empty text, K for a kept and R for a renamed one.
    ``role`` and ``text`` are those of the repaired conversation, null for deleted
    turns. ``fault`` is the first that applies to a turn: ``blank``, ``duplicate`` (of
    an earlier turn's role and text) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end). Blank and duplicate turns have to go. ``misplaced`` says whether a turn's
    role must not follow the one before it.

    Turns without a number come first; equal numbers are ordered by role and a hash of
    the text. Null roles and texts are empty. Rows without a conversation id form one
    conversation. A role counts by its first letter; one that is not s, u or a has to be
    renamed or deleted. A task holds a few dozen bytes for each turn of the
    conversation it is at, and never all its texts.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    twice = (
        rows.withColumns({"digest": F.xxhash64("role", "text"), "fault": fault})
        .select("conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"), "turn", "role", "digest", "fault", "text")
        .withColumn("text", F.when(F.col("with_text"), F.col("text")))
        .repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest"))
    kinds = dict(rows.dtypes)
    schema = (f"conv_id {kinds['conv_id']}, place long, edit string, cost long, fault string, turn {kinds['turn']}, "
              "misplaced boolean, role string, text string")
    arrow = to_arrow_schema(twice.sparkSession.createDataFrame([], schema).schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        ready, characters = [], 0
        for _, conversation in groupby(stream, key=itemgetter(0)):
            for row in _edited(conversation):
                ready.append(row)
                characters += len(row[-1] or "")
                if len(ready) >= BATCH_ROWS or characters >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), arrow)], schema=arrow)
                    ready, characters = [], 0
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), arrow)], schema=arrow)

    return twice.mapInArrow(edit, schema)


def repaired_texts(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: what was wrong, the edits' cost and letters, and the result.

    ``gaps`` counts the turn numbers that are missing between the first and the last;
    ``repaired`` has a line ``role:text`` for each turn.
    """
    steps = F.array_sort(F.collect_list(F.struct("place", "edit", "role", "text")))
    return edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("misplaced").alias("illegal"), F.sum("cost").alias("cost"), steps.alias("steps"),
    ).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.transform("steps", lambda s: s["edit"]), "").alias("audit"),
        F.array_join(F.transform(F.filter("steps", lambda s: s["edit"] != DELETE), lambda s: F.concat(s["role"], F.lit(":"), s["text"])), "\n").alias("repaired"))
