"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from bazaarspark.llm.conversations import FAULTS, cheapest_edits, conversation_digests, repair_conversations

FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
TURNS = "conv_id long, turn int, role string, text string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits found by trying edits in the order of cost, then of their letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in {"u", "a"} & {*FOLLOWS[last]}:
            heapq.heappush(waiting, (cost + 3, edits + "I", at, role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, last))
            if fault in ("none", "truncated"):
                more = cost + 3 * (fault == "truncated")
                if role in FOLLOWS[last]:
                    heapq.heappush(waiting, (more, edits + "K", at + 1, role))
                for new in {"u", "a"} & {*FOLLOWS[last]}:
                    heapq.heappush(waiting, (more + 3, edits + "R", at + 1, new))


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(3)
    for n in [*range(8)] * 150 + [60, 200]:
        turns = [(chance.choice("suax"), chance.choice(["none", "none", *FAULTS])) for _ in range(n)]
        assert cheapest_edits(bytes("suax".index(r) + 4 * FAULTS.index(f) for r, f in turns)) == cheapest(turns)


def test_faults_edits_and_texts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            # No number, a gap, a repeated turn, one without an end, a blank one and an unknown speaker.
            (2, None, "user", "First?"), (2, 1, "assistant", "Yes."), (2, 1, "assistant", "Yes."), (2, 5, "user", "and then"),
            (2, 6, "assistant", " \n"), (3, 1, None, None), (4, 2, "", "Who?"), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("row", F.lit("x")).withColumn("position", F.lit(1)).withColumn("step", F.lit(1))
    repair = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repair.conversations.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 1, 12, "KKDDD"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 4, "D"),
                     None: (0, 0, 0, 0, 0, 0, "KK")}
    mended = [(r.step, r.turn, r.role, r.text) for r in repair.turns.where("conv_id = 2").orderBy("step").collect()]
    assert mended == [(0, None, "user", "First?"), (1, 1, "assistant", "Yes.")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repair.turns).collect()}
    assert digests == {1: hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest(),
                       2: hashlib.sha256(b"user:First?\nassistant:Yes.").hexdigest(), None: hashlib.sha256(b"user:Lost.\nassistant:Found.").hexdigest()}


def test_inserted_and_renamed_turns(spark):
    rows = [(1, 1, "user", "One."), (1, 2, "user", "Two."), (1, 3, "user", "Three."), (1, 4, "assistant", "Four.")]
    repair = repair_conversations(spark.createDataFrame(rows, TURNS))
    assert tuple(repair.conversations.first())[5:] == (2, 3, "KRKK")
    assert [r.role for r in repair.turns.orderBy("step").collect()] == ["user", "assistant", "user", "assistant"]
    alone = repair_conversations(spark.createDataFrame(rows[:1], TURNS))
    assert alone.conversations.first().audit == "KI"
    assert [(r.role, r.text) for r in alone.turns.orderBy("step").collect()] == [("user", "One."), ("assistant", "")]
    nothing = repair_conversations(spark.createDataFrame([], TURNS))
    assert nothing.conversations.count() == nothing.turns.count() == conversation_digests(nothing.turns).count() == 0
