"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A sound conversation has at most one system turn, first, and then pairs of a
user's and an assistant's turn. The cheapest edits that lead there follow from a
table of costs with one entry per turn and state. Only about every square root
of them is stored, going backwards through the conversation; going forward,
the entries between two stored ones are computed again and the edits read off.
"""

from __future__ import annotations

import hashlib
from array import array
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bazaarspark.llm.common import map_batches
from bazaarspark.session import checkpointed

#: ASCII white space.
WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, RENAME, KEEP_TRUNCATED = 4, 3, 3, 3
#: First letters of roles, and the faults of a turn in the order in which they count.
ROLES, FAULTS = "sua", ("none", "blank", "duplicate", "truncated")
#: States: nothing yet, after the system, after the user, after the assistant. FOLLOWS gives the next state by role.
FOLLOWS = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
#: Who speaks next in each state, if it isn't the system.
SPEAKS = (1, 1, 2, 1)
NAMES = {1: "user", 2: "assistant"}
ENDED = (0, 2 * INSERT, INSERT, 0)


def _costs(code: int, after: tuple) -> tuple:
    """Least cost from each state, before a turn with this code, given that after it."""
    role, fault = code % 4, code // 4
    kept = KEEP_TRUNCATED if fault == 3 else 0
    costs = []
    for state in range(4):
        cost = after[state] + DELETE
        if fault in (0, 3):
            cost = min(cost, after[FOLLOWS[state][SPEAKS[state]]] + RENAME + kept)
            if role in FOLLOWS[state]:
                cost = min(cost, after[FOLLOWS[state][role]] + kept)
        costs.append(cost)
    user, assistant = min(costs[2], costs[3] + INSERT), min(costs[3], costs[2] + INSERT)
    return min(costs[0], user + INSERT), min(costs[1], user + INSERT), user, assistant


def cheapest_edits(codes: bytes | bytearray) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: Delete, Insert, Keep or Rename (R), the ASCII-least of equally cheap ones.

    A turn's code is the place of its role in ROLES (3 for any other) plus four
    times the place of its fault in FAULTS. Blank and duplicate turns must go.
    """
    length = isqrt(len(codes)) + 1
    stored, costs = {len(codes): ENDED}, ENDED
    for at in range(len(codes) - 1, -1, -1):
        costs = _costs(codes[at], costs)
        if at % length == 0:
            stored[at] = costs
    edits, state, total = [], 0, costs[0]
    for begin in range(0, len(codes) + 1, length):
        end = min(begin + length, len(codes))
        block = [stored[end]]
        for at in range(end - 1, begin - 1, -1):
            block.append(_costs(codes[at], block[-1]))
        for at in range(begin, end + (end == len(codes))):
            now = block[end - at]
            # Nothing stands after the last turn, but turns can be inserted there.
            after, code = (block[end - at - 1], codes[at]) if at < end else (None, None)
            while after or now[state]:
                next_ = FOLLOWS[state][SPEAKS[state]]
                if after and now[state] == after[state] + DELETE:
                    edits.append("D")
                    break
                if now[state] == now[next_] + INSERT:
                    edits.append("I")
                    state = next_
                    continue
                kept = KEEP_TRUNCATED if code // 4 == 3 else 0
                same = FOLLOWS[state].get(code % 4)
                keep = same is not None and now[state] == after[same] + kept
                edits.append("K" if keep else "R")
                state = same if keep else next_
                break
        if end == len(codes):
            break
    return total, "".join(edits)


def _repaired(codes: bytearray, rows: array, audit: str) -> list[dict]:
    """The turns that are left: the row that each comes from, none if inserted, and its role where that is new."""
    turns, state, at = [], 0, 0
    for edit in audit:
        if edit != "D":
            turns.append({"row": None if edit == "I" else rows[at], "role": None if edit == "K" else NAMES[SPEAKS[state]]})
            state = FOLLOWS[state][codes[at] % 4 if edit == "K" else SPEAKS[state]]
        at += edit != "I"
    return turns


class Repair(NamedTuple):
    """``conversations`` has one row each, ``turns`` the repaired turns with step, former number, role and text."""

    conversations: DataFrame
    turns: DataFrame


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summary(turns: list, codes: bytearray, rows: array) -> dict:
    numbers, lowest, highest = turns
    faults = [code // 4 for code in codes]
    roles = [code % 4 for code in codes]
    cost, audit = cheapest_edits(codes)
    return {"gaps": highest - lowest + 1 - numbers if numbers else 0, **{f: faults.count(i) for i, f in enumerate(FAULTS) if i},
            "illegal": sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "steps": _repaired(codes, rows, audit)}


def repair_conversations(turns: DataFrame) -> Repair:
    """Find faults of conversations (conv_id, turn, role, text) and the cheapest edits that mend them.

    Turns follow each other by number, missing numbers first, and turns with
    the same number by role and text. A missing role or text counts as one space.
    Per conversation: gaps in the numbers, blank, duplicate and truncated turns,
    illegal neighbours, and the cost and audit of the edits. Other columns are
    left out. A task holds a few bytes for each turn of a conversation, never its texts.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    again = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(trimmed == "", 1).when(F.row_number().over(again) > 1, 2)
              .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    known = F.coalesce(*[F.when(initial == letter, place) for place, letter in enumerate(ROLES)], F.lit(3))
    rows = checkpointed(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
                        .repartition("conv_id").withColumn("position", F.row_number().over(order))
                        .withColumn("code", (known + 4 * fault).cast("int")).withColumn("row", F.monotonically_increasing_id()))

    def mend(batches):
        conversation, numbers, codes, places = None, None, bytearray(), array("q")

        def out():
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, **_summary(numbers, codes, places)}], schema)

        for batch in batches:
            for conv, turn, code, row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code", "row"))):
                if numbers is None or conv != conversation:
                    if numbers is not None:
                        yield from out()
                    conversation, numbers, codes, places = conv, [0, None, None], bytearray(), array("q")
                if turn is not None and turn != numbers[2]:
                    numbers = [numbers[0] + 1, turn if numbers[1] is None else numbers[1], turn]
                codes.append(code)
                places.append(row)
        if numbers is not None:
            yield from out()

    layout = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, steps array<struct<row:long,role:string>>"
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], layout).schema)
    narrow = rows.select("conv_id", "turn", "position", "code", "row").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    found = checkpointed(map_batches(narrow, mend, layout))
    steps = found.select("conv_id", F.posexplode("steps").alias("step", "_step")).select("conv_id", "step", "_step.row", F.col("_step.role").alias("new_role"))
    repaired = steps.join(rows.select("row", "turn", "role", "text"), "row", "left").select(
        "conv_id", "step", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(found.drop("steps"), repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """repaired_sha256 of each conversation: its ``role:text`` lines by step, joined by newlines.

    Lines are read in order and hashed one after another, so a long conversation needs no more memory than a short one.
    """
    def digest(batches):
        conversation, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv != conversation:
                    if running is not None:
                        ids.append(conversation)
                        hashes.append(running.hexdigest())
                    conversation, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
            kind = batch["conv_id"].type
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([running.hexdigest()])], ["conv_id", "repaired_sha256"])

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return map_batches(lines.repartition("conv_id").sortWithinPartitions("conv_id", "step"), digest,
                       f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
