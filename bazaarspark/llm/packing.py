"""Best-fit packing of token pieces into sequences of fixed length.

Only the histogram of piece lengths decides how to pack, so the plan is made
once from at most ``capacity`` numbers. A linear program over configurations
(sets of lengths that fit in one sequence) is solved by multiplicative
weights: knapsacks find the configurations worth most until every length is
covered, and lengths that got poorly filled sequences are worth more the next
time, until no solution can be notably shorter. The solution is rounded to whole
sequences and what that leaves is packed best-fit, largest first. Every piece
then takes the place that belongs to its number among the pieces of its length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.llm.common import map_batches
from bazaarspark.llm.tokens import word_encoder
from bazaarspark.session import checkpointed

CAPACITY = 4096
ROUNDS = 40
#: Share by which the program's solution may exceed the least possible one.
GAP = 0.002
PIECES = "id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _most_worth(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """Unbounded knapsack: the most that lengths which fit together in each room are worth."""
    best = np.zeros(capacity + 1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        fit = fits[room]
        best[room] = (best[room - lengths[:fit]] + worth[:fit]).max()
    return best


def _cover(lengths: np.ndarray, counts: np.ndarray, worth: np.ndarray, capacity: int) -> list[tuple[Counter, float]]:
    """Configurations and how often to use each, in fractions, so that they hold exactly all pieces."""
    left, used = counts.copy(), []
    while (open_ones := np.flatnonzero(left)).size:
        best, begun = _most_worth(lengths[open_ones], worth[open_ones], capacity), False
        for first in open_ones[::-1]:
            if not left[first]:
                continue
            inside, room = Counter({int(first): 1}), capacity - int(lengths[first])
            value, promised = 0.0, best[room]
            some = open_ones[left[open_ones] > 0]
            while fit := int(np.searchsorted(lengths[some], room, "right")):
                values = best[room - lengths[some[:fit]]] + worth[some[:fit]]
                # Of equally good ones the longest, so that short pieces stay to fill gaps.
                k = some[np.flatnonzero(values >= values.max() - 1e-9)[-1]]
                inside[int(k)] += 1
                value += worth[k]
                room -= int(lengths[k])
            # What the knapsack promised may need lengths that are covered by now: those wait for the next one.
            if begun and value < promised - 1e-6:
                continue
            begun = True
            which, amount = np.array(list(inside)), np.array(list(inside.values()), float)
            times = (left[which] / amount).min()
            rest = left[which] - times * amount
            left[which] = np.where(rest > 1e-9 * counts[which], rest, 0)
            used.append((Counter({int(lengths[k]): n for k, n in inside.items()}), float(times)))
    return used


def _solve(pieces: Counter, capacity: int, rounds: int) -> list[tuple[Counter, float]]:
    """The program's solution: stops when it is within GAP of the bound that the weights prove, or after ``rounds``."""
    lengths = np.array(sorted(pieces))
    counts = np.array([pieces[x] for x in lengths.tolist()], float)
    worth, bound, least, found = lengths / capacity, 0.0, np.inf, []
    for _ in range(rounds):
        # No sequence is worth more than the best configuration, so all pieces need at least so many.
        bound = max(bound, counts @ worth / _most_worth(lengths, worth, capacity)[capacity])
        used = _cover(lengths, counts, worth, capacity)
        if (total := sum(times for _, times in used)) < least:
            least, found = total, used
        if least <= bound * (1 + GAP) + 1:
            break
        price = Counter()
        for inside, times in used:
            filled = sum(x * n for x, n in inside.items())
            for x, n in inside.items():
                price[x] += times * n * x / filled
        worth = np.sqrt(worth * np.array([price[x] for x in lengths.tolist()]) / counts)
    return found


def _configurations(left: Counter, capacity: int, rounds: int) -> list[tuple[Counter, int]]:
    """The solution in whole sequences, never more pieces than there are; takes them from ``left``."""
    out = []
    for found, share in sorted(_solve(left, capacity, rounds), key=lambda x: -x[1]):
        times = min(math.floor(share + 1e-6), *(left[x] // n for x, n in found.items()))
        if times > 0:
            out.append((found, times))
            left.subtract({x: n * times for x, n in found.items()})
    return out


def _best_fit(left: Counter, capacity: int) -> list[tuple[Counter, int]]:
    """Best-fit decreasing over counts: sequences with equal contents are kept as one entry with a number."""
    by_room: dict[int, list[tuple[Counter, int]]] = {}

    def put(inside: Counter, times: int, room: int) -> None:
        if times:
            by_room.setdefault(room, []).append((inside, times))

    for length in sorted((x for x, n in left.items() if n > 0), reverse=True):
        n = left[length]
        for room in [*sorted(r for r in by_room if r >= length), capacity]:
            each = room // length
            open_ones = by_room.pop(room, []) if room < capacity else []
            if room == capacity:
                open_ones = [(Counter(), -(-n // each))]
            for inside, times in open_ones:
                full = min(times, n // each)
                put(inside + Counter({length: each}), full, room - each * length)
                n, rest = n - full * each, times - full
                if n and rest:
                    put(inside + Counter({length: n}), 1, room - n * length)
                    n, rest = 0, rest - 1
                if inside:
                    put(inside, rest, room)
            if not n:
                break
    return [entry for entries in by_room.values() for entry in entries]


def plan(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Contents (length: pieces) and number of sequences for all pieces of a histogram."""
    left = Counter({k: n for k, n in histogram.items() if n > 0})
    if not left:
        return []
    mixed = _configurations(left, capacity, rounds)
    return [(dict(inside), times) for inside, times in mixed + _best_fit(left, capacity)]


def _places(sequences: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows of length, first piece number, pieces per sequence, first sequence and offset, sorted."""
    rows, numbered, first = [], Counter(), 0
    for inside, times in sequences:
        offset = 0
        for length, each in inside.items():
            rows.append((length, numbered[length], each, first, offset))
            numbered[length] += each * times
            offset += length * each
        first += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_tokens(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: columns of PIECES.

    A document is its ids and ``end_id``; only documents longer than the
    capacity are cut. ``part`` and ``nth`` number the pieces of each length
    within the task that made them.
    """

    def pieces(batches):
        encoder, part, numbers = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc, ids in zip(batch["id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    out.append((doc, piece, at // 4, length, zlib.crc32(own), part, numbers[length]))
                    numbers[length] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                                 [x.split()[0] for x in PIECES.split(", ")])

    return map_batches(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), pieces, PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS) -> DataFrame:
    """Add sequence_id and offset to stored pieces with the columns length, part and nth.

    Each sequence is filled without gaps from offset 0. Numbering needs no
    sort: the counts of a length in earlier parts go before a piece's own number.
    """
    counts = checkpointed(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan(histogram, capacity, rounds))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        # Numbers stay below 2**50, lengths below 2**13, so both fit in one sorted key.
        row = places[np.searchsorted((places[:, 0] << 50) | places[:, 1], (length << 50) | number, "right") - 1]
        inside = number - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + inside // row[:, 2]),
                                           pa.array(row[:, 4] + inside % row[:, 2] * length)], ["sequence_id", "offset"])

    return (pieces.join(firsts, ["length", "part"])
                  .withColumn("place", place(F.col("length"), F.col("before") + F.col("nth")))
                  .select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its place.

    A missing or empty text is the end id alone. Documents with a missing
    key are packed like any other.
    """
    return pack(checkpointed(cut_tokens(docs, tokenizer, end_id, key, text, capacity)), capacity).withColumnRenamed("id", key)
