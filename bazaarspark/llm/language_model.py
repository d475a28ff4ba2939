"""Scores of texts under a bigram model held in a log-frequency Bloom filter.

The filter stores only that an n-gram reached a count level: a count is read by
asking for one level after another until the answer is no. It holds every word
pair that occurs more than once, so it grows with the corpus; tasks fill it in
parts, by ranges of the pairs' hashes. A small filter goes to every task whole.
The parts of a larger one are each asked for the pairs in their range.
Counts of single words are exact. Those of the most frequent words, up to a
fixed number, are broadcast; all others are joined.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.llm.common import map_batches
from bazaarspark.session import briefly_checkpointed, checkpointed

END = b"\n"
#: So many words are told to every task at most, the most frequent ones.
FREQUENT = 1 << 19
#: Pairs that occur less often aren't kept.
LEAST_PAIRS = 2
#: Tokens whose pairs a task counts before it passes them on.
COUNTED_AT_ONCE = 2_000_000
#: Tokens whose pairs are added up in one group, on average.
TOKENS_ADDED = 1 << 19
DISCOUNT = 0.75
FILTER_BITS = 26
#: Filter bits for each level of a pair, and in a part at most.
BITS_PER_LEVEL = 12
PART_BITS = 22
#: A filter of more bytes isn't broadcast.
BROADCAST_BYTES = 64 << 20
#: With such a filter, texts are scored in so many rounds, which bounds what lies on disk at a time.
ROUNDS = 4
LEVEL = 1.2
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class LogFrequencyFilter:
    """Approximate counts of 64-bit keys in a fixed number of bits; never below the level that was stored."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bits: int = FILTER_BITS, level: float = LEVEL):
        self.bits, self.level, self.words, self.parts = bits, level, np.zeros(1 << (bits - 3), np.uint8), 0
        levels = np.floor(np.log(np.maximum(counts, 1)) / np.log(level) + 1e-9).astype(int) + 1
        for number in range(1, int(levels.max(initial=0)) + 1):
            for at in self._places(keys[levels >= number], number):
                np.bitwise_or.at(self.words, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    @classmethod
    def of(cls, words: np.ndarray, bits: int) -> LogFrequencyFilter:
        """One filter of 2**n parts with ``bits`` each, in the order of their ranges of 63-bit keys."""
        out = cls(np.zeros(0, np.int64), np.zeros(0), 3)
        out.bits, out.parts, out.words = bits, (len(words) >> bits - 3).bit_length() - 1, words
        return out

    def _places(self, keys: np.ndarray, number: int):
        mixed = keys.astype(np.uint64) * np.uint64(_ODD[2]) + np.uint64(number * _ODD[0] & (1 << 64) - 1)
        mixed ^= mixed >> np.uint64(31)
        first = keys.astype(np.uint64) >> np.uint64(63 - self.parts) << np.uint64(self.bits) if self.parts else np.uint64(0)
        return [(mixed * np.uint64(odd) >> np.uint64(64 - self.bits)) + first for odd in _ODD]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count at the highest level that each key reached, 0 for an unknown key."""
        reached, left, number = np.zeros(len(keys), int), np.arange(len(keys)), 1
        while len(left):
            there = np.ones(len(left), bool)
            for at in self._places(keys[left], number):
                there &= (self.words[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[there]
            reached[left] = number
            number += 1
        return np.where(reached > 0, self.level ** (reached - 1.0), 0.0)


@dataclass
class BigramModel:
    """Training totals; sorted keys, counts and shares left to single words of frequent words; all words; the filter.

    ``words`` has key, n and left_over, ``filter`` has part and words, one row
    for each of 2**``parts`` parts with ``bits`` bits.
    """

    tokens: int
    distinct: int
    keys: np.ndarray
    counts: np.ndarray
    left_over: np.ndarray
    words: DataFrame
    filter: DataFrame
    parts: int
    bits: int


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _key(token: bytes) -> int:
    return xxhash.xxh3_64_intdigest(token) >> 1


class _Numbers(dict):
    """Of a frequent word -1 - its row, of any other word its key."""

    def __init__(self, keys: np.ndarray):
        super().__init__()
        self.keys = keys

    def __missing__(self, token: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        key = _key(token)
        row = int(np.searchsorted(self.keys, key))
        found = self[token] = -1 - row if row < len(self.keys) and self.keys[row] == key else key
        return found


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)


def _count_words(batches):
    counts: Counter = Counter()

    def out():
        yield _batch(["key", "n"], np.fromiter(map(_key, counts), np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts)))
        counts.clear()

    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(_tokens(text))
        if len(counts) > 600_000:
            yield from out()
    yield from out()


def _packed(*columns: np.ndarray) -> bytes:
    """64-bit numbers as bytes: the first bytes of all, then the second ones, so that equal ones stand together and compress well."""
    return np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)).view(np.int64)[..., 0]


def _pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """63-bit hashes of word keys with those of the words after them."""
    x, y = before.astype(np.uint64), after.astype(np.uint64)
    x = (x * np.uint64(_ODD[0]) ^ x >> np.uint64(29)) + y * np.uint64(_ODD[1])
    x = (x ^ x >> np.uint64(32)) * np.uint64(_ODD[2])
    return ((x ^ x >> np.uint64(29)) >> np.uint64(1)).astype(np.int64)


def _count_pairs(texts: DataFrame, tokens: int) -> DataFrame:
    """before, pair and n of all pairs that occur ``LEAST_PAIRS`` times; ``tokens`` is about how many tokens the texts have.

    Tasks count the pairs of many texts and pass the counts on in packs, one for each range of pairs.
    """
    ranges = (tokens // TOKENS_ADDED).bit_length()

    def count(batches):
        numbers, waiting, size = _Numbers(np.zeros(0, np.int64)), [], 0

        def out():
            before, pairs = (np.concatenate(x) for x in zip(*waiting))
            pair, first, n = np.unique(pairs, return_index=True, return_counts=True)
            before = before[first]
            ends = np.searchsorted(pair >> 63 - ranges if ranges else np.zeros(len(pair), int), np.arange(1 << ranges), "right").tolist()
            filled = [(i, slice(a, b)) for i, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
            for at in range(0, len(filled), 50):
                yield _batch(["range", "counts"], *map(list, zip(*[(i, _packed(before[x], pair[x], n[x])) for i, x in filled[at:at + 50]])))

        for batch in batches:
            words = _rows([_tokens(x) for x in batch["text"].to_pylist()], numbers, first_end=True)[0]
            waiting.append((words[:-1], _pairs(words[:-1], words[1:])))
            size += len(words)
            if size >= COUNTED_AT_ONCE:
                yield from out()
                waiting, size = [], 0
        if size > 1:
            yield from out()

    def add(packs: pa.Table) -> pa.Table:
        before, pair, n = np.concatenate([_unpacked(x.as_py(), 3) for x in packs["counts"]], axis=1)
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        n = np.add.reduceat(n[order], starts)
        often = n >= LEAST_PAIRS
        return pa.table({"before": before[order[starts[often]]], "pair": pair[starts[often]], "n": n[often]})

    return map_batches(texts, count, "range long, counts binary").groupBy("range").applyInArrow(add, "before long, pair long, n long")


def _fill(pairs: DataFrame, parts: int, bits: int) -> DataFrame:
    """The filter's parts, each filled in one task from the pairs in its range; parts without pairs are empty."""

    def fill(table: pa.Table) -> pa.Table:
        inside = table.filter(pa.compute.is_valid(table["pair"]))
        held = LogFrequencyFilter(inside["pair"].to_numpy(), inside["n"].to_numpy() / LEAST_PAIRS, bits)
        return pa.table({"part": table["part"][:1], "words": pa.array([held.words.tobytes()], pa.binary())})

    every = pairs.sparkSession.range(1 << parts).selectExpr("id as part", "cast(null as long) as pair", "cast(null as long) as n")
    dealt = pairs.select(F.shiftright("pair", 63 - parts).alias("part") if parts else F.lit(0).cast("long").alias("part"), "pair", "n")
    return checkpointed(dealt.unionByName(every).groupBy("part").applyInArrow(fill, "part long, words binary"))


def fit_bigrams(training: DataFrame, text: str = "text", frequent: int = FREQUENT) -> BigramModel:
    """Count every word and every pair of words of the training texts.

    Words are told apart by 63-bit hashes, and so are pairs. A missing text is
    empty, which is one token: its end.
    """
    texts = training.select(F.col(text).alias("text"))
    counted = map_batches(texts, _count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    with briefly_checkpointed(counted) as words:
        total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # The filter reads a count as that of the highest level reached.
        level = F.floor(F.log(F.col("n") / LEAST_PAIRS) / float(np.log(LEVEL)) + 1e-9)
        with briefly_checkpointed(_count_pairs(texts, total).withColumn("level", level)) as pairs:
            levels = pairs.agg(F.coalesce(F.sum(F.col("level") + 1), F.lit(0))).first()[0]
            size = max(16, (levels * BITS_PER_LEVEL).bit_length())
            parts, bits = max(0, size - PART_BITS), min(size, PART_BITS)
            held = _fill(pairs, parts, bits)
            spent = pairs.groupBy(F.col("before").alias("key")).agg(
                F.sum(F.pow(F.lit(LEVEL), "level") * LEAST_PAIRS - DISCOUNT).alias("spent"))
            words = checkpointed(words.join(spent, "key", "left").select(
                "key", "n", F.greatest(1 - F.coalesce("spent", F.lit(0.0)) / F.col("n"), F.lit(1e-6)).alias("left_over")))
    # The lowest power of two that at most ``frequent`` words reach.
    reached = words.agg(*[F.count(F.when(F.col("n") >= 1 << k, 1)) for k in range(63)]).first()
    least = 1 << next((k for k, n in enumerate(reached) if n <= frequent), 62)
    known = words.where(F.col("n") >= least).orderBy("key").toPandas()
    return BigramModel(total, distinct, known["key"].to_numpy(np.int64), known["n"].to_numpy(np.int64),
                       known["left_over"].to_numpy(float), words, held, parts, bits)


def _rows(tokens: list[list[bytes]], numbers: _Numbers, first_end: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens in a row, and where each text begins; ``first_end`` puts an end before the first."""
    bounds = np.cumsum([0, *map(len, tokens)])
    codes = np.fromiter((numbers[t] for text in ([[END]] if first_end else []) + tokens for t in text), np.int64)
    return codes, bounds


def _ask(asked: DataFrame, model: BigramModel) -> DataFrame:
    """Counts of the pairs that the filter holds: each part is asked for the pairs in its range."""
    parts, bits = model.parts, model.bits

    def ask(pairs: pa.Table, words: pa.Table) -> pa.Table:
        held = LogFrequencyFilter.of(np.frombuffer(words["words"][0].as_py(), np.uint8), bits)
        times = held.counts(pairs["pair"].to_numpy()) * LEAST_PAIRS
        return pa.table({"pair": pairs["pair"], "times": times}).filter(pa.array(times > 0))

    part = F.shiftright("pair", 63 - parts) if parts else F.lit(0).cast("long")
    return (asked.select("pair").distinct().withColumn("part", part).groupBy("part")
                 .cogroup(model.filter.groupBy("part")).applyInArrow(ask, "pair long, times double"))


def _gain(times: np.ndarray, n_before: np.ndarray, n_after: np.ndarray) -> np.ndarray:
    """What a pair's own count adds to the chance of its second word; a pair can't occur more often than its words."""
    return np.maximum(np.minimum(times, np.minimum(n_before, n_after)) - DISCOUNT, 0) / np.maximum(n_before, 1)


def _packs(pair: np.ndarray, text: np.ndarray, before: np.ndarray, after: np.ndarray, parts: int, word_bits: int) -> list[dict]:
    """Steps between frequent words, packed for each part of the filter: the number of the text and the rows of both words."""
    part = pair >> 63 - parts if parts else np.zeros(len(pair), np.int64)
    order = np.argsort(part, kind="stable")
    steps, part = (text << 2 * word_bits | before << word_bits | after)[order], part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return [{"part": int(part[a]), "steps": _packed(steps[a:b])} for a, b in zip(starts, [*starts[1:], len(steps)])]


def _gains(asked: DataFrame, model: BigramModel, told, unseen: float) -> DataFrame:
    """row and gained: what the pairs that the filter holds add to the scores of texts, from packs of steps."""
    bits, word_bits = model.bits, len(model.keys).bit_length()

    def find(packs: pa.Table, words: pa.Table) -> pa.Table:
        if not len(packs):
            return pa.table({"row": pa.array([], pa.int64()), "gained": pa.array([], pa.float64())})
        keys, counts, left_over, _ = told.value
        packed = [_unpacked(x.as_py(), 1)[0] for x in packs["steps"]]
        row = np.repeat(packs["row"].to_numpy(), [*map(len, packed)])
        steps = np.concatenate(packed)
        pair, where = np.unique(steps & (1 << 2 * word_bits) - 1, return_inverse=True)
        before, after = pair >> word_bits, pair & (1 << word_bits) - 1
        held = LogFrequencyFilter.of(np.frombuffer(words["words"][0].as_py(), np.uint8), bits)
        times = held.counts(_pairs(keys[before], keys[after])) * LEAST_PAIRS
        alone = (counts[after] + 0.5) / unseen * left_over[before]
        gain = np.log10(np.minimum(alone + _gain(times, counts[before], counts[after]), 1.0)) - np.log10(np.minimum(alone, 1.0))
        there = (times > 0)[where]
        rows, at = np.unique((row + (steps >> 2 * word_bits))[there], return_inverse=True)
        return pa.table({"row": rows, "gained": np.bincount(at, gain[where[there]], len(rows))})

    return asked.groupBy("part").cogroup(model.filter.groupBy("part")).applyInArrow(find, "row long, gained double")


def score_texts(docs: DataFrame, model: BigramModel, key: str = "doc_id", text: str = "text",
                broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per document: key, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability of the tokens one by one, with
    half a count added to each word and to one unseen word. ``score`` takes the
    word before into account. Both cover the whole text and its end.
    """
    unseen = model.tokens + 0.5 * (model.distinct + 1)
    keys, counts, left_over = model.keys, np.append(model.counts, 0).astype(float), np.append(model.left_over, 1.0)
    whole, size = 1 << model.parts + model.bits - 3 <= broadcast_bytes, 1 << model.bits - 3
    words = np.zeros(size << model.parts if whole else 0, np.uint8)
    # Part by part, so that the driver holds the filter once.
    for row in model.filter.toLocalIterator() if whole else ():
        words[row.part * size:(row.part + 1) * size] = np.frombuffer(row.words, np.uint8)
    told, parts, bits = docs.sparkSession.sparkContext.broadcast((keys, counts, left_over, words)), model.parts, model.bits
    del keys, counts, left_over, words
    # A step from one word to the next is left open if a task can't know both words' counts.
    names = ["before", "after", "pair", "n_before", "left_before", "n_after", "times"]

    def score(batches):
        keys, counts, left_over, words = told.value
        held = LogFrequencyFilter.of(words, bits) if whole else None
        numbers = _Numbers(keys)
        for batch in batches:
            codes, bounds = _rows([_tokens(x) for x in batch["text"].to_pylist()], numbers, first_end=True)
            frequent = codes < 0
            row = np.where(frequent, -1 - codes, len(keys))
            n, left = counts[row], left_over[row][:-1]
            hashed = np.where(frequent, np.append(keys, 0)[row], codes)
            pair, times, known = _pairs(hashed[:-1], hashed[1:]), np.zeros(len(codes) - 1), frequent[:-1] & frequent[1:]
            if held is not None:
                asked, where = np.unique(pair, return_inverse=True)
                times = held.counts(asked)[where] * LEAST_PAIRS
            alone = np.where(frequent[1:], (n[1:] + 0.5) / unseen, 1.0)
            chance = np.where(known, np.minimum(alone * left + _gain(times, n[:-1], n[1:]), 1.0), 1.0)
            sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[bounds])
            # Frequent words need no join: each gets a number that is no key, so that they don't meet in one task.
            ends, joined = np.concatenate([[0], np.cumsum(~known)])[bounds], np.where(frequent, -1 - np.arange(len(codes)), codes)
            steps = [joined[:-1], joined[1:], pair, n[:-1], left, n[1:], times]
            # What the first row of a batch asks is about all of its texts.
            packs = [None] * batch.num_rows
            if held is None and packs:
                text = np.repeat(np.arange(len(packs)), np.diff(bounds))
                packs[0] = _packs(pair[known], text[known], row[:-1][known], row[1:][known], parts, len(keys).bit_length())
            yield _batch(["id", "n_tokens", "known", "base", "scored", "open", "packs"], batch["id"], np.diff(bounds),
                         sums(frequent[1:]).round().astype(np.int64), sums(np.log10(alone)), sums(np.log10(chance)),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x[~known]) for x in steps], names)),
                         pa.array(packs, pa.list_(pa.struct({"part": pa.int64(), "steps": pa.binary()}))))

    kind = docs.schema[key].dataType.simpleString()
    step = ",".join(f"{name}:{'long' if i < 3 else 'double'}" for i, name in enumerate(names))

    def read(texts: DataFrame) -> DataFrame:
        return map_batches(texts.select(F.col(key).alias("id"), F.col(text).alias("text")), score,
                           f"id {kind}, n_tokens long, known long, base double, scored double, open array<struct<{step}>>, "
                           "packs array<struct<part:long,steps:binary>>").withColumn("row", F.monotonically_increasing_id())

    if whole:
        return _with_open_steps(checkpointed(read(docs)), model, key, unseen)
    rounds = []
    for number in range(ROUNDS):
        with briefly_checkpointed(read(docs.where(F.pmod(F.xxhash64(key), F.lit(ROUNDS)) == number))) as rows:
            gains = _gains(rows.select("row", F.inline("packs")), model, told, unseen)
            rounds.append(checkpointed(_with_open_steps(rows, model, key, unseen, gains)))
    return reduce(DataFrame.unionByName, rounds)


def _with_open_steps(rows: DataFrame, model: BigramModel, key: str, unseen: float, gains: DataFrame | None = None) -> DataFrame:
    """Scores of whole texts: joins what tasks couldn't know about rare words. With ``gains``, they didn't know the filter either."""
    steps = rows.select("row", F.inline("open"))
    if gains is not None:
        steps = steps.drop("times").join(_ask(steps, model), "pair", "left").withColumn("times", F.coalesce("times", F.lit(0.0)))
    first = model.words.select(F.col("key").alias("before"), F.col("n").alias("n1"), F.col("left_over").alias("left1"))
    second = model.words.select(F.col("key").alias("after"), F.col("n").alias("n2"))
    n1, n2, left = F.coalesce("n1", "n_before"), F.coalesce("n2", "n_after"), F.coalesce("left1", "left_before")
    alone: Column = (n2 + 0.5) / F.lit(float(unseen))
    more = F.greatest(F.least("times", n1, n2) - DISCOUNT, F.lit(0.0)) / F.greatest(n1, F.lit(1.0))
    rest, known = F.when(F.col("after") >= 0, F.log10(alone)), F.col("n2").isNotNull().cast("long")
    others = steps.join(first, "before", "left").join(second, "after", "left").select(
        "row", rest.alias("rest"), known.alias("rest_known"), F.log10(F.least(alone * left + more, F.lit(1.0))).alias("rest_scored"))
    if gains is not None:
        others = others.unionByName(gains.select("row", F.lit(0.0).alias("rest"), F.lit(0).cast("long").alias("rest_known"), F.col("gained").alias("rest_scored")))
    others = others.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("rest", "rest_known", "rest_scored")])
    return rows.join(others, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("scored") + F.coalesce("rest_scored", F.lit(0.0))).alias("score"))
