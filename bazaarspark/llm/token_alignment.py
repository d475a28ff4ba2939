"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences spell the same bytes. Where a token of either ends at the
same byte, the text has a shared cut. An interval is divided at the shared cut
nearest to its middle, which a bisection finds, and both halves are divided
further; an interval without such a cut is one group. All tokens of a group are
linked with each other, and each link is weighed by the number of documents
that hold it anywhere in the corpus.

Neither tokenizer joins a word with the space-separated one before it, so a
text is divided at word starts first, and what is found for a word is kept.
Marks behind a word and the first word of a line are kept by themselves.
"""

from __future__ import annotations

import functools
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.llm.byte_pairs import BytePairCoder
from bazaarspark.llm.common import map_batches
from bazaarspark.session import checkpointed

#: So many pairs of ids are told to every task, the most frequent ones; the others are joined.
FREQUENT = 1 << 18
#: Pieces of text whose groups a Python worker keeps, and texts that it takes at a time.
CHUNKS_KEPT = 100_000
TEXTS_AT_ONCE = 400
#: The links of larger groups are counted, not listed.
LISTED_LINKS = 64
#: So many ends around the middle of an interval are tried one by one, then all others at once.
NEAR = 32
SPACE = "▁"
#: Letters with marks behind them, and perhaps the same again on the next line. An apostrophe may belong to the letters after it.
WORDS = re.compile(r"(\w+)([!-&(-/:-@[-^`{-~]*)(?:(\n\w+)([!-&(-/:-@[-^`{-~]*))?")
#: A space that begins no word.
UNEVEN = re.compile(r" (?!\S)")
#: A letter that is put before pieces of text which no space precedes.
LETTER = "a"
#: A pair of ids is one number: the first id above these bits, the second one in them.
ID_BITS = 20


def shared_cuts(a: np.ndarray, b: np.ndarray, a_known: np.ndarray, b_known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens of ``a`` and ``b`` before each shared cut, ascending.

    Both arrays hold the ascending ends of tokens. ``a_known`` and ``b_known`` are
    the cuts that are known before, in the same form, the end among them. All
    intervals between them are divided at the same time, then all their halves.
    """
    a_to, b_to, leaves = a_known, b_known, []
    a_from, b_from = np.concatenate([[0], a_to[:-1]]), np.concatenate([[0], b_to[:-1]])
    while len(a_to):
        a_cut, b_cut = np.full(len(a_to), -1), np.full(len(a_to), -1)
        middle, open_ = (a_from + a_to - 1) // 2, np.flatnonzero((a_to - a_from > 1) & (b_to - b_from > 1))
        for step in range(NEAR):
            # Ends before the last one, from the middle outwards.
            at = middle[open_] + (step + 1) // 2 * (-1 if step % 2 else 1)
            inside = (a_from[open_] <= at) & (at < a_to[open_] - 1)
            at = np.where(inside, at, 0)
            found = np.searchsorted(b, a[at])
            hit = inside & (b[found] == a[at])
            a_cut[open_[hit]], b_cut[open_[hit]] = at[hit] + 1, found[hit] + 1
            open_ = open_[~hit & (step + 1 < (a_to - a_from)[open_])]
            if not len(open_):
                break
        for one in open_.tolist():
            ends = a[a_from[one]:a_to[one] - 1]
            found = np.searchsorted(b, ends)
            shared = np.flatnonzero(b[found] == ends)
            if len(shared):
                nearest = shared[np.abs(shared + a_from[one] - middle[one]).argmin()]
                a_cut[one], b_cut[one] = a_from[one] + nearest + 1, found[nearest] + 1
        cut = a_cut >= 0
        leaves.append((a_to[~cut], b_to[~cut]))
        a_from, a_to = np.concatenate([a_from[cut], a_cut[cut]]), np.concatenate([a_cut[cut], a_to[cut]])
        b_from, b_to = np.concatenate([b_from[cut], b_cut[cut]]), np.concatenate([b_cut[cut], b_to[cut]])
    return tuple(np.sort(np.concatenate(x)) for x in zip(*leaves)) if leaves else (a_known, b_known)


#: What is found for a piece of text: its groups as text, how many tokens of both sides, groups and links it has, its
#: linked pairs of ids and how often each is linked, as 64-bit numbers. Many are kept, and Python's garbage collector
#: goes through them again and again unless they are plain tuples without inner ones.
Aligned = tuple[str, int, int, int, int, bytes, bytes]
NOTHING: Aligned = ("", 0, 0, 0, 0, b"", b"")


def followed(parts: list[Aligned | None]) -> Aligned | None:
    """Pieces of text that follow each other, as one; None if one of them is missing."""
    if None in parts:
        return None
    groups, *numbers, pairs, times = zip(*parts)
    return (";".join(groups), *map(sum, numbers), b"".join(pairs), b"".join(times))


ONCE = np.array([1], np.int64).tobytes()


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values before each end, from the end before it."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


class Aligner(dict):
    """Groups of words by both tokenizers, kept while there is room."""

    def __init__(self, bytes_file: str, pieces_file: str):
        super().__init__()
        import sentencepiece

        self.older: dict[str, Aligned | None] = {}
        self.first = BytePairCoder(bytes_file, marks=False)
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        spelled = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.spelled = self.first.spelled, spelled
        self.lengths = tuple(np.array([*map(len, x)]) for x in self.spelled)
        numbers = range(max(map(len, self.spelled)))
        self.written = {mark: np.array([f"{i}{mark}" for i in numbers], object) for mark in ",|;"}
        self.digits = np.array([len(x) for x in self.written[","]])
        # Without pieces that go on after a word's end, texts can be cut before a single space that begins a word.
        self.cut = None if any(SPACE in p.lstrip(SPACE) for p in pieces) else re.compile(r"(?<! ) (?=\S)")
        # Where no piece joins two characters, the second tokenizer can begin anew between them. So can the first one, beside letters.
        self.joined = {two for p in pieces for two in zip(p, p[1:])}
        self.divides = len(model.encode(LETTER)) == 1 and self.first.encode_chunks(["a.\nB"]) == [
            b"".join(self.first.encode_chunks(["a"]) + self.first.encode_chunks([".", "\n", "B"], spaced=False))]

    def _groups(self, texts: list[str], first: list[bytes], second: list[list[int]]) -> list[Aligned | None]:
        """Groups of pieces of text; None where the tokens of one side don't spell the piece."""
        plain = [text.encode() for text in texts]
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        ids = np.frombuffer(b"".join(first), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(second), np.int64)
        many = np.fromiter(map(len, first), np.int64, len(first)) // 4, np.fromiter(map(len, second), np.int64, len(second))
        good = np.logical_and.reduce([_sums(length[i], np.cumsum(n)) == sizes for i, n, length in zip(ids, many, self.lengths)])
        # Where the lengths are right, the bytes of both sides stand below those of the text.
        letters = np.frombuffer(b"".join(compress(plain, good)), np.uint8)
        wrong = np.zeros(len(letters), bool)
        for i, n, spelled in zip(ids, many, self.spelled):
            wrong |= np.frombuffer(b"".join(map(spelled.__getitem__, i[np.repeat(good, n)].tolist())), np.uint8) != letters
        good[good] = _sums(wrong, np.cumsum(sizes[good])) == 0
        (ours, theirs), (a_many, b_many) = (i[np.repeat(good, n)] for i, n in zip(ids, many)), (n[good] for n in many)
        a_stops, b_stops = np.cumsum(a_many), np.cumsum(b_many)
        a_to, b_to = shared_cuts(np.cumsum(self.lengths[0][ours]), np.cumsum(self.lengths[1][theirs]), a_stops, b_stops)
        a_size, b_size = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        a_from, b_from, links, stops = a_to - a_size, b_to - b_size, a_size * b_size, np.searchsorted(a_to, a_stops, "right")

        # Ids as text: those of a group's first side stand behind all groups before it, those of its second side behind the first.
        text = np.empty(len(ours) + len(theirs), object)
        text[np.arange(len(ours)) + np.repeat(b_from, a_size)] = self.written[","][ours]
        text[np.arange(len(theirs)) + np.repeat(a_to, b_size)] = self.written[","][theirs]
        text[a_to - 1 + b_from], text[b_to - 1 + a_to] = self.written["|"][ours[a_to - 1]], self.written[";"][theirs[b_to - 1]]
        text = "".join(text.tolist())
        ends = np.cumsum(_sums(self.digits[ours], a_stops) + _sums(self.digits[theirs], b_stops)).tolist()

        listed = np.where(links <= LISTED_LINKS, links, 0)
        group = np.repeat(np.arange(len(links)), listed)
        place = np.arange(len(group)) - np.repeat(np.cumsum(listed) - listed, listed)
        pairs = (ours[a_from[group] + place // b_size[group]] << ID_BITS | theirs[b_from[group] + place % b_size[group]]).tobytes()
        many_pairs = _sums(listed, stops)
        pair_ends, once = np.cumsum(8 * many_pairs).tolist(), {8 * n: ONCE * n for n in {*many_pairs.tolist()}}
        found = [(text[a:b - 1], *size, pairs[c:d], once[d - c]) for a, b, size, c, d in zip(
            [0, *ends], ends, np.stack([a_many, b_many, np.diff(stops, prepend=0), _sums(links, stops)], axis=1).tolist(), [0, *pair_ends], pair_ends)]
        for large in np.flatnonzero(links > LISTED_LINKS).tolist():
            (x, n), (y, m) = (np.unique(i[a[large]:b[large]], return_counts=True) for i, a, b in ((ours, a_from, a_to), (theirs, b_from, b_to)))
            at = int(np.searchsorted(stops, large, "right"))
            *others, linked, times = found[at]
            found[at] = (*others, linked + (x[:, None] << ID_BITS | y).tobytes(), times + (n[:, None] * m).tobytes())
        spelled = iter(found)
        return [next(spelled) if there else None for there in good.tolist()]

    def _align(self, texts: list[str]) -> list[Aligned | None]:
        """Groups of texts that begin with the space that the second tokenizer adds by itself."""
        rest = [text[1:] for text in texts]
        return self._groups(texts, self.first.encode_chunks(rest), self.second.encode(rest, num_threads=1)) if texts else []

    def _parts(self, chunk: str) -> tuple[str, ...]:
        """Words, marks and beginnings of lines in a chunk. All but the first have a space before them, with which no chunk begins."""
        found = WORDS.fullmatch(chunk) if self.divides else None
        if not found or not found[1].isalpha() or found[3] and not found[3][1:].isalpha():
            return (chunk,)
        first, *others = filter(None, found.groups())
        before = first
        for part in others:
            if (before[-1], part[0]) in self.joined or (LETTER, part[0]) in self.joined:
                return (chunk,)
            before = part
        return (first, *(" " + part for part in others))

    def _recall(self, used: set[str]) -> set[str]:
        """Take up what was found before; what is left is new."""
        new = used.difference(self)
        self.update((x, self.older[x]) for x in new.intersection(self.older))
        return new.difference(self.older)

    def chunks(self, texts: list[str | None]) -> tuple[list[Aligned], list[list[int]]]:
        """Distinct pieces of all texts, and the numbers of those that each text consists of.

        There are none for a missing or empty text, and for one that a tokenizer doesn't spell.
        """
        cut = [[] if not text else [" " + text] if not self.cut else self.cut.split(spaced) if UNEVEN.search(spaced := " " + text) else spaced.split(" ")
               for text in texts]
        firsts = [chunks.pop(0) if chunks else "" for chunks in cut]
        used = set(chain.from_iterable(cut))
        if len(self) > CHUNKS_KEPT:
            # Chunks used since the last time stay within reach.
            self.older = dict(self)
            self.clear()
        new = self._recall(used)
        parts = {chunk: several for chunk in new if not chunk.isalpha() and len(several := self._parts(chunk)) > 1}
        new = self._recall(new.difference(parts).union(*parts.values()))
        inner = [part[1:] for part in new if part[0] == " "]
        words = [part for part in new if part[0] != " "]
        self.update(zip(words, self._align([" " + word for word in words])))
        if inner:
            second = [ids[1:] for ids in self.second.encode([LETTER + part for part in inner], num_threads=1)]
            self.update(zip([" " + part for part in inner], self._groups(inner, self.first.encode_chunks(inner, spaced=False), second)))
        self.update((chunk, followed([self[x] for x in several])) for chunk, several in parts.items())

        distinct = [NOTHING, *map(self.__getitem__, used)]
        number = dict(zip(used, range(1, len(distinct))))
        found = [list(map(number.__getitem__, chunks)) for chunks in cut]
        unspelled = {n for n, x in enumerate(distinct) if x is None}
        begun = iter(self._align([first for first in firsts if first]))
        for at, first in enumerate(firsts):
            begin = next(begun) if first else NOTHING
            if begin is None or unspelled and not unspelled.isdisjoint(found[at]):
                # Only the whole text tells whether its tokens spell it.
                whole = self._align([" " + texts[at]])[0]
                found[at] = [len(distinct)] if whole else []
                distinct.append(whole or NOTHING)
            elif first:
                found[at].insert(0, len(distinct))
                distinct.append(begin)
        return [x or NOTHING for x in distinct], found


@functools.lru_cache(maxsize=1)
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """The aligner of two tokenizer files, kept by each Python worker."""
    return Aligner(bytes_file, pieces_file)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, n_links, groups, pairs and times.

    ``groups`` lists the ids of both tokenizers in order, as in ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` has each linked pair of ids once and ``times`` how often it is linked.
    A missing or empty text has no tokens, and neither has one that the tokens of
    one side don't spell byte by byte, behind one space.
    """
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches):
        for batch in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            distinct, found = aligner(bytes_file, pieces_file).chunks(batch["text"].to_pylist())
            groups, *counts, pairs, times = zip(*distinct)
            bounds = np.cumsum([0, *map(len, found)])
            at = np.fromiter(chain.from_iterable(found), np.int64, bounds[-1])
            sizes = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.array(counts, np.int64).T[at], axis=0)])
            sizes = np.diff(sizes[bounds], axis=0)
            # All links of the batch, each with its document.
            lengths = np.fromiter(map(len, pairs), np.int64, len(pairs)) // 8
            pairs, times = (np.frombuffer(b"".join(x), np.int64) for x in (pairs, times))
            starts, many = np.cumsum(lengths) - lengths, lengths[at]
            picked = np.repeat(starts[at] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            document = np.repeat(np.repeat(np.arange(len(found)), np.diff(bounds)), many)
            linked, where = np.unique(document << 2 * ID_BITS | pairs[picked], return_inverse=True)
            total = np.zeros(len(linked), np.int64)
            np.add.at(total, where, times[picked])
            ends = np.searchsorted(linked, np.arange(len(found) + 1) << 2 * ID_BITS)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, sizes.T.copy()), pa.array([";".join(map(groups.__getitem__, parts)) for parts in found], pa.string()),
                 _lists(linked & (1 << 2 * ID_BITS) - 1, ends), _lists(total, ends)], ["id", *names, "groups", "pairs", "times"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{n} long' for n in names)}, groups string, pairs array<long>, times array<long>"
    return map_batches(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), align, schema).withColumnRenamed("id", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """pair, documents and best: in how many documents each pair of ids is linked, and whether its first id has no better one."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # A first id has at most as many rows here as the second vocabulary has pieces.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.withColumn("best", F.col("documents") == most)


def weigh_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add count_sum and n_best to the rows of ``align_tokens``, which must be stored.

    ``count_sum`` adds up, over all links of a document, in how many documents
    their pair of ids is linked; ``n_best`` counts the links whose pair is the most
    widespread one of its first id. Tasks know the ``frequent`` most widespread
    pairs. All others are looked up by a join; they are in few documents each.
    """
    counts = checkpointed(link_counts(aligned))
    known = counts.orderBy(F.col("documents").desc(), "pair").limit(frequent)
    table = known.orderBy("pair").toPandas()
    pairs, weights = table["pair"].to_numpy(np.int64), table["documents"].to_numpy(np.int64)
    best = table["best"].to_numpy(bool)

    def look_up(asked: pa.Array, times: pa.Array) -> pa.Array:
        ends, asked, times = asked.offsets.to_numpy(), asked.flatten().to_numpy(), times.flatten().to_numpy()
        ends = ends - ends[0]
        at = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
        there = pairs[at] == asked if len(pairs) else np.zeros(len(asked), bool)
        at = at[there]
        sums = []
        for weight in (weights[at], best[at]):
            part = np.zeros(len(asked), np.int64)
            part[there] = weight * times[there]
            sums.append(np.diff(np.concatenate([[0], np.cumsum(part)])[ends]))
        left = np.concatenate([[0], np.cumsum(~there)])[ends]
        others = pa.StructArray.from_arrays([pa.array(asked[~there]), pa.array(times[~there])], ["pair", "times"])
        return pa.StructArray.from_arrays([*map(pa.array, sums), pa.ListArray.from_arrays(pa.array(left, pa.int32()), others)],
                                          ["count_sum", "n_best", "others"])

    found: Column = F.arrow_udf(look_up, "struct<count_sum:long,n_best:long,others:array<struct<pair:long,times:long>>>")("pairs", "times")
    rows = aligned.withColumn("_found", found)
    result = [*[c for c in aligned.columns if c not in ("pairs", "times")], "count_sum", "n_best"]
    if counts.count() <= frequent:
        return rows.select("*", "_found.count_sum", "_found.n_best").select(*result)
    rows = checkpointed(rows.withColumn("_row", F.monotonically_increasing_id()))
    others = (rows.select("_row", F.inline("_found.others")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.col("times") * F.col("documents")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best")))
    rows = rows.join(others, "_row", "left")
    return rows.withColumn("count_sum", F.col("_found.count_sum") + F.coalesce("_sum", F.lit(0))).withColumn(
        "n_best", F.col("_found.n_best") + F.coalesce("_best", F.lit(0))).select(*result)
