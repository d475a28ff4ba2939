"""Byte-pair encoding and decoding by a tokenizer file, merging with arrays of neighbouring ranks.

A short word is held as its parts and, for each pair of neighbours, the rank of
the merge that would join them. The lowest rank is found by scanning the array,
the boundary there is deleted, and the two ranks beside it are refreshed. The
new words of a batch lie below each other in one array, so that a step
deletes a boundary in each of them. The rare long words keep their ranks in a
heap instead.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Python workers outlive their tasks, and so do the chunks of text they keep, about 60 MB for this number.
CHUNKS_KEPT = 300_000
#: Words of more bytes are merged with a heap.
SHORT_WORD = 40
#: Words that are merged at a time.
WORDS_AT_ONCE = 20_000
NEVER = np.iinfo(np.int32).max


class Merges:
    """Which neighbours merge, in which order and into what, by the numbers of the parts."""

    def __init__(self, vocabulary: dict[str, int], pairs: list):
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.rank = dict(zip(keys.tolist(), range(len(keys))))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining each left part with its right one; parts beyond the end are -1."""
        asked = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        return np.where(self.keys[at] == asked, self.order[at], NEVER)

    def short(self, parts: np.ndarray) -> np.ndarray:
        """The parts that are left in each row; rows are filled up with -1."""
        done, rows = parts.copy(), np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            merging = lowest != NEVER
            if not merging.all():
                done[rows[~merging]] = parts[~merging]
                rows, parts, ranks, at, lowest = (x[merging] for x in (rows, parts, ranks, at, lowest))
            if not len(rows):
                return done
            every = np.arange(len(rows))
            parts[every, at] = self.made[lowest]
            # Everything after the deleted boundary moves up.
            parts[:, :-1] = np.where(np.arange(parts.shape[1] - 1) > at[:, None], parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            ranks[:, :-1] = np.where(np.arange(ranks.shape[1] - 1) >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NEVER
            inner = at < ranks.shape[1]
            ranks[every[inner], at[inner]] = self.ranks(parts[every[inner], at[inner]], parts[every[inner], at[inner] + 1])
            inner = at > 0
            ranks[every[inner], at[inner] - 1] = self.ranks(parts[every[inner], at[inner] - 1], parts[every[inner], at[inner]])

    def long(self, parts: list[int]) -> list[int]:
        """The same for one word, in a time that grows little faster than the word."""
        before, after, current = [i - 1 for i in range(len(parts))], [*range(1, len(parts)), -1], [-1] * len(parts)
        made, waiting = self.made.tolist(), []

        def refresh(at: int) -> None:
            rank = self.rank.get(parts[at] << 32 | parts[after[at]], -1) if at >= 0 and after[at] >= 0 else -1
            if at >= 0:
                current[at] = rank
            if rank >= 0:
                heapq.heappush(waiting, (rank, at))

        for at in range(len(parts)):
            refresh(at)
        while waiting:
            rank, at = heapq.heappop(waiting)
            if current[at] == rank:
                gone = after[at]
                parts[at], after[at], current[gone], parts[gone] = made[rank], after[gone], -1, -1
                if after[at] >= 0:
                    before[after[at]] = at
                refresh(before[at])
                refresh(at)
        return [part for part in parts if part >= 0]


class BytePairCoder(dict):
    """Ids of chunks between spaces as little-endian unsigned 32-bit bytes, kept while there is room.

    The file says how text is cleaned and cut into words, and the tokenizers
    library does both for chunks with anything but letters before a last
    punctuation mark. Marks such as the end of a text are recognized wherever they
    stand, as the library does by default, or count as plain text without ``marks``.
    """

    def __init__(self, path: str, marks: bool = True):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, tokenizer = settings["model"], Tokenizer.from_file(path)
        self.normalizer, self.cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
        ids, letters, ending = model["vocab"], byte_letters(), model["end_of_word_suffix"] or ""
        self.merges = Merges(ids, model["merges"])
        self.to_bytes = str.maketrans({letter: chr(byte) for letter, byte in letters.items()})
        self.inner = np.array([ids[letter] for letter in sorted(letters, key=letters.get)], np.int64)
        self.last = np.array([ids[letter + ending] for letter in sorted(letters, key=letters.get)], np.int64)
        self.marks = {mark["content"]: np.array([mark["id"]], "<u4").tobytes() for mark in settings["added_tokens"]}
        self.mark = re.compile("(" + "|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) + ")") if marks and self.marks else None
        # Words take the space before them along unless the file drops white space.
        self.space = " " if self._words(" ") else ""
        # Without a decoder in the file, pieces are told apart by spaces.
        self.bytewise = settings["decoder"] is not None
        spelled = ids | {mark["content"]: mark["id"] for mark in settings["added_tokens"]}
        self.spelled = [""] * (1 + max(spelled.values()))
        for piece, number in spelled.items():
            self.spelled[number] = piece
        if self.bytewise:
            self.spelled = [p.encode() if p in self.marks else p.translate(self.to_bytes).encode("latin-1") for p in self.spelled]
        # Words of letters only need no library if the file keeps them whole, as they are or in lower case.
        probes = ("The", "ünÄ", "été", "internationalization")
        self.cased = next((change for change in (str, str.lower) if all(
            self._words(self.space + w + ".") == [(self.space + change(w)).encode(), b"."] for w in probes)), None)

    def _words(self, text: str) -> list[bytes]:
        """The words of a text without marks, as the file cleans and cuts it."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word.translate(self.to_bytes).encode("latin-1") for word, _ in self.cutter.pre_tokenize_str(text)]

    def _parts(self, chunk: str) -> list[bytes | str]:
        """Words as bytes and marks as text."""
        body = chunk[:-1] if chunk[-1:] in {".", ",", ";", ":", "!", "?"} else chunk
        if self.cased and body.isalpha():
            cased = self.cased(body)
            # A final sigma depends on its place, and some letters become two characters in lower case.
            if body.isascii() or cased.isalpha() and "Σ" not in body and (
                    not self.normalizer or unicodedata.is_normalized("NFC", body)):
                return [(self.space + cased).encode(), *([chunk[-1].encode()] if body != chunk else [])]
        return self._any(self.space + chunk)

    def _any(self, text: str) -> list[bytes | str]:
        pieces = self.mark.split(text) if self.mark else [text]
        return [x for piece in pieces if piece for x in ([piece] if piece in self.marks else self._words(piece))]

    def _merged(self, words: Iterable[bytes]) -> dict[bytes | str, bytes]:
        """Ids of distinct words."""
        found: dict[bytes | str, bytes] = dict(self.marks)
        words = sorted(words, key=len)
        for at in range(0, len(words), WORDS_AT_ONCE):
            block = words[at:at + WORDS_AT_ONCE]
            sizes = np.fromiter(map(len, block), np.int64, len(block))
            letters, ends = np.frombuffer(b"".join(block), np.uint8), np.cumsum(sizes)
            parts = self.inner[letters]
            parts[ends - 1] = self.last[letters[ends - 1]]
            few = int(np.searchsorted(sizes, SHORT_WORD, "right"))
            if few:
                width = max(2, int(sizes[few - 1]))
                table = np.full((few, width), -1, np.int64)
                table[np.arange(width) < sizes[:few, None]] = parts[:ends[few - 1]]
                table = self.merges.short(table)
                left = table >= 0
                ids, stops = table[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
                found.update(zip(block, (ids[a:b] for a, b in zip([0, *stops], stops))))
            for word, end in zip(block[few:], ends[few:].tolist()):
                found[word] = np.array(self.merges.long(parts[end - len(word):end].tolist()), "<u4").tobytes()
        return found

    def _chunks(self, text: str) -> list[str]:
        if not self.space:
            return text.replace("\n", " ").split(" ")
        # Every text can be cut before a single space that begins a word.
        return re.split(r" (?=\S)", text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text, four bytes each; none for a missing or empty text."""
        # White space is cut differently beside a mark, so texts with marks aren't divided.
        whole = [self._any(text) if text and self.mark and self.mark.search(text) else None for text in texts]
        texts = [self._chunks(text or "") if parts is None else [""] for text, parts in zip(texts, whole)]
        # The first chunk has no space before it.
        firsts = [parts if parts is not None else self._any(chunks[0]) if self.space else [] for chunks, parts in zip(texts, whole)]
        texts = [chunks[1:] if self.space or parts is not None else chunks for chunks, parts in zip(texts, whole)]
        ids = self._learn(set(chain.from_iterable(texts)), {x for parts in firsts for x in parts if isinstance(x, bytes)})
        return [b"".join(map(ids.__getitem__, first)) + b"".join(map(self.__getitem__, chunks)) for first, chunks in zip(firsts, texts)]

    def _learn(self, used: set[str], others: set[bytes]) -> dict[bytes | str, bytes]:
        """Take up all chunks that are used now; ids of their new words, of ``others`` and of all marks."""
        if len(self) > CHUNKS_KEPT:
            kept = {chunk: self[chunk] for chunk in used.intersection(self)}
            self.clear()
            self.update(kept)
        new = {chunk: self._parts(chunk) if chunk else [] for chunk in used.difference(self)}
        ids = self._merged(others.union(x for parts in new.values() for x in parts if isinstance(x, bytes)))
        self.update((chunk, b"".join(map(ids.__getitem__, parts))) for chunk, parts in new.items())
        return ids

    def encode_chunks(self, chunks: list[str], spaced: bool = True) -> list[bytes]:
        """Ids of chunks that each follow a single space, with that space where it counts, or no space. They aren't kept."""
        # Most chunks are one word of plain letters.
        plain = [(self.space + self.cased(chunk)).encode() if spaced and self.cased and chunk.isascii() and chunk.isalpha() else None for chunk in chunks]
        parts = {chunk: self._parts(chunk) if spaced else self._any(chunk) for chunk, word in zip(chunks, plain) if word is None}
        ids = self._merged({x for words in parts.values() for x in words if isinstance(x, bytes)}.union(filter(None, plain)))
        return [ids[word] if word else b"".join(map(ids.__getitem__, parts[chunk])) for chunk, word in zip(chunks, plain)]

    def ids(self, text: str) -> list[int]:
        """Ids of one text."""
        return np.frombuffer(self.encode([text])[0], "<u4").tolist()

    def decode(self, ids: bytes) -> str:
        """The text of the ids, marks included."""
        pieces = map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace") if self.bytewise else " ".join(pieces)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves, the others are counted from character 256 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + n): b for n, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def byte_pair_coder(path: str) -> BytePairCoder:
    """The coder of a tokenizer file, kept by each Python worker."""
    return BytePairCoder(path)


def id_lists(coded: list[bytes]) -> pa.ListArray:
    """array<int> of ids that are given as bytes."""
    ends = np.cumsum([0, *(len(x) // 4 for x in coded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def encode_text(text: Column, path: str) -> Column:
    """array<int>: ids of each whole text; empty for a missing or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(byte_pair_coder(path).encode(texts.to_pylist()))

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The text of each array of ids, marks included; missing for a missing array."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder = byte_pair_coder(path)
        return pa.array([None if x is None else coder.decode(np.array(x, "<u4").tobytes()) for x in rows.to_pylist()], pa.string())

    return decode(ids)


def encode_and_decode(text: Column, path: str) -> Column:
    """struct<ids array<int>, decoded string>: ids of each whole text and the text that they give back.

    A missing text counts as empty. Both are made in one pass over the text.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        coder = byte_pair_coder(path)
        coded = coder.encode(texts.to_pylist())
        return pa.StructArray.from_arrays([id_lists(coded), pa.array(map(coder.decode, coded), pa.string())], ["ids", "decoded"])

    return both(text)
