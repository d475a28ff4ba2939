"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

The automaton reads a word once. At each position its output links list every
piece that ends there, and each relaxes the best way to reach that position.
In a unigram model the best way has the highest sum of scores. In a model made of
merges exactly one piece per position leaves the merges before it as they
are, and that piece is taken, so ids equal those of merging step by step.
"""

from __future__ import annotations

import functools
import heapq
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORDS_KEPT = 500_000


class PieceCoder(dict):
    """Ids of words (with the space mark before them) as little-endian unsigned 32-bit bytes, kept while there is room."""

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.vocab_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        self.ids = {model.id_to_piece(i): i for i in numbers if not special(i) and not model.is_unused(i)}
        self.scores = [model.get_score(i) for i in numbers]
        self.unknown = model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in numbers if model.is_byte(i)}
        ranks = sorted((self.scores[i] for i in self.ids.values() if self.scores[i] > -1e8), reverse=True)
        self.merges = all(x == int(x) for x in ranks)
        self.automaton = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            self.automaton.add_word(piece, (len(piece), number))
        self.automaton.make_automaton()
        self.spelled = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in numbers]
        for value, number in self.bytes.items():
            self.spelled[number] = bytes([value])
        for i in numbers:
            if model.is_control(i):
                self.spelled[i] = b""
        self.spelled[self.unknown] = " ⁇ ".encode()
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            self.word = re.compile(r"(?s).+")
        self.lengths = [len(model.id_to_piece(i)) for i in numbers]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.grown: dict[int, tuple[list, list]] = {}

    def _merged(self, text: str, edges: tuple[list, list] | None = None) -> list[str]:
        """Merge neighbours into the piece of highest score, the leftmost first, until none fits.

        ``edges`` gets what stands first and last in the text, each with the score of the merge that ends it.
        """
        parts = list(text)
        while True:
            options = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            score, i = min(options, default=(float("inf"), None))
            if edges and (i in (None, 0)):
                edges[0].append((parts[0], -score))
            if edges and (i in (None, len(parts) - 2)):
                edges[1].append((parts[-1], -score))
            if i is None:
                return parts
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _merged_by_heap(self, text: str) -> list[str]:
        """The same for a text of any length, in a time that grows little faster than the text."""
        parts, before, after = list(text), [*range(-1, len(text) - 1)], [*range(1, len(text)), -1]
        waiting: list[tuple[float, int, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (number := self.ids.get(both := parts[at] + parts[after[at]])) is not None:
                heapq.heappush(waiting, (-self.scores[number], at, both))

        for at in range(len(parts)):
            offer(at)
        while waiting:
            _, at, both = heapq.heappop(waiting)
            gone = after[at]
            # An offer is void once either part has changed.
            if parts[at] and gone >= 0 and parts[at] + parts[gone] == both:
                parts[at], parts[gone], after[at] = both, "", after[gone]
                if after[at] >= 0:
                    before[after[at]] = at
                offer(before[at])
                offer(at)
        return [part for part in parts if part]

    def _edges(self, piece: int) -> tuple[list, list]:
        if piece not in self.grown:
            self.grown[piece] = ([], [])
            self._merged(self.model.id_to_piece(piece), self.grown[piece])
        return self.grown[piece]

    def _stay(self, left: int, right: int) -> bool:
        """Whether merging would leave the two pieces side by side as they are.

        It would not if, at some time, what ended the left one and what began
        the right one could merge with a better score than either had within its piece.
        """
        if (known := self.pairs.get((left, right))) is not None:
            return known
        if len(self.pairs) >= 2 * WORDS_KEPT:
            self.pairs.clear()
        ends, begins, i, j, known = self._edges(left)[1], self._edges(right)[0], 0, 0, True
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            if (both := self.ids.get(a + b)) is not None and self.scores[both] > a_until and self.scores[both] >= b_until:
                known = False
                break
            if i + 1 == len(ends) and j + 1 == len(begins):
                break
            if a_until >= b_until:
                i += 1
            else:
                j += 1
        self.pairs[left, right] = known
        return known

    def _merge_path(self, word: str) -> list[int | str]:
        """The pieces that merging leaves; a character that no piece spells stands for itself."""
        ends, known = [None] * (len(word) + 1), self.pairs.get
        for at, (length, piece) in self.automaton.iter(word):
            if ends[at + 1] is None:
                before = ends[at + 1 - length]
                # Nothing merges with the start or an unknown character.
                if before is None or (stay := known((before, piece))) or stay is None and self._stay(before, piece):
                    ends[at + 1] = piece
        return self._back(word, ends)

    def _best_path(self, word: str) -> list[int | str]:
        """The pieces whose scores have the highest sum; unknown characters cost more than any piece."""
        best, ends = [0.0] + [None] * len(word), [None] * (len(word) + 1)
        matches, held = self.automaton.iter(word), None
        for end in range(1, len(word) + 1):
            while held := held or next(matches, None):
                at, (length, piece) = held
                if at + 1 != end:
                    break
                held, start = None, end - length
                if best[end] is None or best[start] + self.scores[piece] > best[end]:
                    best[end], ends[end] = best[start] + self.scores[piece], piece
            if word[end - 1] not in self.ids and (best[end] is None or best[end - 1] - 1e6 > best[end]):
                best[end], ends[end] = best[end - 1] - 1e6, None
        return self._back(word, ends)

    def _back(self, word: str, ends: list[int | None]) -> list[int | str]:
        path, at = [], len(word)
        while at:
            piece = ends[at]
            path.append(word[at - 1] if piece is None else piece)
            at -= 1 if piece is None else self.lengths[piece]
        return path[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        # Pieces of several spaces can be merged in more than one way, so words after a run of them are merged directly.
        direct = self.merges and word.startswith(2 * SPACE)
        path = ([self.ids.get(x, x) for x in self._merged_by_heap(word)] if direct else
                self._merge_path(word) if self.merges else self._best_path(word))
        ids = []
        for x in path:
            if not isinstance(x, str):
                ids.append(x)
            elif self.bytes:
                ids += [self.bytes[b] for b in x.encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; none for a missing or empty one."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.word.findall(self.model.normalize(text))))

    def decode(self, ids: bytes) -> str:
        """The text that the ids spell, without the space that encoding puts first."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """The coder of a model file, kept by each Python worker."""
    return PieceCoder(path)


def _lists(coded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in coded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def encode_pieces(text: Column, model: str) -> Column:
    """array<int>: piece ids of each whole text; empty for a missing or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _lists([piece_coder(model).encode(x) for x in texts.to_pylist()])

    return encode(text)


def encode_and_check(text: Column, model: str) -> Column:
    """struct<ids array<int>, round_trip boolean>: piece ids of each whole text, and whether they spell it again.

    A missing text counts as empty.
    """

    @F.arrow_udf("struct<ids:array<int>,round_trip:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, texts = piece_coder(model), texts.to_pylist()
        coded = [coder.encode(x) for x in texts]
        same = [coder.decode(ids) == (x or "") for ids, x in zip(coded, texts)]
        return pa.StructArray.from_arrays([_lists(coded), pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of each array of piece ids; missing for a missing array."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder, values, ends = piece_coder(model), rows.values.to_numpy(zero_copy_only=False).astype("<u4"), rows.offsets.to_pylist()
        return pa.array([coder.decode(values[a:b].tobytes()) if there else None
                         for a, b, there in zip(ends, ends[1:], rows.is_valid().to_pylist())], pa.string())

    return decode(ids)
