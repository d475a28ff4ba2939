"""Token ids of whole texts by a public tokenizer file, with a memory of words."""

from __future__ import annotations

import functools
import re
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Python workers outlive their tasks, and so do the words they keep: about 25 MB for this number.
WORDS_KEPT = 120_000
#: Before a single space that begins a word, every text can be cut without changing its ids.
_WORD_START = re.compile(r" (?=\S)")
_LETTERS_FIRST = re.compile(r"[^\W\d_]++(?=[\x00-\x7f])")
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: chr(b) for b in _PRINTED} | {b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
_LETTERS = "".join(_BYTES[b] for b in range(256))


class WordEncoder(dict):
    """Ids of words as little-endian unsigned 32-bit bytes.

    Byte-level and word-level pair encodings never merge across the start of
    a word, so a text's ids are those of its words in a row. Words repeat a
    lot: the texts of a batch are taken together, each distinct word is looked
    up once, and new ones are put together from known letters and marks where
    that gives the same ids. Keys are what follows a space; what follows none
    has a space before it as key.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        # Such marks are recognized in texts, and words are told apart differently beside them.
        self.special = [mark.content for mark in self.tokenizer.get_added_tokens_decoder().values()]
        # Words of letters only can go to the vocabulary directly, if one of these spellings is what it expects.
        probes = ("The", "ünÄ", "été", "internationalization")
        self.spelling = next((f for f in (self._with_space, self._lower_case)
                              if all(self._direct(f(w, " ")) == self._encode(" " + w) for w in probes)), None)

    @staticmethod
    def _with_space(word: str, space: str) -> str:
        return _LETTERS[32:32 + len(space)] + (word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS))

    @staticmethod
    def _lower_case(word: str, space: str) -> str:
        if word.isascii():
            return word.lower()
        # The tokenizer lowers letters one by one, so a last sigma looks like any other.
        return unicodedata.normalize("NFC", word).replace("Σ", "σ").lower().encode().decode("latin-1").translate(_LETTERS)

    def _direct(self, spelled: str) -> bytes:
        ids = [token.id for token in self.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def _boundary(text: str) -> int:
        """A place where the text can be cut without changing its ids: after its first letters or line; 0 if none is known."""
        # Some letters become a letter and a mark in lower case, which belongs to the marks behind it.
        if (found := _LETTERS_FIRST.match(text)) and (found[0].isascii() or found[0].lower().isalpha()):
            return found.end()
        line = text.find("\n") + 1
        return line if line and text[line:line + 1].isalpha() and not text[:line - 1][-1:].isspace() else 0

    def __missing__(self, word: str) -> bytes:
        space, text = ("", word[1:]) if word[:1] == " " else (" ", word)
        if self.spelling and text.isalpha() and (text.isascii() or text.lower().isalpha()):
            ids = self._direct(self.spelling(text, space))
        elif self.spelling and (cut := self._boundary(text)):
            ids = self[word[:len(word) - len(text) + cut]] + self[" " + text[cut:]]
        else:
            ids = self._encode(space + text)
        self[word] = ids
        return ids

    def _known(self, words: list[str]) -> list[bytes]:
        if len(self) > WORDS_KEPT:
            kept = {word: self[word] for word in words if word in self}
            self.clear()
            self.update(kept)
        return list(map(self.__getitem__, words))

    def _alone(self, text: str) -> bytes:
        """Ids of a text with special marks or runs of white space."""
        if any(mark in text for mark in self.special):
            return self._encode(text)
        first, *words = _WORD_START.split(text)
        return b"".join(self._known([" " + first, *words]))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each whole text, four bytes each; none for a missing text."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts, "")
        alone = np.zeros(len(texts), bool)
        for mark in self.special:
            alone |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        chunks = pc.split_pattern(pc.if_else(pa.array(alone), "", texts), " ")
        ends = np.cumsum(pc.list_value_length(chunks).to_numpy())
        firsts = np.array([0, *ends[:-1]])
        coded = chunks.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        # The first word of a text follows no space.
        begun = [" " + words[code] for code in codes[firsts].tolist()]
        codes[firsts] = np.arange(len(words), len(words) + len(texts))
        if uneven := [code for code, word in enumerate(words) if not word[:1].strip()]:
            alone[np.searchsorted(ends, np.flatnonzero(np.isin(codes, uneven)), "right")] = True
        known = self._known(words + begun)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, places = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        counts = sizes[codes]
        stops = np.cumsum(counts)
        ids = ids[np.arange(stops[-1]) + np.repeat(places[codes] - (stops - counts), counts)].tobytes()
        cuts = [0, *(4 * stops[ends - 1]).tolist()]
        return [self._alone(texts[i].as_py()) if apart else ids[a:b] for i, (apart, a, b) in enumerate(zip(alone.tolist(), cuts, cuts[1:]))]

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by each Python worker."""
    return WordEncoder(path)
