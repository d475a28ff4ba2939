"""Runs of spaces are encoded as the library does, however long they are."""

from __future__ import annotations

import os
import random
import time

import sentencepiece

from bazaarspark.llm.pieces import PieceCoder


def test_runs_of_spaces_keep_the_library_s_ids_and_take_little_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder, library, chance = PieceCoder(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(4)
    texts = ["".join(chance.choices([" ", "  ", " " * chance.randrange(3, 90), "the", "a", "ing", "é", "\t", "0x"], k=12)) for _ in range(600)]
    texts += [" " * n for n in range(70)] + [" " * 3001 + "end"]
    for text in texts:
        assert memoryview(coder.encode(text)).cast("I").tolist() == library.encode(text), text
    begun = time.process_time()
    assert coder.decode(coder.encode(" " * 100_000)) == " " * 100_000
    assert time.process_time() - begun < 20
