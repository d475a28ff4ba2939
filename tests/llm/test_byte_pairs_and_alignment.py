"""Byte pairs against the library, and alignment against a plain reading of its definition."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarspark.llm.byte_pairs import BytePairCoder, byte_letters, decode_ids, encode_and_decode, encode_text
from bazaarspark.llm.token_alignment import Aligner, align_tokens, shared_cuts, weigh_links
from bazaarspark.session import checkpointed

from .conftest import ODD_ROWS

PIECES = "ab 'sS\n\t́<|>é漢🙂1.٣  ﬁΣİ"
ODD_TEXTS = ["a  b   c ", " x", "a \n b", "ΣΑΣ, don't 12 x.", "<|endoftext|> a", "b  <|endoftext|>  c", "b<|endoftext|>C <|STARTOFTEXT|><|startoftext|>", " \x1c a\x85b c　d",
             "x" * 5000, "ab" * 3000 + "'s", " ", "\n", "🙂👍🏽 it's we'LL", "<s> a </s>", "a▁b"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_byte_pairs_equal_the_library(name):
    chance = random.Random(1)
    texts = [t for _, t in ODD_ROWS] + ODD_TEXTS + ["".join(chance.choices(PIECES, k=chance.randrange(40))) for _ in range(2000)]
    library, coder = Tokenizer.from_file(path(name)), BytePairCoder(path(name))
    for text, coded in zip(texts, coder.encode(texts)):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded, "<u4").tolist() == ids
        assert coder.decode(coded) == library.decode(ids, skip_special_tokens=False)


def test_columns_agree(odd_docs, no_docs):
    name = path("byte_bpe_50k.json")
    ids = encode_text(F.col("text"), name)
    rows = odd_docs.select("text", ids.alias("ids"), decode_ids(ids, name).alias("again"), encode_and_decode(F.col("text"), name).alias("both")).collect()
    assert all(r.both.ids == r.ids and r.both.decoded == r.again == (r.text or "") for r in rows) and len(rows) == len(ODD_ROWS)
    assert no_docs.select(encode_and_decode(F.col("text"), name)).count() == 0


def expected(texts: list[str | None]) -> list[tuple]:
    first, letters = Tokenizer.from_file(path("byte_bpe_50k.json")), byte_letters()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            found.append(([], []))
            continue
        a_ends, b_ends = [*accumulate(map(len, a_bytes))], [*accumulate(map(len, b_bytes))]
        both, groups, i, j = sorted({*a_ends} & {*b_ends}), [], 0, 0
        for end in both:
            to_i, to_j = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a[i:to_i], b[j:to_j]))
            i, j = to_i, to_j
        found.append((groups, [(x, y) for ours, theirs in groups for x in ours for y in theirs]))
    documents = Counter(pair for _, links in found for pair in set(links))
    best: dict[int, int] = {}
    for (x, _), n in documents.items():
        best[x] = max(best.get(x, 0), n)
    return [(sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
             sum(documents[link] for link in links), sum(documents[link] == best[link[0]] for link in links)) for groups, links in found]


@pytest.mark.parametrize("frequent", [1 << 18, 20, 0])
def test_alignment_equals_its_definition(spark, odd_docs, no_docs, frequent):
    # Texts of one repeated letter have a quarter of a million links, so they stay short here.
    texts = [t for _, t in ODD_ROWS if not t or len(t) < 40_000] + [t[:600] for t in ODD_TEXTS]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("pairs", F.lit(1)).withColumn("id", F.lit(2))
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    rows = weigh_links(checkpointed(align_tokens(docs, *files)), frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected(texts)
    if frequent == 20:
        assert weigh_links(checkpointed(align_tokens(no_docs, *files)), frequent).count() == 0
        assert weigh_links(checkpointed(align_tokens(odd_docs, *files)), frequent).count() == len(ODD_ROWS)


def test_shared_cuts_are_all_common_ends():
    chance = random.Random(2)
    for _ in range(500):
        last = chance.choice([chance.randrange(1, 60), 900])
        a, b = (sorted({*chance.choices(range(1, last + 1), k=chance.randrange(1 + last // 2)), last}) for _ in "ab")
        both = sorted({*a} & {*b})
        known = {*chance.choices(both, k=chance.randrange(3)), last}
        before = lambda ends, cuts: np.array([ends.index(end) + 1 for end in sorted(cuts)])
        found = shared_cuts(np.array(a), np.array(b), before(a, known), before(b, known))
        assert [x.tolist() for x in found] == [before(a, both).tolist(), before(b, both).tolist()]


def test_known_words_are_not_encoded_again_beside_marks_and_line_ends(monkeypatch):
    aligner, asked = Aligner(path("byte_bpe_50k.json"), path("piece_bpe_32k.model")), []
    aligner.chunks(["so one two. Two"])
    encode = aligner.first.encode_chunks
    monkeypatch.setattr(aligner.first, "encode_chunks", lambda chunks, **how: asked.extend(chunks) or encode(chunks, **how))
    aligner.chunks(["so one.\nAnd two%% one.\nAnd two."])
    assert sorted(asked) == ["\nAnd", "%%"]


def test_words_beside_marks_and_line_ends_align_as_in_the_whole_text():
    chance = random.Random(3)
    pieces = ["the", "Word", "été", "漢", "²", "x1", "_", "'s", "'", ".", ",", "!!", "%%%", "(", "-", "\n", "\n\n", "\t", "\x1c", " ", " ", " ", "  ", "▁"]
    texts = ["".join(chance.choices(pieces, k=chance.randrange(1, 30))) for _ in range(3000)]
    distinct, found = Aligner(path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).chunks(texts)
    assert [";".join(distinct[n][0] for n in numbers) for numbers in found] == [row[4] for row in expected(texts)]
