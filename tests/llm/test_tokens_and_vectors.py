"""Token ids, packing, binary records, pieces and nearest neighbours, against the plain libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarspark.llm import tokens
from bazaarspark.llm.neighbours import hilbert_keys, nearest_neighbours
from bazaarspark.llm.packing import pack_documents, plan
from bazaarspark.llm.pieces import decode_pieces, encode_and_check, encode_pieces
from bazaarspark.llm.token_records import frame, read_index, read_tokens, unframe, write_records
from bazaarspark.llm.tokens import word_encoder

from .conftest import ODD_ROWS, sentence

SPACES = ["a  b   c ", " x", "a \n b", "a\n \n b\t", "ΣΑΣ, don't 12 x.", "हिन्दी भाषा", "<|endoftext|> a", "b  <|endoftext|>  c<|endoftext|>", "İstanbul"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_equals_the_whole_text(name):
    encoder = word_encoder(tokenizer_file(name))
    for text in SPACES + [t for _, t in ODD_ROWS]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(name, text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_the_library_and_few_words_are_kept(name, monkeypatch):
    # Made-up texts: dotted capitals become two characters in lower case, the second of which belongs to the mark behind it.
    texts = [*SPACES, None, "", "Aİ. İ, b", "One!!\nTwo.\n\nThree\t\nfour", "a²! e\u0301a é\u0301.", "\u00a0 x \u2028y"]
    monkeypatch.setattr(tokens, "WORDS_KEPT", 50)
    encoder = tokens.WordEncoder(tokenizer_file(name))
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts))] == [library_ids(name, t) for t in texts]
    for at in range(0, 2000, 20):
        encoder.encode_all(pa.array([" ".join(f"w{n}" for n in range(at, at + 20))]))
    assert len(encoder) < 150 and encoder.encode_all(pa.array([], pa.string())) == []


def test_packing_keeps_every_token_without_gaps(odd_docs, no_docs):
    rows = pack_documents(odd_docs, tokenizer_file("word_bpe_49k.json"), capacity=512).collect()
    ids = library_ids("word_bpe_49k.json", sentence(5, 30_000)) + [1]
    own = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece)
    assert [(r.start, r.length, r.ids_crc32) for r in own] == [
        (at, len(ids[at:at + 512]), zlib.crc32(np.array(ids[at:at + 512], "<u4").tobytes())) for at in range(0, len(ids), 512)]
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and {r.doc_id for r in rows} == {i for i, _ in ODD_ROWS}
    assert pack_documents(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_plan_places_all_pieces_near_the_bound():
    histogram = {n: 1 + n * 7 % 40 for n in range(1, 100)} | {100: 5}
    sequences = plan(histogram, capacity=100)
    placed: dict[int, int] = {}
    for inside, times in sequences:
        assert sum(length * n for length, n in inside.items()) <= 100
        for length, n in inside.items():
            placed[length] = placed.get(length, 0) + n * times
    bound = -(-sum(length * n for length, n in histogram.items()) // 100)
    assert placed == histogram and sum(times for _, times in sequences) <= bound * 1.02 + 1


def test_plan_needs_fewer_sequences_than_best_fit_for_awkward_lengths():
    # Full sequences are 51 + 26 + 23 and 27 + 27 + 23 + 23; best-fit begins with 51 + 27.
    sequences = plan({51: 600, 27: 600, 26: 600, 23: 1200}, capacity=100)
    assert sum(times for _, times in sequences) == 900


def test_records_round_trip_and_damage_is_noticed(spark, odd_docs, no_docs, tmp_path):
    name = "byte_bpe_50k.json"
    write_records(odd_docs, f"{tmp_path}/records", tokenizer_file(name))
    index = read_index(spark, f"{tmp_path}/records")
    want = sorted(((i, library_ids(name, t) + [0]) for i, t in ODD_ROWS), key=str)
    assert sorted(((r.id, r.tokens) for r in read_tokens(spark, f"{tmp_path}/records").collect()), key=str) == want
    rows = sorted(index.collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.id or 0 for r in rows] == sorted(i or 0 for i, _ in ODD_ROWS)
    assert read_tokens(spark, f"{tmp_path}/records", index.where("id = 7")).count() == 1
    record = bytearray(frame(3, np.array([1, 70000], "<u4").tobytes()))
    assert unframe(memoryview(record))[1].tolist() == [1, 70000]
    record[25] ^= 1
    with pytest.raises(ValueError):
        unframe(memoryview(record))
    write_records(no_docs, f"{tmp_path}/none", tokenizer_file(name))
    assert read_index(spark, f"{tmp_path}/none").count() == 0


def test_pieces_equal_the_library_and_spell_the_text(spark, odd_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(t,) for t in SPACES], "text string"))
    coded = docs.withColumn("ids", encode_pieces(F.col("text"), path)).withColumn("again", decode_pieces(F.col("ids"), path))
    for r in coded.withColumn("both", encode_and_check(F.col("text"), path)).collect():
        assert r.ids == library.encode(r.text or "") and r.again == (r.text or "")
        assert r.both.ids == r.ids and r.both.round_trip


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert sorted(keys.tolist()) == list(range(512)) and (steps == 1).all()


def test_neighbours_reach_the_recall_with_odd_vectors(spark):
    random = np.random.default_rng(2)
    points = random.normal(size=(3000, 16)).round(3)
    points[100:400] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    # Made-up damage: missing, zero, short and non-finite vectors, a missing id.
    rows += [(3000, None), (3100, [0.0] * 16), (3200, [1.0]), (3300, [float("nan")] * 16), (3400, [None] * 16), (None, points[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit(1)).withColumn("v", F.lit("x"))
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for q, got in found.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found) and found[0] == list(range(100, 110))
    assert nearest_neighbours(vectors.where("vec_id > 2999"), F.lit(True)).count() == 0
