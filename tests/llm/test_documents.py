"""Language, quality, secrets, near duplicates, fingerprints and scores of small made-up documents."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarspark.llm.fingerprints import fingerprint_with_edits
from bazaarspark.llm.language_model import LogFrequencyFilter, fit_bigrams, score_texts
from bazaarspark.llm.languages import fit_languages, identify_languages
from bazaarspark.llm.near_duplicates import near_duplicates, one_of_each, prefix_length
from bazaarspark.llm.quality import fit_quality
from bazaarspark.llm.secret_scan import find_secrets, redact
from bazaarspark.llm.text_statistics import measured
from bazaarspark.session import checkpoint_dir

from .conftest import ODD_ROWS, documents, sentence


def test_languages_on_held_out_and_odd_texts(spark, odd_docs, no_docs):
    english, german = "the house and the garden were there with them", "das Haus und der Garten waren dort mit ihnen"
    learnt = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("unlabelled", None)], "text string, lang string")
    model = fit_languages(learnt)
    asked = spark.createDataFrame([("there were the and",), ("der Garten und das",), ("12 34 !!",), (None,), ("",)], "text string")
    found = [(r.lang_pred, r.score) for r in identify_languages(asked, model).collect()]
    assert [f[0] for f in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found) and found[2][1] == 0
    assert identify_languages(odd_docs, model).count() == len(ODD_ROWS)
    nothing = fit_languages(no_docs.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in identify_languages(asked, nothing).collect()} == {"und"}


def test_quality_rules_find_junk_that_was_held_out(spark, odd_docs, no_docs):
    junk = lambda i: f"$$ {i} %% " * 40
    rows = [(i, sentence(i) if i % 2 else junk(i), i % 2) for i in range(200)]
    docs = measured(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = fit_quality(docs.where("doc_id < 150"))
    scored = docs.where("doc_id >= 150").select("label", model.score("statistics").alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.label) for r in scored)
    odd = measured(odd_docs).select(model.score("statistics").alias("p")).collect()
    assert len(odd) == len(ODD_ROWS) and all(0 <= r.p <= 1 for r in odd)
    constant = fit_quality(measured(no_docs).withColumn("label", F.lit(1)))
    assert measured(odd_docs).select(constant.score("statistics").alias("p")).distinct().count() == 1


def test_secrets_are_listed_judged_and_redacted(spark, odd_docs, no_docs):
    # Made-up credentials: one of a single owner, one that every owner wrote in a text of its own.
    own, copied = "q7Rz81LmXw02", "k3Jd92PsTv44"
    rows = [(i, f"{i:03} token = {copied} here {i}") for i in range(9)] + [(20, f'é "password": "{own}"'), (21, "secret: short"), (22, "a" * 32)]
    docs = documents(spark, rows).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 5))
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert found[0].spans == "assign:4:24" and found[0].n_live == 0
    assert found[20].spans == "assign:3:27" and found[20].n_live == 1
    assert found[20].base_sha256 == hashlib.sha256(b"assign:3:27").hexdigest()
    assert found[21].spans == "" and found[22].n_hex == 1
    texts = {r.doc_id: r.text for r in redact(docs, find_secrets(docs)).collect()}
    assert own not in texts[20] and texts[20].endswith('[REDACTED]"') and copied in texts[0]
    assert find_secrets(odd_docs).count() == len(ODD_ROWS) and find_secrets(no_docs).count() == 0
    assert redact(odd_docs, find_secrets(odd_docs)).columns == odd_docs.columns


def test_copies_of_a_document_or_passage_do_not_make_an_example(spark):
    # Made-up credentials: in exact copies, in near copies, in a passage that different texts share, and a real example.
    exact, near, passage, example = (f"ghp_{x * 3}" for x in ("aB3dE6gH9", "kL2mN5pQ8", "rS1tU4vW7", "xY6zA9bC2"))
    around = sentence(3, 12)
    rows = [(i, f"{sentence(1)} {exact} {sentence(2)}") for i in range(8)]
    rows += [(10 + i, f"{sentence(4, 200)} odd{i} {near} own{i} {sentence(5, 200)}") for i in range(8)]
    rows += [(20 + i, f"{sentence(20 + i)} {around} {passage} {around} {sentence(40 + i)}") for i in range(8)]
    rows += [(30 + i, f"{sentence(60 + i)} {example} {sentence(80 + i)}") for i in range(8)]
    docs = documents(spark, rows).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 10))
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert all(r.spans.startswith("provider:") for r in found.values())
    assert all((r.n_live, r.examples) == ((1, "") if i < 30 else (0, r.spans)) for i, r in found.items())
    texts = " ".join(r.text for r in redact(docs, find_secrets(docs)).collect())
    assert not any(x in texts for x in (exact, near, passage)) and example in texts


def _brute_force(rows, threshold=0.8):
    grams = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else frozenset() for _, t in rows]
    near = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= threshold
    return [sum(near(a, b) for j, b in enumerate(grams) if j != i) for i, a in enumerate(grams)]


def test_near_duplicates_equal_brute_force(spark, no_docs):
    rows = list(ODD_ROWS)
    for i in range(30):
        words = sentence(100 + i // 6, 150).split()
        words[10 * (i % 6)] = f"changed{i % 6}"
        rows.append((100 + i, " ".join(words)))
    docs = documents(spark, rows)
    found = near_duplicates(docs)
    assert Counter((r.doc_id, r.n_links) for r in found.collect()) == Counter((i, n) for (i, _), n in zip(rows, _brute_force(rows)))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert all(classes[100 + i] == 100 + i // 6 * 6 for i in range(30))
    kept = one_of_each(docs, found)
    assert kept.columns == docs.columns and kept.where("doc_id >= 100").count() == 5 and kept.where("doc_id = 1").count() == 1
    assert near_duplicates(no_docs).count() == 0


def test_prefixes_shorten_until_the_recall_is_reached():
    assert prefix_length(0.8, trees=24, recall=0.995) == 7
    assert prefix_length(0.8, trees=4, recall=0.995) < prefix_length(0.95, trees=4, recall=0.995)


def test_fingerprints_compare_edits_and_next(spark, odd_docs, no_docs):
    texts = [sentence(i, 200) for i in range(40)]
    rows = {r.doc_id: r for r in fingerprint_with_edits(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[(i + 1) % 40]
        assert rows[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert rows[i].n_chars == len(text) and 0 <= rows[i].near_next <= 1
    assert sum(r.near_edited > r.near_next for r in rows.values()) >= 38
    odd = fingerprint_with_edits(odd_docs).collect()
    assert len(odd) == len(ODD_ROWS) and len({r.fingerprint for r in odd if r.doc_id in (2, 3, 4)}) == 1
    assert fingerprint_with_edits(no_docs).count() == 0


def test_scores_equal_counting_by_hand(spark, odd_docs, no_docs):
    training = documents(spark, ODD_ROWS[:6])
    count = Counter(t for _, text in ODD_ROWS[:6] for t in (text or "").lower().split() + ["<end>"])
    total, unseen = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    model = fit_bigrams(training)
    want = Counter()
    for i, text in ODD_ROWS:
        tokens = (text or "").lower().split() + ["<end>"]
        base = sum(math.log10((count[t] + 0.5) / unseen) for t in tokens)
        want[i, len(tokens), sum(count[t] > 0 for t in tokens), total, round(base, 6)] += 1
    rows = score_texts(odd_docs, model).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)
    assert score_texts(no_docs, model).count() == 0 and score_texts(odd_docs, fit_bigrams(no_docs)).count() == len(ODD_ROWS)


def test_pairs_of_rare_words_count_wherever_they_are_looked_up(spark):
    rows = [(1, sentence(1, 30_000)), (2, "zig zag"), (3, "zig zag")]
    docs = documents(spark, rows)
    count, pairs = Counter(), Counter()
    for _, text in rows:
        tokens = ["<end>", *text.split(), "<end>"]
        count.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
    unseen = sum(count.values()) + 0.5 * (len(count) + 1)
    read = {p: 2 * 1.2 ** math.floor(math.log(n / 2) / math.log(1.2) + 1e-9) - 0.75 for p, n in pairs.items() if n > 1}
    left = {w: 1 - sum(n for p, n in read.items() if p[0] == w) / count[w] for w in count}
    want = sum(math.log10((count[b] + 0.5) / unseen * left[a] + read.get((a, b), 0) / count[a])
               for a, b in [("<end>", "zig"), ("zig", "zag"), ("zag", "<end>")])
    for frequent, most in ((1 << 19, 1 << 26), (4, 1 << 26), (4, 0)):
        found = {r.doc_id: r for r in score_texts(docs, fit_bigrams(docs, frequent=frequent), broadcast_bytes=most).collect()}
        assert found[2].score == pytest.approx(want) and found[2].score > found[2].base_score + 5


def test_a_divided_filter_gives_the_same_scores_and_leaves_little_on_disk(spark):
    texts = [sentence(n, 2000) for n in range(40)]
    docs = documents(spark, [*enumerate(texts), (None, None), (3, "")])
    model, folder = fit_bigrams(docs), Path(checkpoint_dir(spark).removeprefix("file:"))

    def stored():
        return sum(p.stat().st_size for p in folder.rglob("*.parquet"))

    def scores(**limits):
        return sorted((r.doc_id is None, r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in score_texts(docs, model, **limits).collect())

    whole, before = scores(), stored()
    assert scores(broadcast_bytes=0) == whole
    assert stored() - before < sum(map(len, texts)) / 4


def test_filter_counts_stay_within_a_level():
    counts = np.array([1, 2, 7, 100, 12345])
    held = LogFrequencyFilter(np.arange(5), counts, bits=16)
    read = held.counts(np.arange(5))
    assert (read <= counts * 1.2 + 1e-9).all() and (read >= counts / 1.2 - 1e-9).all()
    assert (held.counts(np.arange(1000, 2000)) > 0).mean() < 0.05


@pytest.fixture(autouse=True)
def _few_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_the_next_document_follows_by_exact_ids(spark):
    # As rounded numbers these ids are all equal.
    ids = [(1 << 60) + n for n in range(6)]
    docs = spark.createDataFrame([(i, f"{'zyxwvu'[n]} " * (4 + n)) for n, i in enumerate(ids)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r.edited_sha256 for r in fingerprint_with_edits(docs).collect()}
    for own, following in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[own]) // 2
        edited = texts[own][:len(texts[own]) - half] + texts[following][:half]
        assert found[own] == hashlib.sha256(edited.encode()).hexdigest()
