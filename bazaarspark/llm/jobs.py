"""Corpus jobs over the tables of a source folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarspark.llm.byte_pairs import encode_and_decode
from bazaarspark.llm.common import bound_batches, fold
from bazaarspark.llm.fingerprints import fingerprint_with_edits
from bazaarspark.llm.language_model import fit_bigrams, score_texts
from bazaarspark.llm.languages import fit_languages, identify_languages
from bazaarspark.llm.near_duplicates import near_duplicates
from bazaarspark.llm.neighbours import nearest_neighbours
from bazaarspark.llm.packing import pack_documents
from bazaarspark.llm.pieces import encode_and_check
from bazaarspark.llm.quality import fit_quality
from bazaarspark.llm.secret_scan import find_secrets
from bazaarspark.llm.text_statistics import measured
from bazaarspark.llm.token_alignment import align_tokens, weigh_links
from bazaarspark.llm.token_records import read_index, write_records
from bazaarspark.session import checkpointed, delete_at_exit, shared_work_dir


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of learning."""
    docs = documents(spark, source_dir).select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out of learning."""
    docs = checkpointed(measured(documents(spark, source_dir).select("doc_id", "text")).drop("text"))
    docs = docs.withColumn("held_out", fold("doc_id", 3) == 1)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return (docs.withColumn("score", model.score("statistics"))
                .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document, by five-word runs at similarity 0.8."""
    return near_duplicates(documents(spark, source_dir)).select("doc_id", "class_id", "n_links")


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, with their places and how many look live."""
    return find_secrets(documents(spark, source_dir)).drop("text_key", "live")


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as token pieces, packed into sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)


def token_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records, read them back and return each one's place and checksum."""
    path = shared_work_dir(spark, "token-records")
    write_records(documents(spark, source_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    delete_at_exit(spark, path)
    return read_index(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrase fingerprint of every document, compared with an edited copy and the next document."""
    return fingerprint_with_edits(documents(spark, source_dir))


def neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they spell its text again."""
    bound_batches(spark)
    coded = documents(spark, source_dir).select(
        "doc_id", encode_and_check(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.round_trip")


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out of learning."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    return score_texts(docs, fit_bigrams(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they give back."""
    bound_batches(spark)
    coded = documents(spark, source_dir).select(
        "doc_id", encode_and_decode(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def token_alignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how widespread their links are."""
    aligned = align_tokens(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    # The groups are only hashed here, so they needn't be stored.
    return weigh_links(checkpointed(aligned.withColumn("groups", F.sha2("groups", 256)))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_groups") > 0, F.col("groups")).otherwise("").alias("groups_sha256"))
