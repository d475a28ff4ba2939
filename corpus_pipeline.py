"""Clean a document corpus and pack it into training sequences.

Each stage takes (spark, docs, source_dir), works on all documents that the
stage before it kept, and returns documents again; the last returns packed
token pieces. ``run`` writes every stage's result as Parquet and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarspark.llm.common import bound_batches, fold
from bazaarspark.llm.jobs import documents, tokenizer_file
from bazaarspark.llm.languages import UNDETERMINED, fit_languages, language_of
from bazaarspark.llm.near_duplicates import near_duplicates, one_of_each
from bazaarspark.llm.packing import pack_documents
from bazaarspark.llm.quality import fit_quality
from bazaarspark.llm.secret_scan import find_secrets, redact
from bazaarspark.llm.text_statistics import measured
from bazaarspark.session import checkpointed

LEAST_LANGUAGE_SCORE = 0.5
LEAST_QUALITY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents written mostly in a language that the corpus labels."""
    bound_batches(spark)
    model = fit_languages(docs)
    found = docs.withColumn("_found", language_of(F.col("text"), model))
    return found.where((F.col("_found.language") != UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)).drop("_found")


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that the rules learnt from quality labels don't reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    learning = checkpointed(measured(docs.select("doc_id", "text")).drop("text"))
    model = fit_quality(learning.where(fold("doc_id", 3) != 1).join(labels, "doc_id"))
    return measured(docs).where(model.score("statistics") >= LEAST_QUALITY).drop("statistics")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return one_of_each(docs, near_duplicates(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials that look live."""
    return redact(docs, find_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("languages", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, source_dir))
    return docs
