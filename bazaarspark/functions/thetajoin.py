"""Joins on a condition with no equality to hash on: substring and range matches.

Such a join must test every pair of the two sides. The smaller side (a set
of search patterns or condition sets) is first reduced to distinct rows and
its row count is measured. When it is small it is broadcast and each task
scans its slice of the large side against all of it. Otherwise a grid join
spreads the work: large-side rows are hashed into ``B`` buckets and copied
once per chunk, small-side rows are hashed into ``C`` chunks and copied once
per bucket, and an equi-join on (chunk, bucket) gives each task ``1/(B*C)``
of the comparisons, so no task holds either side whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 50_000


def theta_join(large: DataFrame, small: DataFrame, cond: Column,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS, buckets: int | None = None) -> DataFrame:
    """Inner join of ``large`` and ``small`` on ``cond``, broadcasting ``small`` only under a measured bound."""
    n_small = small.count()
    if n_small <= max_broadcast_rows:
        return large.join(F.broadcast(small), cond)
    chunks = math.ceil(n_small / max_broadcast_rows)
    b = buckets or int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_side = (large.withColumn("_bucket", F.pmod(F.xxhash64(*large.columns), F.lit(b)))
                       .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    small_side = (small.withColumn("_chunk", F.pmod(F.xxhash64(*small.columns), F.lit(chunks)))
                       .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(b - 1)))))
    return (large_side.join(small_side, ["_chunk", "_bucket"]).filter(cond)
                      .drop("_chunk", "_bucket"))


def like_pattern(col: Column) -> Column:
    """``%value%`` for ILIKE, keeping ``%`` and ``_`` as wildcards.

    A backslash before an ordinary character is dropped (Spark rejects such
    an escape) and a trailing lone backslash is removed.
    """
    cleaned = F.regexp_replace(col, r"(\\[\\%_])|\\", "$1")
    return F.concat(F.lit("%"), cleaned, F.lit("%"))


def contains_join(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """All (texts row, pattern) pairs where the text contains the pattern, ignoring case.

    Same result as ``text ILIKE '%pattern%'`` with ``%`` and ``_`` kept as
    wildcards, but each text and pattern is lower-cased once, and patterns
    without wildcards use a plain substring test instead of a per-pair
    pattern compile. Returns the columns of ``texts`` other than
    ``text_col`` plus ``pattern_col``.
    """
    pats = (patterns.select(pattern_col)
                    .filter(F.col(pattern_col).isNotNull() & (F.col(pattern_col) != "")).distinct()
                    .withColumn("_lp", F.lower(pattern_col))
                    .withColumn("_wild", F.col(pattern_col).rlike(r"[%_\\]"))
                    .withColumn("_like", like_pattern(F.col("_lp"))))
    keep = [c for c in texts.columns if c != text_col]
    lowered = texts.withColumn("_lt", F.lower(text_col)).drop(text_col)
    cond = F.when(F.col("_wild"), F.like(F.col("_lt"), F.col("_like"))).otherwise(
        F.contains(F.col("_lt"), F.col("_lp")))
    joined = theta_join(lowered, pats, cond, max_broadcast_rows)
    return joined.select(*keep, pattern_col)


def word_contains_join(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``contains_join`` that compares most patterns with words instead of whole texts.

    A pattern made only of ASCII letters and digits can occur in a text only
    inside a maximal run of such characters. Those patterns are therefore
    matched against the distinct runs of all texts (a vocabulary of short
    strings) and joined back to the texts holding each run by equality;
    only the remaining patterns (with spaces, punctuation, wildcards or other
    scripts) are tested against whole texts. The result is the same pairs.
    """
    keep = [c for c in texts.columns if c != text_col]
    pats = (patterns.select(pattern_col)
                    .filter(F.col(pattern_col).isNotNull() & (F.col(pattern_col) != "")).distinct()
                    .withColumn("_lp", F.lower(pattern_col)))
    simple = F.col("_lp").rlike("^[a-z0-9]+$")
    runs = (texts.select(*keep, F.explode(F.split(F.lower(text_col), "[^a-z0-9]+")).alias("_run"))
                 .filter(F.col("_run") != "").distinct())
    vocabulary = runs.select("_run").distinct()
    word_pats = pats.filter(simple).select(pattern_col, "_lp")
    run_hits = theta_join(vocabulary, word_pats, F.contains(F.col("_run"), F.col("_lp")), max_broadcast_rows)
    by_word = runs.join(run_hits.select("_run", pattern_col), "_run").select(*keep, pattern_col)
    by_text = contains_join(texts, text_col, pats.filter(~simple).select(pattern_col), pattern_col,
                            max_broadcast_rows)
    return by_word.unionByName(by_text).distinct()
