"""Statistics of whole texts that tell prose from junk.

They stand apart from the model that uses them, so that Python workers which
measure texts need not load the machine-learning library.
"""

from __future__ import annotations

import operator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.llm.common import bound_batches

STATISTICS = ("characters", "word_length", "distinct_words", "repeated_next", "distinct_lines", "line_length",
              "upper_case", "digits", "marks", "symbols", "wordless")


def _statistics(text: str) -> list[float]:
    words, lines, raw = text.split(), text.split("\n"), text.encode("utf-8", "surrogatepass")
    n, size = max(len(words), 1), max(len(raw), 1)
    without = lambda drop: (len(raw) - len(raw.translate(None, drop))) / size
    return [float(len(text)), sum(map(len, words)) / n, len(set(words)) / n,
            sum(map(operator.eq, words, words[1:])) / n, len(set(lines)) / len(lines), len(text) / len(lines),
            without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without(b"0123456789"), without(b".,;:!?"),
            without(b"#$%&*+/<=>@[\\]^_`{|}~\"'()-"), (n - sum(map(str.isalpha, (w[:1] for w in words)))) / n]


def text_statistics(text: Column) -> Column:
    """The numbers named in STATISTICS, of the whole text; a missing text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([_statistics(x or "") for x in texts.to_pylist()], pa.list_(pa.float64()))

    return measure(text)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``statistics``."""
    bound_batches(docs.sparkSession)
    return docs.withColumn("statistics", text_statistics(F.col(text)))
