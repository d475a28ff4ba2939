"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed word by word into the shortest phrases that it hasn't had
before, as a compressor would. The minimum hashes of the phrase set are the
fingerprint, and the share of equal minima estimates how many phrases two
texts have in common: how well one would compress given the other.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.llm.common import input_partitions, map_batches

HASHES = 128
LONG_WORD = 24
_ODD = (np.random.default_rng(3).integers(1, 1 << 62, HASHES, np.uint64) << np.uint64(1)) | np.uint64(1)
_MASK = (1 << 64) - 1


class _Codes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code


_CODES = _Codes()


def phrases(text: str) -> set[int]:
    """Hashes of the text's phrases. Words over LONG_WORD characters, as in scripts without spaces, are cut in pairs."""
    words = text.split()
    if words and max(map(len, words)) > LONG_WORD:
        words = [part for word in words for part in
                 ([word] if len(word) <= LONG_WORD else (word[i:i + 2] for i in range(0, len(word), 2)))]
    seen, phrase = set(), 0
    for code in map(_CODES.__getitem__, words):
        phrase = (phrase * 0x9E3779B97F4A7C15 + code) & _MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def signature(text: str) -> np.ndarray:
    """The minimum hashes of a text's phrases, 16 bits of each."""
    found = phrases(text)
    values = np.fromiter(found, np.uint64, len(found))
    values ^= values >> np.uint64(29)
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 1024):
        least = np.minimum(least, (_ODD[:, None] * values[None, at:at + 1024]).min(axis=1))
    least = (least ^ (least >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (least >> np.uint64(48)).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def fingerprint_text(value: np.ndarray) -> str:
    return base64.b64encode(value.tobytes()).decode()


def in_order_with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (run, guest, id, text), sorted within partitions, in which each document's next follows it.

    Ids are cut into runs of similar length; each run ends with a guest, the
    first document of the next run (after the last run: of the first).
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("place"))
    # Runs are cut by rounded ids, which only decide where a run ends.
    rows = rows.withColumn("order", F.col("place").cast("double"))
    parts = input_partitions(docs)
    cuts = sorted(set(rows.approxQuantile("order", [i / (2 * parts) for i in range(1, 2 * parts)], 0.002)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="order", outputCol="run").transform(rows)
    # One row per run goes through this window.
    firsts = rows.groupBy("run").agg(F.min("place").alias("place"))
    turn = Window.orderBy("run")
    firsts = firsts.select("place", F.coalesce(F.lag("run").over(turn), F.max("run").over(turn.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    return (rows.join(F.broadcast(firsts), "place", "left")
                .select("id", "text", "place", F.explode(F.expr(
                    "if(before is null, array(struct(run, false as guest)), array(struct(run, false as guest), struct(before as run, true as guest)))")).alias("to"))
                .select("to.run", "to.guest", "place", "id", "text")
                .repartition(parts, "run").sortWithinPartitions("run", "guest", "place", "text").drop("place"))


def fingerprint_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, compared with an edited copy and with the next document.

    The edited copy has its last half replaced by as many characters from the
    start of the next document by ascending key (after the last: the first).
    Columns: key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. Missing texts are empty; all texts without words
    share one fingerprint. Missing keys come first, ties go by text.
    """

    def compare(batches):
        last = None
        for batch in batches:
            out = []
            for run, guest, number, value in zip(*(batch[c].to_pylist() for c in ("run", "guest", "id", "text"))):
                here = (run, number, value, signature(value))
                if last and last[0] == run:
                    _, own, whole, print_ = last
                    half = len(whole) // 2
                    edited = whole[:len(whole) - half] + value[:half]
                    changed = signature(edited)
                    out.append((own, len(whole), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), fingerprint_text(print_),
                                fingerprint_text(changed), likeness(print_, changed), likeness(print_, here[3])))
                last = None if guest else here
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))],
                    [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return map_batches(in_order_with_next(docs, key, text), compare, f"`{key}` long, n_chars long, edited_sha256 string, "
                       "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
