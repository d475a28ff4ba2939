"""Near-duplicate documents: Jaccard join of word n-grams through a MinHash LSH forest.

Documents with the same set of n-grams collapse into one representative.
Each representative gets one key per tree of the forest: a prefix of that
tree's MinHash signature. The prefix begins at full depth and is shortened
until the forest finds the wanted share of pairs at the threshold. Equal keys
link documents into candidate groups, and every pair within a group is checked
on the exact n-gram sets, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.llm.common import bound_batches, join_rows, text_key
from bazaarspark.functions.components import connected_components
from bazaarspark.session import checkpointed

WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 12
RECALL = 0.995
BLOCK_GRAMS = 1_000_000


class _WordCodes(dict):
    """64-bit code of each word, remembered while it fits."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code


_CODES = _WordCodes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_grams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, in lower case; a shorter text is one run."""
    listed = (text or "").lower().split()
    if not listed:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_CODES.__getitem__, listed), np.uint64, len(listed))
    runs = max(1, len(codes) - words + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(min(words, len(codes))):
        total = (total + codes[k:k + runs]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(_mixed(total))


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest prefix at which a pair at the threshold shares one in some tree with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def _forest_keys(grams: np.ndarray, trees: int, length: int) -> np.ndarray:
    odd = np.random.default_rng(11).integers(1, 1 << 63, trees * length, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(trees * length, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 1024):
        least = np.minimum(least, (odd[:, None] * grams[None, at:at + 1024]).min(axis=1))
    keys = np.zeros(trees, np.uint64)
    for column in least.reshape(trees, length).T:
        keys = _mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _sketch(text: Column, words: int, trees: int, length: int) -> Column:
    """struct<content, grams, keys>: hash of the n-gram set, its size and the forest keys."""

    @F.arrow_udf("struct<content:binary,grams:int,keys:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            grams = word_grams(text, words)
            out.append({"content": xxhash.xxh3_128_digest(grams.tobytes()), "grams": len(grams),
                        "keys": _forest_keys(grams, trees, length)} if len(grams) else None)
        return pa.array(out, pa.struct([("content", pa.binary()), ("grams", pa.int32()), ("keys", pa.list_(pa.int64()))]))

    return sketch(text)


def _verifier(threshold: float):
    def verify(group: pa.Table) -> pa.Table:
        """Links between two blocks: per document the copies that it is linked to and the root of its group."""
        # Memory matters here: only narrow columns are sorted, and the n-grams are copied once.
        reps, sizes = group["rep"].to_numpy(), group["grams"].to_numpy()
        order = np.lexsort((reps, sizes))
        group = group.take(pa.array(order[np.concatenate([[True], np.diff(reps[order]) != 0])])).combine_chunks()
        reps, sizes, copies, side = (group[c].to_numpy() for c in ("rep", "grams", "copies", "side"))
        same = group["i"][0] == group["j"][0]
        flat = group["hashes"].combine_chunks().flatten().to_numpy()
        ids = np.searchsorted(np.unique(flat), flat).astype(np.int32)
        del group, flat
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        seen, links, root = np.zeros(ids.max() + 1, bool), np.zeros(len(reps), np.int64), list(range(len(reps)))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for a in range(len(reps)):
            # By ascending size, a document's partners end where the larger one can't be similar any more.
            end = int(np.searchsorted(sizes, sizes[a] / threshold + 1e-9, "right"))
            if end <= a + 1:
                continue
            seen[own := ids[bounds[a]:bounds[a + 1]]] = True
            shared = np.add.reduceat(seen[ids[bounds[a + 1]:bounds[end]]], bounds[a + 1:end] - bounds[a + 1], dtype=np.int64)
            seen[own] = False
            near = shared >= threshold * (sizes[a] + sizes[a + 1:end] - shared) - 1e-9
            if not same:
                near &= side[a + 1:end] != side[a]
            found = np.flatnonzero(near) + a + 1
            links[a] += copies[found].sum()
            links[found] += copies[a]
            for b in found.tolist():
                root[top(b)] = top(a)
        kept = np.flatnonzero(links)
        return pa.table({"a": pa.array(reps[kept]), "b": pa.array(reps[[top(x) for x in kept.tolist()]] if len(kept) else reps[:0]),
                         "links": pa.array(links[kept])})

    return verify


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                    threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """One row per document: its key, text_key, class_id, n_links and first.

    Two documents are linked if the Jaccard similarity of their word n-grams
    is at least ``threshold``; linked documents form a class. ``class_id`` is
    the smallest key of the class, ``n_links`` the number of documents linked
    to this one (copies included), ``first`` true for one row of each class,
    that with the smallest key. A document without words is a class of its own.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    length = prefix_length(threshold, trees, DEPTH, recall)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = checkpointed(texts.select("id", text_key().alias("text_key"), _sketch(F.col("text"), words, trees, length).alias("s"))
                             .select(F.monotonically_increasing_id().alias("row"), "id", "text_key", "s.*"))
    reps = checkpointed(rows.where("content is not null").groupBy("content")
                            .agg(F.min("row").alias("rep"), F.count("*").alias("copies"))
                            .join(rows.select(F.col("row").alias("rep"), "keys"), "rep"))
    keyed = reps.select("rep", F.posexplode("keys").alias("tree", "prefix"))
    shared = keyed.groupBy("tree", "prefix").agg(F.min("rep").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(keyed.join(shared, ["tree", "prefix"]).select(F.col("rep").alias("a"), "b"))

    members = (groups.join(reps.select(F.col("rep").alias("node"), "copies"), "node")
                     .join(rows.select(F.col("row").alias("node"), "id", "text_key", "grams"), "node"))
    blocks = groups.join(rows.select(F.col("row").alias("node"), "grams"), "node").groupBy("component").agg(
        F.ceil(F.sum("grams") / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = checkpointed(members.join(blocks, "component")
                                  .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([word_grams(x, words).view(np.int64) for x in texts.to_pylist()], pa.list_(pa.int64()))

    member = members.withColumnRenamed("id", "member_id").withColumnRenamed("text_key", "member_key")
    found = join_rows(texts.withColumn("text_key", text_key()), member,
                      F.col("id").eqNullSafe(F.col("member_id")) & (F.col("text_key") == F.col("member_key")))
    pairs = (found.select(F.col("node").alias("rep"), "component", "copies", "grams", "own", "blocks", hashes("text").alias("hashes"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("rep", "component", "copies", "grams", "hashes", F.col("own").alias("side"),
                          F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = checkpointed(pairs.groupBy("component", "i", "j").applyInArrow(_verifier(threshold), "a long, b long, links long"))
    classes = connected_components(links.select("a", "b"))

    per_rep = (reps.select("rep", "content", "copies")
                   .join(links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
                   .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
                   .select("content", F.coalesce("component", "rep").alias("class"),
                           (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    placed = checkpointed(rows.select("row", "id", "text_key", "content").join(per_rep, "content", "left")
                              .withColumn("class", F.coalesce("class", "row")))
    firsts = placed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
    return placed.join(firsts, "class").select(
        F.col("id").alias(key), "text_key", F.col("first.id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), (F.col("first.row") == F.col("row")).alias("first"))


def one_of_each(docs: DataFrame, classes: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are first in their class; of rows repeated in key and text, one stays."""
    kept = classes.groupBy(F.col(key).alias("_key"), F.col("text_key").alias("_text")).agg(
        F.max("first").alias("_first"), F.count("*").alias("_rows")).where("_first").drop("_first")
    marked = join_rows(docs, checkpointed(kept), docs[key].eqNullSafe(F.col("_key")) & (text_key(text) == F.col("_text")))
    once, again = marked.where("_rows = 1"), marked.where("_rows > 1").dropDuplicates(["_key", "_text"])
    return once.unionByName(again).select(*docs.columns)
