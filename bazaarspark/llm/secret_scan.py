"""Credentials in documents, told apart by how widely their values are copied.

Every text is scanned for credential patterns. The hashes of all values found
are counted over the corpus: a value that many owners and repositories wrote
independently, in documents that aren't copies of each other and in passages of
their own, is an example or a placeholder. Any other that looks random is
treated as live, also if a copied document or passage has spread it widely.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.llm.common import bound_batches, join_rows, text_key
from bazaarspark.llm.near_duplicates import near_duplicates
from bazaarspark.session import checkpointed

#: Patterns whose matches always count, with the group that holds the value and its least length.
BASE_KINDS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Patterns that are listed besides the base ones.
ADDED_KINDS = {
    "provider": (re.compile(r"(?:gh[pousr]_|sk[-_]|xox[abprs]-|AIza|glpat-)[A-Za-z0-9_-]{16,}"), 0, 20),
    "jwt": (re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 20),
    "url": (re.compile(r"[a-z]://[^\s:/@]+:([^\s:/@]+)@"), 1, 6),
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"), 0, 60),
}
KINDS = [*BASE_KINDS, *ADDED_KINDS]
#: A text without any of these (in lower case) has no match of the pattern.
_HINTS = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",), "jwt": ("eyj",), "url": ("://",),
          "provider": ("gh", "sk", "xox", "aiza", "glpat-"), "private_key": ("private key-----",)}
WIDELY_COPIED = 4
PLACEHOLDERS = re.compile(r"(?i)example|sample|dummy|change|your|x{4}|1234567")
#: Characters on each side of a match that tell passages apart.
AROUND = 40
SPAN = "struct<kind:int,start:int,end:int,value_at:int,value:long,before:long,after:long,random:boolean>"


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _passage(text: str) -> int:
    return _hash(" ".join(text.lower().split()))


def _spans(text: str) -> list[dict]:
    low, found, taken = text.lower(), [], []
    for number, kind in enumerate(KINDS):
        if kind in _HINTS and not any(hint in low for hint in _HINTS[kind]):
            continue
        pattern, group, least = (BASE_KINDS | ADDED_KINDS)[kind]
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) < least or kind in ADDED_KINDS and any(s < match.end() and match.start() < e for s, e in taken):
                continue
            taken.append(match.span())
            found.append({"kind": number, "start": match.start(), "end": match.end(), "value_at": match.start(group),
                          "value": _hash(value), "before": _passage(text[max(0, match.start() - AROUND):match.start()]),
                          "after": _passage(text[match.end():match.end() + AROUND]),
                          "random": len(set(value)) >= 8 and not PLACEHOLDERS.search(value)})
    return sorted(found, key=lambda x: (x["start"], x["kind"]))


def _listed(spans: str, keep: str) -> Column:
    """``kind:start:end`` of the spans for which ``keep`` holds, comma-joined in order."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform(filter({spans}, x -> {keep}), "
                  f"x -> concat(element_at(array({names}), x.kind + 1), ':', x.start, ':', x.end)), ',')")


def _examples(docs: DataFrame, spans: DataFrame, text: str, widely_copied: int) -> DataFrame:
    """The values that ``widely_copied`` owners, repositories, passages and classes of near duplicates have."""
    # Counted in steps, each of which sums within its task first: no value's rows meet in one place.
    seen = ["owner", "repository", "span.before", "span.after"]
    common = checkpointed(
        spans.select(F.col("span.value").alias("value"),
                     F.inline(F.array(*[F.struct(F.lit(i).alias("what"), F.xxhash64(x).alias("one")) for i, x in enumerate(seen)])))
             .distinct().groupBy("value", "what").agg(F.count("*").alias("n"))
             .groupBy("value").agg(F.min("n").alias("n")).where(F.col("n") >= widely_copied).select("value"))
    held = checkpointed(join_rows(spans.select("text_key", F.col("span.value").alias("held")), common, F.col("held") == F.col("value"))
                        .select("value", "text_key").distinct())
    wanted = checkpointed(held.select(F.col("text_key").alias("copy")).distinct())
    texts = join_rows(docs.select(F.col(text).alias("text")), wanted, text_key() == F.col("copy")).dropDuplicates(["copy"])
    classes = near_duplicates(texts, "copy").select(F.col("copy").alias("text_key"), "class_id")
    return checkpointed(held.join(classes, "text_key").select("value", "class_id").distinct()
                            .groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= widely_copied)
                            .select(F.col("value").alias("example")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", widely_copied: int = WIDELY_COPIED) -> DataFrame:
    """One row per document with its credentials.

    Columns: the key, text_key, n_assign, n_access, n_hex (matches of the
    three base patterns), base_sha256 (of their listed spans), spans (all
    spans as ``kind:start:end``), examples (those of them whose value is an
    example), n_live and live (value ranges that look live). An example is a
    value that at least ``widely_copied`` owners and repositories have, in as
    many passages and classes of near duplicates. A missing text is empty, a
    missing repository or owner counts as one of its own.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf(f"array<{SPAN}>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value_at", pa.int32()),
                          ("value", pa.int64()), ("before", pa.int64()), ("after", pa.int64()), ("random", pa.bool_())])
        return pa.array([_spans(x or "") for x in texts.to_pylist()], pa.list_(kind))

    rows = checkpointed(docs.select(F.col(key).alias("id"), F.col(repository).cast("string").alias("repository"),
                                    F.col(owner).cast("string").alias("owner"), text_key(text).alias("text_key"),
                                    scan(F.col(text)).alias("spans"))
                            .withColumn("row", F.monotonically_increasing_id()))
    spans = rows.where("size(spans) > 0").select("row", "repository", "owner", "text_key", F.explode("spans").alias("span"))
    judged = (join_rows(spans, _examples(docs, spans, text, widely_copied), F.col("span.value") == F.col("example"), "left")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "span.value_at", F.col("example").isNotNull().alias("example"),
                  (F.col("example").isNull() & F.col("span.random")).alias("live")))).alias("all")))
    none = F.expr("filter(array(named_struct('start', 0, 'kind', 0, 'end', 0, 'value_at', 0, 'example', false, 'live', false)), x -> false)")
    out = rows.drop("spans").join(judged, "row", "left").withColumn("all", F.coalesce("all", none))
    count = lambda number: F.expr(f"cast(size(filter(all, x -> x.kind = {number})) as long)")
    return out.select(
        F.col("id").alias(key), "text_key", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(_listed("all", f"x.kind < {len(BASE_KINDS)}"), 256).alias("base_sha256"), _listed("all", "true").alias("spans"),
        _listed("all", "x.example").alias("examples"),
        F.expr("cast(size(filter(all, x -> x.live)) as long)").alias("n_live"),
        F.expr("transform(filter(all, x -> x.live), x -> struct(x.value_at as start, x.end as end))").alias("live"))


def redact(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every live value replaced by ``mark``; ``n_chars`` follows, if there is one."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, ranges in zip(texts.to_pylist(), spans.to_pylist()):
            at = len(value or "")
            for r in sorted(ranges or (), key=lambda r: -r["end"]):
                if (end := min(r["end"], at)) > r["start"]:
                    value, at = value[:r["start"]] + mark + value[end:], r["start"]
            out.append(value)
        return pa.array(out, pa.string())

    live = checkpointed(secrets.where("n_live > 0").select(F.col(key).alias("_key"), F.col("text_key").alias("_text"),
                                                          F.col("live").alias("_live")).dropDuplicates(["_key", "_text"]))
    found = join_rows(docs, live, docs[key].eqNullSafe(F.col("_key")) & (text_key(text) == F.col("_text")), "left")
    out = found.withColumn(text, F.when(F.col("_live").isNotNull(), cut(F.col(text), F.col("_live"))).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_live").isNotNull(), F.length(text).cast(docs.schema["n_chars"].dataType))
                                         .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
