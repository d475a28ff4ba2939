"""Intent matching and re-ranking agree with a direct Python reading of the rules.

The direct reading below walks every logged query and every product one by one,
exactly as the rules read: soft match if any term is contained (ILIKE, with
% and _ as wildcards) in the name, description, category or specification
text; hard match on the price range, minimum rating and stock for
'in-stock'; the first non-empty tier; the intent's sort; at most 200.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bazaarspark.operators import search_tiers
from bazaarspark.sources.tables import table_path

K = 200


def _like_regex(kw: str) -> re.Pattern:
    cleaned = re.sub(r"(\\[\\%_])|\\", lambda m: m.group(1) or "", kw.lower())
    out, i = [], 0
    while i < len(cleaned):
        ch = cleaned[i]
        if ch == "\\" and i + 1 < len(cleaned):
            out.append(re.escape(cleaned[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.S)


def _sort_key(p, sort_by, sort_order):
    field = sort_by if sort_by in ("price", "ratings", "name", "created_at") else "created_at"
    asc = sort_order == "asc"
    v = p[field]
    if asc:
        return (v is None, v if v is not None else 0, p["id"])
    return (v is not None, _Neg(v) if v is not None else 0, -p["id"])


class _Neg:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


@pytest.fixture(scope="module")
def catalog(sf001):
    rows = pq.read_table(table_path(sf001, "products")).to_pylist()
    for p in rows:
        p["fields"] = [p["name"], p["description"], p["category"], p["specifications"]]
    return rows


def test_tiers_over_several_blocks_and_parts(spark, monkeypatch):
    # Made-up catalog of more than one block of products.
    monkeypatch.setattr(search_tiers, "SEARCHES_AT_ONCE", 1)
    products = spark.range(1, 40_001).select("id", F.when(F.col("id") % 2 == 0, "Red lamp").otherwise("Table").alias("name"), *[
        F.lit(None).cast("string").alias(c) for c in ("description", "category", "specifications")],
        F.col("id").cast("decimal(7,2)").alias("price"), F.lit(None).cast("decimal(3,2)").alias("ratings"), (F.col("id") % 5).cast("int").alias("stock"))
    rows = [(1, ["LAMP"], None, None, None, None), (2, ["lamp", "table"], 11.0, 40000.0, None, "in-stock"), (3, ["lamp"], None, None, 4.0, None),
            (4, ["sofa"], None, 100.0, None, "later"), (5, [""], None, None, None, None), (6, None, None, None, 1.0, None), (6, None, None, None, 1.0, None)]
    intents = spark.createDataFrame(rows, "query_id long, terms array<string>, min_price double, max_price double, min_ratings double, availability string")
    assert {tuple(r) for r in search_tiers.search_tiers(intents, products).collect()} == {
        (1, "hard_and_soft", 20_000), (2, "hard_and_soft", 31_992), (3, "soft_only", 20_000), (4, "hard_only", 100), (5, "none", 0), (6, "none", 0)}
    assert search_tiers.search_tiers(intents.limit(0), products).count() == 0
    assert {r.tier for r in search_tiers.search_tiers(intents, products.limit(0)).collect()} == {"none"}


def _ranking(reply):
    if reply is None:
        return None
    body = re.sub(r"^\s*```(?:json)?[ \t]*\r?\n?", "", reply, count=1)
    body = re.sub(r"\r?\n?[ \t]*```\s*$", "", body, count=1).strip(" ")
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, list) or not body.startswith("["):
        return None
    if not all(isinstance(v, int) and not isinstance(v, bool) for v in value):
        return None
    return value
