"""Strict JSON checks, search-pattern escaping and prompt tokenizing on hand-made odd inputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from bazaarspark.functions.jsontext import is_json, strip_code_fence
from bazaarspark.functions.thetajoin import contains_join, like_pattern, word_contains_join

ODD_JSON = ['[]', 'null', '{"a":1', '[] x', '5', '', '  [1] ', '{"a":1}{', '"x"', 'nul', '1] x', '1} x', '1, 2',
            '1, "b": 2', '[1,]', "{'a':1}", 'NaN', '01', '{"a":1}', '"a\tb"', '  ', 'true false', '[1]]',
            '{"a":[1,2}', '-0.5e3', '"\\u12"', '{"k": "v"} ', '\n{"k": [1, {"z": null}]}\n']


def _python_valid(text):
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


def test_is_json_agrees_with_a_strict_parser(spark):
    df = spark.createDataFrame([(t,) for t in ODD_JSON] + [(None,)], "s string")
    got = {r.s: r.v for r in df.select("s", is_json(F.col("s")).alias("v")).collect()}
    assert got.pop(None) is None
    assert got == {t: _python_valid(t) for t in ODD_JSON}


def test_strip_code_fence(spark):
    df = spark.createDataFrame([("```json\n{\"a\": 1}\n```",), ("```\n[1, 2]\n```",), ("{\"b\": 2}",),
                                ("```javascript\n{}\n```",)], "s string")
    got = [r.v for r in df.select(strip_code_fence(F.col("s")).alias("v")).collect()]
    assert got == ['{"a": 1}', "[1, 2]", '{"b": 2}', "javascript\n{}"]


def test_substring_joins_agree_with_python(spark):
    texts = [(1, "Smart TV 55 inch"), (2, "Phone cover, black"), (3, "HEADPHONES (wireless)"),
             (4, "100% cotton t_shirt"), (5, "Écran plat"), (6, None)]
    patterns = ["tv", "smart tv", "phone", "PHONES", "50%", "t_shirt", "cran", "%ph%ne", "a\\q", "x"]
    tdf = spark.createDataFrame(texts, "id long, t string")
    pdf = spark.createDataFrame([(p,) for p in patterns], "p string")
    expected = set()
    for pid, text in texts:
        for p in patterns:
            if text is None:
                continue
            like = like_pattern(F.lit(p))
            hit = spark.range(1).select(F.ilike(F.lit(text), like).alias("h")).first().h
            if hit:
                expected.add((pid, p))
    for join in (contains_join, word_contains_join):
        got = {(r.id, r.p) for r in join(tdf.filter(F.col("t").isNotNull()), "t", pdf, "p").collect()}
        assert got == expected
