"""Positions and top-k lists agree with a plain sort, with ties, NULLs and a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position, position_within, top_k, top_k_per_key


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Key 0 holds a third of all rows; some scores are NULL and many tie.
        key = 0 if i % 3 == 0 else rnd.randint(1, 40)
        score = None if i % 17 == 0 else rnd.randint(0, 9)
        rows.append((i, key, score))
    return rows


def _pg_desc(score):
    # Descending with NULLs first, as the shop's database sorts.
    return (0, 0) if score is None else (1, -score)


def test_global_position_matches_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, score int")
    got = {r.id: r.position for r in global_position(df, [F.col("score").desc_nulls_first(), F.col("id").asc()])
           .collect()}
    expected = sorted(rows, key=lambda r: (_pg_desc(r[2]), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_global_position_total_and_empty(spark):
    df = spark.createDataFrame([(i,) for i in range(25)], "id long")
    out = global_position(df, [F.col("id").asc()], total="total").collect()
    assert {r.total for r in out} == {25}
    empty = spark.createDataFrame([], "id long")
    assert global_position(empty, [F.col("id").asc()]).count() == 0


def test_position_within_matches_per_key_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, score int")
    got = {r.id: r.position for r in position_within(df, ["k"], [F.col("score").desc_nulls_first(),
                                                                  F.col("id").asc()]).collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == key], key=lambda r: (_pg_desc(r[2]), r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(group)})
    assert got == expected


def test_position_within_null_key_is_a_group(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5)], "id long, k long")
    got = {r.id: r.position for r in position_within(df, ["k"], [F.col("id").asc()]).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_top_k_per_key_and_top_k(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, score int")
    got = {(r.k, r.position): r.id for r in top_k_per_key(df, ["k"], [F.col("score").desc_nulls_first(),
                                                                       F.col("id").asc()], 3).collect()}
    for key in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == key], key=lambda r: (_pg_desc(r[2]), r[0]))[:3]
        for i, r in enumerate(group):
            assert got[(key, i + 1)] == r[0]
    head = [r.id for r in top_k(df, [F.col("score").desc_nulls_first(), F.col("id").asc()], 5)
            .orderBy("position").collect()]
    assert head == [r[0] for r in sorted(rows, key=lambda r: (_pg_desc(r[2]), r[0]))[:5]]
