"""Nearest neighbours by several shifted Hilbert orderings of projected vectors.

Vectors are projected onto random directions, shifted, and put in the order of
a Hilbert curve; near vectors tend to lie near each other in at least one of
several such orders. Spark sorts each order by range, cuts it into blocks, and
compares every query with the blocks around its own. How far to look is
measured: the exact neighbours of a few sampled queries tell the distance along
the curves within which the wanted share of neighbours lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.llm.common import map_batches
from bazaarspark.session import checkpointed

CURVES, DIMENSIONS, BITS = 16, 12, 4
BLOCK = 1024
SAMPLED_QUERIES = 100
RECALL = 0.97


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers below 2**bits."""
    axes = list(cells.astype(np.uint64).T.copy())
    for bit in range(bits - 1, 0, -1):
        q, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in range(len(axes)):
            turned = (axes[i] & q) > 0
            swapped = np.where(turned, np.uint64(0), (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swapped)
            axes[i] = axes[i] ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips = np.where((axes[-1] & np.uint64(1 << bit)) > 0, flips ^ np.uint64((1 << bit) - 1), flips)
    key = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << np.uint64(1)) | (((axis ^ flips) >> np.uint64(bit)) & np.uint64(1))
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _curve_keys(vector: Column, size: int, curves: int) -> Column:
    """array<long>: the key of a unit vector on each curve."""

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        points, random = _matrix(vectors), np.random.default_rng(5)
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
        out = []
        for _ in range(curves):
            wide = min(DIMENSIONS, size)
            directions, shift = np.linalg.qr(random.normal(size=(size, size)))[0][:, :wide], random.uniform(-0.15, 0.15, wide)
            # Three deviations of a random unit vector's components span the cells.
            cells = ((points @ directions) * np.sqrt(size) / 3 + 1) / 2 + shift
            out.append(hilbert_keys(np.clip(cells * (1 << BITS), 0, (1 << BITS) - 1), BITS).astype(np.int64))
        return pa.array(list(np.stack(out, axis=1)), pa.list_(pa.int64()))

    return keys(vector)


def _nearest(queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int, own: np.ndarray):
    """(query row, point row, distance) of each query's k nearest points with another id; ties to smaller ids."""
    for q, query in enumerate(queries):
        distance = np.sqrt(((points - query) ** 2).sum(axis=1))
        distance[ids == own[q]] = np.inf
        edge = np.partition(distance, min(k, len(distance)) - 1)[min(k, len(distance)) - 1]
        near = np.flatnonzero((distance <= edge) & np.isfinite(distance))
        for p in near[np.lexsort((ids[near], distance[near]))][:k]:
            yield q, p, distance[p]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", curves: int = CURVES, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each row where ``is_query`` holds.

    Nearness is Euclidean distance in double precision; ties go to the smaller
    id. Rows without id or vector, with null or non-finite components, with
    only zeros, or of another size than most take no part; of rows repeated
    in id and vector one counts. Of equal vectors the k + 1 smallest ids are
    searched, which is all that can be among the nearest.
    """
    spark = vectors.sparkSession
    good = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("query"))
                   .where("id is not null and v is not null and exists(v, x -> x != 0) and "
                          "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))").dropDuplicates(["id", "v"]))
    sizes = good.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("v") == sizes["size"])
    searched = good.withColumn("copy", F.row_number().over(Window.partitionBy(F.xxhash64("v"), "v").orderBy("id"))).where(f"copy <= {k + 1}")
    points = checkpointed(searched.select("id", "v", "copy", _curve_keys(F.col("v"), sizes["size"], curves).alias("keys")))
    # A query stands where the first of its copies does.
    seats = points.where("copy = 1").select("v", F.col("id").alias("seat"))
    queries = checkpointed(good.where("query").select("id", "v").join(seats, "v"))

    # Positions: numbers within sorted partitions, plus the rows of the partitions before.
    order = checkpointed(points.select("id", F.posexplode("keys").alias("curve", "at"))
                               .repartitionByRange("curve", "at", "id").sortWithinPartitions("curve", "at", "id")
                               .withColumn("n", F.monotonically_increasing_id()))
    part = F.shiftright("n", 33)
    starts = (order.groupBy("curve", part.alias("part")).agg(F.min("n").alias("first"), F.count("*").alias("rows"))
                   .withColumn("before", F.coalesce(F.sum("rows").over(
                       Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    placed = checkpointed(order.withColumn("part", part).join(F.broadcast(starts), ["curve", "part"])
                               .select("id", "curve", (F.col("n") - F.col("first") + F.col("before")).alias("position")))
    blocks = placed.withColumn("block", F.floor(F.col("position") / BLOCK))
    ends = placed.groupBy("curve").agg(F.floor(F.max("position") / BLOCK).alias("last"))
    reach = _reach(queries, points, placed, k, recall)
    homes = queries.select("id", "seat").join(blocks.select(F.col("id").alias("seat"), "curve", "block"), "seat")
    asked = (homes.join(F.broadcast(ends), "curve")
                  .select("id", "curve", F.explode(F.sequence(
                      F.greatest(F.lit(0).cast("long"), F.col("block") - reach), F.least("last", F.col("block") + reach))).alias("block"))
                  .join(queries.select("id", "v"), "id"))
    offered = blocks.select("id", F.col("curve").alias("on_curve"), F.col("block").alias("in_block")).join(points.select("id", "v"), "id")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            own, ids = left["id"].to_numpy(), right["id"].to_numpy()
            out = [(int(own[q]), int(ids[p]), float(d)) for q, p, d in _nearest(_matrix(left["v"]), ids, _matrix(right["v"]), k, own)]
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    found = (asked.groupBy("curve", "block").cogroup(offered.groupBy("on_curve", "in_block"))
                  .applyInArrow(compare, "query_id long, vec_id long, score double").distinct())
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _reach(queries: DataFrame, points: DataFrame, placed: DataFrame, k: int, recall: float) -> int:
    """Blocks to look at on either side, so that the sampled queries would find ``recall`` of their neighbours."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_QUERIES).select("id", "v", "seat").toPandas()
    if sample.empty:
        return 0
    own, asked = sample["id"].to_numpy(), np.stack(sample["v"].to_numpy())

    def exact(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            rows = [(int(own[q]), int(ids[p]), float(d)) for q, p, d in _nearest(asked, ids, _matrix(batch["v"]), k, own)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    true = (map_batches(points.select("id", "v"), exact, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}"))
    seats = queries.sparkSession.createDataFrame(sample[["id", "seat"]].rename(columns={"id": "query_id"}), "query_id long, seat long")
    near = placed.select(F.col("id").alias("vec_id"), "curve", "position")
    home = placed.select(F.col("id").alias("seat"), "curve", F.col("position").alias("own")).join(seats, "seat")
    gaps = (true.join(near, "vec_id").join(home, ["query_id", "curve"])
                .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("position") - F.col("own"))).alias("gap")))
    gap = gaps.agg(F.percentile("gap", recall)).first()[0]
    return int(np.ceil((gap or 0) / BLOCK))
