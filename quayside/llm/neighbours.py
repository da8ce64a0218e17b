"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve; several
curves use other projections and shifts, so neighbours that one curve tears apart lie
close on another. Each ordering is range-partitioned into blocks of similar size. A
query visits the blocks around its own place on every curve, and the candidates are
merged and reranked by exact distance.

Equal vectors are indexed and searched once, together with the smallest ids that hold
them, so copies neither fill blocks nor push true neighbours further away.

How far to look along the curves depends on the data, so it is measured: for a bounded
set of probe vectors the true neighbours are found by brute force, and the window is
the narrowest that reaches the wanted recall on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize

CURVES, DIMENSIONS, BITS = 4, 6, 8
BLOCK_ROWS = 2048
PROBES = 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates.

    Works from the highest bit down, reflecting and swapping axes so that consecutive
    cells of the curve are neighbours in space.
    """
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for d in range(dims):
            upper = (x[:, d] & bit) > 0
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(upper, low, swapped)
            x[:, d] ^= swapped
        bit >>= 1
    for d in range(1, dims):
        x[:, d] ^= x[:, d - 1]
    turn = np.zeros(len(x), np.int64)
    for k in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, -1] >> k) & 1, (1 << k) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for k in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (x[:, d] >> k) & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert positions of vectors, by direction, under the projection of ``curve``."""
    rng = np.random.default_rng(1000 + curve)
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = np.tanh(unit @ axes * np.sqrt(vectors.shape[1]))  # about evenly between -1 and 1
    shift = rng.uniform(0, 0.5, axes.shape[1])
    return hilbert_keys(((spread + 1 + shift) / 2.5 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (double) of rows with an id and a finite, non-zero vector."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("embedding")).where(F.col("vec_id").isNotNull() & fine)


def distinct_vectors(usable: DataFrame, every: int, k: int) -> DataFrame:
    """Every distinct ``embedding`` once, numbered as ``vector``.

    ``ids`` are the ``k + 1`` smallest ids that hold it, enough for any list of ``k``
    neighbours; the window keeps no more of them per task before they are shuffled.
    ``asked`` tells whether a queried row holds the vector.
    """
    key = ["hash", "embedding"]
    rows = usable.withColumn("hash", F.xxhash64("embedding"))
    place = F.dense_rank().over(Window.partitionBy(*key).orderBy("vec_id"))
    ids = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy(*key).agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    asked = rows.where(F.col("vec_id") % every == 0).select(*key).distinct().withColumn("asked", F.lit(True))
    number = F.monotonically_increasing_id().alias("vector")
    return ids.join(asked, key, "left").select(number, "ids", "embedding", F.col("asked").isNotNull().alias("asked"))


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in column]) if len(column) else np.zeros((0, 1))


NEAR = "vector long, vec_id long, score double"


def nearest_rows(asked: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` ids nearest to each asked vector by exact distance, ties to smaller ids.

    ``asked`` holds ``vector`` and ``embedding``, ``rows`` sorted ``ids`` and ``embedding``.
    """
    vectors, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    x, ids = _matrix(rows["embedding"]), rows["ids"].tolist()
    first, squares = np.array([i[0] for i in ids], np.int64), (x * x).sum(1)
    for start in range(0, len(asked) if len(x) else 0, 256):
        part = asked.iloc[start : start + 256]
        q = _matrix(part["embedding"])
        rough = squares - 2 * q @ x.T + (q * q).sum(1)[:, None]
        rough[~np.isfinite(rough)] = np.inf
        last = np.partition(rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
        slack = 1e-9 * (squares.max() + (q * q).sum(1))  # rounding of the shortcut above
        for number, vector, near in zip(part["vector"], q, (rough <= (last + slack)[:, None]) & np.isfinite(rough), strict=True):
            at = np.flatnonzero(near)
            if not len(at):
                continue
            exact = np.sqrt(((x[at] - vector) ** 2).sum(1))
            best = np.lexsort((first[at], exact))[:k]
            own = [ids[i] for i in at[best]]
            score, own = np.repeat(exact[best], [len(i) for i in own]), np.concatenate(own)
            best = np.lexsort((own, score))[:k]
            vectors.append(np.full(len(best), number))
            found.append(own[best])
            scores.append(score[best])
    return pd.DataFrame({"vector": np.concatenate(vectors), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})


def rerank(found: DataFrame, query: str, k: int) -> DataFrame:
    """The ``k`` best distinct candidates of each ``query``, numbered from 1."""
    best = found.groupBy(query, "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy(query).orderBy("score", "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(query, "rank", "vec_id", "score")


def index_vectors(distinct: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every distinct vector once per curve, with its ``block`` along that curve.

    Vectors of different lengths (``size``) never share a block. Those of a length
    that fits one block share it, and so are compared in full. The index is saved in
    the checkpoint folder.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = _matrix(own.column("embedding").to_numpy(zero_copy_only=False))
                for curve in range(CURVES):
                    places = [pa.array(np.full(len(x), curve, np.int32)), pa.array(curve_keys(x, curve))]
                    yield pa.RecordBatch.from_arrays([*places, *own.columns], ["curve", "key", *own.schema.names])

    sized = distinct.withColumn("size", F.size("embedding"))
    # One row per vector length: n different lengths take over 4 n^2 bytes of vectors, so 100 TB hold 5 million at most.
    counts = sized.groupBy("size").agg((F.count("*") <= block_rows).alias("whole"))
    rows = sized.join(F.broadcast(counts), "size").select("size", "whole", "vector", "ids", "embedding", "asked")
    placed = rows.mapInArrow(place, "curve int, key long, size int, whole boolean, vector long, ids array<long>, embedding array<double>, asked boolean")
    blocks = max(1, CURVES * -(-distinct.count() // block_rows))
    dealt = placed.repartitionByRange(blocks, "size", "curve", "key", "vector")
    return materialize(dealt.withColumn("block", F.when(F.col("whole"), 0).otherwise(F.spark_partition_id())).drop("whole", "key"))


def search(index: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` nearest ids found within ``width`` blocks of each asked vector on every curve.

    Blocks and the vectors that visit them meet by block, so a task holds one block and
    its visitors.
    """
    around = F.explode(F.sequence(F.col("block") - width, F.col("block") + width)).alias("block")
    visits = index.where("asked").select("size", "curve", around, "vector", "embedding")
    block = ["size", "curve", "block"]

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return nearest_rows(asked, rows, k)

    return rerank(visits.groupBy(*block).cogroup(index.groupBy(*block)).applyInPandas(compare, NEAR), "vector", k)


def window_width(index: DataFrame, k: int, recall: float) -> int:
    """Blocks to visit on either side so that probes find ``recall`` of their neighbours.

    At most ``PROBES`` distinct vectors, drawn by a hash, are compared with every other.
    """
    one = index.where("curve = 0").select("size", "vector", F.array("vector").alias("ids"), "embedding")
    probes = one.orderBy(F.xxhash64("embedding"), "vector").limit(PROBES).toPandas()

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            for size, own in rows.groupby("size"):
                yield nearest_rows(probes[probes["size"] == size], own, k + 1)

    true = rerank(one.mapInPandas(compare, NEAR), "vector", k + 1).where("vec_id <> vector")
    true = true.select(F.col("vector").alias("probe"), F.col("vec_id").alias("vector"))
    places = index.select("curve", "block", "vector")
    own = places.where(F.col("vector").isin(probes["vector"].tolist())).select("curve", F.col("vector").alias("probe"), F.col("block").alias("own"))
    apart = places.join(F.broadcast(true), "vector").join(F.broadcast(own), ["curve", "probe"])
    steps = apart.groupBy("probe", "vector").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("steps"))
    reached = steps.agg(F.percentile("steps", F.lit(recall))).first()[0]
    return int(np.ceil(reached or 0))


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows to each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance of the
    original vectors; all other rows are candidates, and ties go to the smaller id. Rows
    without an id and vectors that are null, zero, or hold null or non-finite components
    take no part. Vectors are compared with those of their own length only. A repeated id
    is one candidate at its smallest distance, and never its own neighbour. An empty
    table gives an empty result.
    """
    usable = usable_vectors(vectors)
    distinct = materialize(distinct_vectors(usable, every, k))
    index = index_vectors(distinct)
    near = search(index, k + 1, window_width(index, k, recall)).drop("rank")
    queries = usable.where(F.col("vec_id") % every == 0).join(distinct.where("asked").select("vector", "embedding"), "embedding")
    found = queries.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(near, "vector")
    return rerank(found.where("query_id <> vec_id"), "query_id", k)
