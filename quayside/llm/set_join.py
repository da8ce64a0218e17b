"""Near-duplicate documents by a chosen-path similarity join over their shingle sets.

Every tree starts with all distinct sets at its root. Sets descend along a token that
they choose for its least hash value under an order drawn for that node, so two sets go
the same way as often as they are similar. Nodes that are still large branch again, along
two more orders; small ones are compared. Independent trees repeat this until a link at
the threshold is missed with a probability of at most ``MISSED`` at the first branching.

Least tokens are drawn once, in ``SKETCH`` orders that all trees choose from. A node's
sets are first compared by how many of these agree. Groups that may hold a link are then
compared exhaustively on their full sets, except sets that other links already connect.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.arrow_text import byte_chunks
from quayside.llm.components import connected_components
from quayside.llm.simhash import merge_labels
from quayside.llm.word_codes import LOWER
from quayside.llm.word_hashes import hash_words, running_sums, span_hashes
from quayside.session import materialize

MISSED = 1e-6
SKETCH = 32
NODE_SETS, NODE_SHINGLES = 4096, 1 << 23  # a node with more sets, or more shingles in all, branches again
LEVELS = 4  # of branching; sets that still choose the same tokens are alike, and every two blocks of them are compared

_LETTERS = LOWER.astype(np.uint64) + np.uint64(1)
_LETTERS[[0x20, *range(0x09, 0x0E)]] = 0
_ORDERS = np.random.default_rng(7).integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each whole text as sorted 64-bit hashes."""
    for _, data, bounds in byte_chunks(column):
        hashes, first = hash_words(data, bounds, _LETTERS)
        sums = running_sums(hashes)
        for start, end in zip(first[:-1], first[1:], strict=True):
            starts = np.arange(start, max(end - words + 1, min(start + 1, end)))
            yield np.unique(span_hashes(sums, starts, np.minimum(starts + words, end)))


def _identity(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def sketch_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``set`` (equal for equal sets), ``n_shingles`` and ``least``, the chosen token in each order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, least = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                ids.append(_identity(found))
                sizes.append(len(found))
                least.append([(found * order ^ found >> np.uint64(31)).min() for order in _ORDERS] if len(found) else np.zeros(SKETCH, np.uint64))
            flat = pa.array(np.array(least, np.uint64).reshape(-1).view(np.int64))
            tokens = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SKETCH, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), tokens], ["doc_id", "set", "n_shingles", "least"])

    columns = [docs.schema["doc_id"], T.StructField("set", T.BinaryType()), T.StructField("n_shingles", T.LongType()), T.StructField("least", T.ArrayType(T.LongType()))]
    return docs.select("doc_id", "text").mapInArrow(sketch, T.StructType(columns))


def tree_nodes(sets: DataFrame, trees: int) -> DataFrame:
    """``node, set``: the members of all small nodes with two sets or more.

    A node that is large after all levels is dealt into blocks of half the size of a small
    one, and every two blocks make a node, so that all its sets meet.
    """
    rows = sets.select("set", "n_shingles", F.posexplode(F.slice("least", 1, trees)).alias("tree", "token"))
    rows = rows.select("set", "n_shingles", F.xxhash64("tree", "token").alias("node"))
    blocks = F.ceil(F.greatest(F.col("sets") / NODE_SETS, F.col("shingles") / NODE_SHINGLES))
    small = None
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1")
        sized = materialize(rows.join(sizes.select("node", blocks.alias("blocks")), "node"))
        done = sized.where("blocks = 1").select("node", "set")
        if level == LEVELS:
            dealt = sized.where("blocks > 1").withColumn("blocks", 2 * F.col("blocks")).withColumn("block", F.pmod(F.xxhash64("node", "set"), "blocks"))
            others = dealt.select("node", "set", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).where("block <> other")
            done = done.union(others.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")), "set"))
        small = done if small is None else small.union(done)
        large = sized.where("blocks > 1")
        if level == LEVELS or large.isEmpty():
            return small
        order = F.pmod(F.xxhash64("node", "way"), F.lit(SKETCH)) + 1
        ways = large.join(sets.select("set", "least"), "set").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("way"))
        rows = ways.select("set", "n_shingles", F.xxhash64("node", order, F.element_at("least", order.cast("int"))).alias("node"))


def _by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it."""
    rest = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        values = rows[key].to_numpy()
        new = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1)]
        yield from (rows.slice(a, b - a) for a, b in zip(new[:-1], new[1:], strict=True))
        rest = rows.slice(new[-1])
    if rest is not None:
        yield rest


def likely_groups(nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``team, set``: sets of one node that their sketches connect; equal groups have one team.

    Sketches connect sets that agree in so many orders as all but about one in 50,000 pairs
    at the threshold do.
    """
    enough = SKETCH
    tail = threshold**SKETCH
    while enough > 1 and 1 - tail > 2e-5:
        enough -= 1
        tail += math.comb(SKETCH, enough) * threshold**enough * (1 - threshold) ** (SKETCH - enough)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_key(batches, "node"):
            ids = rows["set"].to_pylist()
            least = rows["least"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
            labels = np.arange(len(ids))
            for start in range(0, len(ids), 128):
                agree = np.zeros((len(least[start : start + 128]), len(ids) - start), np.uint8)
                for order in range(SKETCH):
                    agree += least[start : start + 128, order, None] == least[start:, order]
                a, b = np.nonzero(agree >= enough)
                labels = merge_labels(labels, a + start, b + start)
            for label in np.flatnonzero(np.bincount(labels) > 1):
                own = sorted(ids[i] for i in np.flatnonzero(labels == label))
                team = int.from_bytes(hashlib.blake2b(b"".join(own), digest_size=8).digest(), "little", signed=True)
                yield pa.RecordBatch.from_arrays([pa.array([team] * len(own)), pa.array(own, pa.binary())], ["team", "set"])

    members = nodes.join(sets.select("set", "least"), "set").select("node", "set", "least")
    return members.repartition("node").sortWithinPartitions("node").mapInArrow(group, "team long, set binary").distinct()


def linked(found: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest member reachable from each set over links of ``percent`` similarity.

    Sets are compared in turn with all later ones that no link connects to them yet.
    """
    sizes = np.array([len(s) for s in found])
    owner = np.repeat(np.arange(len(found)), sizes)
    shingles, codes = np.unique(np.concatenate(found), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders, first = owner[order], np.append(np.searchsorted(codes[order], np.arange(len(shingles))), len(codes))
    starts = np.cumsum(sizes) - sizes
    labels = np.arange(len(found))
    for i in range(len(found) - 1):
        if (labels[i + 1 :] == labels[i]).all():
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        counts = first[own + 1] - first[own]
        at = np.arange(counts.sum()) + np.repeat(first[own] - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(holders[at], minlength=len(found))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        labels = merge_labels(labels, np.full(len(near), i), near)
    return labels


def similar_sets(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents whose sets of lower-cased shingles of ``words`` words (a shorter text is one
    shingle) have at least ``percent`` of their union in common are linked;
    ``component_id`` is the smallest id reachable, and ``kept`` tells whether it is the
    row's own. Null, empty and blank texts have no shingles and are linked with nothing.

    Rows without an id get the smallest id among their likes; without any, they are kept.
    Repeated rows and ids appear as often as given, other columns are ignored, and an
    empty table gives an empty result.
    """
    sketches = materialize(sketch_sets(docs, words))
    sets = sketches.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("least").alias("least"))
    sets = materialize(sets)
    trees = min(math.ceil(math.log(MISSED) / math.log(1 - percent / 100)), SKETCH) if percent < 100 else 1
    teams = materialize(likely_groups(tree_nodes(sets, trees), sets, percent / 100))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays([pa.array([_identity(found)]), pa.array([found.tobytes()])], ["set", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_key(batches, "team"):
            labels = linked([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()], percent)
            far = np.flatnonzero(labels != np.arange(len(labels)))
            ids = rows["set"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(far)), ids.take(pa.array(labels[far]))], ["a", "b"])

    asked = sets.join(teams.select("set").distinct(), "set", "left_semi").select(F.col("doc_id").alias("asked")).distinct()
    texts = docs.join(asked, F.col("doc_id").eqNullSafe(F.col("asked")), "left_semi").select("text")
    full = texts.mapInArrow(full_sets, "set binary, shingles binary").dropDuplicates(["set"])
    compared = teams.join(full, "set").select("team", "set", "shingles").repartition("team").sortWithinPartitions("team")
    roots = connected_components(compared.mapInArrow(confirm, "a binary, b binary")).withColumnRenamed("node", "set")

    rooted = sets.select("set", "doc_id").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = sketches.select("doc_id", "set", "n_shingles").join(rooted.select("set", "root").join(least, "root"), "set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
