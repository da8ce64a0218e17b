"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Fingerprints that differ in at most ``radius`` bits agree in all but ``radius`` of
their eight bytes, so they meet under at least one choice of bytes to leave out. Each
choice groups fingerprints by the other bytes; a group differs in two bytes only and
so never holds more than 65,536 of them, however many copies the corpus has. Groups
are stored as bit planes, one word of 64 members per bit position. Distances of a
member to all others are then counted at once with carry-save adders, and words whose
members are all too far are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrow_text import byte_values
from quayside.llm.components import connected_components
from quayside.session import materialize

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
HELD_LINKS = 1 << 20  # links kept before they are merged into labels


def fingerprint(text: bytes, words: int) -> int:
    """64 majority bits over the hashes of all shingles, repeats included."""
    found = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not found:
        return 0
    shingles = zip(*(found[k:] for k in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, words: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text, as a signed 64-bit column."""

    @F.arrow_udf("long")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, words) for t in byte_values(texts)], np.uint64).view(np.int64))

    return docs.withColumn(name, sketch("text"))


def close_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``radius`` bits inside groups of consecutive fingerprints."""
    words = -(-sizes // 64)  # members of a group fill words of 64 lanes
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(prints)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lane = (first_word[group] + inner // 64) * 64 + inner % 64
    lanes = np.zeros(words.sum() * 64, np.uint64)
    member = np.full(len(lanes), -1)
    lanes[lane], member[lane] = prints, np.arange(len(prints))
    lanes, member = lanes.reshape(-1, 64), member.reshape(-1, 64)
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[..., 0]
    present = np.packbits(member >= 0, axis=1, bitorder="little").view(np.uint64)[:, 0]
    owner = np.repeat(np.arange(len(sizes)), words)
    for apart in range(int(words.max(initial=0))):  # every word against itself and the later ones of its group
        one = np.flatnonzero(owner[: len(owner) - apart] == owner[apart:])
        for slot in range(64):
            asked = one[member[one, slot] >= 0]
            if not len(asked):
                break
            yield from _near(planes, present, lanes, member, asked, asked + apart, slot, radius)


def _near(planes, present, lanes, member, asked, other, slot, radius) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members of words ``other`` close to member ``slot`` of words ``asked``."""
    levels = (radius + 1).bit_length()
    start = (1 << levels) - 1 - radius  # counters run over once the distance exceeds the radius
    counters = [np.full(len(asked), ALL if start >> k & 1 else 0, np.uint64) for k in range(levels)]
    far = ~present[other]

    def add(x: np.ndarray, level: int) -> None:
        for k in range(level, levels):
            x, counters[k] = counters[k] & x, counters[k] ^ x
        np.bitwise_or(far, x, out=far)

    def differ(bit: int) -> np.ndarray:
        return planes[bit, other] ^ (np.uint64(0) - (lanes[asked, slot] >> np.uint64(bit) & np.uint64(1)))

    for bit in range(0, 63, 3):
        a, b, c = differ(bit), differ(bit + 1), differ(bit + 2)
        add(a ^ b ^ c, 0)
        add(a & b | c & (a ^ b), 1)
        if bit % 12 == 9:
            open_ = far != ALL
            if not open_.any():
                return
            if not open_.all():
                asked, other, far = asked[open_], other[open_], far[open_]
                counters = [c[open_] for c in counters]
    add(differ(63), 0)
    near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    row, column = np.nonzero(near)
    a, b = member[asked[row], slot], member[other[row], column]
    yield a[a != b], b[a != b]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of ``a[i]`` and ``b[i]``: the smallest member."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (jumped := labels[labels])).any():
            labels = jumped


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``prints.fingerprint`` within ``radius`` bits.

    Every pair that close is connected through the links, but dense groups give one
    link per member, not all their pairs.
    """
    masks = np.array([sum(0xFF << 8 * k for k in range(8) if k not in left) for left in combinations(range(8), radius)], np.uint64).view(np.int64)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(int(m)) for m in masks])).alias("choice", "mask")).select(
        F.col("choice").cast("byte").alias("choice"), "fingerprint", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")
    )

    def link(choice: np.ndarray, values: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(values), bool)
        new[1:] = (shared[1:] != shared[:-1]) | (choice[1:] != choice[:-1])
        sizes = np.diff(np.append(np.flatnonzero(new), len(values)))
        kept = np.repeat(sizes > 1, sizes)
        values, sizes = values[kept], sizes[sizes > 1]
        labels, held, n = np.arange(len(values)), [], 0
        for pair in close_pairs(values.view(np.uint64), sizes, radius) if len(values) else ():
            held.append(pair)
            n += len(pair[0])
            if n > HELD_LINKS:
                labels, held, n = merge_labels(labels, *map(np.concatenate, zip(*held, strict=True))), [], 0
        if held:
            labels = merge_labels(labels, *map(np.concatenate, zip(*held, strict=True)))
        far = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(values[far]), pa.array(values[labels[far]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int8), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:  # sorted, so only the last group of a batch may go on
            rest = [np.concatenate([r, batch.column(k).to_numpy()]) for k, r in enumerate(rest)]
            ended = np.flatnonzero((rest[0] != rest[0][-1]) | (rest[2] != rest[2][-1])) if len(rest[0]) else []
            if len(ended):
                yield link(*[r[: ended[-1] + 1] for r in rest])
                rest = [r[ended[-1] + 1 :] for r in rest]
        if len(rest[0]):
            yield link(*rest)

    return keyed.repartition("choice", "shared").sortWithinPartitions("choice", "shared").mapInArrow(compare, "a long, b long").distinct()


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``fingerprint``, ``root`` (its group) and ``component_id`` (the group's smallest id)."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.select("fingerprint", "root").join(ids, "root")


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints are taken over lower-cased shingles of ``words`` words (a shorter text
    is one shingle) and linked at up to ``radius`` differing bits; ``component_id`` is
    the smallest id reachable. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Repeated rows and ids appear as often as given, other
    columns are ignored, and an empty table gives an empty result.
    """
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), words).drop("text"))
    groups = fingerprint_groups(prints, radius).drop("root")
    return prints.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that of the smallest id.

    Of rows that share that id, or of a group without ids, one stays.
    """
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), words).drop("text"))
    groups = materialize(fingerprint_groups(prints, radius))
    shared = prints.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    firsts = groups.select(F.col("component_id").alias("doc_id")).distinct()
    kept = docs.join(firsts.join(shared, "doc_id", "left_anti"), "doc_id", "left_semi").select(docs.columns)
    shared = materialize(shared)
    if shared.isEmpty():
        return kept
    # Ids that several rows share do not tell them apart, so those rows are looked up by their text.
    own = docs.join(shared.select(F.col("doc_id").alias("shared_id")), F.col("doc_id").eqNullSafe(F.col("shared_id")), "left_semi")
    packed = with_fingerprint(own.select(F.struct("*").alias("row"), "doc_id", "text"), words).join(groups, "fingerprint")
    one = packed.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"])
    return kept.union(one.select("row.*"))
