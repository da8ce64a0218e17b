"""Removal of every long passage that occurs more than once in a corpus.

A passage of ``length`` bytes is named by its anchor: the stretch of ``ANCHOR`` bytes
inside it with the smallest hash. Equal passages have equal anchors at equal places, and
neighbouring passages mostly share theirs, so a text becomes a short list of runs of
passages with one anchor. Runs are settled from coarse to fine by counting hashes of what
all their passages have in common (the core) and of all they cover (the whole):

* a run whose core occurs once repeats nothing;
* a run whose whole occurs again repeats in full;
* the rest, where copies begin or end, is cut into smaller runs, at last single passages.

Every step is a count per hash, combined in each task before the shuffle. Hashes of very
common passages are few; their runs are dealt to many tasks instead of being gathered in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrow_text import byte_chunks, byte_values
from quayside.llm.hot_keys import join_counted
from quayside.llm.word_hashes import running_sums, span_hashes
from quayside.session import run_dir

ANCHOR = 64
CUTS = (16, 1)  # passages in a run after each cut
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sums(data: np.ndarray) -> np.ndarray:
    return running_sums(data.astype(np.uint64) + np.uint64(1))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in two passes over blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: text, first and last start, anchor's place, core and whole."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    sums = _sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    places = (span_hashes(sums, at, at + ANCHOR) & _HIGH) | at.astype(np.uint64)  # ties go to the leftmost
    anchors = (window_minimum(places, length - ANCHOR + 1) & ~_HIGH).astype(np.int64)
    starts = np.arange(len(anchors))
    text = np.searchsorted(bounds, starts, "right") - 1
    fits = starts + length <= bounds[text + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & fits)
    stop = np.flatnonzero(np.append(new | ~fits, True))
    last = stop[np.searchsorted(stop, first, "right")] - 1
    own, base = anchors[first], bounds[text[first]]
    return text[first], first - base, last - base, own - base, span_hashes(sums, own, own + ANCHOR), span_hashes(sums, first, last + length)


def cut_runs(text: bytes, runs: np.ndarray, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut runs (rows of first, last, place) into runs of at most ``size`` passages.

    Cuts lie at multiples of ``size`` before the anchor, so that equal texts are cut alike.
    """
    first, last, place = runs.T
    near, far = (place - last) // size, (place - first) // size
    n = far - near + 1
    row = np.repeat(np.arange(len(runs)), n)
    latest = place[row] - size * (near[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    earliest = latest - size + 1
    sums = _sums(np.frombuffer(text, np.uint8))
    start, stop = np.maximum(first[row], earliest), np.minimum(last[row], latest)
    return start, stop, place[row], span_hashes(sums, latest, earliest + length), span_hashes(sums, start, stop + length)


def _texts(docs: DataFrame) -> DataFrame:
    """Distinct texts by digest; null counts as empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


RUNS = "digest binary, first int, last int, place int, core long, whole long"


def _rows(values: pa.Scalar, width: int) -> np.ndarray:
    return values.values.to_numpy().astype(np.int64).reshape(-1, width)


def removed_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, str]:
    """Bytes and maximal runs covered by the spans, and the digest of what remains."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    covered = np.cumsum(edge[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
    runs = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
    return int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are compared as UTF-8 bytes over all rows and within each text; strings never
    cross documents, and are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``.

    Null and empty texts, and those shorter than ``length``, lose nothing. Repeated rows
    are copies of each other and lose everything if long enough. Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "remove_repeats")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    def batch_of(digests: pa.Array, columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        numbers = [pa.array(c.astype(np.int32)) for c in columns[:3]] + [pa.array(c.view(np.int64)) for c in columns[3:]]
        return pa.RecordBatch.from_arrays([digests, *numbers], ["digest", "first", "last", "place", "core", "whole"])

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in byte_chunks(batch.column("text")):
                text, *columns = anchored_runs(data, bounds, length)
                yield batch_of(batch.column("digest").take(pa.array(text + start)), columns)

    def cut_to(size: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for digest, text, runs in zip(batch.column("digest").to_pylist(), byte_values(batch.column("text")), batch.column("runs"), strict=True):
                    columns = cut_runs(text, _rows(runs, 3), size, length)
                    yield batch_of(pa.array([digest] * len(columns[0]), pa.binary()), columns)

        return cut

    def with_repeated_core(rows: DataFrame, distinct: bool = False) -> DataFrame:
        counts = rows.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
        return join_counted(rows, counts, ["core"], rows.count(), "left_semi", distinct)

    copies = _texts(docs).select("digest", F.octet_length("text").alias("n")).groupBy("digest").agg(F.count("*").alias("copies"), F.max("n").alias("n"))
    copied = copies.where((F.col("copies") > 1) & (F.col("n") >= length)).select("digest")

    listed = saved(_texts(docs).mapInArrow(anchored, RUNS), "runs")
    settled, texts = [], None
    for size in (*CUTS, 0):
        # Exact copies count as one text from here on.
        rows = saved(with_repeated_core(listed, distinct=True), f"repeated_cores_{size}")
        kinds = saved(rows.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("digest", "first", "last", "place")).alias("one")), f"kinds_{size}")
        repeated = join_counted(rows, kinds.where("n > 1").select("core", "whole", "n"), ["core", "whole"], rows.count(), "left_semi")
        settled.append(repeated.select("digest", "first", "last"))
        if texts is None:
            texts = saved(_texts(docs).join(rows.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]), "concerned_texts")
        if size:
            # One run of each kind goes on, to be compared with those of other kinds.
            mixed = with_repeated_core(kinds.select("core", "one")).select("one.*")
            runs = mixed.groupBy("digest").agg(F.flatten(F.collect_list(F.array("first", "last", "place"))).alias("runs"))
            listed = saved(texts.join(runs, "digest").mapInArrow(cut_to(size), RUNS), f"runs_{size}")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(byte_values(batch.column("text")), batch.column("runs"), strict=True):
                first, last = _rows(runs, 2).T
                rows.append(removed_spans(text, first, last + length))
            n, spans, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(n, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())], ["digest", "n_removed", "n_spans", "kept_sha256"]
            )

    spans = reduce(DataFrame.union, settled).groupBy("digest").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("runs"))
    partly = texts.join(spans, "digest").mapInArrow(remove, "digest binary, n_removed long, n_spans long, kept_sha256 string")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id", F.unhex(F.md5(text)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256")
    )
    joined = rows.join(partly, "digest", "left").join(copied.withColumn("copied", F.lit(True)), "digest", "left")
    return joined.select(
        "doc_id",
        "n_bytes",
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), hashlib.sha256(b"").hexdigest()).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )
