"""Benchmark passages in training documents, found through suffix arrays.

Each block of training text gets a suffix array: its word positions, sorted by the
words that follow. Every suffix of every benchmark item is then located in it by
binary search, which gives all places where at least ``WINDOW`` of its words (or a
whole shorter item) stand verbatim. Positions whose next words occur in no benchmark
item can't match and are left out of the array. A window that many items share is
searched once, and its items are looked up per document, not per place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrow_text import byte_chunks
from quayside.llm.word_hashes import hash_words
from quayside.session import materialize, run_dir

WINDOW = 10
PART_BYTES = 64 << 20  # every task holds one part of the benchmark, at about ten times its size

# Words are runs of digits, letters (case ignored) and all non-ASCII characters.
LETTERS = np.zeros(256, np.uint64)
for _first, _last in (("0", "9"), ("a", "z")):
    LETTERS[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1]
LETTERS[0x80:] = np.arange(0x80, 0x100)

MATCH = pa.struct([("item_id", pa.int64()), ("item_word", pa.int64()), ("word", pa.int64()), ("n_words", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(MATCH))])
FOUND_TYPE = "struct<n_words: long, n_hit: long, matches: array<struct<item_id: long, item_word: long, word: long, n_words: long>>>"
HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string())])
HITS_TYPE = "struct<n_words: long, n_hit: long, n_items: long, items_sha256: string>"
RUN = pa.struct([("first", pa.int64()), ("stop", pa.int64())])
PLACES = pa.struct([("runs", pa.list_(RUN)), ("items", pa.list_(pa.int64()))])
PLACES_TYPE = "struct<runs: array<struct<first: long, stop: long>>, items: array<long>>"


@dataclass
class Benchmark:
    """Benchmark items as distinct windows of word numbers.

    ``vocabulary``: sorted hashes of all item words, numbered from 1. ``suffixes``:
    word numbers of each distinct window (0 beyond a shorter item), with ``lengths``.
    Window ``i`` stands in ``items[first[i]:first[i + 1]]``, at the word ``places`` there.
    """

    vocabulary: np.ndarray
    suffixes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        return np.where(self.vocabulary[at] == hashes, at + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), np.int64)


def benchmark_parts(items: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """The items in parts small enough to index, one part for most benchmarks.

    Parts are dealt by a hash of the text and hold half of ``part_bytes`` on average. An
    item is never cut, so a single longer one makes its part larger.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= part_bytes:
        return [items]
    n, folder = -(-2 * size // part_bytes), run_dir(items.sparkSession, "benchmark_parts")
    dealt = items.select("item_id", "text", F.pmod(F.xxhash64("text"), F.lit(n)).alias("part")).where("text is not null")
    dealt.repartition("part").write.partitionBy("part").parquet(folder)
    stored = items.sparkSession.read.parquet(folder)
    return [stored.where(F.col("part") == k).drop("part") for k in range(n)]


def read_benchmark(items: DataFrame) -> Benchmark:
    """Index the windows of one part of a benchmark; null and wordless items have none."""
    rows = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").toArrow()
    hashes, owners, places = [np.zeros(0, np.uint64)], [], []
    for batch in rows.to_batches():
        ids = batch.column("item_id").to_numpy()
        for first, data, bounds in byte_chunks(batch.column("text")):
            found, start = hash_words(data, bounds, LETTERS)
            for k in range(len(start) - 1):
                hashes.append(found[start[k] : start[k + 1]])
                owners.append(ids[first + k])
    words = np.concatenate(hashes)
    vocabulary = np.unique(words)
    numbers = np.append(np.searchsorted(vocabulary, words) + 1, np.zeros(WINDOW, np.int64))
    sizes = np.array([len(h) for h in hashes[1:]], np.int64)
    windows = np.maximum(sizes - WINDOW + 1, np.minimum(sizes, 1))
    own = np.repeat(np.arange(len(sizes)), windows)
    places = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
    lengths = np.minimum(sizes, WINDOW)[own]
    starts, reach = (np.cumsum(sizes) - sizes)[own] + places, np.arange(WINDOW)
    keys = np.zeros((len(own), WINDOW), ">u4")
    for k in reach:
        keys[:, k] = np.where(k < lengths, numbers[starts + k], 0)
    _, at, window = np.unique(_sortable(keys), return_index=True, return_inverse=True)
    order = np.argsort(window, kind="stable")
    first = np.searchsorted(window[order], np.arange(len(at) + 1))
    return Benchmark(vocabulary, keys[at].astype(np.int64), lengths[at], first, np.array(owners, np.int64)[own][order], places[order])


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the order of the words."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def find_in_block(numbers: np.ndarray, first_words: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """(window, position) pairs of all windows that occur in a block of documents.

    ``numbers``: the block's words in benchmark numbering, 0 for other words;
    ``first_words``: where its documents begin.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(numbers) or not len(benchmark.lengths):
        return none
    stops = np.union1d(np.flatnonzero(numbers == 0), first_words)
    after = np.append(stops, len(numbers))[np.searchsorted(stops, np.arange(len(numbers)), "right")]
    runs = np.where(numbers > 0, after - np.arange(len(numbers)), 0)
    short = benchmark.lengths < WINDOW
    least = np.full(len(benchmark.vocabulary) + 1, WINDOW)  # words that a match from this word on needs
    np.minimum.at(least, benchmark.suffixes[short, 0], benchmark.lengths[short])
    positions = np.flatnonzero((runs > 0) & (runs >= least[numbers]))
    if not len(positions):
        return none
    reach = np.arange(WINDOW)
    words = np.where(reach < runs[positions, None], np.append(numbers, np.zeros(WINDOW, np.int64))[positions[:, None] + reach], 0)
    keys = _sortable(words)
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    low = np.searchsorted(array, _sortable(benchmark.suffixes), "left")
    beyond = np.where(reach < benchmark.lengths[:, None], benchmark.suffixes, 0xFFFFFFFF)
    high = np.searchsorted(array, _sortable(beyond), "right")
    counts = high - low
    windows = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return windows, positions[order[np.repeat(low, counts) + inner]]


def longest_matches(windows: np.ndarray, positions: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """Join windows that continue each other: rows of item, item word, position, words."""
    counts = benchmark.first[windows + 1] - benchmark.first[windows]
    at = np.repeat(benchmark.first[windows] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    windows, positions = np.repeat(windows, counts), np.repeat(positions, counts)
    rows = np.stack([benchmark.items[at], benchmark.places[at] - positions, positions, benchmark.lengths[windows]], 1)
    rows = np.unique(rows, axis=0)
    goes_on = np.zeros(len(rows), bool)
    goes_on[1:] = (rows[1:, :2] == rows[:-1, :2]).all(1) & (rows[1:, 2] == rows[:-1, 2] + 1)
    start = np.flatnonzero(~goes_on)
    end = np.append(start[1:], len(rows)) - 1
    first, last = rows[start], rows[end]
    return np.stack([first[:, 0], first[:, 1] + first[:, 2], first[:, 2], last[:, 2] + last[:, 3] - first[:, 2]], 1)


def _search(texts: pa.Array, benchmark: Benchmark) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: their first words, hit words, and the windows found with their positions."""
    for _, data, bounds in byte_chunks(texts):
        hashes, start = hash_words(data, bounds, LETTERS)
        windows, positions = find_in_block(benchmark.numbers(hashes), start[:-1], benchmark)
        hit = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(hit, positions, 1)
        np.add.at(hit, positions + benchmark.lengths[windows], -1)
        hits = np.concatenate([[0], np.cumsum(np.cumsum(hit[:-1]) > 0)])
        yield start, hits[start[1:]] - hits[start[:-1]], windows, positions


def with_matches(docs: DataFrame, benchmark: Benchmark, name: str) -> DataFrame:
    """``docs`` with a column of its words, hit words and longest verbatim matches.

    The column is struct(n_words, n_hit, matches), each match the item, its word there,
    the document's word and the number of words. Null and empty texts have no words. A
    passage that many items share is listed for each of them.
    """

    @F.arrow_udf(FOUND_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for start, n_hit, windows, positions in _search(texts, benchmark):
            own = {}
            if len(windows):
                found = longest_matches(windows, positions, benchmark)
                doc = np.searchsorted(start, found[:, 2], "right") - 1
                for k, row in zip(doc.tolist(), found.tolist(), strict=True):
                    own.setdefault(k, []).append(dict(zip(("item_id", "item_word", "word", "n_words"), (*row[:2], row[2] - int(start[k]), row[3]), strict=True)))
            rows += [
                {"n_words": w, "n_hit": h, "matches": own.get(k, [])} for k, (w, h) in enumerate(zip(np.diff(start).tolist(), n_hit.tolist(), strict=True))
            ]
        return pa.array(rows, FOUND)

    return docs.withColumn(name, find("text"))


def _item_digest(benchmark: Benchmark) -> Callable[[bytes], tuple[int, str]]:
    """The number of items that hold any of the given windows, and a digest of their ids."""

    @lru_cache(4096)  # documents with the same passage find the same windows
    def digest(windows: bytes) -> tuple[int, str]:
        own = [benchmark.items[benchmark.first[w] : benchmark.first[w + 1]] for w in np.frombuffer(windows, np.int64)]
        ids = sorted(map(str, np.unique(np.concatenate(own)).tolist())) if own else []
        return len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest()

    return digest


def with_hits(docs: DataFrame, benchmark: Benchmark, name: str) -> DataFrame:
    """``docs`` with a column of its words, hit words, and number and digest of the items found."""

    @F.arrow_udf(HITS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows, digest = [], _item_digest(benchmark)
        for start, n_hit, windows, positions in _search(texts, benchmark):
            doc = np.searchsorted(start, positions, "right") - 1
            found = np.unique(np.stack([doc, windows]), axis=1)
            bounds = np.searchsorted(found[0], np.arange(len(n_hit) + 1))
            for k, (w, h) in enumerate(zip(np.diff(start).tolist(), n_hit.tolist(), strict=True)):
                n_items, items = digest(found[1, bounds[k] : bounds[k + 1]].tobytes())
                rows.append({"n_words": w, "n_hit": h, "n_items": n_items, "items_sha256": items})
        return pa.array(rows, HITS)

    return docs.withColumn(name, find("text"))


def with_places(docs: DataFrame, benchmark: Benchmark, name: str) -> DataFrame:
    """``docs`` with a column of runs of hit words (apart, in order) and the ids of the items found."""

    @F.arrow_udf(PLACES_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for start, _, windows, positions in _search(texts, benchmark):
            order = np.argsort(positions, kind="stable")
            windows, positions = windows[order], positions[order]
            bounds = np.searchsorted(positions, start)
            for k in range(len(start) - 1):
                own, at = windows[bounds[k] : bounds[k + 1]], positions[bounds[k] : bounds[k + 1]] - start[k]
                reach = np.maximum.accumulate(at + benchmark.lengths[own])
                first = np.flatnonzero(np.append(True, at[1:] > reach[:-1])) if len(at) else at
                stop = reach[np.append(first[1:], len(at)) - 1] if len(at) else at
                items = [benchmark.items[benchmark.first[w] : benchmark.first[w + 1]] for w in np.unique(own)]
                runs = [{"first": a, "stop": b} for a, b in zip(at[first].tolist(), stop.tolist(), strict=True)]
                rows.append({"runs": runs, "items": np.unique(np.concatenate(items)).tolist() if items else []})
        return pa.array(rows, PLACES)

    return docs.withColumn(name, find("text"))


def _report_by_parts(docs: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """The report on a benchmark of several parts, each searched in a job of its own.

    What the parts find in a text is saved and brought together by the text's digest,
    once for all its copies.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "contamination_report")
    keyed = docs.withColumn("digest", F.sha2("text", 256))
    for part in parts:
        found = with_places(keyed, read_benchmark(part), "found").where(F.size("found.runs") > 0)
        found.select("digest", "found.*").dropDuplicates(["digest"]).write.mode("append").parquet(folder)
    places = spark.read.schema("digest string, runs array<struct<first: long, stop: long>>, items array<long>").parquet(folder)
    merged = places.groupBy("digest").agg(
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
    # Runs of different parts may overlap: each adds only the words beyond those before it.
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop"))
    covered = F.aggregate(
        "runs",
        nothing,
        lambda seen, run: F.struct(
            (seen["n"] + F.greatest(run["stop"] - F.greatest(run["first"], seen["stop"]), F.lit(0))).alias("n"),
            F.greatest(run["stop"], seen["stop"]).alias("stop"),
        ),
    )
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hits = merged.select("digest", covered["n"].alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
    counted = with_hits(keyed, read_benchmark(parts[0].limit(0)), "words").select("doc_id", "digest", "words.n_words")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.join(hits, "digest", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contamination_report(docs: DataFrame, items: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    ``n_hit`` counts the document's words inside any occurrence of an item's window;
    ``items_sha256`` digests the matching item ids, sorted as text. Repeated rows are
    reported each, other columns are ignored, an empty benchmark hits nothing and an
    empty table gives an empty result. Items without an id are not searched. A benchmark
    with more than ``part_bytes`` of text is searched part by part, with the same result.
    """
    parts, docs = benchmark_parts(items, part_bytes), docs.select("doc_id", "text")
    if len(parts) > 1:
        return _report_by_parts(docs, parts)
    found = with_hits(docs, read_benchmark(parts[0]), "found")
    return found.select("doc_id", "found.*", (F.col("found.n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns.

    Of a benchmark in several parts, each is searched in what the parts before it left.
    """
    name = "found"
    while name in docs.columns:
        name += "_"
    parts = benchmark_parts(items, part_bytes)
    for k, part in enumerate(parts):
        kept = with_hits(docs, read_benchmark(part), name).where(F.col(f"{name}.n_hit") == 0).drop(name)
        docs = kept if k == len(parts) - 1 else materialize(kept)
    return docs
