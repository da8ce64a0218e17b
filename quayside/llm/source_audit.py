"""How the vocabulary of every source differs from its language and from other sources.

Terms in enough documents of a language make its vocabulary. Sorted, they are built into
minimal acyclic transducers, through which all texts stream again to be counted by
source; a term's number is its place in the sorted vocabulary, so it also settles ties.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.transducer import Transducer
from quayside.llm.word_codes import byte_set, encode_words, texts_by_key
from quayside.session import materialize

LETTERS = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
PRIOR = 5  # occurrences that every kept term is given besides its own
UNIT = 1_000_000_000
PART_TERMS = 100_000  # terms of one transducer, about
BLOCK_BYTES = 1 << 27  # transducers sent to the executors at once; more of them take further passes over the texts
HELD_COUNTS = 1 << 21  # counts that a task combines before it passes them on
PAIR_SUMS = 1 << 22  # sums over pairs of sources that a task keeps


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``lang, term, docs``: the documents that hold each term; ``docs`` has ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), texts in texts_by_key(batches, "lang"):
            ids, words, starts = encode_words(np.frombuffer(b"\n".join(texts), np.uint8), LETTERS)
            ends = np.cumsum([len(t) + 1 for t in texts])
            own = np.unique(np.searchsorted(ends, starts, "right") * len(words) + ids) % max(len(words), 1)
            found = np.bincount(own, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words.cast(pa.binary()), pa.array(found)], ["lang", "term", "docs"])

    return docs.mapInArrow(count, "lang string, term binary, docs long").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def number_terms(terms: DataFrame) -> DataFrame:
    """``lang, term, ordinal``: numbers that rise with the term within every language."""
    parts = max(-(-terms.count() // PART_TERMS), 1)
    ordered = terms.select("lang", "term").repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    return materialize(ordered.withColumn("ordinal", F.monotonically_increasing_id()))


def build_transducers(terms: DataFrame) -> DataFrame:
    """``lang, first, machine``: a transducer for each run of numbered terms, and its first number."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        def built(lang: str, first: int, own: list[bytes]) -> pa.RecordBatch:
            machine = pickle.dumps(Transducer.build(own))
            return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([first]), pa.array([machine])], ["lang", "first", "machine"])

        lang, first, own = None, 0, []
        for next_lang, term, ordinal in rows():
            if own and next_lang != lang:
                yield built(lang, first, own)
                own = []
            if not own:
                lang, first = next_lang, ordinal
            own.append(term)
        if own:
            yield built(lang, first, own)

    return materialize(terms.mapInArrow(build, "lang string, first long, machine binary"))


def count_terms(docs: DataFrame, machines: DataFrame) -> DataFrame:
    """``lang, source, ordinal, n``: occurrences of numbered terms in the texts of every source.

    Transducers go to the executors in blocks of ``BLOCK_BYTES``, with one pass over the
    texts for each block.
    """
    sizes = machines.select("first", F.length("machine").alias("size")).orderBy("first").collect()
    blocks, filled = [], BLOCK_BYTES
    for first, size in sizes:
        if filled + size > BLOCK_BYTES:
            blocks.append([])
            filled = 0
        blocks[-1].append(first)
        filled += size
    counts = None
    for block in blocks or [[-1]]:
        own = _count_block(docs, machines.where(F.col("first").between(block[0], block[-1])).collect())
        counts = own if counts is None else counts.union(own)
    return counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _count_block(docs: DataFrame, machines: list) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast([(r["lang"], r["first"], bytes(r["machine"])) for r in machines])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for lang, first, machine in sent.value:
            known.setdefault(lang, []).append((first, pickle.loads(machine)))
        groups: dict[tuple, int] = {}
        held = [np.zeros((3, 0), np.int64)]  # source, term and count

        def combined() -> np.ndarray:
            group, term, n = np.concatenate(held, axis=1)
            order = np.lexsort((term, group))
            group, term, n = group[order], term[order], n[order]
            new = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (term[1:] != term[:-1]))[: len(n)])
            return np.stack([group[new], term[new], np.add.reduceat(n, new) if len(new) else n])

        def rows(found: np.ndarray) -> pa.RecordBatch:
            names = [pa.array([key[k] for key in groups], pa.string()).take(pa.array(found[0])) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([*names, pa.array(found[1]), pa.array(found[2])], ["lang", "source", "ordinal", "n"])

        size = 0
        for key, texts in texts_by_key(batches, "lang", "source"):
            ids, words, _ = encode_words(np.frombuffer(b"\n".join(texts), np.uint8), LETTERS)
            n = np.bincount(ids, minlength=len(words))
            for first, machine in known.get(key[0], ()):
                place = machine.places(words)
                hit = np.flatnonzero(place >= 0)
                held.append(np.stack([np.full(len(hit), groups.setdefault(key, len(groups))), first + place[hit], n[hit]]))
                size += len(hit)
            if size > HELD_COUNTS:
                held = [combined()]
                size = held[0].shape[1]
                if size > HELD_COUNTS // 2:
                    yield rows(held[0])
                    held, size, groups = [np.zeros((3, 0), np.int64)], 0, {}
        yield rows(combined())

    return docs.mapInArrow(count, "lang string, source string, ordinal long, n long")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of its group's words in billionths, never zero; exact beyond 64 bits."""
    part = (count + PRIOR).cast("decimal(19,0)") * F.lit(UNIT)
    return F.call_function("div", part, (total + PRIOR * terms).cast("decimal(19,0)")) + 1


def _pair_distances(shares: DataFrame, empty: dict[str, np.ndarray]) -> DataFrame:
    """``lang, a, b, value``: summed differences between the shares of any two sources.

    ``shares`` has ``lang, ordinal, no`` (of the source) and ``p``; ``empty`` holds the
    shares that the sources of a language give to terms they lack. Sources are dealt to
    so many slices that a task keeps about ``PAIR_SUMS`` sums, however many there are.
    """
    slices = max([-(-len(e) ** 2 // PAIR_SUMS) for e in empty.values()], default=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sums, rest = None, None, None

        def result() -> pa.RecordBatch:
            a, b = np.indices(sums.shape)
            a = a * slices + key[1]
            return pa.RecordBatch.from_arrays([pa.array([key[0]] * a.size), *(pa.array(x.ravel()) for x in (a, b, sums))], ["lang", "a", "b", "value"])

        def add(rows: np.ndarray) -> None:
            terms, term = np.unique(rows[0], return_inverse=True)
            step = max(PAIR_SUMS // len(empty[key[0]]), 1)
            for start in range(0, len(terms), step):
                own = (term >= start) & (term < start + step)
                table = np.repeat(empty[key[0]][None], min(step, len(terms) - start), axis=0)
                table[term[own] - start, rows[1, own]] = rows[2, own]
                for i, a in enumerate(range(key[1], table.shape[1], slices)):
                    sums[i] += np.abs(table - table[:, a : a + 1]).sum(0)

        for batch in filter(len, batches):  # sorted, so only the last term of a batch may go on
            langs, parts = batch.column("lang"), batch.column("slice").to_numpy()
            numbers = np.stack([batch.column(k).to_numpy() for k in ("ordinal", "no", "p")])
            codes = langs.dictionary_encode().indices.to_numpy()
            new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (parts[1:] != parts[:-1])))
            for start, end in zip(new, [*new[1:], len(codes)], strict=True):
                own = langs[int(start)].as_py(), int(parts[start])
                if own != key:
                    if key:
                        add(rest)
                        yield result()
                    sources = len(empty[own[0]])
                    key, rest = own, np.zeros((3, 0), np.int64)
                    sums = np.zeros((len(range(own[1], sources, slices)), sources), np.int64)
                rest = np.concatenate([rest, numbers[:, start:end]], axis=1)
                open_ = rest[0] == rest[0, -1]
                add(rest[:, ~open_])
                rest = rest[:, open_]
        if key:
            add(rest)
            yield result()

    dealt = shares.select("*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    dealt = dealt.repartition("lang", "ordinal").sortWithinPartitions("lang", "slice", "ordinal").select("lang", "slice", "ordinal", "no", "p")
    return dealt.mapInArrow(compare, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source apart.

    Terms are runs of letters with A-Z lower-cased; those in ``least_docs`` documents of a
    language are kept. Part ``pair`` ranks all other sources of the language by how far
    their use of the kept terms differs, part ``term`` the ``top`` terms that a source uses
    more than its language does. Values are in billionths, ties go by item.

    Null texts, languages and sources count as empty. Repeated rows count as often as
    given, other columns are ignored, and an empty table gives an empty result. The
    report has a row for any two sources of a language, so one row per source is small
    beside it and passes through the driver.
    """
    docs = docs.select(*(F.coalesce(k, F.lit("")).alias(k) for k in ("lang", "source", "text")))
    terms = number_terms(materialize(document_frequencies(docs).where(F.col("docs") >= least_docs)))
    counts = materialize(count_terms(docs, build_transducers(terms)))

    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang").orderBy("source")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "terms"]).withColumn("no", F.row_number().over(order).cast("long") - 1))
    zero = _share(F.lit(0), F.col("total"), F.col("terms"))
    empty: dict[str, list] = {}
    for lang, p in groups.where("terms > 0").select("lang", zero).orderBy("lang", "no").collect():
        empty.setdefault(lang, []).append(p)

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n")).join(languages, "lang")
    excess = F.col("p") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = shares.join(usual, ["lang", "ordinal"]).withColumn("value", excess).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    above = above.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    telling = above.join(terms, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")

    one, other = groups.select("lang", "source", F.col("no").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("no").alias("b"))
    distances = _pair_distances(shares.select("lang", "ordinal", "no", "p"), {k: np.array(v) for k, v in empty.items()})
    pairs = one.join(other, "lang").where("a <> b").join(distances, ["lang", "a", "b"], "left").na.fill(0, ["value"])
    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(farthest).alias("rank"))
    return pairs.union(telling)
