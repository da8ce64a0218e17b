"""Fixed phrases per language, counted in stripes.

Every word keys a stripe: a counter of what follows it within the piece of text, up to
two words on. Tasks combine the stripes of their own texts, Spark brings stripes of one
word together, and they are added up entry by entry. One merged stripe then gives the
counts of all phrases that begin with its word: entries are three-word phrases, sums
over entries are the totals of shorter ones, and the largest entries tell which short
phrases occur mostly inside a longer one.

Words that make up more than one in ``SHARE`` of all have their stripes cut into
parts of about that size, dealt by what follows, so no task gets a frequent word whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.word_codes import byte_set, encode_words, texts_by_key
from quayside.session import materialize

BREAKS = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))  # phrases do not reach across these
LETTERS = ~(BREAKS | byte_set((0x20, 0x20), (0x09, 0x09)))
SHARE = 4096
HELD_ENTRIES = 1 << 21  # entries of one stripe kept in memory; beyond, it is passed on in pieces
NEXT = "\t"  # between the entries of a stripe; no word holds one


def frequent_words(docs: DataFrame) -> dict[bytes, int]:
    """Words that make up more than one in ``SHARE`` of all, each with its number of parts.

    There are at most ``SHARE`` of them, together no longer than as many average words.
    A task reports only words that exceed that share in some of its own texts, as every
    such word must somewhere.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in texts_by_key(batches, "lang"):
            ids, words, _ = encode_words(np.frombuffer(b"\n".join(texts), np.uint8), LETTERS)
            counts = np.bincount(ids, minlength=len(words))
            often = np.flatnonzero(counts * SHARE > len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.take(often).cast(pa.binary()), pa.nulls(1, pa.binary())]), pa.array(np.append(counts[often], len(ids)))], ["word", "n"]
            )

    counts = materialize(docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word is null").first()
    if total is None:
        return {}
    return {bytes(r["word"]): -(-r["n"] * SHARE // total["n"]) for r in counts.where(F.col("word").isNotNull() & (F.col("n") * SHARE > total["n"])).collect()}


def stripes(docs: DataFrame, parts: dict[bytes, int]) -> DataFrame:
    """``lang, word, part, open, next, n``: what follows each word, and how often.

    ``next`` joins the entries: the next word and the one after it, less at the end of a
    piece. ``open`` is 1 where the stripe is one part of several.
    """
    split = pa.array(list(parts), pa.large_binary())
    sizes = np.array([*parts.values(), 1])  # the last for words that are not split

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), texts in texts_by_key(batches, "lang"):
            data = np.frombuffer(b"\n".join(texts), np.uint8)
            first, words, starts = encode_words(data, LETTERS)
            if not len(first):
                continue
            piece = np.cumsum(BREAKS[data], dtype=np.int32)[starts]
            follows = np.append(piece[1:] == piece[:-1], False)
            second = np.where(follows, np.append(first[1:], 0) + 1, 0)  # 0: the piece has ended
            third = np.where(follows, np.append(second[1:], 0), 0)
            codes, base = first * (len(words) + 1) + second, len(words) + 1
            if base**3 >= 1 << 63:
                codes = np.unique(codes, return_inverse=True)[1]
            _, at, counts = np.unique(codes * base + third, return_index=True, return_counts=True)
            first, second, third = first[at], second[at], third[at]
            hashes = np.zeros(base, np.uint64)
            hashes[1:] = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
            dealt = sizes[pc.fill_null(pc.index_in(words, split), len(parts)).to_numpy()][first]
            part = ((hashes[second] * np.uint64(3) + hashes[third]) >> np.uint64(20)).astype(np.int64) % dealt
            order = np.argsort(first * (sizes.max() + 1) + part, kind="stable")
            first, second, third, part, counts = first[order], second[order], third[order], part[order], counts[order]
            new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (part[1:] != part[:-1])))
            bounds = pa.array(np.append(new, len(first)).astype(np.int32))
            spelled = pa.concat_arrays([pa.array([""]), words.cast(pa.string())])
            entries = pc.ascii_rtrim(pc.binary_join_element_wise(spelled.take(pa.array(second)), spelled.take(pa.array(third)), " "), " ")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(new), pa.string()),
                    spelled.take(pa.array(first[new] + 1)),
                    pa.array(part[new].astype(np.int32)),
                    pa.array((dealt[order][new] > 1).astype(np.int8)),
                    pc.binary_join(pa.ListArray.from_arrays(bounds, entries), NEXT),
                    pa.ListArray.from_arrays(bounds, pa.array(counts)),
                ],
                ["lang", "word", "part", "open", "next", "n"],
            )

    return docs.mapInArrow(count, "lang string, word string, part int, open byte, next string, n array<long>")


def _added_up(rows: pa.Table, keys: list[str]) -> pa.Table:
    return rows.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _phrases(entries: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases in merged stripes, without rare ones where counts are final.

    Counts of ``open`` stripes are not: of shorter phrases at 1, of all phrases at 2.
    """
    stripe = ["lang", "word", "open"]
    entries = _added_up(entries, [*stripe, "next"])
    longest = entries.filter(pc.match_substring(entries["next"], " "))
    pairs = entries.filter(pc.not_equal(entries["next"], ""))
    pairs = pairs.set_column(pairs.column_names.index("next"), "next", pc.replace_substring_regex(pairs["next"], " .*", ""))
    for found, is_open in ((longest, 2), (_added_up(pairs, [*stripe, "next"]), 1), (_added_up(entries, stripe), 1)):
        found = found.filter(pc.or_(pc.greater_equal(found["n"], least), pc.greater_equal(found["open"], is_open)))
        words = [found[k] for k in ("word", "next") if k in found.column_names]
        yield from pa.table({"lang": found["lang"], "phrase": pc.binary_join_element_wise(*words, " "), "n": found["n"]}).to_batches()
    total = _added_up(entries, ["lang"])
    yield from pa.table({"lang": total["lang"], "phrase": pa.array([""] * len(total), pa.string()), "n": total["n"]}).to_batches()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` of every phrase of one to three words that occurs ``least`` times.

    The empty phrase stands for all words of the language. ``docs`` has ``lang`` and ``text``.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, passed_on = None, None, None
        for batch in filter(len, batches):  # sorted, so only the last stripe of a batch may go on
            keys = [batch.column(k) for k in ("lang", "word", "part")]

            def stripe(values: tuple) -> np.ndarray:
                return np.logical_and.reduce([pc.equal(k, v).to_numpy(zero_copy_only=False) for k, v in zip(keys, values, strict=True)])

            is_open = batch.column("open").to_numpy()
            if passed_on:
                is_open = np.where(stripe(passed_on), np.int8(2), is_open)
            lists = pc.split_pattern(batch.column("next"), NEXT)
            row = pc.list_parent_indices(lists)
            entries = pa.table(
                {
                    "lang": keys[0].take(row),
                    "word": keys[1].take(row),
                    "open": pa.array(is_open).take(row),
                    "next": lists.flatten(),
                    "n": batch.column("n").flatten(),
                }
            )
            last = tuple(k[-1].as_py() for k in keys)
            goes_on = stripe(last)[row.to_numpy()]
            if held is not None:
                entries, goes_on = pa.concat_tables([held, entries]), np.append(np.full(len(held), key == last), goes_on)
            yield from _phrases(entries.filter(pa.array(~goes_on)), least)
            held, key = entries.filter(pa.array(goes_on)), last
            if len(held) > HELD_ENTRIES:
                held = _added_up(held, ["lang", "word", "open", "next"]).select(entries.column_names)
            if len(held) > HELD_ENTRIES // 2:
                yield from _phrases(held.set_column(2, "open", pa.array(np.full(len(held), 2, np.int8))), least)
                held, passed_on = held.slice(0, 0), key
        if held is not None:
            yield from _phrases(held, least)

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    dealt = stripes(docs, frequent_words(docs)).repartition("lang", "word", "part").sortWithinPartitions("lang", "word", "part")
    counts = dealt.mapInArrow(merge, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("phrase") == ""))


def rank_phrases(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` most fixed phrases of two and three words in every language.

    A phrase that occurs ``a`` times scores ``a * a / (l * r)`` in millionths, where ``l``
    and ``r`` count its two halves at the cut that scores lowest. Phrases that occur
    ``least`` times take part, except those found inside a longer one in at least
    ``inside_percent`` of their occurrences. Returns ``lang, rank, phrase, a, l, r, n,
    score`` with ``n`` the words of the language, ties by ``a`` and then by phrase.

    Null texts count as empty and null languages as ``und``. Repeated rows count as often
    as given, other columns are ignored, and an empty table gives an empty result.
    """
    counts = materialize(phrase_counts(docs, least))
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).withColumnRenamed("n", "a")

    def joined(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("head"), joined(F.col("k") + 1, F.size(words)).alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    wide = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}  # squares of counts pass 64 bits
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000), wide["l"] * wide["r"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size(words) > 2)
    inner = longer.select("lang", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"), F.col("a").alias("longest"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * inside_percent))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
