"""Best-fit packing of documents into fixed-length token sequences.

The plan is made over counts of lengths, not over documents: at most one entry per
length up to the capacity, whatever the number of documents. Documents then take
the planned slots by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrow_text import byte_values
from quayside.llm.token_ids import prove_whole_tokens, read_tokenizer, worker_coder
from quayside.session import materialize

END_ID = b"\0\0\0\0"  # id 0 closes every document
RANKED_AT_ONCE = 100_000  # pieces of one length that one task puts in order, on average

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, n long, first_sequence long, offset long"


def plan_slots(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram {length: pieces of that length}.

    Returns slots (length, first_rank, n, first_sequence, offset): the pieces of that
    length ranked ``first_rank + i``, ``i < n``, go to sequence ``first_sequence + i``
    at ``offset``. Sequences that are filled alike are planned as one run.
    """
    slots = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, how many)
    free: list[int] = []  # the keys of room, ascending
    sequences = 0

    def leave(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, n))

    for length in sorted(lengths, reverse=True):
        rank, todo = 0, lengths[length]
        while todo:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, n = room[space].pop()
                if not room[space]:
                    del room[space], free[at]
            else:
                space, first, n = capacity, sequences, -(-todo // (capacity // length))
                sequences += n
            # One document at a time, best fit stays with a sequence until it is full.
            each = min(space // length, todo)
            filled = min(n, todo // each)
            for k in range(each):
                slots.append((length, rank, filled, first, capacity - space + k * length))
                rank += filled
            todo -= each * filled
            leave(space - each * length, first, filled)
            leave(space, first + filled, n - filled)
    return slots


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Each document's ids, closed by id 0, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder, so that all
    others fill a sequence alone.
    """
    content = read_tokenizer(tokenizer_path)
    whole = prove_whole_tokens(content)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(content, whole)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_values(batch.column("text")), strict=True):
                ids = coder.packed(text.decode()) + END_ID
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    end = start + ((total - start) % capacity or capacity)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, piece = end, piece + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Within a
    sequence the pieces follow each other without gaps from offset 0.

    Null and empty texts are a single closing id. Repeated rows are packed each on
    their own, ties of rank are broken by id, other columns are ignored, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenized_pieces(docs, tokenizer_path, capacity))
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(lengths, capacity), SLOTS)

    # Rank among pieces of one length, however many there are: in random buckets,
    # plus the pieces of that length in the buckets before.
    buckets = -(-sum(lengths.values()) // RANKED_AT_ONCE) * 8 or 1
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)).alias("bucket")
    dealt = pieces.select("*", bucket)
    before = Window.partitionBy("length").orderBy("bucket")
    starts = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", (F.sum("count").over(before) - F.col("count")).alias("before")
    )
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("own_rank", F.row_number().over(own) - 1).join(starts, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own_rank"))

    # The plan is bounded by the capacity, not by the documents, so it is broadcast.
    p, s = ranked.alias("p"), F.broadcast(slots).alias("s")
    taken = F.col("p.rank") - F.col("s.first_rank")
    return p.join(s, (F.col("p.length") == F.col("s.length")) & (taken >= 0) & (taken < F.col("s.n"))).select(
        "p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", (F.col("s.first_sequence") + taken).alias("sequence_id"), "s.offset"
    )
