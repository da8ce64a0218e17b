"""Labelled documents for fitting classifiers, with a held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAP_BITS = 1 << 15  # bits of one map that Spark builds
MOST_BITS = 1 << 27


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept from training: a hash of its id picks the fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) outside the held-out fold, of ids with exactly one distinct label."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
    agreed = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most")).where("label = most")
    return agreed.select("doc_id", F.col("label").cast("int").alias("label"))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents, drawn by a hash of the id."""
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    It spares a join that follows from moving most other rows. Ids are marked in a bit
    map by their hash, so none is missed. The map takes 16 MB at most; with more than
    some ten million ids it lets more of the others pass. Spark tests the bits itself:
    a Python function would keep a second worker beside that of the step which follows.
    """
    size = min(max(1 << (16 * ids.count()).bit_length(), MAP_BITS), MOST_BITS)
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast(docs.schema["doc_id"].dataType)), F.lit(size))
    at = F.floor(slot / MAP_BITS)
    maps = ids.groupBy(at.alias("_at")).agg(F.bitmap_construct_agg(slot % MAP_BITS).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(slot % MAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (slot % 8).cast("int")) == 1
    return docs.join(F.broadcast(maps), at == F.col("_at")).where(marked).select(docs.columns)
