"""Tokens per document, counting words that are whole tokens without merging."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrow_text import byte_values
from quayside.llm.token_ids import prove_whole_tokens, read_tokenizer, worker_coder


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` of each row of ``docs``.

    Which vocabulary strings encode alone as one token is proven once, before the
    job starts. Tasks count words found in that table as one token each and run the
    merges for the rest. Null and empty texts have no tokens. Special token strings
    inside a text count as the library treats them by default: one token.

    Rows are independent: no shuffle, repeated rows and ids are kept as they are,
    other columns are ignored, and an empty table gives an empty result.
    """
    content = read_tokenizer(tokenizer_path)
    whole = prove_whole_tokens(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(content, whole)
        for batch in batches:
            texts = byte_values(batch.column("text"))
            tokens = [len(coder.packed(t.decode())) // 4 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
